"""Words of a block of texts as 64-bit fingerprints, computed on whole Arrow buffers.

A word is a maximal run of characters outside ``[\\x20\\x09-\\x0D]``. All bytes of a
multi-byte UTF-8 character lie above these separators, so words can be cut on
the raw bytes. A word's fingerprint is a polynomial over its bytes modulo 2**64,
mixed afterwards; it depends on the word alone, never on the process, the batch
or the row it was met in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


_POWERS = np.cumprod(np.full(64, _MULTIPLIER), dtype=np.uint64)


def _powers(upto: int) -> np.ndarray:
    if upto <= len(_POWERS):
        return _POWERS
    return np.cumprod(np.full(upto, _MULTIPLIER), dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Fingerprints of the words at these byte positions; none may be empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    total = int(sizes.sum())
    shift = np.cumsum(sizes) - sizes
    place = np.arange(total) - np.repeat(shift, sizes)
    letters = data[np.repeat(starts, sizes) + place]
    values = _byte_values(fold_case)[letters] * _powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(values, shift) + sizes.astype(np.uint64))


class Block:
    """Words of consecutive texts.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one entry
    per word; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool):
        self.data, self.offsets = data, offsets
        inside = ~_SEPARATORS[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        ends = offsets[1:][offsets[1:] > 0] - 1
        last[ends] = inside[ends]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = word_hashes(data, self.starts, self.ends, fold_case)

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, fold_case: bool) -> Iterator[tuple[int, Block]]:
    """Cut a string column into blocks of about ``BLOCK_BYTES``; null counts as empty.

    Yields the row number of each block's first text with the block. A text is
    never cut, so a block is larger only where one text is.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        upto = min(max(upto, row + 1), len(texts))
        yield row, Block(data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row], fold_case)
        row = upto


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _MULTIPLIER + words[k : k + n]
        if k:
            total ^= total >> np.uint64(29)
    return mix(total)
