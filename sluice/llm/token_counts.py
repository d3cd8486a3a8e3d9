"""Token counts of whole texts under a byte-level BPE vocabulary, without shuffling words.

A first pass counts every word of the corpus within each task and merges only
the tasks' most frequent ones. The token counts of the winners form a compact
table, sorted word fingerprints beside their counts, that is broadcast. The
second pass looks all words of a block up in that table at once; the few words it
misses are encoded once per worker and cached.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.bpe import PieceEncoder, Vocabulary, beyond_latin, spaced_pattern
from sluice.llm.rows import map_texts, shared_tool
from sluice.llm.words import Block, blocks, mix

TABLE_WORDS = 1 << 16
CACHE_WORDS = 500_000
SUMMARY_WORDS = 1 << 13
# White space beyond the six ASCII characters; texts with it, or with a special
# token, are cut by the general pattern as a whole.
_UNUSUAL = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class TokenCounter:
    """Counts tokens. Broadcast once; each worker builds its tables and cache when first used."""

    def __init__(self, definition: str, frequent: list[str]):
        self.definition, self.frequent, self._ready = definition, frequent, False

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "frequent": self.frequent, "_ready": False}

    def _prepare(self) -> None:
        vocabulary = Vocabulary(self.definition)
        self._encode = PieceEncoder(vocabulary).encode
        self._special = list(vocabulary.special)
        self._cut = re.compile("|".join(map(re.escape, self._special))).split
        self._latin = re.compile(spaced_pattern(latin=True)).findall
        self._general = regex.compile(spaced_pattern(latin=False)).findall
        self._unusual = "|".join([_UNUSUAL, *map(re.escape, self._special)])
        self._cache: dict[int, int] = {}
        self._gaps: dict[bytes, int] = {}
        self._ready = True
        words = pa.array([w for word in self.frequent for w in (word, " " + word)], pa.string())
        counts = np.array([self.pieces(w) for w in words.to_pylist()], np.int64)
        keys = [b.hashes for _, b in blocks(pa.array(self.frequent, pa.string()), False)]
        keys = np.repeat(np.concatenate(keys or [np.zeros(0, np.uint64)]), 2)
        keys[1::2] = mix(keys[1::2])
        order = np.argsort(keys)
        self._keys, self._counts = keys[order], counts[order]

    def pieces(self, text: str) -> int:
        """Tokens of a text without special tokens, piece by piece."""
        cut = self._general if beyond_latin(text) else self._latin
        return sum(len(self._encode(piece)) for piece in cut(text))

    def _whole(self, text: str) -> int:
        """Tokens of any text, special tokens counting one each."""
        parts = self._cut(text) if self._special else [text]
        return sum(map(self.pieces, parts)) + len(parts) - 1

    def count(self, block: Block) -> np.ndarray:
        """Tokens of every text of a block.

        No piece spans a border from white space to a word except by the one
        space before the word, so a text's count is the sum over its words, each
        with or without that space, and over the rest of its white space.
        """
        if not self._ready:
            self._prepare()
        data, starts, ends, offsets = block.data, block.starts, block.ends, block.offsets
        first = np.zeros(len(starts), bool)
        first[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        spaced = np.zeros(len(starts), bool)
        spaced[starts > 0] = data[starts[starts > 0] - 1] == 0x20
        owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        spaced &= starts > offsets[owner]
        keys = np.where(spaced, mix(block.hashes), block.hashes)
        total = np.bincount(owner, weights=self._lookup(keys, data, starts, ends, spaced), minlength=len(block)).astype(np.int64)
        # What is left of the white space before each word: one piece without its
        # last character, and that character alone unless it is the word's space.
        previous = np.where(first, offsets[owner], np.concatenate([[0], ends[:-1]]))
        for k in np.flatnonzero(starts - previous - spaced > 0):
            gap = data[previous[k] : starts[k]].tobytes()
            total[owner[k]] += self._gap(gap[:-1]) + (0 if spaced[k] else self._gap(gap[-1:]))
        last = np.where(np.diff(block.bounds) > 0, np.concatenate([ends, [0]])[block.bounds[1:] - 1], offsets[:-1])
        for k in np.flatnonzero(offsets[1:] > last):
            total[k] += self._gap(data[last[k] : offsets[k + 1]].tobytes())
        return total

    def _gap(self, space: bytes) -> int:
        known = self._gaps.get(space)
        if known is None:
            known = len(self._encode(space.decode())) if space else 0
            if len(space) < 64:
                self._gaps[space] = known
        return known

    def _lookup(self, keys, data, starts, ends, spaced) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        if not len(keys):
            return found
        place = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        hit = self._keys[place] == keys if len(self._keys) else np.zeros(len(keys), bool)
        found[hit] = self._counts[place[hit]]
        missed = np.flatnonzero(~hit)
        distinct, example, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        cache = self._cache
        if len(cache) > CACHE_WORDS:
            cache.clear()
        counts = np.empty(len(distinct), np.int64)
        for i, (key, at) in enumerate(zip(distinct.tolist(), missed[example].tolist(), strict=True)):
            n = cache.get(key)
            if n is None:
                n = cache[key] = self.pieces(data[starts[at] - spaced[at] : ends[at]].tobytes().decode("utf-8", "replace"))
            counts[i] = n
        found[missed] = counts[which]
        return found

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text of a column; null counts as empty."""
        if not self._ready:
            self._prepare()
        parts = [self.count(block) for _, block in blocks(texts, fold_case=False)]
        total = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        unusual = pc.fill_null(pc.match_substring_regex(texts, self._unusual), False)
        for row in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)):
            total[row] = self._whole(texts[row].as_py())
        return total


def frequent_words(docs: DataFrame, text_col: str, how_many: int = TABLE_WORDS) -> list[str]:
    """The corpus' most frequent words, from every word of every text.

    Each task keeps a summary of bounded size (the leading words of its blocks,
    with their counts), so only summaries are shuffled. The list steers speed
    alone: a word missing from it is encoded where it is met.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading: Counter[str] = Counter()
        for batch in batches:
            for _, block in blocks(batch.column(0), fold_case=False):
                _, example, counts = np.unique(block.hashes, return_index=True, return_counts=True)
                top = np.argsort(-counts)[:SUMMARY_WORDS]
                for at, n in zip(example[top].tolist(), counts[top].tolist(), strict=True):
                    if n > 1 and block.ends[at] - block.starts[at] <= 64:
                        leading[block.data[block.starts[at] : block.ends[at]].tobytes().decode("utf-8", "replace")] += n
            if len(leading) > 16 * SUMMARY_WORDS:
                leading = Counter(dict(leading.most_common(8 * SUMMARY_WORDS)))
        top_words = leading.most_common(2 * SUMMARY_WORDS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top_words], pa.string()), pa.array([n for _, n in top_words], pa.int64())], ["word", "n"]
        )

    words = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(summarize, "word string, n long")
    ranked = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(how_many)
    return [row.word for row in ranked.collect()]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty (no bytes, no tokens). Strings of special tokens
    inside a text count as one token each. Repeated rows and null ids pass
    through; other columns are not read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    counter = shared_tool(docs.sparkSession, TokenCounter(definition, frequent_words(docs, text_col)))
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column(1)
        n_tokens = counter().count_texts(texts)
        n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
        return pa.RecordBatch.from_arrays(
            [part.column(0), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
            [id_col, "n_bytes", "n_tokens", "over_limit"],
        )

    return map_texts(docs, id_col, text_col, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean", count)
