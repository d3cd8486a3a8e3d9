"""Remove passages that occurred before, word for word, anywhere in the corpus.

Texts are recompressed: in each round, neighbouring symbols are named as one where the
names themselves say that the left one opens and the right one closes a pair. The
same words thus get the same symbols wherever they stand, except next to the borders
of what is shared. A repeated window of words must therefore repeat the phrase of
symbols in its interior, so only windows over phrases seen twice are looked at in full.
Names are fingerprints of what they stand for: all tasks agree on them without a
dictionary. Shared names and the first place of each repeated window are kept in
sorted arrays in shared storage that tasks memory-map, so texts are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import bucket_bits
from sluice.llm.repeated_keys import NOWHERE, repeated_keys
from sluice.llm.rows import shared_tool
from sluice.llm.words import Block, blocks, mix, sequence_hashes
from sluice.session import fresh_dir

WINDOW = 20
ROUNDS = 2
# After two rounds a symbol covers up to 4 words, and up to 3 words at either end of a
# shared window may be named differently. A phrase is the symbols that cover 6 words or
# more (so up to 9); one that starts 3 to 8 words into a window lies in its interior.
PHRASE_WORDS, FIRST_START, LAST_START = 6, 3, 8
_M = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def recompressed(words: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after some rounds of pair naming, and the word each starts at."""
    symbols, starts = words, np.arange(len(words))
    for level in range(rounds):
        closes = (mix(symbols + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~closes[:-1] & closes[1:] & (owner[starts[:-1]] == owner[starts[1:]]))
        symbols = symbols.copy()
        symbols[pair] = mix(symbols[pair] * _M + symbols[pair + 1])
        keep = np.ones(len(symbols), bool)
        keep[pair + 1] = False
        symbols, starts = symbols[keep], starts[keep]
    return symbols, starts


class Windows:
    """The windows of a block: first words, owners, the interior phrase that names each."""

    def __init__(self, block: Block):
        words, n = block.hashes, len(block.hashes)
        owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        count = max(n - WINDOW + 1, 0)
        self.first = np.flatnonzero(owner[:count] == owner[WINDOW - 1 :]) if count else np.zeros(0, np.int64)
        self.owner = owner[self.first]
        self.place = self.first - block.bounds[self.owner]
        if not len(self.first):
            self.phrase = self.selected = np.zeros(0, np.uint64)
            return
        symbols, starts = recompressed(words, owner)
        sizes = np.diff(np.concatenate([starts, [n]]))
        phrase, covered = symbols.copy(), sizes.copy()
        for k in range(1, PHRASE_WORDS):
            short = np.flatnonzero(covered[: len(symbols) - k] < PHRASE_WORDS)
            phrase[short] = mix(phrase[short] * _M + symbols[short + k])
            covered[short] += sizes[short + k]
        at = np.full(n, _NONE)
        at[starts] = phrase
        # Each window is named by the least phrase that starts in its interior.
        self.phrase = np.full(len(self.first), _NONE)
        for k in range(FIRST_START, LAST_START + 1):
            np.minimum(self.phrase, at[self.first + k], out=self.phrase)
        chosen = np.zeros(n, bool)
        for k in range(FIRST_START, LAST_START + 1):
            chosen[self.first[at[self.first + k] == self.phrase] + k] = True
        self.selected = at[chosen]

    def hashes(self, block: Block, which: np.ndarray) -> np.ndarray:
        return sequence_hashes(block.hashes, WINDOW)[self.first[which]]


def kept_texts(block: Block, removed: np.ndarray) -> list[bytes]:
    """Per text: its words that were not removed, joined by one space."""
    words = np.flatnonzero(~removed)
    sizes = block.ends[words] - block.starts[words] + 1
    ends = np.cumsum(sizes)
    places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(block.starts[words] - (ends - sizes), sizes)
    joined = np.append(block.data, np.uint8(0x20))[places]
    joined[ends - 1] = 0x20
    cuts = np.concatenate([[0], ends])[np.searchsorted(words, block.bounds)]
    return [joined[a : max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    A word goes if some window of 20 words over it also starts earlier: in a document with a
    smaller id, or further up in the same one. Texts under 20 words, null and empty ones lose
    nothing. A null id counts as larger than any other; rows that repeat an id are not earlier
    than each other. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeated-windows")
    bits = bucket_bits(int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def phrases(block: Block, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        own = Windows(block).selected
        return own, np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)

    shared = shared_tool(spark, repeated_keys(rows, folder, "phrases", bits, False, phrases))

    def candidates(block: Block, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = Windows(block)
        which = np.flatnonzero(shared().find(windows.phrase)[0])
        return windows.hashes(block, which), ids[windows.owner[which]], windows.place[which]

    repeated = shared_tool(spark, repeated_keys(rows, folder, "windows", bits, False, candidates))
    names = [id_col, "n_words", "n_removed", "kept_sha256"] + ["kept_text"] * keep_text

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NOWHERE).to_numpy()
            for row, block in blocks(batch.column(1), fold_case=False):
                windows = Windows(block)
                which = np.arange(len(windows.first))
                known, doc, place = repeated().find(windows.hashes(block, which)) if len(which) else (np.zeros(0, bool),) * 3
                later = known & ((doc != ids[row + windows.owner]) | (place != windows.place))
                edges = np.zeros(len(block.hashes) + 1, np.int64)
                np.add.at(edges, windows.first[later], 1)
                np.add.at(edges, windows.first[later] + WINDOW, -1)
                removed = np.cumsum(edges[:-1]) > 0
                owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                texts = kept_texts(block, removed)
                columns = [
                    batch.column(0).slice(row, len(block)), pa.array(np.diff(block.bounds).astype(np.int64)),
                    pa.array(np.bincount(owner, removed, minlength=len(block)).astype(np.int64)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                ] + [pa.array(texts, pa.binary()).cast(pa.string())] * keep_text
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    return rows.mapInArrow(clean, schema)
