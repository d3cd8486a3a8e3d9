"""Find keys that occur more than once across all texts, without moving the texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.arrays import SortedTable, bucket_of, packed, unpacked, write_arrays
from sluice.llm.words import Block, blocks

FLUSH_ROWS = 2_000_000
NOWHERE = np.iinfo(np.int64).max  # stands for a null id: after all others


def first_of_equal(keys: np.ndarray, *rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the least ranked element of each distinct key (ascending), and the key's count."""
    order = np.lexsort((*rank[::-1], keys))
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order[starts], np.diff(np.concatenate([starts, [len(keys)]]))


def repeated_keys(docs: DataFrame, folder: str, name: str, bits: int, fold_case: bool, collect: Callable) -> SortedTable:
    """Keys that occur more than once in ``(id, text)`` rows, each with the first place it occurs at.

    ``collect`` gives the keys of a block of texts with the id and the place of each. Every task sends a key once, however often it met it, so a passage that a third of
    all documents hold is one small entry per task.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            keys, doc, place = (np.concatenate(c) for c in zip(*held, strict=True))
            held.clear()
            least, counts = first_of_equal(keys, doc, place)
            columns = {"keys": keys[least], "doc": doc[least], "place": place[least].astype(np.uint32), "more": (counts > 1).astype(np.uint8)}
            return packed(bucket_of(keys[least], bits), bits, columns)

        for batch in batches:
            ids = batch.column(0).fill_null(NOWHERE).to_numpy()
            for row, block in blocks(batch.column(1), fold_case=fold_case):
                held.append(collect(block, ids[row : row + len(block)]))
                if sum(len(k) for k, *_ in held) >= FLUSH_ROWS:
                    yield flush()
        if held:
            yield flush()

    def merge(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        keys, doc = unpacked(rows, "keys", np.uint64), unpacked(rows, "doc", np.int64)
        place, more = unpacked(rows, "place", np.uint32), unpacked(rows, "more", np.uint8)
        least, counts = first_of_equal(keys, doc, place, 1 - more)
        order = np.argsort(keys, kind="stable")
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        repeated = (counts > 1) | (np.maximum.reduceat(more[order], starts) > 0)
        kept = least[repeated]
        path = write_arrays(folder, f"{name}-{bucket}", {"key": keys[kept], "doc": doc[kept], "place": place[kept]})
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "path": [path]})

    sent = docs.mapInArrow(send, "bucket int, keys binary, doc binary, place binary, more binary")
    files = sent.groupBy("bucket").applyInArrow(merge, "bucket int, path string").collect()  # one row per bucket
    return SortedTable(bits, {f.bucket: f.path for f in files}, ("doc", "place"))
