"""Sorted numeric arrays in shared storage that tasks write and workers memory-map."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(folder: str, name: str, columns: dict[str, np.ndarray]) -> str:
    """Write equally long arrays as one Arrow file; returns its path.

    Each attempt writes a file of its own, so a task that is run again after a
    lost executor never meets a half-written one; only returned paths count.
    """
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    path = f"{base}/{name}-{uuid.uuid4().hex}.arrow"
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    with store.open_output_stream(path) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}"


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped; a remote file is first copied to the worker."""
    store, local = fs.FileSystem.from_uri(path)
    if not isinstance(store, fs.LocalFileSystem):
        handle, copy = tempfile.mkstemp(suffix=".arrow")
        os.close(handle)
        fs.copy_files(local, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        local = copy
    batches = pa.ipc.open_file(pa.memory_map(local))
    batch = batches.get_batch(0)
    return {name: batch.column(i).to_numpy() for i, name in enumerate(batch.schema.names)}


def bucket_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """A key's bucket: its leading bits, so that sorted keys are also sorted by bucket."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def packed(bucket: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, each column's values as bytes. ``bucket`` must be ascending."""
    cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1))
    full = np.flatnonzero(np.diff(cuts))
    rows = [pa.array(full.astype(np.int32))]
    for values in columns.values():
        rows.append(pa.array([values[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()))
    return pa.RecordBatch.from_arrays(rows, ["bucket", *columns])


def unpacked(rows: pa.Table, name: str, kind: np.dtype) -> np.ndarray:
    """The values of a packed column over all rows, in row order."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def group_sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, ascending, with the sum of each value array over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v[:0] for v in values)


class SortedTable:
    """Sorted keys with values, cut into one memory-mapped file per bucket."""

    def __init__(self, bits: int, files: dict[int, str], names: tuple[str, ...] = ()):
        self.bits, self.files, self.names = bits, files, names
        self._open: dict[int, dict[str, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Which keys are in the table, then each value (0 for keys that are not)."""
        distinct, where = np.unique(keys, return_inverse=True)
        hit = np.zeros(len(distinct), bool)
        values = [np.zeros(len(distinct), np.int64) for _ in self.names]
        buckets = bucket_of(distinct, self.bits)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else np.zeros(1, np.int64)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            bucket = int(buckets[a])
            if bucket not in self.files:
                continue
            if bucket not in self._open:
                self._open[bucket] = map_arrays(self.files[bucket])
            stored = self._open[bucket]
            if len(stored["key"]):
                place = np.minimum(np.searchsorted(stored["key"], distinct[a:b]), len(stored["key"]) - 1)
                hit[a:b] = stored["key"][place] == distinct[a:b]
                for own, name in zip(values, self.names, strict=True):
                    own[a:b] = np.where(hit[a:b], stored[name][place], 0)
        return hit[where], *(v[where] for v in values)


def bucket_bits(partitions: int) -> int:
    """Bits for about as many buckets as there are shuffle partitions, at least."""
    return max(2, partitions - 1).bit_length()
