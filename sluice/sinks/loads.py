"""Labelled, idempotent loads into a keyed target table.

The target is a folder. Every load writes its rows into its own sub-folder
``load=<label>`` and then appends its label to a small commit table; a load
whose label is already committed is skipped, and a failed load is retried.
Rows carry their log position, and the target's current state is, per key,
the row with the greatest position (merge on read). So loads may be replayed,
arrive twice or out of order, and the state never moves backwards; and no
load ever rewrites another load's files.

Loads can be stored as Parquet, as JSON lines (one object of the table's own
columns per line, nulls written as null; signs and positions lie in a table
beside them) or as JSON arrays of at most N rows per line.

``compact`` folds the current state into one new load, which reads then take
in place of the loads folded. A target with more than ``max_loads`` to read
folds its newest ones by itself, so the cost of a read stays bounded however
many loads a long-running job has made. It leaves out the first load, usually
a snapshot, and those folded more often, so a row is rewritten a few times in
all and not each time the target fills up. Folded loads stay in place.

Loads do not read each other, so ``load_series`` writes several at a time and
commits them in order.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from sluice.operators.cdc import POSITION
from sluice.sinks.jsonfmt import json_array_batches

COMMITS = "_commits"
COMMIT_SCHEMA = "label string, seq bigint, base boolean, since bigint"


class Commit(NamedTuple):
    """A committed load. A ``base`` holds the rows of the loads before it, from number ``since`` on (none: of all)."""

    label: str
    seq: int
    base: bool = False
    since: int | None = None


class LoadTarget:
    """A keyed target built from labelled loads.

    ``schema`` is the stored row type; it must include ``key`` and the
    position columns. ``fmt`` is ``parquet``, ``json_lines`` or
    ``json_arrays`` (with ``batch_rows`` rows per array).
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str = "id",
                 fmt: str = "parquet", batch_rows: int = 5, max_retries: int = 3, max_loads: int = 100):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.key = key
        self.fmt = fmt
        self.batch_rows = batch_rows
        self.max_retries = max_retries
        self.max_loads = max_loads
        self._beside = [f.name for f in self.schema.fields if f.name in ("delete_sign", *POSITION)]
        self._known: list[Commit] | None = None

    # ------------------------------------------------------------- commits
    def _commits(self) -> list[Commit]:
        """All commits, in order; one row per load. Read once per target object
        (one writer per target), then kept up to date by its own commits."""
        if self._known is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/{COMMITS}").collect()
            except AnalysisException:
                rows = []
            self._known = sorted((Commit(*r) for r in rows), key=lambda c: c.seq)
        return list(self._known)

    def committed(self) -> set[str]:
        return {c.label for c in self._commits()}

    def _commit(self, label: str, base: bool = False, since: int | None = None) -> None:
        done = self._commits()
        commit = Commit(label, done[-1].seq + 1 if done else 1, base, since)
        types = StructType.fromDDL(COMMIT_SCHEMA).fields
        row = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(commit, types)]
        self.spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(f"{self.path}/{COMMITS}")
        self._known = [*done, commit]

    # --------------------------------------------------------------- loads
    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.fmt == "parquet":
            rows.write.mode("overwrite").parquet(folder)
        elif self.fmt == "json_lines":
            # One row per key, the last, so that an object and what lies beside it can be told by the key.
            rows = self._latest(rows)
            objects = F.struct(*[F.col(f.name) for f in self.schema.fields if f.name not in self._beside])
            rows.select(self.key, *self._beside).write.mode("overwrite").parquet(f"{folder}/positions")
            rows.select(F.to_json(objects, {"ignoreNullFields": "false"}).alias("value")).write.mode("overwrite").text(f"{folder}/objects")
        elif self.fmt == "json_arrays":
            json_array_batches(rows, self.batch_rows).select("payload").write.mode("overwrite").text(folder)
        else:
            raise ValueError(f"unknown load format {self.fmt}")

    def load(self, rows: DataFrame, label: str) -> bool:
        """Apply one load once. Returns False when the label was committed
        before (the load is skipped). Retries a failed write up to
        ``max_retries`` times; a rewrite of the same label replaces its folder."""
        if label in self.committed():
            return False
        self._store(rows, label)
        self._finish(label)
        return True

    def load_series(self, labels: list[str], rows: Callable[[str], DataFrame], at_once: int = 8) -> None:
        """Apply many loads, each once; ``rows(label)`` gives the rows of one.

        Up to ``at_once`` loads are written at the same time. Each is committed by itself, after
        the one before it, so a stopped series leaves the target as some load of it left it."""
        done = self.committed()
        todo = [label for label in dict.fromkeys(labels) if label not in done]
        pool = ThreadPoolExecutor(at_once)
        try:
            # Wrapped one by one: each write needs its own copy of this thread's job settings.
            written = [pool.submit(inheritable_thread_target(self.spark)(lambda lb=label: self._store(rows(lb), lb)))
                       for label in todo]
            for label, write in zip(todo, written):
                write.result()
                self._finish(label)
        finally:
            pool.shutdown(cancel_futures=True)

    def _store(self, rows: DataFrame, label: str) -> None:
        stored = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        attempt = 0
        while True:
            try:
                self._write(stored, f"{self.path}/load={label}")
                break
            except Exception:
                attempt += 1
                if attempt > self.max_retries:
                    raise
                time.sleep(min(2.0 ** attempt, 30.0) * 0.1)

    def _finish(self, label: str) -> None:
        self._commit(label)
        live = self._live()
        if len(live) > max(1, self.max_loads):
            # The newest loads that were folded equally often, at least two; the first load only if there are no others.
            most = live[-2][1]
            later = live[1:] if len(live) > 2 else live
            self._fold([c for c, folds in later if folds <= most])

    # ---------------------------------------------------------------- read
    def _live(self) -> list[tuple[Commit, int]]:
        """The loads that make up the current state, in order, and how often their rows were folded."""
        live: list[tuple[Commit, int]] = []
        for c in self._commits():
            folds = 0
            while c.base and live and live[-1][0].seq >= (c.since or 0):
                folds = max(folds, live.pop()[1] + 1)
            live.append((c, folds))
        return live

    def _live_labels(self) -> list[str]:
        return [c.label for c, _ in self._live()]

    def rows(self) -> DataFrame:
        """Rows of the loads that make up the current state."""
        return self._rows(self._live_labels())

    def _rows(self, labels: list[str]) -> DataFrame:
        if not labels:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/load={lb}" for lb in labels]
        if self.fmt == "parquet":
            return self.spark.read.schema(self.schema).parquet(*paths)
        if self.fmt == "json_lines":
            return self._objects_with_positions(paths)
        text = self.spark.read.text(paths)
        arr = F.from_json("value", f"array<{self.schema.simpleString()}>")
        return text.select(F.explode(arr).alias("r")).select("r.*")

    def _objects_with_positions(self, paths: list[str]) -> DataFrame:
        load = F.regexp_extract("_metadata.file_path", "/load=([^/]+)/", 1).alias("load")
        objects = self.spark.read.text([f"{p}/objects" for p in paths]).select(load, F.from_json("value", self.schema).alias("r"))
        objects = objects.select("load", *[F.col(f"r.{f.name}") for f in self.schema.fields if f.name not in self._beside])
        beside = StructType([f for f in self.schema.fields if f.name in (self.key, *self._beside)])
        positions = self.spark.read.schema(beside).parquet(*[f"{p}/positions" for p in paths]).select(load, "*")
        joined = objects.join(positions.withColumnRenamed(self.key, "_key").withColumnRenamed("load", "_load"),
                              (F.col("load") == F.col("_load")) & F.col(self.key).eqNullSafe(F.col("_key")))
        return joined.select(*[f.name for f in self.schema.fields])

    def compact(self, label: str | None = None) -> str:
        """Write the current state as one base load; later reads start there."""
        return self._fold([c for c, _ in self._live()], label)

    def _fold(self, loads: list[Commit], label: str | None = None) -> str:
        """Write the newest ``loads`` as one, with the last row of each key."""
        label = label or f"compact-{max((c.seq for c in self._commits()), default=0) + 1}"
        state = self._latest(self._rows([c.label for c in loads])).select(*[F.col(f.name) for f in self.schema.fields])
        self._write(state, f"{self.path}/load={label}")
        self._commit(label, base=True, since=loads[0].seq if loads else None)
        return label

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name != self.key]
        last = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in POSITION]))
        return rows.groupBy(self.key).agg(last.alias("last")).select(self.key, "last.*")

    def current(self) -> DataFrame:
        """Per key, the stored row with the greatest log position."""
        return self._latest(self.rows())
