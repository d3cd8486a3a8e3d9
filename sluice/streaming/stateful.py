"""Stateful stream operators: per-key state, timers and tagged outputs.

These run with ``transformWithStateInPandas``. Each key's rows of one
micro-batch reach the processor together, and state persists in the state
store between batches, so a key's work per batch is bounded by the batch, not
by the key's history. The RocksDB state store provider is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from sluice.session import ROCKSDB_PROVIDER

ALERT_SCHEMA = "sensor_id string, armed_at bigint, fired_at bigint"
TAGGED_SCHEMA = "sensor_id string, tag string, ts_ms bigint, level int"


def use_rocksdb(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store provider."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def keyed_process(stream: DataFrame, key: str, processor: StatefulProcessor, schema: str, *,
                  time_mode: str = "None", event_time_col: str = "") -> DataFrame:
    """Run user code per key with value/list state, timers and any number of
    output rows (tag a column to route them to several outputs). In
    ``EventTime`` mode timers follow the input's watermark; ``event_time_col``
    optionally names an output column that carries the watermark onward."""
    use_rocksdb(stream.sparkSession)
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode=time_mode,
        eventTimeColumnName=event_time_col,
    )


class RiseTimerProcessor(StatefulProcessor):
    """Processing-time rise timers per sensor, toggle rule: a rise (level above
    the previous one; the first reading counts) arms a timer ``hold_ms`` after
    now when none is armed, and cancels the armed one otherwise. A timer that
    fires emits ``(sensor, armed_at, fired_at)``; firing does not disarm.
    Rows of one batch are handled in arrival order."""

    def __init__(self, hold_ms: int = 10000):
        self.hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last_level = handle.getValueState("last_level", "level int")
        self.armed = handle.getValueState("armed", "armed_at bigint, due bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["arrived_at", "seq"], kind="stable")
        levels = batch["level"].dropna().to_numpy(dtype="int64")
        if len(levels) == 0:
            return iter([])
        now = timerValues.getCurrentProcessingTimeInMs()
        last = self.last_level.get()[0] if self.last_level.exists() else None
        armed = self.armed.get() if self.armed.exists() else None
        # Every rise toggles the timer, and all rows of a batch share one
        # processing time, so only the number of rises matters.
        previous = np.concatenate([[levels[0] - 1 if last is None else last], levels[:-1]])
        rises = int(np.count_nonzero(levels > previous))
        if rises:
            if armed is not None:
                self.handle.deleteTimer(armed[1])
            now_armed = (armed is not None) != (rises % 2 == 1)
            armed = (now, now + self.hold_ms) if now_armed else None
            if armed is not None:
                self.handle.registerTimer(armed[1])
        self.last_level.update((int(levels[-1]),))
        if armed is None:
            self.armed.clear()
        else:
            self.armed.update(armed)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        armed_at = self.armed.get()[0] if self.armed.exists() else due - self.hold_ms
        yield pd.DataFrame({"sensor_id": [key[0]], "armed_at": [armed_at], "fired_at": [due]})

    def close(self) -> None:
        pass


class LevelChangeProcessor(StatefulProcessor):
    """Example keyed process with tagged outputs: each reading is tagged
    ``rise``, ``drop`` or ``same`` against the sensor's previous level (state),
    and an event-time timer tags the sensor ``idle`` once the watermark passes
    its latest reading plus ``idle_ms`` with no newer reading.

    With ``forget_ms``, which must be longer, a sensor silent for that time leaves the
    state, so sensors that are gone for good take no room; one that comes back starts afresh."""

    def __init__(self, idle_ms: int = 10000, forget_ms: int | None = None):
        if forget_ms is not None and forget_ms <= idle_ms:
            raise ValueError("a sensor is forgotten after it has been idle")
        self.idle_ms, self.forget_ms = idle_ms, forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "level int, ts_ms bigint, due bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch = batch[batch["level"].notna()].sort_values(["arrived_at", "seq"], kind="stable")
        if batch.empty:
            return
        state = self.last.get() if self.last.exists() else None
        levels = batch["level"].to_numpy(dtype="int64")
        previous = np.concatenate([[levels[0] - 1 if state is None else state[0]], levels[:-1]])
        tags = np.where(levels > previous, "rise", np.where(levels < previous, "drop", "same"))
        prev = int(levels[-1])
        newest = max(int(batch["ts_ms"].max()), state[1] if state else int(batch["ts_ms"].max()))
        due = newest + self.idle_ms
        if state and state[2] != due:
            self.handle.deleteTimer(state[2])
        if not state or state[2] != due:
            self.handle.registerTimer(due)
        self.last.update((prev, newest, due))
        yield pd.DataFrame({"sensor_id": key[0], "tag": tags, "ts_ms": batch["ts_ms"].astype("int64").values,
                            "level": batch["level"].astype("int32").values})

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, due = self.last.get() if self.last.exists() else None, expiredTimerInfo.getExpiryTimeInMs()
        if state and state[2] == due:
            if self.forget_ms is not None:
                self.handle.registerTimer(state[1] + self.forget_ms)
            yield pd.DataFrame({"sensor_id": [key[0]], "tag": ["idle"], "ts_ms": [state[1]], "level": [state[0]]})
        elif state and self.forget_ms is not None and state[1] + self.forget_ms == due:
            self.last.clear()

    def close(self) -> None:
        pass
