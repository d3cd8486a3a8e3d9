"""Running streaming queries to completion or continuously.

Every query has a checkpoint folder, so after a stop it resumes from the last
saved source position: rows are neither lost nor repeated in sinks that are
idempotent per micro-batch. A query drains what is available and stops, which is how a
batch caller or a test runs a stream, or keeps running. ``every_ms`` is the interval on
which it takes new input and saves its position.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def label_prefix(checkpoint: str) -> str:
    """A load-label prefix that is stable for one checkpoint folder and new
    for a new one, so a fresh run never collides with an old run's labels."""
    return "r" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def start(writer: DataStreamWriter, checkpoint: str, *, every_ms: int | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=f"{every_ms} milliseconds") if every_ms else w.trigger(availableNow=True)
    return w.start()


def until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish, however long its backlog takes,
    and surface its failure. ``timeout_s`` sets a limit."""
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else (query.awaitTermination() or True)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run(writer: DataStreamWriter, checkpoint: str, *, every_ms: int | None = None, follow: bool | None = None,
        timeout_s: float | None = None) -> StreamingQuery:
    """Start a query and drain it, unless it is to ``follow`` its source (the default
    when ``every_ms`` is given). A drained query with ``every_ms`` saves its position on
    that interval and is stopped once all input that was there has been handled."""
    query = start(writer, checkpoint, every_ms=every_ms)
    if follow if follow is not None else every_ms is not None:
        return query
    if every_ms is None:
        until_done(query, timeout_s)
    else:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def run_foreach_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, *,
                      every_ms: int | None = None, follow: bool | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch."""
    return run(stream.writeStream.foreachBatch(handle), checkpoint, every_ms=every_ms, follow=follow)


def until_timers_fired(query: StreamingQuery, hold_ms: int, poll_s: float = 0.2) -> None:
    """Wait until every processing-time timer armed by the input has fired.

    Timers are due ``hold_ms`` after the last micro-batch that had input ended. They
    have all fired once a later micro-batch, started when they were due, is complete.
    However slow a batch is, none is cut off.
    """

    def started(progress) -> float:
        return datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00")).timestamp()

    due = None
    while query.isActive:
        for progress in query.recentProgress:
            if progress["numInputRows"] > 0:
                due = started(progress) + (progress["durationMs"].get("triggerExecution", 0) + hold_ms) / 1000
        last = query.lastProgress
        if last is not None and last["numInputRows"] == 0 and started(last) > (due or 0):
            return
        time.sleep(poll_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
