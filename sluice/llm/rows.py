"""Running vectorized Python over chosen columns of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def sliced(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a string column holds about 4 MB in each part.

    Long texts would otherwise make the intermediate lists of one batch large.
    """
    if not batch.num_rows:
        return
    rows = max(1, int(SLICE_BYTES * batch.num_rows / max(1, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def shared_tool[T](spark: SparkSession, tool: T) -> Callable[[], T]:
    """Send an object to the workers once; the function returned gives it to tasks there.

    The object is rebuilt when a worker first asks for it and then serves all of that
    worker's tasks, so tables and caches inside it are kept. It travels with its
    class, which executors therefore need not have installed.
    """
    sent = spark.sparkContext.broadcast([cloudpickle.dumps(tool)])

    def get() -> T:
        held = sent.value
        if len(held) == 1:
            held.append(cloudpickle.loads(held[0]))
        return held[1]

    return get


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: str, per_slice: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply a function to slices of ``(id, text)``; other columns are never read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, 1):
                yield per_slice(part)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
