"""JSON payloads: one object per line, or arrays of at most N objects.

Objects keep null fields (written as ``null``), and strings are escaped so
that parsing returns them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(*cols: Column | str) -> Column:
    return F.to_json(F.struct(*cols), KEEP_NULLS)


def json_array_batches(rows: DataFrame, batch_rows: int, sort_cols: list[str] | None = None) -> DataFrame:
    """Pack rows into JSON arrays of at most ``batch_rows`` objects.

    Rows are batched within their input partition: each partition is sorted
    (by ``sort_cols``, or by all columns) so that batch membership does not
    depend on task scheduling, and consecutive rows share a batch. A batch
    therefore never spans partitions, its size is bounded by construction,
    and no row travels to a single task. Returns batch_id, row_count and payload.
    """
    order = sort_cols or rows.columns
    numbered = rows.sortWithinPartitions(*order).withColumn("__mid", F.monotonically_increasing_id())
    obj = json_object(*[F.col(c) for c in rows.columns])
    batches = numbered.groupBy(F.floor(F.col("__mid") / F.lit(batch_rows)).alias("batch_id")).agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.sort_array(F.collect_list(F.struct(F.col("__mid"), obj.alias("o")))).alias("items"),
    )
    payload = F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["o"]), ","), F.lit("]"))
    return batches.select(F.col("batch_id").cast("bigint"), "row_count", payload.alias("payload"))
