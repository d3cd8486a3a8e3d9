"""Keyed tumbling event-time windows and their aggregates.

Windows are epoch-aligned ``[start, start + size)`` in epoch milliseconds.
Aggregates are algebraic (count, sum, average, min, max, min-by), so Spark
combines them map-side before the shuffle on ``(key, window)``; a key that
holds a large share of the rows costs one partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timefmt import window_start


def assign_window(df: DataFrame, time_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (epoch ms) for each row."""
    start = window_start(F.col(time_col), size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))


def _grouped(df: DataFrame, key: str | list[str], time_col: str, size_ms: int):
    keys = [key] if isinstance(key, str) else list(key)
    return assign_window(df, time_col, size_ms).groupBy(*keys, "window_start", "window_end"), keys


def tumbling_avg(
    df: DataFrame, key: str, time_col: str, value_col: str, size_ms: int, *, count_col: str | None = "row_count",
    avg_col: str = "avg_temperature",
) -> DataFrame:
    """Mean of ``value_col`` per key and window over rows with a key and a value.
    A NaN among the values makes the mean NaN."""
    rows = df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    g, _ = _grouped(rows, key, time_col, size_ms)
    aggs: list[Column] = [F.avg(value_col).alias(avg_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return g.agg(*aggs)


def tumbling_sum(
    df: DataFrame, key: str, time_col: str, value_col: str, size_ms: int, arrival_cols: list[str],
) -> DataFrame:
    """Sum of ``value_col`` (as bigint, so it cannot wrap) per key and window,
    with ``first_ts``: the event time of the window's first-arriving row."""
    rows = df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    g, _ = _grouped(rows, key, time_col, size_ms)
    arrival = F.struct(*[F.col(c) for c in arrival_cols])
    return g.agg(
        F.sum(F.col(value_col).cast("bigint")).alias("level_sum"),
        F.min_by(F.col(time_col), arrival).alias("first_ts"),
    )


def window_summary(df: DataFrame, key: str, time_col: str, size_ms: int) -> DataFrame:
    """Per key and window: row count, earliest and latest event time."""
    g, _ = _grouped(df, key, time_col, size_ms)
    return g.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_time_ms"),
        F.max(time_col).alias("last_time_ms"),
    )


def median_and_spread(df: DataFrame, key: str, time_col: str, value_col: str, size_ms: int) -> DataFrame:
    """Per key and window: row count, exact median and largest minus smallest value,
    over rows with a key and a value. One NaN makes both NaN."""
    rows = df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    g, _ = _grouped(rows, key, time_col, size_ms)
    # NaN counts as the largest value, so it shows in the maximum.
    nan = F.isnan(F.max(value_col))
    return g.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.when(nan, F.lit(float("nan"))).otherwise(F.median(value_col)).alias("median_temperature"),
        (F.max(value_col) - F.min(value_col)).alias("temperature_spread"),
    )


def window_apply(df: DataFrame, key: str, time_col: str, size_ms: int, func, schema: str) -> DataFrame:
    """Run user code over whole windows: ``func(pandas.DataFrame) ->
    pandas.DataFrame`` receives the rows of one or more complete (key, window)
    groups, with ``window_start`` and ``window_end``, and returns zero or more
    rows for them.

    Rows are hash-partitioned by key and window, so a hot key's windows spread
    over all tasks, and sorted within each partition. Arrow batches stream
    through the function; a window cut by a batch boundary is held back and
    completed with the next batch, so no call ever sees part of a window and
    no call buffers more than one batch plus one window.
    """
    windowed = assign_window(df.where(F.col(key).isNotNull()), time_col, size_ms)
    ordered = windowed.repartition(key, "window_start").sortWithinPartitions(key, "window_start")

    def run(batches):
        import pandas as pd

        held = None
        for pdf in batches:
            if held is not None and len(held):
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = (pdf[key] == pdf[key].iloc[-1]) & (pdf["window_start"] == pdf["window_start"].iloc[-1])
            held = pdf[last]
            complete = pdf[~last]
            if len(complete):
                yield func(complete)
        if held is not None and len(held):
            yield func(held)

    return ordered.mapInPandas(run, schema)
