"""Global watermarks over an explicit arrival order, and late-row tagging.

A stream processor assigns a watermark before partitioning by key, so the
watermark is global: the largest event time seen so far, minus a disorder
bound. On a table the arrival order is carried by columns, for example
``(arrived_at, seq)``, and the watermark a row meets is a prefix maximum over
every row that arrived before it.

A prefix maximum over the whole table must not run in one task. Rows are cut
into ranges of arrival time by approximate quantiles, so every range holds
about the same number of rows however bursty the arrivals are. Each range
computes its own running maximum in a window partitioned by range; the
maxima of whole ranges are combined into a prefix over ranges, a table with
one row per range that is broadcast back. Range ids are a pure function of
the arrival time, so a recomputed task sees the same ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sluice.functions.timefmt import window_start
from sluice.session import default_buckets

_RANGE = "__arrival_range"
_KEY = "__arrival_key"


def _arrival_key(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, TimestampType):
        return F.unix_micros(F.col(col)).cast("double")
    return F.col(col).cast("double")


def arrival_ranges(df: DataFrame, first_order_col: str, buckets: int | None = None) -> DataFrame:
    """Add a column numbering contiguous, similarly sized ranges of arrival.

    Range boundaries are approximate quantiles of the first ordering column, so
    every row of one arrival instant lands in one range and ranges never
    interleave. Only ``buckets`` boundary values reach the driver.
    """
    n = buckets or default_buckets(df.sparkSession)
    keyed = df.withColumn(_KEY, _arrival_key(df, first_order_col))
    probs = [i / n for i in range(1, n)]
    cuts = keyed.approxQuantile(_KEY, probs, 1.0 / (4 * n)) if n > 1 else []
    inner = sorted(set(c for c in cuts if c is not None))
    if not inner:
        return keyed.withColumn(_RANGE, F.lit(0)).drop(_KEY)
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_RANGE, handleInvalid="keep")
    return bucketizer.transform(keyed).withColumn(_RANGE, F.col(_RANGE).cast("int")).drop(_KEY)


def prefix_max(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    out_col: str,
    *,
    inclusive: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows earlier in
    ``order_cols`` (and the row itself when ``inclusive``); null when there is
    none. ``order_cols`` must order rows totally."""
    ranged = arrival_ranges(df, order_cols[0], buckets)
    frame_end = Window.currentRow if inclusive else -1
    in_range = Window.partitionBy(_RANGE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    local = ranged.withColumn("__local_max", F.max(value_col).over(in_range))

    # One row per range: the maximum of all earlier ranges. Its size is bounded
    # by the number of ranges, so broadcasting it is safe.
    range_max = ranged.groupBy(_RANGE).agg(F.max(value_col).alias("__range_max"))
    earlier = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = range_max.select(_RANGE, F.max("__range_max").over(earlier).alias("__carry"))

    return (
        local.join(F.broadcast(carried), _RANGE, "left")
        .withColumn(out_col, F.greatest(F.col("__carry"), F.col("__local_max")))
        .drop(_RANGE, "__local_max", "__carry")
    )


def with_watermark(
    df: DataFrame,
    order_cols: list[str],
    time_col: str,
    delay_ms: int,
    *,
    out_col: str = "watermark",
    offset_ms: int = 1,
    floor: int | None = None,
    inclusive: bool = False,
    buckets: int | None = None,
    carried_max: int | None = None,
) -> DataFrame:
    """Add the global watermark each row meets in arrival order:
    ``max(earlier event times) - delay_ms - offset_ms``.

    ``offset_ms=1`` gives the bounded-out-of-orderness watermark, whose windows
    close once ``end - 1 <= watermark``. ``floor`` starts the running maximum at
    a value (0 for a maximum that starts at the epoch), in which case the first
    row also gets a watermark. ``inclusive`` counts the row itself.
    ``carried_max`` is the largest event time of rows that arrived before
    ``df`` (earlier micro-batches of a stream).
    """
    out = prefix_max(df, order_cols, time_col, "__prev_max", inclusive=inclusive, buckets=buckets)
    prev = F.col("__prev_max")
    if carried_max is not None:
        prev = F.greatest(prev, F.lit(carried_max).cast("bigint"))
    if floor is not None:
        prev = F.greatest(prev, F.lit(floor).cast("bigint"))
    return out.withColumn(out_col, prev - F.lit(delay_ms + offset_ms)).drop("__prev_max")


def tag_late(
    df: DataFrame,
    time_col: str,
    size_ms: int,
    *,
    watermark_col: str = "watermark",
    grace_ms: int = 0,
    out_col: str = "is_late",
) -> DataFrame:
    """Flag rows whose tumbling window had closed when they arrived:
    ``window_end - 1 + grace <= watermark``. Rows without a watermark (the
    first arrival) are on time. Lateness depends on the window end, so a row
    older than the watermark still counts while its window is open."""
    # A time near the end of the number range has no window end; such a row is not late.
    last = F.try_add(window_start(F.col(time_col), size_ms), F.lit(size_ms - 1 + grace_ms).cast("bigint"))
    late = last <= F.col(watermark_col)
    return df.withColumn(out_col, F.coalesce(late, F.lit(False)))


def lateness(
    df: DataFrame,
    order_cols: list[str],
    time_col: str,
    *,
    size_ms: int,
    delay_ms: int,
    grace_ms: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Watermark and late flag in one step, the common case of bounded disorder."""
    marked = with_watermark(df, order_cols, time_col, delay_ms, buckets=buckets)
    return tag_late(marked, time_col, size_ms, grace_ms=grace_ms)
