"""Per-key ordered sequences without one task per key.

Comparing a reading with the previous reading of the same sensor is a window
partitioned by sensor. A window partition is processed by one task, so a
sensor holding a large share of all rows would become one huge task. Here a
key's rows are cut into event-time chunks and every window over rows is
partitioned by ``(key, chunk)``; a chunk holds at most the key's event rate
times ``chunk_ms`` rows. What crosses a chunk edge is carried separately:

* ``with_previous`` gives each row the previous value of its key. Rows are
  shuffled once; a chunk's first row takes the last value of the key's
  previous chunk from a per-chunk summary (one row per chunk) joined back on
  ``(key, chunk)``, and the result stays partitioned for further windows.
* ``neighbours`` gives each row the values of its i-th previous and j-th next
  row. Rows near a chunk edge are recomputed over the *boundary set*, the
  first and last ``back + ahead`` rows of every chunk, whose size per key is
  bounded by the key's number of chunks.
* ``running_count`` numbers flagged rows per key: a count within the chunk
  plus the count of all earlier chunks, taken from a per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 3_600_000

CHUNK = "__chunk"
_RN = "__rn"
_CNT = "__cnt"


def chunk_of(time_col: str, chunk_ms: int) -> Column:
    """Event-time chunk number of a row: floor of time over the chunk length."""
    return F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("bigint")


def with_previous(df: DataFrame, key: str, order: list[str], value: str, out_col: str,
                  chunk_ms: int = DEFAULT_CHUNK_MS, cut: Column | None = None) -> DataFrame:
    """Add ``out_col``, the previous row's ``value`` of the same key, with one
    shuffle of the rows by ``(key, chunk)``.

    Inside a chunk it is a ``lag``; a chunk's first row takes the last value of
    the key's previous chunk from a per-chunk summary (one row per chunk)
    joined back on ``(key, chunk)``. The result keeps ``__chunk`` and
    ``__rn`` (the row's rank in its chunk) and stays partitioned by
    ``(key, chunk)``, so windows on the same key and chunk need no new shuffle.
    Rows that already carry ``__chunk`` keep it, and their partitioning. ``cut`` tells
    which rows have a key of several chunks (by default any may): only those get a summary.
    """
    x = df if CHUNK in df.columns else df.withColumn(CHUNK, chunk_of(order[0], chunk_ms))
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    x = (
        x.withColumn(_RN, F.row_number().over(w))
        .withColumn("__lag", F.lag(value).over(w))
        .withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull())
    )
    # The chunk's last row is known in the same window pass: no second scan.
    last = (x if cut is None else x.where(cut)).where("__is_last").select(key, CHUNK, F.col(value).alias("__last"))
    carry = last.select(key, CHUNK, F.lag("__last").over(Window.partitionBy(key).orderBy(CHUNK)).alias("__carry"))
    y = x.join(carry, [key, CHUNK], "left").drop("__is_last")
    prev = F.when(F.col(_RN) == 1, F.col("__carry")).otherwise(F.col("__lag"))
    return y.withColumn(out_col, prev).drop("__lag", "__carry")


def with_next(events: DataFrame, key: str, order: list[str], value: str, out_col: str, cut: Column | None = None) -> DataFrame:
    """Add ``out_col``, the next row's ``value`` of the same key, to rows that carry
    ``__chunk``: a ``lead`` within the chunk, and at a chunk's end the first value of
    the key's next chunk that has rows, from a per-chunk summary (of the keys that are
    ``cut``, as in ``with_previous``)."""
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    held = F.struct(F.col(value).alias("v"))
    ranked = events.withColumn("__lead", F.lead(held).over(w))
    firsts = (ranked if cut is None else ranked.where(cut)).groupBy(key, CHUNK).agg(F.min_by(held, F.struct(*order)).alias("__first"))
    after = firsts.select(key, CHUNK, F.lead("__first").over(Window.partitionBy(key).orderBy(CHUNK)).alias("__after"))
    return ranked.join(after, [key, CHUNK], "left").withColumn(
        out_col, F.coalesce(F.col("__lead"), F.col("__after"))["v"]).drop("__lead", "__after")


def last_rows(df: DataFrame, key: str, order: list[str], n: int, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """The last ``n`` rows of every key: first those of each chunk, then of these."""
    latest = [F.col(c).desc() for c in order]
    x = df.withColumn(CHUNK, chunk_of(order[0], chunk_ms))
    for part in ([key, CHUNK], [key]):
        x = x.withColumn(_RN, F.row_number().over(Window.partitionBy(*part).orderBy(*latest))).where(F.col(_RN) <= n)
    return x.drop(CHUNK, _RN)


def prev_name(col: str, i: int = 1) -> str:
    return f"prev{i}_{col}"


def next_name(col: str, j: int = 1) -> str:
    return f"next{j}_{col}"


def neighbours(
    df: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
    *,
    back: int = 0,
    ahead: int = 0,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``prev{i}_{v}`` (i = 1..back) and ``next{j}_{v}`` (j = 1..ahead):
    ``v`` of the i-th previous and j-th next row of the same key in ``order``,
    null where there is none. ``order`` must order each key's rows totally
    and start with the event-time column in milliseconds."""
    reach = back + ahead
    x = df.withColumn(CHUNK, chunk_of(order[0], chunk_ms))
    in_chunk = Window.partitionBy(*key, CHUNK).orderBy(*order)
    x = x.withColumn(_RN, F.row_number().over(in_chunk)).withColumn(
        _CNT, F.count(F.lit(1)).over(Window.partitionBy(*key, CHUNK))
    )

    def shifted(frame: DataFrame, w: Window) -> DataFrame:
        for v in values:
            for i in range(1, back + 1):
                frame = frame.withColumn(prev_name(v, i), F.lag(v, i).over(w))
            for j in range(1, ahead + 1):
                frame = frame.withColumn(next_name(v, j), F.lead(v, j).over(w))
        return frame

    needs_fix = (F.col(_RN) <= back) | ((F.col(_CNT) - F.col(_RN)) < ahead)
    near_edge = (F.col(_RN) <= reach) | ((F.col(_CNT) - F.col(_RN)) < reach)

    interior = shifted(x, in_chunk).where(~needs_fix)
    boundary = shifted(x.where(near_edge), Window.partitionBy(*key).orderBy(*order)).where(needs_fix)
    return interior.unionByName(boundary).drop(CHUNK, _RN, _CNT)


def running_count(
    df: DataFrame,
    key: list[str],
    order: list[str],
    flag: Column,
    out_col: str,
    *,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``out_col``: how many rows of the same key, up to and including this
    one in ``order``, satisfy ``flag``."""
    ones = F.when(flag, 1).otherwise(0)
    x = df.withColumn(CHUNK, chunk_of(order[0], chunk_ms)).withColumn("__one", ones)
    upto = Window.partitionBy(*key, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = x.withColumn("__local", F.sum("__one").over(upto))

    per_chunk = x.groupBy(*key, CHUNK).agg(F.sum("__one").alias("__in_chunk"))
    earlier = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*key, CHUNK, F.coalesce(F.sum("__in_chunk").over(earlier), F.lit(0)).alias("__offset"))

    joined = local.join(offsets, on=[*key, CHUNK], how="inner")
    return joined.withColumn(out_col, (F.col("__local") + F.col("__offset")).cast("bigint")).drop(
        CHUNK, "__one", "__local", "__offset"
    )
