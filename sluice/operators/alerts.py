"""Per-key rise-timer alerts on water levels, with a time column as the clock.

A rise is a reading whose level exceeds the previous reading of the same key;
a key's first reading counts as a rise. Two rules are offered:

``toggle``
    Every odd-numbered rise arms a timer due ``hold_ms`` later and the next rise
    cancels it if it comes strictly earlier; firing does not disarm. So each
    odd rise alerts unless the following rise comes within the hold.

``no_drop``
    A key's readings are cut into segments at every drop (a level below the
    previous one). The first rise of a segment arms; it alerts unless the
    segment ends with a drop strictly within the hold.

A timer fires only if it is due no later than ``clock_end`` (the largest time
seen). Rows are shuffled once, by key and event-time chunk; the counts and
neighbours that cross chunk edges come from per-chunk summaries (one row per
chunk) joined back, so no key is processed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.sequence import CHUNK, DEFAULT_CHUNK_MS, with_next, with_previous


def with_changes(df: DataFrame, key: str, order: list[str], level: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Rows with a key and a level, and whether each ``is_rise`` or ``is_drop``. A caller that needs both
    alerts and state finds the changes once and passes them on: rows that already carry them are kept as they are."""
    if "is_rise" in df.columns:
        return df
    rows = df.where(F.col(key).isNotNull() & F.col(level).isNotNull())
    p = with_previous(rows, key, order, level, "__before", chunk_ms)
    prev = F.col("__before")
    return (
        p.withColumn("is_rise", prev.isNull() | (F.col(level) > prev))
        .withColumn("is_drop", prev.isNotNull() & (F.col(level) < prev))
        .drop("__before", "__rn")
    )


def _due(time_col: str, hold_ms: int) -> Column:
    """When a timer armed at the row's time falls due; null past the bigint range."""
    return F.try_add(F.col(time_col), F.lit(hold_ms).cast("bigint"))


def _alerts(armed: DataFrame, key: str, time_col: str, hold_ms: int, clock_end: Column) -> DataFrame:
    due = _due(time_col, hold_ms)
    return armed.where(due <= clock_end).select(key, F.col(time_col).alias("armed_at"), due.alias("fired_at"))


def _not_cut(time_col: str, hold_ms: int) -> Column:
    nxt = F.col("__next")
    return nxt.isNull() | (nxt >= _due(time_col, hold_ms))


def toggle_alerts(
    df: DataFrame, key: str, order: list[str], level: str, *, hold_ms: int, clock_end: Column,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Alerts under the toggle rule: (key, armed_at, fired_at)."""
    time_col = order[0]
    rises = with_changes(df, key, order, level, chunk_ms).where("is_rise")
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    rises = rises.withColumn("__k", F.row_number().over(w))
    counts = rises.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, CHUNK, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    numbered = rises.join(offsets, [key, CHUNK], "left").withColumn("rise_no", F.col("__offset") + F.col("__k"))
    nxt = with_next(numbered, key, order, time_col, "__next")
    armed = nxt.where((F.col("rise_no") % 2 == 1) & _not_cut(time_col, hold_ms))
    return _alerts(armed, key, time_col, hold_ms, clock_end)


def toggle_state(df: DataFrame, key: str, order: list[str], level: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """One or two rows per key that stand for all its rows so far: followed by later rows,
    they give the same further alerts under the toggle rule.

    An odd number of rises is one row, which as a first row is a rise, at the time of the
    last one. An even number is a rise that the next one cancels at once.
    """
    time_col, rest = order
    changes = with_changes(df, key, order, level, chunk_ms)
    at = F.struct(*order)
    seen = changes.groupBy(key).agg(
        F.count_if("is_rise").alias("__rises"), F.max(F.when(F.col("is_rise"), at)).alias("__at"), F.max_by(level, at).alias(level))
    lower = F.when(F.col("__rises") % 2 == 0, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(0)))
    return seen.withColumn("__lower", F.explode(lower)).select(
        key, F.col(f"__at.{time_col}").alias(time_col), (F.col(f"__at.{rest}") - F.col("__lower")).alias(rest),
        (F.col(level) - F.col("__lower")).alias(level))


def no_drop_alerts(
    df: DataFrame, key: str, order: list[str], level: str, *, hold_ms: int, clock_end: Column,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Alerts under the no-drop rule: (key, armed_at, fired_at)."""
    time_col = order[0]
    changes = with_changes(df, key, order, level, chunk_ms).where("is_rise OR is_drop")
    # A rise opens its segment's timer when the change before it is a drop or absent.
    marked = with_previous(changes, key, order, "is_drop", "__drop_before", chunk_ms)
    before = F.col("__drop_before")
    firsts = marked.withColumn("first_rise", F.col("is_rise") & (before.isNull() | before)).drop("__rn")
    # After a segment's first rise the next drop-or-first-rise is the drop that closes it.
    marks = firsts.where("is_drop OR first_rise")
    nxt = with_next(marks, key, order, time_col, "__next")
    armed = nxt.where(F.col("first_rise") & _not_cut(time_col, hold_ms))
    return _alerts(armed, key, time_col, hold_ms, clock_end)
