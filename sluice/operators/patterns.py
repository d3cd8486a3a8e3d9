"""Repeated-pattern detection per key in event-time order.

A row qualifies when its value is at least the previous row's value of the
same key; the first row never qualifies and any comparison with NaN is false
(Spark orders NaN above every number, so it is excluded explicitly). A match
is any ``n`` successive qualifying rows of a key: rows in between that do not
qualify are skipped, matches overlap, and there is no time limit.

Rows are shuffled once, by key and event-time chunk, so a key holding a large
share of the rows is spread over many tasks. Everything that crosses a chunk
edge comes from small per-chunk summaries joined back on ``(key, chunk)``:
the previous chunk's last value (for a chunk's first row) and the first
``n - 1`` qualifying rows of the following chunks (for a chunk's last
qualifying rows). Both summaries are bounded by the number of chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluice.operators.sequence import CHUNK, DEFAULT_CHUNK_MS, neighbours, next_name, with_previous

_RN, _PREV = "__rn", "__prev"


def _flagged(df: DataFrame, key: str, order: list[str], value: str, chunk_ms: int) -> DataFrame:
    """Rows with ``__chunk`` and ``qualifies``; partitioned by (key, chunk)."""
    y = with_previous(df, key, order, value, _PREV, chunk_ms)
    prev, cur = F.col(_PREV), F.col(value)
    ok = prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur) & (cur >= prev)
    return y.withColumn("qualifies", F.coalesce(ok, F.lit(False))).drop(_RN, _PREV)


def non_decreasing_flag(
    df: DataFrame, key: str, order: list[str], value: str, *, out_col: str = "qualifies",
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Add ``out_col``: value ≥ the previous row's value of the same key."""
    out = _flagged(df, key, order, value, chunk_ms).drop(CHUNK)
    return out.withColumnRenamed("qualifies", out_col) if out_col != "qualifies" else out


def rising_runs(
    df: DataFrame, key: str, order: list[str], value: str, carry: list[str], *, n: int = 3,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """One row per match of ``n`` successive qualifying rows of a key: the key
    and, for each column in ``carry``, the array of its values over the
    matched rows in order, named ``<column>s``."""
    q = _flagged(df, key, order, value, chunk_ms).where("qualifies")
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    q = q.withColumn(_RN, F.row_number().over(w)).withColumn("__qcnt", F.count(F.lit(1)).over(
        Window.partitionBy(key, CHUNK)))
    fields = list(dict.fromkeys([*order, *carry]))
    entry = F.struct(*[F.col(c) for c in fields])
    for j in range(1, n):
        q = q.withColumn(f"__next{j}", F.lead(entry, j).over(w))

    # First n - 1 qualifying rows of each chunk, and for each chunk the first
    # n - 1 qualifying rows of the chunks after it.
    heads = q.where(F.col(_RN) < n).groupBy(key, CHUNK).agg(F.collect_list(entry).alias("__heads"))
    after = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(1, n - 1)
    follow = heads.select(key, CHUNK, F.sort_array(F.flatten(F.collect_list("__heads").over(after))).alias("__follow"))

    near_end = (F.col("__qcnt") - F.col(_RN)) < (n - 1)
    inside = F.filter(F.array(*[F.col(f"__next{j}") for j in range(1, n)]), lambda e: e.isNotNull())
    none_after = F.array().cast(ArrayType(q.select(entry.alias("e")).schema["e"].dataType))
    interior = q.where(~near_end).withColumn("__seq", inside)
    edge = q.where(near_end).join(follow, [key, CHUNK], "left").withColumn(
        "__seq", F.slice(F.concat(inside, F.coalesce(F.col("__follow"), none_after)), 1, n - 1)
    ).drop("__follow")
    rows = interior.unionByName(edge).where(F.size("__seq") == n - 1)
    matched = F.concat(F.array(entry), F.col("__seq"))
    return rows.select(key, *[F.transform(matched, _field(c)).alias(f"{c}s") for c in carry])


def _field(name: str):
    return lambda e: e[name]


def pattern_matches(
    flagged: DataFrame, key: str, order: list[str], carry: list[str], *, n: int = 3, flag_col: str = "qualifies",
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Matches over rows already flagged (``flag_col``): any ``n`` successive
    flagged rows of a key, gaps allowed. Same output as ``rising_runs``."""
    q = flagged.where(F.col(flag_col))
    ahead = neighbours(q, [key], order, carry, ahead=n - 1, chunk_ms=chunk_ms)
    complete = ahead.where(F.col(next_name(carry[0], n - 1)).isNotNull())
    arrays = [
        F.array(F.col(c), *[F.col(next_name(c, j)) for j in range(1, n)]).alias(f"{c}s") for c in carry
    ]
    return complete.select(key, *arrays)
