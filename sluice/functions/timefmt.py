"""Time conversions and report rendering, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``: floor to a
    multiple of the size, also for times before 1970."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("bigint"))


def ntz_from_millis(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp showing the UTC wall time;
    null outside the years 1 to 9999."""
    known = ms.between(F.lit(-62135596800000), F.lit(253402300799999))
    return F.when(known, F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)))


def millis_from_ntz(ts: Column) -> Column:
    """A zone-less timestamp, read as UTC, to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ts)


def utc_text(ms: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Render epoch milliseconds as UTC text."""
    return F.date_format(ntz_from_millis(ms), pattern)


def utc_day(ms: Column) -> Column:
    """UTC calendar day of epoch milliseconds."""
    return F.to_date(ntz_from_millis(ms))


def plain_double_text(x: Column) -> Column:
    """A double as plain decimal text with at least one fraction digit
    (``21.0``, ``22.6``), ``NaN`` and ``Infinity`` as words, never exponent form."""
    s = x.cast("string")
    # Exponent form d.dddE+n: the same digits with the point moved.
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", ""), r"[-.]", "")
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), "0")
    rest = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    plain = F.concat(F.when(x < 0, "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(~s.contains("E"), s)
        .otherwise(F.coalesce(plain, s))
    )
