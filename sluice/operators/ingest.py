"""Turn delimited text lines into typed rows, setting bad lines aside.

Each parser adds typed columns and a ``reason`` column that is null for a
parsed line and names the fault otherwise (``too_few_fields`` or
``bad_number``), so a bad line never stops a job: callers keep
``reason IS NULL`` rows and write the rest to a quarantine table. Parsing is
plain column expressions and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parsing import (
    NON_WORD_RUN,
    fields,
    nonempty_tokens,
    nth,
    parse_double,
    parse_integer,
)

TOO_FEW = "too_few_fields"
BAD_NUMBER = "bad_number"


def _reason(too_few, *parsed):
    bad = parsed[0].isNull()
    for p in parsed[1:]:
        bad = bad | p.isNull()
    return F.when(too_few, F.lit(TOO_FEW)).when(bad, F.lit(BAD_NUMBER))


def has_min_fields(line_col: str = "line", sep: str = ",", n: int = 3):
    """True when the line holds at least ``n`` non-empty fields."""
    return F.size(nonempty_tokens(F.col(line_col), sep)) >= n


def parse_water_levels(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``sensor,seconds,level``: empty tokens are dropped; time is converted to
    milliseconds. Adds sensor_id, ts_ms, level and reason."""
    toks = nonempty_tokens(F.col(line_col), ",")
    seconds = parse_integer(nth(toks, 2), "bigint")
    ts_ms = F.try_multiply(seconds, F.lit(1000).cast("bigint"))
    level = parse_integer(nth(toks, 3), "int")
    return lines.select(
        "*",
        nth(toks, 1).alias("sensor_id"),
        ts_ms.alias("ts_ms"),
        level.alias("level"),
        _reason(F.size(toks) < 3, ts_ms, level).alias("reason"),
    )


def parse_csv_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``sensor,milliseconds,temperature``, empty fields kept. Adds sensor_id,
    ts_ms, temperature and reason."""
    f = fields(F.col(line_col), ",")
    ts_ms = parse_integer(nth(f, 2), "bigint")
    temp = parse_double(nth(f, 3))
    return lines.select(
        "*",
        nth(f, 1).alias("sensor_id"),
        ts_ms.alias("ts_ms"),
        temp.alias("temperature"),
        _reason(F.size(f) < 3, ts_ms, temp).alias("reason"),
    )


def parse_tsv_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``sensor<TAB>temperature<TAB>milliseconds``, empty fields kept. A line
    separated by commas has one field. Adds sensor_id, temperature, ts_ms and reason."""
    f = fields(F.col(line_col), "\t")
    temp = parse_double(nth(f, 2))
    ts_ms = parse_integer(nth(f, 3), "bigint")
    return lines.select(
        "*",
        nth(f, 1).alias("sensor_id"),
        temp.alias("temperature"),
        ts_ms.alias("ts_ms"),
        _reason(F.size(f) < 3, temp, ts_ms).alias("reason"),
    )


def parse_code_times(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``code<SEP>milliseconds`` split at every run of characters other than
    ASCII letters, digits and underscore. The code keeps its leading zeros; a
    leading separator gives an empty code. Adds code, time_ms and reason."""
    toks = F.split(F.col(line_col), NON_WORD_RUN, -1)
    time_ms = parse_integer(nth(toks, 2), "bigint")
    return lines.select(
        "*",
        nth(toks, 1).alias("code"),
        time_ms.alias("time_ms"),
        _reason(F.size(toks) < 2, time_ms).alias("reason"),
    )
