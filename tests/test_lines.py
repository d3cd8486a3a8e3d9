"""Line ingestion, quarantine and code/time jobs against DuckDB reference SQL,
plus the hand-checked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_integer
from sluice.operators import ingest
from sluice.operators import watermark as wm
from sluice.plans import lines as L
from tests.helpers import assert_matches_sql

CASES = [
    (L.filter_min_fields, L.MIN_FIELD_LINES_SQL, ["seq"]),
    (L.ingest_water_levels, L.PARSED_WATER_LEVELS_SQL, ["seq"]),
    (L.ingest_quarantine_bad_lines, L.QUARANTINED_WATER_LINES_SQL, ["seq"]),
    (L.ingest_csv_readings, L.PARSED_CSV_READINGS_SQL, ["seq"]),
    (L.ingest_tsv_records, L.PARSED_TSV_RECORDS_SQL, ["seq"]),
    (L.ingest_code_times, L.PARSED_CODE_TIMES_SQL, ["seq"]),
    (L.merged_sensor_readings, L.DISTINCT_READINGS_SQL, ["feed", "first_seq"]),
    (L.feed_health_report, L.FEED_HEALTH_SQL, ["feed", "day"]),
    (L.watermark_trace, L.CODE_WATERMARK_TRACE_SQL, ["seq"]),
    (L.window_summary, L.CODE_WINDOW_SUMMARY_SQL, ["code", "window_start"]),
    (L.window_summary_report, L.CODE_WINDOW_SUMMARY_TEXT_SQL, ["code", "win_start"]),
    (L.code_window_summary_report, L.ON_TIME_CODE_WINDOW_TEXT_SQL, ["code", "win_start"]),
    (L.temperature_window_average, L.ON_TIME_CSV_WINDOW_AVERAGES_SQL, ["sensor_id", "window_start"]),
    (L.late_reading_window_average, L.ON_TIME_TSV_WINDOW_AVERAGES_SQL, ["sensor_id", "window_start"]),
]

REPORT_CASES = [
    (L.late_reading_window_average, L.ON_TIME_TSV_WINDOW_REPORTS_SQL, ["sensor_id", "window_start"]),
]


@pytest.mark.parametrize("job,sql,key", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_text_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    got = job(spark, path)
    cols = [c for c in got.columns if c != "report"]
    assert_matches_sql(got, path, sql, key=key, columns=cols)


def _lines(spark, lines):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, base + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, line string")


def test_water_level_edge_cases(spark):
    df = _lines(spark, ["a,1", "a,,1", "a,,1,2", "a,1,2,x", "a,x,2", "", " b , 3 ,\t4\r", "c,99999999999999999,1"])
    out = {r.seq: (r.sensor_id, r.ts_ms, r.level, r.reason) for r in ingest.parse_water_levels(df).collect()}
    assert out[1][3] == out[2][3] == out[6][3] == "too_few_fields"
    assert out[3][:3] == ("a", 1000, 2) and out[3][3] is None
    assert out[4][:3] == ("a", 1000, 2)
    assert out[5][3] == "bad_number"
    assert out[7][:3] == (" b ", 3000, 4)
    assert out[8][3] == "bad_number"
    kept = {r.seq for r in df.where(ingest.has_min_fields("line")).collect()}
    assert kept == {3, 4, 5, 7, 8}


def test_double_fields(spark):
    df = _lines(spark, ["s,1,NaN", "s,2,Infinity", "s,3,1e400", "s,4, 21.5\r", "s,5,n/a", "s,6,--", "s,7,12x", "s,8,null"])
    out = {r.seq: (r.temperature, r.reason) for r in ingest.parse_csv_readings(df).collect()}
    import math
    assert math.isnan(out[1][0]) and out[2][0] == float("inf") and out[3][0] == float("inf")
    assert out[4] == (21.5, None)
    assert all(out[i] == (None, "bad_number") for i in (5, 6, 7, 8))


# The seven code/time lines of the custom-watermark example.
CODE_LINES = [
    "000001,1461756862000", "000001.1461756866000", "000001.1461756872000", "000001.1461756873000",
    "000001.1461756874000", "000001,1461756862000", "000001.1461756884000",
]


def test_code_example_watermarks_and_late_row(spark):
    parsed = ingest.parse_code_times(_lines(spark, CODE_LINES)).where("reason IS NULL")
    trace = wm.prefix_max(parsed, ["received_at", "seq"], "time_ms", "m", inclusive=True, buckets=3)
    got = [r.m - 10000 for r in trace.orderBy("seq").collect()]
    assert got == [1461756852000, 1461756856000, 1461756862000, 1461756863000, 1461756864000,
                   1461756864000, 1461756874000]
    marked = wm.with_watermark(parsed, ["received_at", "seq"], "time_ms", 10000, offset_ms=0, floor=0, buckets=2)
    late = [r.seq for r in wm.tag_late(marked, "time_ms", 3000).where("is_late").collect()]
    assert late == [6]
    assert parsed.where("seq = 2").first().code == "000001"


def test_code_split_keeps_leading_empty_token(spark):
    df = _lines(spark, ["..123", "000042", "000042 1772323402s", "7|8|9", ""])
    out = {r.seq: (r.code, r.time_ms, r.reason) for r in ingest.parse_code_times(df).collect()}
    assert out[1] == ("", 123, None)
    assert out[2][2] == "too_few_fields" and out[5][2] == "too_few_fields"
    assert out[3][2] == "bad_number"
    assert out[4] == ("7", 8, None)


def test_report_time_text(spark):
    from sluice.functions.timefmt import utc_text
    row = spark.range(1).select(utc_text(F.lit(1461756862000)).alias("a"), utc_text(F.lit(0)).alias("b")).first()
    assert (row.a, row.b) == ("2016-04-27 11:34:22.000", "1970-01-01 00:00:00.000")


def test_integer_range_sign_and_blank_tokens(spark):
    # Made-up lines: a level beyond the int range, explicit signs, and a blank
    # token that still counts as a field.
    df = _lines(spark, ["s,10,2147483648", "s,+10,-3", "s, ,4", "s,10,2147483647", "s,9223372036854776,1"])
    out = {r.seq: (r.ts_ms, r.level, r.reason) for r in ingest.parse_water_levels(df).collect()}
    assert out[1][2] == "bad_number"
    assert out[2] == (10_000, -3, None)
    assert out[3][2] == "bad_number"
    assert out[4] == (10_000, 2147483647, None)
    assert out[5][2] == "bad_number"  # seconds fit a bigint, milliseconds do not
    kept = {r.seq for r in df.where(ingest.has_min_fields("line")).collect()}
    assert kept == {1, 2, 3, 4, 5}


def test_plain_number_text(spark):
    from sluice.functions.timefmt import plain_double_text

    values = [21.0, 22.6, 1e7, 12345678.5, 1e-4, float("nan"), float("inf"), float("-inf"), -3.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_double_text(F.col("x")).alias("t")).collect()]
    assert got == ["21.0", "22.6", "10000000.0", "12345678.5", "0.0001", "NaN", "Infinity", "-Infinity", "-3.25"]


# Made-up number texts, corrupted on purpose.
@pytest.mark.parametrize("text,value", [
    ("7", 7), ("+07", 7), (" \t-7\r\n", -7), ("2147483647", 2147483647), ("2147483648", None), ("", None), (" ", None), (None, None),
    ("7.0", None), ("1e3", None), ("7 7", None), ("7\n7", None), ("+ 7", None), ("--7", None), ("7\x00", None), ("7\u0085", None),
    ("7\u2028", None), ("7\xa0", None), ("\u0667", None)])
def test_integer_texts(spark, text, value):
    assert spark.createDataFrame([(text,)], "n string").select(parse_integer(F.col("n"), "int")).first()[0] == value


def test_an_integer_reads_its_text_once(spark):
    assert str(parse_integer(F.col("level_text"))).count("level_text") == 1
