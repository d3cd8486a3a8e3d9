"""Ingestion jobs over the raw line feeds, and the windowed jobs built on them.

Each feed has ``seq``, ``received_at`` and ``line``; arrival order is
``(received_at, seq)``. Jobs that keep bad lines or late rows write them aside in a
fresh folder under the shared root, and never copy the rows they return as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import plain_double_text, utc_day, utc_text
from sluice.operators import ingest
from sluice.operators import watermark as wm
from sluice.operators import windows
from sluice.session import fresh_dir
from sluice.sinks.labelled import output, write_outputs
from sluice.sources.tables import read_table

ARRIVAL = ["received_at", "seq"]


def set_aside(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Write the bad lines of a parsed feed to a quarantine table and return that table."""
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    path = fresh_dir(spark, name)
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def typed(spark: SparkSession, parsed: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """The typed rows of a parsed feed; its bad lines are written aside."""
    set_aside(spark, parsed, f"{name}-quarantine")
    return parsed.where(F.col("reason").isNull()).select(*columns)


# ---------------------------------------------------------------- water levels


def filter_min_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Water-level lines with at least three non-empty comma-separated fields."""
    lines = read_table(spark, folder, "water_lines")
    return lines.where(ingest.has_min_fields("line")).select("seq", "line")


def ingest_water_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Typed water levels (time converted from seconds to ms); bad lines go to
    the quarantine output with their reason."""
    parsed = ingest.parse_water_levels(read_table(spark, folder, "water_lines"))
    return typed(spark, parsed, "water-levels", ["seq", "received_at", "sensor_id", "ts_ms", "level"])


def ingest_quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Water-level lines that cannot become readings, with the reason."""
    return set_aside(spark, ingest.parse_water_levels(read_table(spark, folder, "water_lines")), "water-quarantine")


# ------------------------------------------------------------ temperature lines


def ingest_csv_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comma-separated temperature readings; bad lines are quarantined."""
    parsed = ingest.parse_csv_readings(read_table(spark, folder, "reading_lines"))
    return typed(spark, parsed, "csv-readings", ["seq", "received_at", "sensor_id", "ts_ms", "temperature"])


def ingest_tsv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tab-separated sensor records; bad lines are quarantined."""
    parsed = ingest.parse_tsv_records(read_table(spark, folder, "record_lines"))
    return typed(spark, parsed, "tsv-records", ["seq", "received_at", "sensor_id", "temperature", "ts_ms"])


def _split_lines(parsed: DataFrame, delay_ms: int, size_ms: int) -> tuple[DataFrame, DataFrame]:
    """Bad lines with their reason, and parsed rows tagged with lateness under
    the global watermark over parsed rows in arrival order."""
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    good = parsed.where(F.col("reason").isNull())
    return bad, wm.lateness(good, ARRIVAL, "ts_ms", size_ms=size_ms, delay_ms=delay_ms)


WINDOW_AVG_COLUMNS = ["sensor_id", "window_start", "window_end", "avg_temperature"]


def temperature_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """From comma-separated lines: mean temperature per sensor and 5 s window
    over rows that arrived before their window closed (3 s watermark). Bad
    lines are written to the ``quarantine`` output in the same pass."""
    parsed = ingest.parse_csv_readings(read_table(spark, folder, "reading_lines"))
    bad, tagged = _split_lines(parsed, 3000, 5000)
    avgs = windows.tumbling_avg(tagged.where(~F.col("is_late")), "sensor_id", "ts_ms", "temperature", 5000,
                                count_col=None).select(*WINDOW_AVG_COLUMNS)
    written = write_outputs({"quarantine": bad, "windows": avgs}, fresh_dir(spark, "temperature-windows"))
    return output(written, "windows", WINDOW_AVG_COLUMNS)


def report_line(key: Column, start: Column, end: Column, mean: Column) -> Column:
    """``<key> window: [<start>, <end>] temperature:<mean>``, bounds in epoch ms."""
    return F.concat(
        key, F.lit(" window: ["), start.cast("string"), F.lit(", "), end.cast("string"),
        F.lit("] temperature:"), plain_double_text(mean),
    )


def late_reading_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """From tab-separated records: mean temperature per sensor and 5 s window
    with a report line; late rows go, unchanged, to the ``late`` output and bad
    lines to ``quarantine``."""
    parsed = ingest.parse_tsv_records(read_table(spark, folder, "record_lines"))
    bad, tagged = _split_lines(parsed, 3000, 5000)
    late = tagged.where(F.col("is_late")).select("seq", "received_at", "line", "sensor_id", "temperature", "ts_ms")
    avgs = windows.tumbling_avg(tagged.where(~F.col("is_late")), "sensor_id", "ts_ms", "temperature", 5000,
                                count_col=None)
    reports = avgs.select(
        *WINDOW_AVG_COLUMNS,
        report_line(F.col("sensor_id"), F.col("window_start"), F.col("window_end"), F.col("avg_temperature")).alias(
            "report"
        ),
    )
    written = write_outputs({"quarantine": bad, "late": late, "windows": reports}, fresh_dir(spark, "record-windows"))
    return output(written, "windows", [*WINDOW_AVG_COLUMNS, "report"])


# ------------------------------------------------------------------ code/time


CODE_WINDOW_MS = 3000
CODE_DELAY_MS = 10000


CODE_COLUMNS = ["seq", "received_at", "code", "time_ms"]


def parsed_code_times(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_code_times(read_table(spark, folder, "code_lines"))


def code_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed code/time rows (bad lines left out)."""
    return parsed_code_times(spark, folder).where(F.col("reason").isNull()).select(*CODE_COLUMNS)


def ingest_code_times(spark: SparkSession, folder: str) -> DataFrame:
    """Typed code/time pairs; the code keeps its leading zeros. Lines with
    fewer than two tokens or a non-integer time are quarantined."""
    return typed(spark, parsed_code_times(spark, folder), "code-times", CODE_COLUMNS)


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed code/time row in arrival order: its time, the running maximum
    including the row (starting from 0), and the watermark 10 s behind it."""
    rows = code_times(spark, folder)
    traced = wm.prefix_max(rows, ARRIVAL, "time_ms", "running_max", inclusive=True)
    max_time = F.greatest(F.col("running_max"), F.lit(0).cast("bigint"))
    return traced.select(
        "seq", "code", "time_ms", max_time.alias("max_time"), (max_time - F.lit(CODE_DELAY_MS)).alias("watermark")
    )


def _summary_texts(df: DataFrame) -> DataFrame:
    return df.select(
        "code", "row_count",
        F.concat(F.lit("ele start:"), utc_text(F.col("first_time_ms"))).alias("ele_start"),
        F.concat(F.lit("ele end:"), utc_text(F.col("last_time_ms"))).alias("ele_end"),
        F.concat(F.lit("win start:"), utc_text(F.col("window_start"))).alias("win_start"),
        F.concat(F.lit("win end:"), utc_text(F.col("window_end"))).alias("win_end"),
    )


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per code and 3 s window: count, earliest and latest time, bounds."""
    out = windows.window_summary(code_times(spark, folder), "code", "time_ms", CODE_WINDOW_MS)
    return out.select("code", "window_start", "window_end", "row_count", "first_time_ms", "last_time_ms")


def window_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The window summaries rendered as labelled UTC texts with milliseconds."""
    return _summary_texts(window_summary(spark, folder))


def code_window_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code/time lines → quarantine bad lines → custom watermark (running
    maximum from 0, minus 10 s) → drop late rows → 3 s window summaries as text."""
    parsed = parsed_code_times(spark, folder)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    rows = parsed.where(F.col("reason").isNull()).select(*CODE_COLUMNS)
    marked = wm.with_watermark(rows, ARRIVAL, "time_ms", CODE_DELAY_MS, offset_ms=0, floor=0)
    tagged = wm.tag_late(marked, "time_ms", CODE_WINDOW_MS)
    summary = _summary_texts(windows.window_summary(tagged.where(~F.col("is_late")), "code", "time_ms",
                                                    CODE_WINDOW_MS))
    written = write_outputs({"quarantine": bad, "windows": summary}, fresh_dir(spark, "code-windows"))
    return output(written, "windows", summary.columns)


# ------------------------------------------------------------ all line feeds

# Per feed: its parser, event-time and value columns, watermark distance and window size.
SENSOR_FEEDS = {
    "water_lines": (ingest.parse_water_levels, "ts_ms", "level", 2001, 5000),
    "reading_lines": (ingest.parse_csv_readings, "ts_ms", "temperature", 3001, 5000),
    "record_lines": (ingest.parse_tsv_records, "ts_ms", "temperature", 3001, 5000),
}
FEEDS = SENSOR_FEEDS | {"code_lines": (ingest.parse_code_times, "time_ms", None, CODE_DELAY_MS, CODE_WINDOW_MS)}


def merged_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The three sensor feeds as one typed table that holds each reading once, with its
    earliest delivery and the number of deliveries; bad lines are quarantined."""
    parts = []
    for name, (parse, _, value, _, _) in SENSOR_FEEDS.items():
        parsed = parse(read_table(spark, folder, name))
        parts.append(parsed.select(F.lit(name).alias("feed"), "seq", "received_at", "line", "sensor_id", "ts_ms",
                                   F.col(value).cast("double").alias("value"), "reason"))
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2])
    bad = lines.where(F.col("reason").isNotNull()).select("feed", "seq", "line", "reason")
    bad.write.parquet(fresh_dir(spark, "merged-readings-quarantine"))
    readings = lines.where(F.col("reason").isNull()).groupBy("feed", "sensor_id", "ts_ms", "value").agg(
        F.min(F.struct("received_at", "seq")).alias("first"), F.count("*").alias("deliveries"))
    return readings.select("feed", F.col("first.seq").alias("first_seq"), "sensor_id", "ts_ms", "value",
                           F.col("first.received_at").alias("first_received_at"), "deliveries")


def feed_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per line feed and UTC day of arrival: lines, unusable lines, and rows that arrived
    after their window had closed."""
    reports = []
    for name, (parse, time_col, _, behind_ms, size_ms) in FEEDS.items():
        usable = F.col("reason").isNull()
        rows = parse(read_table(spark, folder, name)).select(
            "seq", "received_at", usable.alias("usable"), F.when(usable, F.col(time_col)).alias("event_ms"))
        # Bad lines have no event time: they neither move the watermark nor are late.
        tagged = wm.tag_late(wm.with_watermark(rows, ARRIVAL, "event_ms", behind_ms, offset_ms=0), "event_ms", size_ms)
        reports.append(tagged.groupBy(F.lit(name).alias("feed"), utc_day(F.unix_millis("received_at")).alias("day")).agg(
            F.count("*").alias("line_count"), F.count_if(~F.col("usable")).alias("bad_lines"),
            F.count_if("is_late").alias("late_rows")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2]).unionByName(reports[3])


# Reference SQL (DuckDB) for the ingestion and code/time jobs. Numbers may
# carry surrounding white space; integers are optionally signed digits.

_TRIM_RE = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"

_WATER_PARSE_CTE = r"""
WITH t AS (
  SELECT seq, received_at, line, list_filter(string_split(line, ','), lambda x: x <> '') AS toks FROM water_lines),
s AS (
  SELECT *, regexp_replace(toks[2], TRIM_RE, '', 'g') AS s2, regexp_replace(toks[3], TRIM_RE, '', 'g') AS s3 FROM t),
p AS (
  SELECT *,
    TRY_CAST(CASE WHEN regexp_full_match(s2, '[+-]?[0-9]+') THEN TRY_CAST(s2 AS HUGEINT) * 1000 END AS BIGINT) AS ts_ms,
    CASE WHEN regexp_full_match(s3, '[+-]?[0-9]+') THEN TRY_CAST(s3 AS INTEGER) END AS level
  FROM s),
r AS (
  SELECT *, CASE WHEN len(toks) < 3 THEN 'too_few_fields'
                 WHEN ts_ms IS NULL OR level IS NULL THEN 'bad_number' END AS reason
  FROM p)
""".replace("TRIM_RE", _TRIM_RE)

MIN_FIELD_LINES_SQL = """
SELECT seq, line FROM water_lines WHERE len(list_filter(string_split(line, ','), lambda x: x <> '')) >= 3
"""

PARSED_WATER_LEVELS_SQL = _WATER_PARSE_CTE + """
SELECT seq, received_at, toks[1] AS sensor_id, ts_ms, level FROM r WHERE reason IS NULL
"""

QUARANTINED_WATER_LINES_SQL = _WATER_PARSE_CTE + """
SELECT seq, line, reason FROM r WHERE reason IS NOT NULL
"""

_DOUBLE_RE = r"'[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))'"

_CSV_PARSE_CTE = r"""
WITH t AS (SELECT seq, received_at, line, string_split(line, SEP) AS f FROM TABLE),
s AS (SELECT *, regexp_replace(f[TSI], TRIM_RE, '', 'g') AS st, regexp_replace(f[VI], TRIM_RE, '', 'g') AS sv FROM t),
p AS (
  SELECT *, f[1] AS sensor_id,
    CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS BIGINT) END AS ts_ms,
    CASE WHEN regexp_full_match(sv, DOUBLE_RE) THEN TRY_CAST(sv AS DOUBLE) END AS temperature
  FROM s),
r AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN ts_ms IS NULL OR temperature IS NULL THEN 'bad_number' END AS reason
  FROM p)
""".replace("TRIM_RE", _TRIM_RE).replace("DOUBLE_RE", _DOUBLE_RE)

_READING_LINES_CTE = _CSV_PARSE_CTE.replace("SEP", "','").replace("TABLE", "reading_lines").replace(
    "TSI", "2").replace("VI", "3")
_RECORD_LINES_CTE = _CSV_PARSE_CTE.replace("SEP", "chr(9)").replace("TABLE", "record_lines").replace(
    "TSI", "3").replace("VI", "2")

PARSED_CSV_READINGS_SQL = _READING_LINES_CTE + """
SELECT seq, received_at, sensor_id, ts_ms, temperature FROM r WHERE reason IS NULL
"""

PARSED_TSV_RECORDS_SQL = _RECORD_LINES_CTE + """
SELECT seq, received_at, sensor_id, temperature, ts_ms FROM r WHERE reason IS NULL
"""

_ON_TIME_TAIL = """,
w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm,
         ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start
  FROM r WHERE reason IS NULL),
on_time AS (SELECT * FROM w WHERE NOT coalesce(window_start + 4999 <= wm, false))
"""

ON_TIME_CSV_WINDOW_AVERAGES_SQL = _READING_LINES_CTE + _ON_TIME_TAIL + """
SELECT sensor_id, window_start, window_start + 5000 AS window_end, avg(temperature) AS avg_temperature
FROM on_time GROUP BY 1, 2
"""

ON_TIME_TSV_WINDOW_AVERAGES_SQL = _RECORD_LINES_CTE + _ON_TIME_TAIL + """
SELECT sensor_id, window_start, window_start + 5000 AS window_end, avg(temperature) AS avg_temperature
FROM on_time GROUP BY 1, 2
"""

_CODE_PARSE_CTE = """
WITH t AS (SELECT seq, received_at, line, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS toks FROM code_lines),
r AS (
  SELECT seq, received_at, line, toks[1] AS code,
    CASE WHEN regexp_full_match(toks[2], '[+-]?[0-9]+') THEN TRY_CAST(toks[2] AS BIGINT) END AS time_ms,
    len(toks) AS n
  FROM t),
parsed AS (SELECT * FROM r WHERE n >= 2 AND time_ms IS NOT NULL)
"""

PARSED_CODE_TIMES_SQL = _CODE_PARSE_CTE + """
SELECT seq, received_at, code, time_ms FROM parsed
"""

CODE_WATERMARK_TRACE_SQL = _CODE_PARSE_CTE + """
SELECT seq, code, time_ms,
  greatest(0, max(time_ms) OVER (ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING)) AS max_time,
  greatest(0, max(time_ms) OVER (ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING)) - 10000 AS watermark
FROM parsed
"""

CODE_WINDOW_SUMMARY_SQL = _CODE_PARSE_CTE + """
SELECT code, time_ms - ((time_ms % 3000) + 3000) % 3000 AS window_start,
       time_ms - ((time_ms % 3000) + 3000) % 3000 + 3000 AS window_end,
       count(*) AS row_count, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM parsed GROUP BY 1, 2, 3
"""

_TEXT = "strftime(make_timestamp(({x}) * 1000), '%Y-%m-%d %H:%M:%S.%g')"

CODE_WINDOW_SUMMARY_TEXT_SQL = _CODE_PARSE_CTE + """,
s AS (
  SELECT code, time_ms - ((time_ms % 3000) + 3000) % 3000 AS ws, count(*) AS row_count,
         min(time_ms) AS lo, max(time_ms) AS hi
  FROM parsed GROUP BY 1, 2)
SELECT code, row_count, 'ele start:' || {lo} AS ele_start, 'ele end:' || {hi} AS ele_end,
       'win start:' || {ws} AS win_start, 'win end:' || {we} AS win_end
FROM s
""".format(lo=_TEXT.format(x="lo"), hi=_TEXT.format(x="hi"), ws=_TEXT.format(x="ws"), we=_TEXT.format(x="ws + 3000"))

ON_TIME_CODE_WINDOW_TEXT_SQL = _CODE_PARSE_CTE + """,
w AS (
  SELECT *, greatest(0, coalesce(max(time_ms) OVER (ORDER BY received_at, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm,
         time_ms - ((time_ms % 3000) + 3000) % 3000 AS ws
  FROM parsed),
s AS (
  SELECT code, ws, count(*) AS row_count, min(time_ms) AS lo, max(time_ms) AS hi
  FROM w WHERE NOT (ws + 2999 <= wm) GROUP BY 1, 2)
SELECT code, row_count, 'ele start:' || {lo} AS ele_start, 'ele end:' || {hi} AS ele_end,
       'win start:' || {ws} AS win_start, 'win end:' || {we} AS win_end
FROM s
""".format(lo=_TEXT.format(x="lo"), hi=_TEXT.format(x="hi"), ws=_TEXT.format(x="ws"), we=_TEXT.format(x="ws + 3000"))

ON_TIME_TSV_WINDOW_REPORTS_SQL = """
SELECT sensor_id, window_start, window_end, avg_temperature,
  sensor_id || ' window: [' || window_start || ', ' || window_end || '] temperature:' ||
  CASE WHEN isnan(avg_temperature) THEN 'NaN'
       WHEN avg_temperature = 'infinity'::DOUBLE THEN 'Infinity'
       WHEN avg_temperature = '-infinity'::DOUBLE THEN '-Infinity'
       ELSE avg_temperature::VARCHAR END AS report
FROM (""" + ON_TIME_TSV_WINDOW_AVERAGES_SQL + """)
"""

_PARSED_FEED = {
    "water_lines": (PARSED_WATER_LEVELS_SQL, "ts_ms", "level::DOUBLE", 2001, 5000),
    "reading_lines": (PARSED_CSV_READINGS_SQL, "ts_ms", "temperature", 3001, 5000),
    "record_lines": (PARSED_TSV_RECORDS_SQL, "ts_ms", "temperature", 3001, 5000),
    "code_lines": (PARSED_CODE_TIMES_SQL, "time_ms", None, 10000, 3000),
}

DISTINCT_READINGS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS feed, arg_min(seq, (received_at, seq)) AS first_seq, sensor_id, ts_ms, {value} + 0.0 AS value,
       min(received_at) AS first_received_at, count(*) AS deliveries
FROM ({parsed}) GROUP BY sensor_id, ts_ms, {value} + 0.0
""" for name, (parsed, _, value, _, _) in _PARSED_FEED.items() if value)

FEED_HEALTH_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS feed, CAST(l.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS line_count,
       count(*) FILTER (WHERE p.seq IS NULL) AS bad_lines, count(*) FILTER (WHERE p.late) AS late_rows
FROM {name} l LEFT JOIN (
  SELECT seq, {t} - (({t} % {size}) + {size}) % {size} + {size} - 1 <= max({t}) OVER (
           ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {behind} AS late
  FROM ({parsed})) p ON l.seq = p.seq
GROUP BY 2
""" for name, (parsed, t, _, behind, size) in _PARSED_FEED.items())
