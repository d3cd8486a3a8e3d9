"""Pattern and timer-alert jobs: per-sensor sequences in event-time order.

Per sensor, rows are taken in ``(ts_ms, seq)`` order. The pattern jobs find
runs of three non-decreasing temperatures; the alert jobs raise rise-timer
alerts with event time standing in for the clock and a 10-second hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import alerts, ingest, patterns, windows
from sluice.operators import watermark as wm
from sluice.operators.sequence import with_next, with_previous
from sluice.session import fresh_dir
from sluice.sinks.labelled import output, write_outputs
from sluice.sources.tables import read_table

EVENT_ORDER = ["ts_ms", "seq"]
HOLD_MS = 10000
MATCH_LEN = 3


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())


def non_decreasing_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: is its temperature at least the sensor's previous one?"""
    flagged = patterns.non_decreasing_flag(_temperatures(spark, folder), "sensor_id", EVENT_ORDER, "temperature")
    return flagged.select("seq", "qualifies")


def _matches(rows: DataFrame, carry: list[str]) -> DataFrame:
    return patterns.rising_runs(rows, "sensor_id", EVENT_ORDER, "temperature", carry, n=MATCH_LEN)


def pattern_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every three successive qualifying readings per sensor: their seqs."""
    m = _matches(_temperatures(spark, folder), ["seq"])
    return m.select("sensor_id", F.col("seqs")[0].alias("first_seq"), "seqs")


RECORD_TYPE = "array<struct<seq:bigint,ts_ms:bigint,temperature:double>>"


def pattern_select(spark: SparkSession, folder: str) -> DataFrame:
    """One row per match holding the matched readings and the time they span."""
    m = _matches(_temperatures(spark, folder), ["seq", "ts_ms", "temperature"])
    records = F.arrays_zip("seqs", "ts_mss", "temperatures").cast(RECORD_TYPE)
    span = F.col("ts_mss")[MATCH_LEN - 1] - F.col("ts_mss")[0]
    return m.select("sensor_id", F.col("seqs")[0].alias("first_seq"), records.alias("records"), span.alias("span_ms"))


def temperature_rise_matches(spark: SparkSession, folder: str) -> DataFrame:
    """From tab-separated records: quarantine bad lines, drop rows at or behind
    the 3 s watermark, then find runs of three non-decreasing temperatures."""
    parsed = ingest.parse_tsv_records(read_table(spark, folder, "record_lines"))
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    rows = parsed.where(F.col("reason").isNull()).select("seq", "received_at", "sensor_id", "temperature", "ts_ms")
    marked = wm.with_watermark(rows, ["received_at", "seq"], "ts_ms", 3000)
    kept = marked.where(F.col("watermark").isNull() | (F.col("ts_ms") > F.col("watermark")))
    m = _matches(kept.where(F.col("sensor_id").isNotNull()), ["seq", "temperature", "ts_ms"])
    matches = m.select(
        "sensor_id", F.col("seqs")[0].alias("first_seq"), "seqs",
        F.col("temperatures").alias("temperatures"), F.col("ts_mss").alias("times"),
    )
    written = write_outputs({"quarantine": bad, "matches": matches}, fresh_dir(spark, "rise-matches"))
    return output(written, "matches", matches.columns)


def _clock_end(df: DataFrame, col: str = "ts_ms"):
    return df.select(F.max(col)).scalar()


def level_timer_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Rise-timer alerts as coded: odd rises arm, the next rise cancels."""
    src = _readings(spark, folder)
    return alerts.toggle_alerts(src, "sensor_id", EVENT_ORDER, "level", hold_ms=HOLD_MS, clock_end=_clock_end(src))


def level_timer_alert_no_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when a level has not dropped for 10 s after a segment's first rise."""
    src = _readings(spark, folder)
    return alerts.no_drop_alerts(src, "sensor_id", EVENT_ORDER, "level", hold_ms=HOLD_MS, clock_end=_clock_end(src))


CLOCK = "clock_us"
ARRIVAL_CHUNK_US = 3_600_000_000


def keyed_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading tagged rise, drop or same against its sensor's previous level in
    arrival order, and a second row tagged idle when the sensor's next reading does not
    arrive within ten seconds. No mark is set for a time the feed has not reached."""
    src = _readings(spark, folder).withColumn(CLOCK, F.unix_micros("arrived_at"))
    order = [CLOCK, "seq"]
    rows = src.where(F.col("sensor_id").isNotNull() & F.col("level").isNotNull()).select("seq", "sensor_id", "level", CLOCK)
    x = with_previous(rows, "sensor_id", order, "level", "before", ARRIVAL_CHUNK_US)
    x = with_next(x, "sensor_id", order, CLOCK, "next_us")
    due = F.col(CLOCK) + F.lit(HOLD_MS * 1000)
    before = F.col("before")
    tag = F.when(before.isNull() | (F.col("level") > before), "rise").when(F.col("level") < before, "drop").otherwise("same")
    idle = (F.col("next_us").isNull() | (F.col("next_us") >= due)) & (due <= _clock_end(src, CLOCK))
    marks = F.array(
        F.struct(tag.alias("tag"), F.col(CLOCK).alias("at")),
        F.when(idle, F.struct(F.lit("idle").alias("tag"), due.alias("at"))),
    )
    out = x.select("seq", "sensor_id", "level", F.explode(marks).alias("m")).where(F.col("m").isNotNull())
    return out.select("seq", "m.tag", "sensor_id", "level", F.timestamp_micros("m.at").alias("at"))


OUTPUT_COLUMNS = ["output", "sensor_id", "window_start", "window_end", "level_sum", "first_ts", "armed_at", "fired_at"]


def _outputs(main: DataFrame, side: DataFrame) -> tuple[DataFrame, DataFrame]:
    main = main.select(
        "sensor_id", "window_start", "window_end", "level_sum", "first_ts",
        F.lit(None).cast("bigint").alias("armed_at"), F.lit(None).cast("bigint").alias("fired_at"),
    )
    side = side.select(
        "sensor_id",
        *[F.lit(None).cast("bigint").alias(c) for c in ["window_start", "window_end", "level_sum", "first_ts"]],
        "armed_at", "fired_at",
    )
    return main, side


def _labelled_union(main: DataFrame, side: DataFrame) -> DataFrame:
    main, side = _outputs(main, side)
    return main.withColumn("output", F.lit("main")).unionByName(side.withColumn("output", F.lit("side"))).select(
        *OUTPUT_COLUMNS)


def alerts_and_sums(spark: SparkSession, folder: str) -> DataFrame:
    """One reading input feeding two outputs: 5 s level sums over on-time rows
    (2 s watermark) as ``main``, and rise-timer alerts over all rows as ``side``."""
    src = _readings(spark, folder)
    tagged = wm.lateness(src, ["arrived_at", "seq"], "ts_ms", size_ms=5000, delay_ms=2000)
    main = windows.tumbling_sum(tagged.where(~F.col("is_late")), "sensor_id", "ts_ms", "level", 5000,
                                ["arrived_at", "seq"])
    side = alerts.toggle_alerts(src, "sensor_id", EVENT_ORDER, "level", hold_ms=HOLD_MS, clock_end=_clock_end(src))
    return _labelled_union(main, side)


def water_level_sums_with_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """From raw water-level lines: drop short lines, quarantine bad numbers, then
    5 s level sums over on-time rows (``main``) and rise-timer alerts over all
    parsed rows (``side``), written under their labels."""
    lines = read_table(spark, folder, "water_lines").where(ingest.has_min_fields("line"))
    parsed = ingest.parse_water_levels(lines)
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    rows = parsed.where(F.col("reason").isNull()).select("seq", "received_at", "sensor_id", "ts_ms", "level")
    # Bad lines have no time here and are left out after the watermark, so that a pass over arrivals only parses nothing.
    timed = parsed.select("seq", "received_at", "sensor_id", F.when(F.col("reason").isNull(), F.col("ts_ms")).alias("ts_ms"), "level")
    tagged = wm.lateness(timed, ["received_at", "seq"], "ts_ms", size_ms=5000, delay_ms=2000)
    main = windows.tumbling_sum(tagged.where(~F.col("is_late") & F.col("ts_ms").isNotNull()), "sensor_id", "ts_ms", "level", 5000,
                                ["received_at", "seq"])
    side = alerts.toggle_alerts(rows, "sensor_id", EVENT_ORDER, "level", hold_ms=HOLD_MS, clock_end=_clock_end(timed))
    main, side = _outputs(main, side)
    written = write_outputs({"quarantine": bad, "main": main, "side": side}, fresh_dir(spark, "water-level-outputs"),
                            label_col="output")
    return written.where(F.col("output").isin("main", "side")).select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB) for the sequence jobs.

NON_DECREASING_FLAGS_SQL = """
WITH r AS (
  SELECT seq, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)
SELECT seq, coalesce(prev IS NOT NULL AND prev::VARCHAR <> 'nan' AND temperature::VARCHAR <> 'nan' AND temperature >= prev, false)
       AS qualifies
FROM r
"""

_QUALIFYING_CTE = """
WITH r AS (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL),
q AS (
  SELECT * FROM r WHERE prev IS NOT NULL AND prev::VARCHAR <> 'nan' AND temperature::VARCHAR <> 'nan' AND temperature >= prev),
m AS (
  SELECT sensor_id, seq, ts_ms, temperature,
         lead(seq, 1) OVER w AS s1, lead(seq, 2) OVER w AS s2,
         lead(ts_ms, 2) OVER w AS t2
  FROM q WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
"""

PATTERN_MATCH_SEQS_SQL = _QUALIFYING_CTE + """
SELECT sensor_id, seq AS first_seq, [seq, s1, s2] AS seqs FROM m WHERE s2 IS NOT NULL
"""

PATTERN_MATCH_SPANS_SQL = _QUALIFYING_CTE + """
SELECT sensor_id, seq AS first_seq, t2 - ts_ms AS span_ms FROM m WHERE s2 IS NOT NULL
"""

TOGGLE_ALERTS_SQL = """
WITH r AS (
  SELECT sensor_id, ts_ms, seq, level,
         lag(level) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND level IS NOT NULL),
rises AS (
  SELECT sensor_id, ts_ms,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS n,
         lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS next_rise
  FROM r WHERE prev IS NULL OR level > prev)
SELECT sensor_id, ts_ms AS armed_at, ts_ms + 10000 AS fired_at
FROM rises
WHERE n % 2 = 1 AND (next_rise IS NULL OR next_rise >= ts_ms + 10000)
  AND ts_ms + 10000 <= (SELECT max(ts_ms) FROM readings)
"""

NO_DROP_ALERTS_SQL = """
WITH r AS (
  SELECT sensor_id, ts_ms, seq, level,
         lag(level) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev
  FROM readings WHERE sensor_id IS NOT NULL AND level IS NOT NULL),
c AS (
  SELECT *, prev IS NULL OR level > prev AS is_rise, prev IS NOT NULL AND level < prev AS is_drop FROM r),
seg AS (
  SELECT *, sum(CASE WHEN is_drop THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS segment
  FROM c),
first_rise AS (
  SELECT sensor_id, segment, arg_min(ts_ms, (ts_ms, seq)) AS t FROM seg WHERE is_rise GROUP BY 1, 2),
closing AS (
  SELECT sensor_id, segment - 1 AS segment, min(ts_ms) AS drop_t FROM seg WHERE is_drop GROUP BY 1, 2)
SELECT f.sensor_id, f.t AS armed_at, f.t + 10000 AS fired_at
FROM first_rise f LEFT JOIN closing d ON f.sensor_id = d.sensor_id AND f.segment = d.segment
WHERE (d.drop_t IS NULL OR d.drop_t >= f.t + 10000) AND f.t + 10000 <= (SELECT max(ts_ms) FROM readings)
"""

_RECORD_RUNS_CTE = r"""
WITH t AS (SELECT seq, received_at, string_split(line, chr(9)) AS f FROM record_lines),
s AS (
  SELECT *, regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS sv,
            regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS st
  FROM t),
p AS (
  SELECT seq, received_at, f[1] AS sensor_id,
    CASE WHEN regexp_full_match(sv, '[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN TRY_CAST(sv AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS BIGINT) END AS ts_ms, len(f) AS n
  FROM s),
ok AS (SELECT * FROM p WHERE n >= 3 AND temperature IS NOT NULL AND ts_ms IS NOT NULL),
w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
  FROM ok),
kept AS (SELECT * FROM w WHERE wm IS NULL OR ts_ms > wm),
r AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev FROM kept),
q AS (
  SELECT * FROM r
  WHERE prev IS NOT NULL AND prev::VARCHAR <> 'nan' AND temperature::VARCHAR <> 'nan' AND temperature >= prev),
m AS (
  SELECT sensor_id, seq, ts_ms, temperature,
         lead(seq, 1) OVER v AS s1, lead(seq, 2) OVER v AS s2,
         lead(temperature, 1) OVER v AS v1, lead(temperature, 2) OVER v AS v2,
         lead(ts_ms, 1) OVER v AS t1, lead(ts_ms, 2) OVER v AS t2
  FROM q WINDOW v AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
"""

RECORD_RISING_RUNS_SQL = _RECORD_RUNS_CTE + """
SELECT sensor_id, seq AS first_seq, [seq, s1, s2] AS seqs, [temperature, v1, v2] AS temperatures,
       [ts_ms, t1, t2] AS times
FROM m WHERE s2 IS NOT NULL
"""

_SUMS_AND_ALERTS = """
main AS (
  SELECT 'main' AS output, sensor_id, window_start, window_start + 5000 AS window_end,
         sum(level)::BIGINT AS level_sum, arg_min(ts_ms, (arrival, seq)) AS first_ts,
         NULL::BIGINT AS armed_at, NULL::BIGINT AS fired_at
  FROM tagged WHERE NOT is_late AND sensor_id IS NOT NULL AND level IS NOT NULL
  GROUP BY sensor_id, window_start),
ch AS (
  SELECT sensor_id, ts_ms, seq, level, lag(level) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev
  FROM src WHERE sensor_id IS NOT NULL AND level IS NOT NULL),
rises AS (
  SELECT sensor_id, ts_ms,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS n,
         lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS next_rise
  FROM ch WHERE prev IS NULL OR level > prev),
side AS (
  SELECT 'side' AS output, sensor_id, NULL::BIGINT AS window_start, NULL::BIGINT AS window_end,
         NULL::BIGINT AS level_sum, NULL::BIGINT AS first_ts, ts_ms AS armed_at, ts_ms + 10000 AS fired_at
  FROM rises
  WHERE n % 2 = 1 AND (next_rise IS NULL OR next_rise >= ts_ms + 10000)
    AND ts_ms + 10000 <= (SELECT max(ts_ms) FROM src))
SELECT * FROM main UNION ALL SELECT * FROM side
"""

READING_SUMS_AND_ALERTS_SQL = """
WITH src AS (SELECT *, arrived_at AS arrival FROM readings),
tagged AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
         coalesce(ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 4999
                  <= max(ts_ms) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001,
                  false) AS is_late
  FROM src),
""" + _SUMS_AND_ALERTS

WATER_LINE_SUMS_AND_ALERTS_SQL = r"""
WITH t AS (
  SELECT seq, received_at, list_filter(string_split(line, ','), lambda x: x <> '') AS toks FROM water_lines),
s AS (
  SELECT *, regexp_replace(toks[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s2,
            regexp_replace(toks[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS s3
  FROM t WHERE len(toks) >= 3),
src AS (
  SELECT seq, received_at AS arrival, toks[1] AS sensor_id,
    TRY_CAST(CASE WHEN regexp_full_match(s2, '[+-]?[0-9]+') THEN TRY_CAST(s2 AS HUGEINT) * 1000 END AS BIGINT) AS ts_ms,
    CASE WHEN regexp_full_match(s3, '[+-]?[0-9]+') THEN TRY_CAST(s3 AS INTEGER) END AS level
  FROM s),
good AS (SELECT * FROM src WHERE ts_ms IS NOT NULL AND level IS NOT NULL),
tagged AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
         coalesce(ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 4999
                  <= max(ts_ms) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001,
                  false) AS is_late
  FROM good),
""" + _SUMS_AND_ALERTS.replace(
    "FROM src WHERE sensor_id IS NOT NULL AND level IS NOT NULL", "FROM good").replace(
    "(SELECT max(ts_ms) FROM src)", "(SELECT max(ts_ms) FROM good)")

LEVEL_CHANGES_SQL = """
WITH r AS (
  SELECT seq, sensor_id, level, arrived_at, lag(level) OVER w AS before, lead(arrived_at) OVER w AS next_at
  FROM readings WHERE sensor_id IS NOT NULL AND level IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq))
SELECT seq, CASE WHEN before IS NULL OR level > before THEN 'rise' WHEN level < before THEN 'drop' ELSE 'same' END AS tag,
       sensor_id, level, arrived_at AS at
FROM r
UNION ALL
SELECT seq, 'idle', sensor_id, level, arrived_at + INTERVAL 10 SECOND FROM r
WHERE (next_at IS NULL OR next_at >= arrived_at + INTERVAL 10 SECOND)
  AND arrived_at + INTERVAL 10 SECOND <= (SELECT max(arrived_at) FROM readings)
"""
