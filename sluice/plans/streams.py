"""Streaming jobs over the tables read as streams of new rows.

Each function starts a checkpointed query whose source is a table's folder,
drains what is there, and returns what the query's sinks
hold, read back as a batch. Run again against the same checkpoint, a query
resumes from its saved position and adds nothing twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.operators.routing import parity_tag
from sluice.plans.cdc import TARGET_COLUMNS, replicate_orders
from sluice.plans.lines import PARSED_CODE_TIMES_SQL, PARSED_TSV_RECORDS_SQL, PARSED_WATER_LEVELS_SQL
from sluice.plans.sequences import OUTPUT_COLUMNS, PATTERN_MATCH_SEQS_SQL
from sluice.plans.user_code import STATISTICS_SCHEMA, median_and_spread_per_window
from sluice.session import fresh_dir
from sluice.sources.tables import SCHEMAS, read_table, stream_table_file
from sluice.streaming import jobs, live, stateful
from sluice.streaming.runner import run, start, until_timers_fired


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table_file(spark, folder, "readings")


def line_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The water-level line feed read as a stream and kept unchanged."""
    out, ck = fresh_dir(spark, "water-lines-copy"), fresh_dir(spark, "water-lines-copy-ck")
    jobs.copy_lines(stream_table_file(spark, folder, "water_lines"), out, ck)
    return spark.read.parquet(out).select("seq", "received_at", "line")


def streaming_route_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings routed to even/odd/main outputs, one sink each."""
    out, ck = fresh_dir(spark, "parity-outputs"), fresh_dir(spark, "parity-outputs-ck")
    jobs.route_by_parity(_readings(spark, folder), out, ck)
    parts = [spark.read.parquet(f"{out}/tag={name}").select("seq", F.lit(name).alias("tag"))
             for name in ("even", "odd", "main")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def streaming_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Live water-level lines parsed into readings; bad lines to quarantine."""
    out, bad, ck = (fresh_dir(spark, n) for n in ("water-levels", "water-quarantine", "water-levels-ck"))
    jobs.parse_with_quarantine(stream_table_file(spark, folder, "water_lines"), out, bad, ck)
    return spark.read.parquet(out).select("seq", "received_at", "sensor_id", "ts_ms", "level")


def streaming_changelog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as +I rows, then the live change stream as changelog rows,
    identical envelopes once across micro-batches."""
    snap_out, out, ck = (fresh_dir(spark, n) for n in ("changelog-snapshot", "changelog", "changelog-ck"))
    snapshot = cdc.changelog_rows(cdc.snapshot_feed(read_table(spark, folder, "order_snapshot")))
    cols = [*cdc.POSITION, "kind", "id", "product_name", "create_time"]
    snapshot.select(*cols).write.parquet(snap_out)
    jobs.changelog_stream(stream_table_file(spark, folder, "order_changes"), out, ck)
    return spark.read.parquet(snap_out).unionByName(spark.read.parquet(out).select(*cols))


def streaming_delete_sign_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Live replication into a target storing sign and position per key; the
    visible rows are keys whose last change is not a delete."""
    target = replicate_orders(spark, folder, deletes=True)
    return target.current().where(F.col("delete_sign") == 0).select(*TARGET_COLUMNS)


def bin_log_json_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Captured test.bin_log messages as JSON text, restartable from positions
    that are saved every 3 s."""
    out, ck = fresh_dir(spark, "bin-log-capture"), fresh_dir(spark, "bin-log-capture-ck")
    jobs.capture_json(stream_table_file(spark, folder, "change_json"), out, ck, ["test"], ["test.bin_log"])
    return spark.read.parquet(out).select("msg_offset", "op", "json")


def streaming_tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Level sums per sensor and 5 s window under a 2 s watermark, each
    window emitted once when it closes."""
    out, ck = fresh_dir(spark, "level-sums"), fresh_dir(spark, "level-sums-ck")
    jobs.closed_windows(jobs.level_sums(_readings(spark, folder), delay_ms=2000), out, ck)
    return spark.read.parquet(out)


def streaming_tumbling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and 5 s window under a 3 s watermark,
    closed windows only."""
    out, ck = fresh_dir(spark, "temperature-means"), fresh_dir(spark, "temperature-means-ck")
    jobs.closed_windows(jobs.temperature_means(_readings(spark, folder), delay_ms=3000), out, ck)
    return spark.read.parquet(out)


def restartable_window_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed averages as a continuous job: run, stop, and run again from
    the same checkpoint; no window is lost or emitted twice."""
    out, ck = fresh_dir(spark, "restartable-means"), fresh_dir(spark, "restartable-means-ck")
    for _ in range(2):
        jobs.closed_windows(jobs.temperature_means(_readings(spark, folder), delay_ms=3000), out, ck)
    return spark.read.parquet(out)


def streaming_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Windows kept open 15 s past a 3 s watermark, re-emitted on every
    change; the result is each window's final emission."""
    out, ck = fresh_dir(spark, "grace-means"), fresh_dir(spark, "grace-means-ck")
    jobs.updated_windows(jobs.temperature_means(_readings(spark, folder), delay_ms=3000 + 15000), out, ck)
    return jobs.final_emissions(spark, out, ["sensor_id", "window_start"])


def streaming_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived after their window closed, unchanged, in a late table."""
    out, ck = fresh_dir(spark, "late-readings"), fresh_dir(spark, "late-readings-ck")
    jobs.tag_late_per_batch(_readings(spark, folder), out, ck)
    return jobs.batch_outputs(spark, out, "late", SCHEMAS["readings"])


def streaming_window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """User window code on a live reading stream: it runs once on each window, when that closes,
    and at the end on those still open. Late rows are left out."""
    out, ck = fresh_dir(spark, "window-results"), fresh_dir(spark, "window-results-ck")
    live.apply_to_closed_windows(_readings(spark, folder), median_and_spread_per_window, out, ck)
    return live.window_results(spark, out, median_and_spread_per_window, STATISTICS_SCHEMA)


def revised_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Live sensor records averaged per 5-second window: a result when the window closes, and a
    revised one for each late record within 15 seconds' grace."""
    out, ck = fresh_dir(spark, "revised-averages"), fresh_dir(spark, "revised-averages-ck")
    live.publish_revised_averages(stream_table_file(spark, folder, "record_lines"), out, ck)
    return live.revised_averages(spark, out)


def streaming_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A live code/time stream summarised per code and 3-second window; late rows are left
    out, bad lines quarantined."""
    out, ck = fresh_dir(spark, "code-summaries"), fresh_dir(spark, "code-summaries-ck")
    jobs.summarize_codes(stream_table_file(spark, folder, "code_lines"), out, ck)
    return code_summaries(spark, out)


def code_summaries(spark: SparkSession, out: str) -> DataFrame:
    """Window summaries from what the micro-batches of ``summarize_codes`` added."""
    return jobs.batch_outputs(spark, out, "summaries", jobs.WINDOW_COUNTS).groupBy("code", "window_start", "window_end").agg(
        F.sum("row_count").alias("row_count"), F.min("first_time_ms").alias("first_time_ms"),
        F.max("last_time_ms").alias("last_time_ms"))


def live_water_level_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """One live water-level stream feeding window sums (``main``) and rise alerts (``side``)."""
    out, ck = fresh_dir(spark, "level-monitoring"), fresh_dir(spark, "level-monitoring-ck")
    live.monitor_levels(stream_table_file(spark, folder, "water_lines"), out, ck)
    return level_sums_and_alerts(spark, out)


def level_sums_and_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Sums and alerts as of the latest line that ``monitor_levels`` has taken in."""
    sums, raised = live.sums_and_alerts(spark, out)
    return sums.withColumn("output", F.lit("main")).unionByName(
        raised.withColumn("output", F.lit("side")), allowMissingColumns=True).select(*OUTPUT_COLUMNS)


def streaming_pattern_times(spark: SparkSession, folder: str) -> DataFrame:
    """Three successive non-decreasing temperatures per sensor in event time on a live stream,
    without readings that arrive behind the 3 s watermark."""
    out, ck = fresh_dir(spark, "rising-runs"), fresh_dir(spark, "rising-runs-ck")
    live.match_rising_runs(_readings(spark, folder), out, ck)
    return live.rising_runs(spark, out)


def streaming_level_timer_alert(spark: SparkSession, folder: str, hold_ms: int = 10000) -> DataFrame:
    """Processing-time rise timers per sensor; the query runs until the last
    armed timers are due, then stops, and its alerts are returned."""
    out, ck = fresh_dir(spark, "rise-alerts"), fresh_dir(spark, "rise-alerts-ck")
    rows = _readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("level").isNotNull())
    raised = stateful.keyed_process(rows.select("sensor_id", "seq", "level", "arrived_at"), "sensor_id",
                                    stateful.RiseTimerProcessor(hold_ms), stateful.ALERT_SCHEMA,
                                    time_mode="ProcessingTime")
    query = start(raised.writeStream.format("parquet").option("path", out), ck, every_ms=1000)
    try:
        until_timers_fired(query, hold_ms)  # pending timers keep the query running
    finally:
        query.stop()
    return spark.read.schema(stateful.ALERT_SCHEMA).parquet(out)


def keyed_process(spark: SparkSession, folder: str) -> DataFrame:
    """User code per sensor with state and timers: readings tagged rise, drop
    or same against the sensor's previous level, and ``idle`` when event time
    moves 10 s past a sensor's latest reading; written by tag."""
    out, ck = fresh_dir(spark, "level-changes"), fresh_dir(spark, "level-changes-ck")
    rows = _readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("level").isNotNull())
    rows = rows.select("sensor_id", "seq", "ts_ms", "level", "arrived_at",
                       F.timestamp_millis("ts_ms").alias("event_time")).withWatermark("event_time", "3 seconds")
    tagged = stateful.keyed_process(rows, "sensor_id", stateful.LevelChangeProcessor(), stateful.TAGGED_SCHEMA,
                                    time_mode="EventTime")
    run(tagged.writeStream.format("parquet").option("path", out).partitionBy("tag"), ck)
    return spark.read.parquet(out)


def parity_routes(rows: DataFrame) -> DataFrame:
    """A job written once for tables and streams alike."""
    return rows.select("seq", parity_tag(F.col("level")).alias("tag"))


def bounded_source(spark: SparkSession, folder: str) -> DataFrame:
    """A finite table run as a batch through the same job a stream runs."""
    return parity_routes(read_table(spark, folder, "readings"))


# Reference SQL (DuckDB) for streams whose drained result equals a table.

LINE_FEED_SQL = """
SELECT seq, received_at, line FROM water_lines
"""

CAPTURED_BIN_LOG_MESSAGES_SQL = """
SELECT DISTINCT msg_offset, value->>'$.op' AS op, value AS json
FROM change_json
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND value->>'$.op' IN ('r', 'c', 'u', 'd')
  AND value->>'$.source.db' = 'test' AND value->>'$.source.table' = 'bin_log'
"""

LIVE_CODE_SUMMARIES_SQL = PARSED_CODE_TIMES_SQL.replace("SELECT seq, received_at, code, time_ms FROM parsed", """,
w AS (
  SELECT *, greatest(0, coalesce(max(time_ms) OVER (ORDER BY received_at, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm,
         time_ms - ((time_ms % 3000) + 3000) % 3000 AS window_start
  FROM parsed)
SELECT code, window_start, window_start + 3000 AS window_end, count(*) AS row_count, min(time_ms) AS first_time_ms,
       max(time_ms) AS last_time_ms
FROM w WHERE NOT (window_start + 2999 <= wm) GROUP BY 1, 2
""")

LIVE_RISING_RUNS_SQL = PATTERN_MATCH_SEQS_SQL.replace("FROM readings WHERE", """FROM (
    SELECT *, max(ts_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
    FROM readings) WHERE coalesce(ts_ms > wm, true) AND""")

LIVE_LEVEL_SUMS_AND_ALERTS_SQL = """
WITH typed AS (""" + PARSED_WATER_LEVELS_SQL + """),
w AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start, max(ts_ms) OVER (
           ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM typed),
steps AS (
  SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY received_at, seq) AS before FROM typed),
rises AS (
  SELECT sensor_id, received_at AS armed_at, received_at + INTERVAL 10 SECOND AS fired_at, row_number() OVER s AS n,
         lead(received_at) OVER s AS next_rise
  FROM steps WHERE before IS NULL OR level > before WINDOW s AS (PARTITION BY sensor_id ORDER BY received_at, seq))
SELECT 'main' AS output, sensor_id, window_start, window_start + 5000 AS window_end, sum(level)::BIGINT AS level_sum,
       arg_min(ts_ms, (received_at, seq)) AS first_ts, NULL::TIMESTAMPTZ AS armed_at, NULL::TIMESTAMPTZ AS fired_at
FROM w WHERE NOT coalesce(window_start + 4999 <= wm, false) GROUP BY sensor_id, window_start
UNION ALL
SELECT 'side', sensor_id, NULL, NULL, NULL, NULL, armed_at, fired_at FROM rises
WHERE n % 2 = 1 AND (next_rise IS NULL OR next_rise >= fired_at) AND fired_at <= (SELECT max(received_at) FROM water_lines)
"""

REVISED_WINDOW_AVERAGES_SQL = """
WITH typed AS (""" + PARSED_TSV_RECORDS_SQL + """),
w AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start, max(ts_ms) OVER (
           ORDER BY received_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm
  FROM typed),
kept AS (
  SELECT *, coalesce(window_start + 4999 <= wm, false)::INT AS late FROM w
  WHERE NOT coalesce(window_start + 19999 <= wm, false)),
story AS (
  SELECT *, sum(late) OVER s - (min(late) OVER (PARTITION BY sensor_id, window_start)) AS revision,
         count(*) OVER s AS n, sum(temperature) OVER s AS total
  FROM kept WINDOW s AS (PARTITION BY sensor_id, window_start ORDER BY received_at, seq))
SELECT sensor_id, window_start, window_start + 5000 AS window_end, revision::BIGINT AS revision, max(n) AS row_count,
       arg_max(total, n) / max(n) AS avg_temperature, arg_max(seq, n) AS last_seq
FROM story GROUP BY sensor_id, window_start, revision
"""
