"""Window, watermark and lateness jobs over the typed ``readings`` table.

Arrival order is ``(arrived_at, seq)``. The watermark is global: the largest
event time among earlier arrivals minus the disorder bound and 1 ms, so one
fast sensor can make another's rows late. Windows are epoch-aligned 5-second
tumbling windows unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import plain_double_text, utc_day
from sluice.operators import watermark as wm
from sluice.operators import windows
from sluice.session import fresh_dir
from sluice.sinks.labelled import output, write_outputs
from sluice.sources.tables import read_table

ARRIVAL = ["arrived_at", "seq"]
WINDOW_MS = 5000
DELAY_MS = 3000
GRACE_MS = 15000
READING_COLUMNS = ["seq", "sensor_id", "ts_ms", "temperature", "level", "arrived_at"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def tagged_readings(spark: SparkSession, folder: str, *, delay_ms: int = DELAY_MS, grace_ms: int = 0) -> DataFrame:
    """Every reading with its watermark and late flag."""
    return wm.lateness(readings(spark, folder), ARRIVAL, "ts_ms", size_ms=WINDOW_MS, delay_ms=delay_ms, grace_ms=grace_ms)


def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark each reading meets: largest earlier event time − 3 s − 1 ms."""
    out = wm.with_watermark(readings(spark, folder), ARRIVAL, "ts_ms", DELAY_MS)
    return out.select("seq", "ts_ms", "watermark")


def keyed_tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's epoch-aligned 5-second window."""
    out = windows.assign_window(readings(spark, folder), "ts_ms", WINDOW_MS)
    return out.select("seq", "sensor_id", "window_start", "window_end")


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose window had closed when they arrived, unchanged."""
    return tagged_readings(spark, folder).where("is_late").select(*READING_COLUMNS)


def drop_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived while their window was open."""
    return tagged_readings(spark, folder).where(~F.col("is_late")).select("seq", "sensor_id", "ts_ms")


AVG_COLUMNS = ["sensor_id", "window_start", "window_end", "avg_temperature", "row_count"]


def on_time_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and window over on-time readings; late
    readings are written, unchanged, to the ``late`` output beside the
    averages, in one pass over the readings."""
    tagged = tagged_readings(spark, folder)
    late = tagged.where(F.col("is_late")).select(*READING_COLUMNS)
    avgs = windows.tumbling_avg(tagged.where(~F.col("is_late")), "sensor_id", "ts_ms", "temperature", WINDOW_MS)
    written = write_outputs({"late": late, "windows": avgs.select(*AVG_COLUMNS)}, fresh_dir(spark, "on-time-windows"))
    return output(written, "windows", AVG_COLUMNS)


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Like the on-time average, but windows stay open 15 s past the watermark.
    The result is each window's final emission."""
    kept = tagged_readings(spark, folder, grace_ms=GRACE_MS).where(~F.col("is_late"))
    return windows.tumbling_avg(kept, "sensor_id", "ts_ms", "temperature", WINDOW_MS).select(
        "sensor_id", "window_start", "window_end", "avg_temperature", "row_count"
    )


def emit_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """On-time row counts of windows the final watermark has closed."""
    src = readings(spark, folder)
    final_wm = src.select(F.max("ts_ms") - F.lit(DELAY_MS + 1)).scalar()
    kept = tagged_readings(spark, folder).where(~F.col("is_late") & F.col("sensor_id").isNotNull())
    counts = windows.assign_window(kept, "ts_ms", WINDOW_MS).groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.where(F.col("window_end") - 1 <= final_wm)


def tumbling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor and window over all readings."""
    return windows.tumbling_avg(readings(spark, folder), "sensor_id", "ts_ms", "temperature", WINDOW_MS).select(
        "sensor_id", "window_start", "window_end", "avg_temperature", "row_count"
    )


def tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Level sum per sensor and window over all readings, with the event time
    of the window's first-arriving row."""
    return windows.tumbling_sum(readings(spark, folder), "sensor_id", "ts_ms", "level", WINDOW_MS, ARRIVAL).select(
        "sensor_id", "window_start", "window_end", "level_sum", "first_ts"
    )


def window_avg_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines ``<sensor> window: [<start>, <end>] temperature:<mean>``."""
    avgs = tumbling_avg(spark, folder)
    report = F.concat(
        F.col("sensor_id"), F.lit(" window: ["), F.col("window_start").cast("string"), F.lit(", "),
        F.col("window_end").cast("string"), F.lit("] temperature:"), plain_double_text(F.col("avg_temperature")),
    )
    return avgs.select("sensor_id", "window_start", "avg_temperature", report.alias("report"))


def late_rows_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Late and total readings per sensor and UTC day of event time."""
    tagged = tagged_readings(spark, folder).where(F.col("sensor_id").isNotNull())
    out = tagged.groupBy("sensor_id", utc_day(F.col("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("total_rows"))


def window_stats_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Median and spread of temperature per sensor and 5-second window, late rows included."""
    return windows.median_and_spread(readings(spark, folder), "sensor_id", "ts_ms", "temperature", 5000)


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def arrival_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per sensor, the row count and estimated 50/90/99/99.9th percentiles of
    arrival delay (arrival time in ms minus event time). Sketches merge
    map-side, so a sensor with a large share of rows is no hot spot."""
    src = readings(spark, folder).where(F.col("sensor_id").isNotNull())
    delay = (F.unix_millis("arrived_at") - F.col("ts_ms")).alias("delay_ms")
    q = F.percentile_approx(delay, QUANTILES, accuracy)
    out = src.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
    return out.select(
        "sensor_id", "row_count",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])],
    )


# Reference SQL (DuckDB) for the jobs whose result is fully determined.
# Each one reads the table ``readings`` and states the result directly.

_LATENESS_CTE = """
WITH marked AS (
  SELECT *,
         max(ts_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {delay} - 1 AS watermark,
         ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start
  FROM readings),
tagged AS (
  SELECT *, coalesce(window_start + 5000 - 1 + {grace} <= watermark, false) AS is_late FROM marked)
"""

BOUNDED_WATERMARK_SQL = """
SELECT seq, ts_ms,
       max(ts_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark
FROM readings
"""

KEYED_TUMBLING_WINDOW_SQL = """
SELECT seq, sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end
FROM readings
"""

LATE_READINGS_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + """
SELECT seq, sensor_id, ts_ms, temperature, level, arrived_at FROM tagged WHERE is_late
"""

ON_TIME_READINGS_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + """
SELECT seq, sensor_id, ts_ms FROM tagged WHERE NOT is_late
"""

ON_TIME_WINDOW_AVERAGES_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + """
SELECT sensor_id, window_start, window_start + 5000 AS window_end,
       avg(temperature) AS avg_temperature, count(*) AS row_count
FROM tagged
WHERE NOT is_late AND sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, window_start
"""

GRACE_WINDOW_AVERAGES_SQL = _LATENESS_CTE.format(delay=3000, grace=15000) + """
SELECT sensor_id, window_start, window_start + 5000 AS window_end,
       avg(temperature) AS avg_temperature, count(*) AS row_count
FROM tagged
WHERE NOT is_late AND sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, window_start
"""

CLOSED_WINDOW_COUNTS_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + """
SELECT sensor_id, window_start, window_start + 5000 AS window_end, count(*) AS row_count
FROM tagged
WHERE NOT is_late AND sensor_id IS NOT NULL
GROUP BY sensor_id, window_start
HAVING window_start + 5000 - 1 <= (SELECT max(ts_ms) - 3001 FROM readings)
"""

WINDOW_AVERAGES_SQL = """
SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
       avg(temperature) AS avg_temperature, count(*) AS row_count
FROM readings
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2, 3
"""

WINDOW_LEVEL_SUMS_SQL = """
SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
       sum(level)::BIGINT AS level_sum, arg_min(ts_ms, (arrived_at, seq)) AS first_ts
FROM readings
WHERE sensor_id IS NOT NULL AND level IS NOT NULL
GROUP BY 1, 2, 3
"""

LATE_SHARE_PER_SENSOR_DAY_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + """
SELECT sensor_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day,
       count(*) AS total_rows, count(*) FILTER (WHERE is_late) AS late_rows,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM tagged
WHERE sensor_id IS NOT NULL
GROUP BY 1, 2
"""

_REPORT_TEXT = """
  sensor_id || ' window: [' || window_start || ', ' || window_end || '] temperature:' ||
  CASE WHEN isnan(avg_temperature) THEN 'NaN'
       WHEN avg_temperature = 'infinity'::DOUBLE THEN 'Infinity'
       WHEN avg_temperature = '-infinity'::DOUBLE THEN '-Infinity'
       ELSE avg_temperature::VARCHAR END"""

WINDOW_REPORTS_SQL = """
SELECT sensor_id, window_start, avg_temperature,""" + _REPORT_TEXT + """ AS report
FROM (""" + WINDOW_AVERAGES_SQL + """)
"""

_WINDOW_STATS = """
SELECT sensor_id, window_start, window_start + 5000 AS window_end, count(*) AS row_count,
       CASE WHEN bool_or(temperature::VARCHAR = 'nan') THEN 'nan'::DOUBLE ELSE median(temperature) END AS median_temperature,
       CASE WHEN bool_or(temperature::VARCHAR = 'nan') THEN 'nan'::DOUBLE ELSE max(temperature) - min(temperature) END
         AS temperature_spread
"""

WINDOW_STATS_SQL = _WINDOW_STATS + """
FROM (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start FROM readings)
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2
"""

ON_TIME_WINDOW_STATS_SQL = _LATENESS_CTE.format(delay=3000, grace=0) + _WINDOW_STATS + """
FROM tagged WHERE NOT is_late AND sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2
"""
