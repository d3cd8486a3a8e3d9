"""Window, watermark and lateness jobs over readings, against DuckDB reference
SQL at two scales and on the table copy with nulls and repeated rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sluice.operators import watermark as wm
from sluice.operators import windows
from sluice.plans import readings as R
from tests.helpers import assert_matches_sql, duck_frame

CASES = [
    (R.bounded_watermark, R.BOUNDED_WATERMARK_SQL, ["seq"]),
    (R.keyed_tumbling_window, R.KEYED_TUMBLING_WINDOW_SQL, ["seq"]),
    (R.late_side_output, R.LATE_READINGS_SQL, ["seq"]),
    (R.drop_late_rows, R.ON_TIME_READINGS_SQL, ["seq"]),
    (R.on_time_window_avg, R.ON_TIME_WINDOW_AVERAGES_SQL, ["sensor_id", "window_start"]),
    (R.allowed_lateness, R.GRACE_WINDOW_AVERAGES_SQL, ["sensor_id", "window_start"]),
    (R.emit_closed_windows, R.CLOSED_WINDOW_COUNTS_SQL, ["sensor_id", "window_start"]),
    (R.tumbling_avg, R.WINDOW_AVERAGES_SQL, ["sensor_id", "window_start"]),
    (R.tumbling_sum, R.WINDOW_LEVEL_SUMS_SQL, ["sensor_id", "window_start"]),
    (R.late_rows_per_sensor, R.LATE_SHARE_PER_SENSOR_DAY_SQL, ["sensor_id", "day"]),
    (R.window_stats_per_sensor, R.WINDOW_STATS_SQL, ["sensor_id", "window_start"]),
    (R.window_avg_report, R.WINDOW_REPORTS_SQL, ["sensor_id", "window_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key)


# The twelve out-of-order readings of the late-data example: one sensor,
# 5 s windows, 3 s delay, arriving one per second.
LATE_READINGS = [
    ("sensor01", 20.0, 0),
    ("sensor01", 20.0, 4000),
    ("sensor01", 22.0, 6800),
    ("sensor01", 23.0, 4900),
    ("sensor01", 22.0, 8001),
    ("sensor01", 22.0, 8100),
    ("sensor01", 25.0, 4950),
    ("sensor01", 22.0, 8200),
    ("sensor01", 22.0, 10001),
    ("sensor01", 22.0, 15001),
    ("sensor01", 25.0, 4988),
    ("sensor01", 22.0, 15120),
]


def _late_example(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, sensor, t, temperature, None, base + dt.timedelta(seconds=i))
        for i, (sensor, temperature, t) in enumerate(LATE_READINGS)
    ]
    return spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double, level int, arrived_at timestamp")


def test_late_example_rows_and_first_window(spark):
    tagged = wm.lateness(_late_example(spark), ["arrived_at", "seq"], "ts_ms", size_ms=5000, delay_ms=3000, buckets=3)
    late = sorted(r.seq for r in tagged.where("is_late").collect())
    assert late == [7, 11]
    avgs = windows.tumbling_avg(tagged.where(~F.col("is_late")), "sensor_id", "ts_ms", "temperature", 5000)
    got = {r.window_start: (r.avg_temperature, r.row_count) for r in avgs.collect()}
    assert got == {0: (21.0, 3), 5000: (22.0, 4), 10000: (22.0, 1), 15000: (22.0, 2)}


def test_grace_keeps_every_example_row(spark):
    tagged = wm.lateness(_late_example(spark), ["arrived_at", "seq"], "ts_ms", size_ms=5000, delay_ms=3000,
                         grace_ms=15000, buckets=2)
    assert tagged.where("is_late").count() == 0
    first = windows.tumbling_avg(tagged, "sensor_id", "ts_ms", "temperature", 5000).where("window_start = 0").first()
    assert first.row_count == 5
    assert first.avg_temperature == pytest.approx(22.6)


def test_watermark_independent_of_bucket_count(spark, sf001):
    src = R.readings(spark, sf001)
    a = wm.with_watermark(src, ["arrived_at", "seq"], "ts_ms", 3000, buckets=1).select("seq", "watermark")
    b = wm.with_watermark(src, ["arrived_at", "seq"], "ts_ms", 3000, buckets=97).select("seq", "watermark")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_report_text(spark, sf001):
    rep = R.window_avg_report(spark, sf001)
    row = rep.where(~F.isnan("avg_temperature")).first()
    assert row.report.startswith(f"{row.sensor_id} window: [{row.window_start}, {row.window_start + 5000}] temperature:")
    assert "." in row.report.rsplit(":", 1)[1]


def test_delay_quantile_ranks_within_bounds(spark, sf001):
    got = {r.sensor_id: r for r in R.arrival_delay_quantiles(spark, sf001).collect()}
    frame = duck_frame(sf001, """
        SELECT sensor_id, epoch_us(arrived_at) // 1000 - ts_ms AS d FROM readings WHERE sensor_id IS NOT NULL""")
    for sensor, grp in frame.groupby("sensor_id"):
        delays = sorted(grp["d"].tolist())
        n = len(delays)
        r = got[sensor]
        assert r.row_count == n
        for q, name in zip(R.QUANTILES, ["p50", "p90", "p99", "p999"]):
            target = math.ceil(q * n)
            tol = int(0.01 * n)
            value = getattr(r, name)
            lo = delays[max(0, target - 1 - tol)]
            hi = delays[min(n - 1, target - 1 + tol)]
            assert lo <= value <= hi, (sensor, name, value, lo, hi)
