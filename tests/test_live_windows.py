"""What live windows and timers publish in each micro-batch, and what they keep."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.operators import alerts
from sluice.plans.user_code import median_and_spread_per_window
from sluice.sources.tables import SCHEMAS, stream_table
from sluice.streaming import live
from tests.test_readings_windows import LATE_READINGS

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def deliver(spark, folder, table, deliveries):
    """One file, so one micro-batch, per delivery; rows are numbered in arrival order, one per second."""
    os.makedirs(folder)
    seq = 0
    for i, rows in enumerate(deliveries):
        numbered = [(seq + n, START + dt.timedelta(seconds=seq + n), row) for n, row in enumerate(rows)]
        seq += len(rows)
        if table == "readings":
            frame = spark.createDataFrame([(n, s, t, v, None, at) for n, at, (s, v, t) in numbered], SCHEMAS[table])
        else:
            frame = spark.createDataFrame(numbered, SCHEMAS[table])
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(frame.toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return stream_table(spark, folder, table, max_files_per_trigger=1)


def published(spark, out, name, schema, columns):
    """Rows of an output by the micro-batch that wrote them."""
    rows = spark.read.schema(f"{schema}, batch int, label string").option("basePath", out).parquet(f"{out}/batch=*")
    found = {}
    for row in rows.where(f"label = '{name}'").select("batch", *columns).collect():
        found.setdefault(row.batch, []).append(tuple(row)[1:])
    return {batch: sorted(values) for batch, values in found.items()}


def test_a_result_at_closing_one_per_late_change_and_none_after_the_grace(spark, tmp_path):
    lines = [f"{sensor}\t{temperature}\t{ms}" for sensor, temperature, ms in LATE_READINGS]
    # The watermark passes the first window's grace period with a reading at 25 s; then two more come for it.
    deliveries = [lines[:5], lines[5:7], lines[7:], ["sensor01\t22\t25000"], ["sensor01\t99\t4000", "other\t1\t4000"]]
    out = str(tmp_path / "out")
    live.publish_revised_averages(deliver(spark, str(tmp_path / "in"), "record_lines", deliveries), out, str(tmp_path / "ck"))
    results = published(spark, out, "results", live.REVISIONS, ["window_start", "revision", "avg_temperature", "row_count"])
    first = [(batch, r, round(avg, 6), n) for batch, rows in sorted(results.items()) for start, r, avg, n in rows if start == 0]
    assert first == [(0, 0, 21.0, 3), (1, 1, 22.0, 4), (2, 2, 22.6, 5)]
    late = published(spark, out, "late", "line string", ["line"])
    assert late == {4: [("other\t1\t4000",), ("sensor01\t99\t4000",)]}
    kept = {r.window_start for r in live.carried(spark, out, "averages", live.OPEN_AVERAGES).collect()}
    assert 0 not in kept and 25000 in kept


def test_user_code_gets_a_window_once_and_its_rows_leave(spark, tmp_path):
    deliveries = [[("a", 1.0, 0), ("a", 3.0, 1000)], [("a", 8.0, 2000), ("b", 5.0, 9000)], [("b", 6.0, 20000)]]
    out, calls = str(tmp_path / "out"), []

    def code(rows):
        calls.append(sorted((r.sensor_id, r.ts_ms) for r in rows.collect()))
        return median_and_spread_per_window(rows)

    live.apply_to_closed_windows(deliver(spark, str(tmp_path / "in"), "readings", deliveries), code, out, str(tmp_path / "ck"))
    assert calls == [[], [("a", 0), ("a", 1000), ("a", 2000)], [("b", 9000)]]
    assert [r.ts_ms for r in live.carried(spark, out, "readings", live.HELD_READINGS).collect()] == [20000]


def test_alerts_are_raised_during_the_stream(spark, tmp_path):
    # One line per second: the rise of "a" at second 0 is due at second 10, that of "b" is cancelled at second 2.
    lines = ["a,1,5", "b,1,5", "b,2,6"] + [f"c,{3 + n},1" for n in range(12)]
    deliveries = [lines[:8], lines[8:12], lines[12:]]
    out = str(tmp_path / "out")
    live.monitor_levels(deliver(spark, str(tmp_path / "in"), "water_lines", deliveries), out, str(tmp_path / "ck"))
    raised = published(spark, out, "alerts", live.RISE_ALERTS, ["sensor_id"])
    assert raised == {1: [("a",)], 2: [("c",)]}
    assert live.carried(spark, out, "levels", live.HELD_LEVELS).count() == 4  # two for "b", whose rises are even


def test_runs_are_matched_across_deliveries_in_event_time(spark, tmp_path):
    # Values 1, 2, 3, 0, 4, 5 at seconds 0 to 5, delivered out of order; "b" only moves the watermark on.
    deliveries = [[("a", 3.0, 2000), ("a", 1.0, 0), ("a", 2.0, 1000), ("a", 0.0, 3000)], [("b", 9.0, 6500)],
                  [("a", 5.0, 5000), ("a", 4.0, 4000), ("a", 7.0, 1500)], [("b", 8.0, 60000)]]
    out = str(tmp_path / "out")
    live.match_rising_runs(deliver(spark, str(tmp_path / "in"), "readings", deliveries), out, str(tmp_path / "ck"))
    assert published(spark, out, "matches", live.RISING_RUNS, ["seqs"]) == {3: [([0, 6, 5],), ([2, 0, 6],)]}
    held = live.carried(spark, out, "readings", live.HELD_TEMPERATURES).where("sensor_id = 'a'")
    assert sorted(r.ts_ms for r in held.collect()) == [4000, 5000]


def test_level_changes_are_found_once_for_alerts_and_state(spark, tmp_path):
    # Made-up levels: rows without a sensor or level count for nothing, and one row comes twice.
    rows = [("a", 0, 0, 1), ("a", 5, 1, 3), ("a", 5, 1, 3), ("a", 30, 2, 9), ("b", 7, 3, 4), (None, 8, 4, 5), ("b", 9, 5, None), ("c", 60, 6, 1)]
    levels = spark.createDataFrame(rows, live.HELD_LEVELS)
    order = ["clock_us", "seq"]
    changes = alerts.with_changes(levels, "sensor_id", order, "level", chunk_ms=20)
    assert alerts.with_changes(changes, "sensor_id", order, "level", chunk_ms=20) is changes

    def found(table):
        raised = alerts.toggle_alerts(table, "sensor_id", order, "level", hold_ms=10, clock_end=F.lit(60), chunk_ms=20)
        return sorted(map(tuple, raised.collect())), sorted(map(tuple, alerts.toggle_state(table, "sensor_id", order, "level", 20).collect()))

    assert found(changes) == found(levels)
    assert found(changes)[0] == [("a", 30, 40), ("b", 7, 17)]

    live.monitor_levels(deliver(spark, str(tmp_path / "in"), "water_lines", [["a,1,5"], ["a,9,6"]]), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()  # what a micro-batch shared is released
