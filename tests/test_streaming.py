"""Streaming jobs: restarts lose or repeat nothing, streams agree with the
batch jobs, and duplicates are dropped across micro-batches."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.plans import cdc as C
from sluice.plans import lines as L
from sluice.plans import readings as R
from sluice.plans import streams as S
from sluice.plans.user_code import STATISTICS_SCHEMA, median_and_spread_per_window
from sluice.sources.tables import SCHEMAS, read_table, stream_table
from sluice.streaming import jobs, live
from tests.helpers import assert_matches_sql


def _slices(spark, df, folder, name, order, n):
    """Write ``df`` as ``n`` files cut by ``order``, with increasing
    modification times, so a file stream takes them in that order."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("__r", F.ntile(n).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, n + 1):
        table = ranked.where(F.col("__r") == i).drop("__r").toArrow()
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_stream_restarts_without_loss_or_repeats(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    table = read_table(spark, sf0001, "water_lines")
    files = _slices(spark, table, str(tmp_path / "all"), "water_lines", ["received_at", "seq"], 4)
    os.makedirs(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        if i in (1, 3):
            jobs.copy_lines(stream_table(spark, src, "water_lines", max_files_per_trigger=1), out, ck)
    assert _same(spark.read.parquet(out).select("seq", "received_at", "line"), table)


def test_stream_routes_equal_batch_routes(spark, sf0001):
    assert _same(S.streaming_route_side_outputs(spark, sf0001), S.bounded_source(spark, sf0001))


def test_stream_ingest_equals_batch_ingest(spark, sf0001):
    assert _same(S.streaming_ingest_quarantine(spark, sf0001), L.ingest_water_levels(spark, sf0001))


def test_changelog_stream_drops_copies_across_batches(spark, odd, tmp_path):
    changes = read_table(spark, odd, "order_changes")
    src = str(tmp_path / "changes")
    # Each file holds every envelope once more, so copies arrive in different micro-batches.
    for i in range(2):
        path = os.path.join(src, f"order_changes-{i}.parquet")
        os.makedirs(src, exist_ok=True)
        pq.write_table(changes.toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.changelog_stream(stream_table(spark, src, "order_changes", max_files_per_trigger=1), out, ck)
    got = spark.read.parquet(out)
    expected = C.cdc_changelog_scan(spark, odd).where(F.col("file") != "")
    assert _same(got.select(*expected.columns), expected)


def test_captured_messages_count_once_however_late_a_copy_comes(spark, tmp_path):
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    os.makedirs(src)
    # Made-up messages: offset 1 comes again after messages that lie on another shelf of offsets.
    far = 3 * jobs.OFFSETS_PER_SHELF
    value = '{"op": "c", "source": {"db": "test", "table": "orders"}, "after": {"id": 1}}'
    for i, offsets in enumerate([[1, 2, 2], [far, far + 1], [1, far + 1, 3]]):
        frame = spark.createDataFrame([(o, None, value) for o in offsets], "msg_offset bigint, received_at timestamp, value string")
        path = os.path.join(src, f"{i}.parquet")
        pq.write_table(frame.toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i != 1:  # the second delivery waits for a restart
            jobs.capture_json(stream_table(spark, src, "change_json", max_files_per_trigger=1), out, ck, ["test"], ["test.orders"])
    found = spark.read.parquet(out).select("batch", "msg_offset").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (0, 2), (1, far), (1, far + 1), (2, 3)]


def test_streaming_delete_sign_equals_batch(spark, sf0001):
    assert _same(S.streaming_delete_sign_replication(spark, sf0001), C.cdc_delete_sign(spark, sf0001))


def test_replication_replay_changes_nothing(spark, sf0001, tmp_path):
    target, ck = str(tmp_path / "target"), str(tmp_path / "ck")
    first = C.replicate_orders(spark, sf0001, target_path=target, checkpoint=ck).current()
    snapshot_one = first.collect()
    again = C.replicate_orders(spark, sf0001, target_path=target, checkpoint=ck)
    assert sorted(again.current().collect()) == sorted(snapshot_one)
    assert _same(again.current().select(*C.TARGET_COLUMNS), C.cdc_upsert_sink(spark, sf0001))


def test_bin_log_capture_keeps_each_message_once(spark, sf0001):
    got = S.bin_log_json_capture(spark, sf0001)
    expected = C.cdc_table_filter(spark, sf0001).dropDuplicates(["msg_offset"])
    env = F.from_json("value", "op string")
    expected = expected.where(env["op"].isin("r", "c", "u", "d")).select("msg_offset", F.col("value").alias("json"))
    assert _same(got.select("msg_offset", "json"), expected)


def test_late_stream_equals_batch_over_arrival_ordered_batches(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "readings")
    src = str(tmp_path / "readings")
    _slices(spark, table, src, "readings", ["arrived_at", "seq"], 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.tag_late_per_batch(stream_table(spark, src, "readings", max_files_per_trigger=1), out, ck)
    got = jobs.batch_outputs(spark, out, "late", SCHEMAS["readings"])
    assert _same(got, R.late_side_output(spark, sf0001))


def apply_statistics(readings, out, ck):
    return live.apply_to_closed_windows(readings, median_and_spread_per_window, out, ck)


def read_statistics(spark, out):
    return live.window_results(spark, out, median_and_spread_per_window, STATISTICS_SCHEMA)


@pytest.mark.parametrize("table, order, job, read, sql", [
    ("water_lines", ["received_at", "seq"], live.monitor_levels, S.level_sums_and_alerts, S.LIVE_LEVEL_SUMS_AND_ALERTS_SQL),
    ("record_lines", ["received_at", "seq"], live.publish_revised_averages, live.revised_averages, S.REVISED_WINDOW_AVERAGES_SQL),
    ("readings", ["arrived_at", "seq"], apply_statistics, read_statistics, R.ON_TIME_WINDOW_STATS_SQL),
    ("code_lines", ["received_at", "seq"], jobs.summarize_codes, S.code_summaries, S.LIVE_CODE_SUMMARIES_SQL),
    ("readings", ["arrived_at", "seq"], live.match_rising_runs, live.rising_runs, S.LIVE_RISING_RUNS_SQL),
])
def test_live_jobs_do_not_depend_on_cuts_or_stops(spark, odd, tmp_path, table, order, job, read, sql):
    files = _slices(spark, read_table(spark, odd, table), str(tmp_path / "all"), table, order, 4)
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    os.makedirs(src)
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        if i in (0, 3):
            job(stream_table(spark, src, table, max_files_per_trigger=1), out, ck)
    assert_matches_sql(read(spark, out), odd, sql)


def test_user_code_on_a_live_stream(spark, odd):
    assert_matches_sql(S.streaming_window_apply(spark, odd), odd, R.ON_TIME_WINDOW_STATS_SQL)


def test_text_files_drop_or_fail_on_bad_lines(spark, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    # Made-up lines: one ends in a carriage return, one holds no number.
    (src / "a.txt").write_bytes(b"s1,1000,20.5\r\ns1,soon,20\ns2,2000,nan\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.ingest_text_files(spark, str(src), out, ck)
    assert sorted((r.sensor_id, r.ts_ms) for r in spark.read.parquet(out).collect()) == [("s1", 1000), ("s2", 2000)]
    (src / "b.txt").write_bytes(b"s3,3000,1\n")
    jobs.ingest_text_files(spark, str(src), out, ck)
    assert spark.read.parquet(out).count() == 3
    failed = tmp_path / "failed"
    with pytest.raises(Exception, match="bad_number"):
        jobs.ingest_text_files(spark, str(src), str(failed), str(tmp_path / "ck2"), on_error="fail")
    assert not list(failed.glob("_spark_metadata/0"))


def test_late_rows_between_batches(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    # The last reading of the first batch does not make the others of that batch late.
    for i, times in enumerate([[100_000, 1_000], [2_000, 97_000, 95_000]]):
        rows = spark.range(len(times)).selectExpr(f"id + {10 * i} AS seq", f"array({', '.join(map(str, times))})[id] AS ts_ms")
        df = rows.selectExpr("seq", "'s' AS sensor_id", "bigint(ts_ms) AS ts_ms", "1.0D AS temperature", "1 AS level",
                             "timestamp_seconds(seq) AS arrived_at")
        path = os.path.join(src, f"p{i}.parquet")
        pq.write_table(df.toArrow(), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.late_between_batches(stream_table(spark, src, "readings", max_files_per_trigger=1), out, ck)
    assert [r.ts_ms for r in jobs.batch_outputs(spark, out, "late", SCHEMAS["readings"]).collect()] == [2_000]


def test_replication_resumes_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    target, ck = str(tmp_path / "target"), str(tmp_path / "ck")
    load, calls = C.LoadTarget._write, []

    def stop_once(self, rows, folder):
        calls.append(folder)
        if len(calls) <= 4:  # the first try and its retries
            raise OSError("stopped for the test")
        load(self, rows, folder)

    monkeypatch.setattr(C.LoadTarget, "_write", stop_once)
    with pytest.raises(Exception, match="stopped for the test"):
        C.order_replication_batched_json(spark, sf0001, target, ck)
    got = C.order_replication_batched_json(spark, sf0001, target, ck)
    assert_matches_sql(got, sf0001, C.ORDER_LOADED_FROM_FEED_SQL)
    assert len(calls) == 5


@pytest.mark.parametrize("job", [S.streaming_tumbling_avg, S.restartable_window_aggregation])
def test_closed_windows_match_batch_windows(spark, sf0001, job):
    # The table arrives as one micro-batch, so no row is late and every window
    # the final watermark closed is emitted once with all of its rows.
    got = job(spark, sf0001)
    assert got.count() == got.select("sensor_id", "window_start").distinct().count()
    batch = R.tumbling_avg(spark, sf0001).select("sensor_id", "window_start", F.col("row_count").alias("n"))
    joined = got.join(batch, ["sensor_id", "window_start"])
    assert joined.count() == got.count()
    assert joined.where(F.col("row_count") != F.col("n")).count() == 0
    final = spark.read.parquet(f"{sf0001}/readings.parquet").agg(F.max("ts_ms")).first()[0] - 3000
    assert got.where(F.col("window_end") > final).count() == 0


def test_routing_and_quarantine_streams_resume_without_loss(spark, sf0001, tmp_path):
    readings_src, lines_src = str(tmp_path / "readings"), str(tmp_path / "lines")
    r_files = _slices(spark, read_table(spark, sf0001, "readings"), str(tmp_path / "r_all"), "readings",
                      ["arrived_at", "seq"], 3)
    l_files = _slices(spark, read_table(spark, sf0001, "water_lines"), str(tmp_path / "l_all"), "water_lines",
                      ["received_at", "seq"], 3)
    os.makedirs(readings_src)
    os.makedirs(lines_src)
    routes, routes_ck = str(tmp_path / "routes"), str(tmp_path / "routes_ck")
    parsed, bad, parse_ck = str(tmp_path / "parsed"), str(tmp_path / "bad"), str(tmp_path / "parse_ck")
    for stop in (1, 3):
        for f in r_files[:stop]:
            target = os.path.join(readings_src, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)
        for f in l_files[:stop]:
            target = os.path.join(lines_src, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)
        jobs.route_by_parity(stream_table(spark, readings_src, "readings", max_files_per_trigger=1), routes, routes_ck)
        jobs.parse_with_quarantine(stream_table(spark, lines_src, "water_lines", max_files_per_trigger=1),
                                   parsed, bad, parse_ck)
    got_routes = None
    for name in ("even", "odd", "main"):
        part = spark.read.parquet(f"{routes}/tag={name}").select("seq", F.lit(name).alias("tag"))
        got_routes = part if got_routes is None else got_routes.unionByName(part)
    assert _same(got_routes, S.bounded_source(spark, sf0001))
    assert _same(spark.read.parquet(parsed), L.ingest_water_levels(spark, sf0001))
    assert _same(spark.read.parquet(bad), L.ingest_quarantine_bad_lines(spark, sf0001))


def test_update_mode_final_emissions_equal_batch_averages(spark, sf0001):
    # One micro-batch holds the whole table, so nothing is late and the last
    # emission of every window averages all of its rows.
    got = S.streaming_allowed_lateness(spark, sf0001)
    expected = R.tumbling_avg(spark, sf0001)
    cols = ["sensor_id", "window_start", "window_end", "row_count"]
    assert _same(got.select(*cols), expected.select(*cols))
    joined = got.alias("g").join(expected.alias("e"), ["sensor_id", "window_start"])
    g, e = F.col("g.avg_temperature"), F.col("e.avg_temperature")
    # Spark's equality holds for NaN = NaN and for equal infinities.
    assert joined.where(~((g == e) | (F.abs(g - e) <= 1e-9))).count() == 0


def test_streaming_level_sums_match_batch_sums_of_closed_windows(spark, sf0001):
    got = S.streaming_tumbling_sum(spark, sf0001)
    batch = R.tumbling_sum(spark, sf0001)
    final = spark.read.parquet(f"{sf0001}/readings.parquet").agg(F.max("ts_ms")).first()[0] - 2000
    closed = batch.where(F.col("window_end") <= final)
    cols = ["sensor_id", "window_start", "window_end", "level_sum", "first_ts"]
    assert _same(got.select(*cols), closed.select(*cols))
