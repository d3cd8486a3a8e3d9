"""Pattern and alert jobs against DuckDB reference SQL, the hand-checked
examples, and chunk-size independence of the keyed sequence operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from sluice.operators import alerts, patterns, sequence
from sluice.plans import sequences as S
from sluice.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql

CASES = [
    (S.non_decreasing_flag, S.NON_DECREASING_FLAGS_SQL, ["seq"], None),
    (S.pattern_times, S.PATTERN_MATCH_SEQS_SQL, ["first_seq"], None),
    (S.pattern_select, S.PATTERN_MATCH_SPANS_SQL, ["first_seq"], ["sensor_id", "first_seq", "span_ms"]),
    (S.level_timer_alert, S.TOGGLE_ALERTS_SQL, ["sensor_id", "armed_at"], None),
    (S.level_timer_alert_no_drop, S.NO_DROP_ALERTS_SQL, ["sensor_id", "armed_at"], None),
    (S.temperature_rise_matches, S.RECORD_RISING_RUNS_SQL, ["first_seq"], None),
    (S.keyed_level_changes, S.LEVEL_CHANGES_SQL, ["seq", "tag"], None),
    (S.alerts_and_sums, S.READING_SUMS_AND_ALERTS_SQL, ["output", "sensor_id", "window_start", "armed_at"], None),
    (S.water_level_sums_with_alerts, S.WATER_LINE_SUMS_AND_ALERTS_SQL,
     ["output", "sensor_id", "window_start", "armed_at"], None),
]


@pytest.mark.parametrize("job,sql,key,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key, cols):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key, columns=cols)


def _series(spark, key, temps, times=None):
    times = times or [i * 1000 for i in range(len(temps))]
    rows = [(i + 1, key, t, float(v)) for i, (v, t) in enumerate(zip(temps, times))]
    return spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double")


@pytest.mark.parametrize("chunk_ms", [1, 2000, 3_600_000])
def test_pattern_examples(spark, chunk_ms):
    order = ["ts_ms", "seq"]
    a = patterns.non_decreasing_flag(_series(spark, "s", [20, 19, 31, 31, 32], [0, 1000, 1010, 1020, 1030]),
                                     "sensor_id", order, "temperature", chunk_ms=chunk_ms)
    m = patterns.pattern_matches(a, "sensor_id", order, ["seq"], chunk_ms=chunk_ms)
    assert [r.seqs for r in m.collect()] == [[3, 4, 5]]
    b = patterns.non_decreasing_flag(_series(spark, "s", [1, 2, 3, 0, 4, 5]), "sensor_id", order, "temperature",
                                     chunk_ms=chunk_ms)
    m = patterns.pattern_matches(b, "sensor_id", order, ["seq"], chunk_ms=chunk_ms)
    assert sorted(r.seqs for r in m.collect()) == [[2, 3, 5], [3, 5, 6]]
    runs = patterns.rising_runs(_series(spark, "s", [1, 2, 3, 0, 4, 5]), "sensor_id", order, "temperature",
                                ["seq", "temperature"], chunk_ms=chunk_ms)
    assert sorted((r.seqs, r.temperatures) for r in runs.collect()) == [
        ([2, 3, 5], [2.0, 3.0, 4.0]), ([3, 5, 6], [3.0, 4.0, 5.0])]


def test_nan_never_qualifies(spark):
    df = _series(spark, "s", [1.0, float("nan"), 2.0, 3.0])
    got = {r.seq: r.qualifies for r in patterns.non_decreasing_flag(df, "sensor_id", ["ts_ms", "seq"],
                                                                    "temperature").collect()}
    assert got == {1: False, 2: False, 3: False, 4: True}


def _levels(spark):
    # Three made-up sensors: a rise then a higher rise, a rise then a fall,
    # and a flat level.
    rows = [
        ("up", 1000, 1), ("up", 4000, 2),
        ("down", 1000, 5), ("down", 4000, 3),
        ("flat", 1000, 7), ("flat", 4000, 7), ("flat", 30000, 7),
    ]
    data = [(i + 1, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, sensor_id string, ts_ms bigint, level int")


@pytest.mark.parametrize("chunk_ms", [1000, 3_600_000])
def test_alert_examples(spark, chunk_ms):
    df = _levels(spark)
    end = F.lit(30000).cast("bigint")
    order = ["ts_ms", "seq"]
    toggle = {(r.sensor_id, r.fired_at) for r in alerts.toggle_alerts(
        df, "sensor_id", order, "level", hold_ms=10000, clock_end=end, chunk_ms=chunk_ms).collect()}
    assert toggle == {("down", 11000), ("flat", 11000)}
    nodrop = {(r.sensor_id, r.fired_at) for r in alerts.no_drop_alerts(
        df, "sensor_id", order, "level", hold_ms=10000, clock_end=end, chunk_ms=chunk_ms).collect()}
    assert nodrop == {("up", 11000), ("flat", 11000)}


def test_neighbours_independent_of_chunk_size(spark, sf001):
    src = spark.read.parquet(f"{sf001}/readings.parquet").where("sensor_id IS NOT NULL").select(
        "seq", "sensor_id", "ts_ms", "level")
    order = ["ts_ms", "seq"]
    w = Window.partitionBy("sensor_id").orderBy(*order)
    expected = src.select("seq", F.lag("level", 1).over(w).alias("p1"), F.lag("level", 2).over(w).alias("p2"),
                          F.lead("level", 1).over(w).alias("n1"), F.lead("level", 2).over(w).alias("n2"))
    for chunk in (1, 7_000, 600_000):
        got = sequence.neighbours(src, ["sensor_id"], order, ["level"], back=2, ahead=2, chunk_ms=chunk).select(
            "seq", F.col("prev1_level").alias("p1"), F.col("prev2_level").alias("p2"),
            F.col("next1_level").alias("n1"), F.col("next2_level").alias("n2"))
        assert got.count() == src.count()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_count_independent_of_chunk_size(spark, sf001):
    src = spark.read.parquet(f"{sf001}/readings.parquet").where("sensor_id IS NOT NULL AND level IS NOT NULL")
    flag = F.col("level") % 3 == 0
    w = Window.partitionBy("sensor_id").orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, 0)
    expected = src.select("seq", F.sum(F.when(flag, 1).otherwise(0)).over(w).cast("bigint").alias("n"))
    got = sequence.running_count(src, ["sensor_id"], ["ts_ms", "seq"], flag, "n", chunk_ms=5_000).select("seq", "n")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_time_origin(spark):
    # Event times at the epoch and before it are chunked by floor, not truncation.
    df = _series(spark, "s", [1, 2, 3], [-1, 0, 1])
    got = patterns.non_decreasing_flag(df, "sensor_id", ["ts_ms", "seq"], "temperature", chunk_ms=1)
    assert sorted((r.seq, r.qualifies) for r in got.collect()) == [(1, False), (2, True), (3, True)]
    assert dt.datetime.fromtimestamp(0, dt.timezone.utc).year == 1970


def test_small_chunks_match_reference_sql(spark, sf001):
    # Five-minute chunks put many chunk edges inside every sensor's readings.
    src = spark.read.parquet(f"{sf001}/readings.parquet")
    order = ["ts_ms", "seq"]
    end = src.select(F.max("ts_ms")).scalar()
    temps = src.where("sensor_id IS NOT NULL AND temperature IS NOT NULL")
    runs = patterns.rising_runs(temps, "sensor_id", order, "temperature", ["seq"], chunk_ms=300_000).select(
        "sensor_id", F.col("seqs")[0].alias("first_seq"), "seqs")
    assert_matches_sql(runs, sf001, S.PATTERN_MATCH_SEQS_SQL, key=["first_seq"])
    toggle = alerts.toggle_alerts(src, "sensor_id", order, "level", hold_ms=10000, clock_end=end, chunk_ms=300_000)
    assert_matches_sql(toggle, sf001, S.TOGGLE_ALERTS_SQL, key=["sensor_id", "armed_at"])
    nodrop = alerts.no_drop_alerts(src, "sensor_id", order, "level", hold_ms=10000, clock_end=end, chunk_ms=300_000)
    assert_matches_sql(nodrop, sf001, S.NO_DROP_ALERTS_SQL, key=["sensor_id", "armed_at"])


def test_bad_lines_move_neither_watermark_nor_clock(spark, tmp_path):
    # Made-up lines; the bad ones claim a far later time.
    lines = ["a,100,1", "a,900,x", "b,900", "a,101,2", ",,", "a,99999999999999999999,3", "a,102,2"]
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["water_lines"]).write.parquet(str(tmp_path / "water_lines.parquet"))
    got = [tuple(r) for r in S.water_level_sums_with_alerts(spark, str(tmp_path)).collect()]
    assert got == [("main", "a", 100000, 105000, 5, 100000, None, None)]
