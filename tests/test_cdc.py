"""Change-data jobs against DuckDB reference SQL, the hand-checked bin_log
changelog, and the laws that tie the jobs together."""

import json
import random
import threading

import pytest
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.plans import cdc as C
from sluice.sinks.loads import LoadTarget
from sluice.sources.tables import read_table
from tests.helpers import assert_matches_sql

CASES = [
    (C.cdc_upsert_sink, C.UPSERT_TARGET_SQL, ["id"]),
    (C.cdc_delete_sign, C.DELETE_SIGN_TARGET_SQL, ["id"]),
    (C.cdc_table_as_of, C.TABLE_AS_OF_SQL, ["id"]),
    (C.cdc_log_compaction, C.COMPACTED_LOG_SQL, ["id"]),
    (C.cdc_changelog_scan, C.CHANGELOG_ROWS_SQL, None),
    (C.insert_select, C.INSERT_SELECT_ROWS_SQL, None),
    (C.cdc_table_filter, C.BIN_LOG_FILTERED_SQL, None),
    (C.cdc_decode_rows, C.BIN_LOG_LOAD_ROWS_SQL, ["msg_offset"]),
    (C.bin_log_changelog_view, C.BIN_LOG_CHANGELOG_SQL, ["msg_offset", "kind"]),
    (C.multi_table_replication, C.LATEST_IMAGE_PER_TABLE_KEY_SQL, ["db", "table_name", "id"]),
    (C.order_replication_batched_json, C.ORDER_LOADED_FROM_FEED_SQL, ["id"]),
    (C.order_replication_delete_sign, C.UPSERT_TARGET_WITH_SIGN_SQL, ["id"]),
    (C.order_replication_json_lines, C.UPSERT_TARGET_SQL, ["id"]),
    (C.restartable_replication, C.UPSERT_TARGET_SQL, ["id"]),
    (C.idempotent_load, C.UPSERT_TARGET_SQL, ["id"]),
    (C.incremental_cdc_merge, C.UPSERT_TARGET_SQL, ["id"]),
    (C.order_history, C.ORDER_VERSIONS_SQL, ["id", "file", "pos", "row_in_event"]),
    (C.stale_warehouse_orders, C.REMOVED_ORDERS_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key)


def test_envelopes_round_trip(spark, sf001):
    env = C.cdc_snapshot_and_log(spark, sf001)
    feed = C.order_feed(spark, sf001)
    assert env.count() == feed.count()
    sample = {(r.file, r.pos, r.row_in_event, r.id): r for r in env.where("op = 'u'").limit(50).collect()}
    for (file, pos, row, _), r in sample.items():
        doc = json.loads(r.json)
        assert set(doc) == {"before", "after", "op", "ts_ms", "source"}
        assert (doc["source"]["file"], doc["source"]["pos"], doc["source"]["row"]) == (file, pos, row)
        assert set(doc["after"]) == {"id", "product_name", "create_time"}
    snap = json.loads(env.where("op = 'r'").first().json)
    assert snap["before"] is None and snap["ts_ms"] is None and snap["source"]["file"] == ""


def test_compaction_rebuilds_delete_sign_table(spark, sf001):
    snap = spark.read.parquet(f"{sf001}/order_snapshot.parquet")
    last = C.cdc_log_compaction(spark, sf001)
    kept_snapshot = snap.join(last, "id", "left_anti")
    from sluice.functions.timefmt import ntz_from_millis
    rebuilt = kept_snapshot.unionByName(
        last.where("op <> 'd'").select("id", "product_name", ntz_from_millis(F.col("create_time")).alias("create_time")))
    target = C.cdc_delete_sign(spark, sf001)
    assert rebuilt.exceptAll(target).count() == 0 and target.exceptAll(rebuilt).count() == 0


def test_replaying_changelog_gives_delete_sign_table(spark, sf001):
    rows = C.cdc_changelog_scan(spark, sf001)
    # Replaying +I/+U as inserts and -U/-D as removals, in order, leaves the last
    # insert of every key whose last row is an insertion.
    ordered = rows.withColumn("rank", F.when(F.col("kind").isin("-U", "-D"), 0).otherwise(1))
    last = ordered.groupBy("id").agg(F.max_by(F.struct("kind", "product_name", "create_time"),
                                              F.struct("file", "pos", "row_in_event", "rank")).alias("l"))
    visible = last.where(F.col("l.kind").isin("+I", "+U")).select("id", "l.product_name", "l.create_time")
    target = C.cdc_delete_sign(spark, sf001)
    assert visible.exceptAll(target).count() == 0 and target.exceptAll(visible).count() == 0


def _bin_log_changes(spark):
    # A made-up four-change log of a two-column table: snapshot read, insert,
    # update and delete.
    rows = [
        ("f", 1, 0, "r", None, None, 1, "10"),
        ("f", 2, 0, "c", None, None, 2, "20"),
        ("f", 3, 0, "u", 1, "10", 1, "11"),
        ("f", 4, 0, "d", 2, "20", None, None),
    ]
    return spark.createDataFrame(rows, "file string, pos bigint, row_in_event int, op string, before_id bigint, "
                                       "before_product_name string, after_id bigint, after_product_name string").select(
        "*", F.lit(None).cast("bigint").alias("ts_ms"), F.lit(None).cast("bigint").alias("before_create_time"),
        F.lit(None).cast("bigint").alias("after_create_time"))


def test_small_changelog_by_hand(spark):
    feed = _bin_log_changes(spark)
    kinds = [r.kind for r in cdc.changelog_rows(feed).orderBy("pos", "rank").collect()]
    assert kinds == ["+I", "+I", "-U", "+U", "-D"]
    upsert = {r.id: r.product_name for r in cdc.upsert_state(feed).collect()}
    assert upsert == {1: "11", 2: "20"}
    signed = {r.id: r.product_name for r in cdc.delete_sign_state(feed).where("delete_sign = 0").collect()}
    assert signed == {1: "11"}


@pytest.mark.parametrize("fmt", ["parquet", "json_lines", "json_arrays"])
def test_load_target_replays_and_compaction(spark, sf0001, tmp_path, fmt):
    from sluice.sinks.loads import LoadTarget

    feed = C.order_feed(spark, sf0001)
    rows = C.upsert_load_rows(feed)
    half = rows.where(F.col("pos") % 2 == 0)
    other = rows.where(F.col("pos") % 2 == 1)
    target = LoadTarget(spark, str(tmp_path / "t"), C.TARGET_SCHEMA, fmt=fmt, batch_rows=3)
    assert target.load(half, "a") and target.load(other, "b")
    assert not target.load(other, "b")
    expected = C.cdc_upsert_sink(spark, sf0001)
    got = target.current().select(*C.TARGET_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    target.compact()
    # A late replay of an old load under a new label changes nothing.
    target.load(half, "c")
    got = target.current().select(*C.TARGET_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert target._live_labels()[0].startswith("compact-")


def test_a_key_seen_only_in_a_delete_keeps_the_image_before_it(spark, odd):
    changes = read_table(spark, odd, "order_changes")
    seen = read_table(spark, odd, "order_snapshot").select("id").union(changes.select("after_id")).union(changes.where("op = 'u'").select("before_id"))
    gone = changes.where("op = 'd' AND before_id IS NOT NULL").join(seen.toDF("before_id"), "before_id", "left_anti")
    expected = {(r.before_id, r.before_product_name) for r in gone.collect()}
    kept = C.cdc_upsert_sink(spark, odd)
    assert expected and expected <= {(r.id, r.product_name) for r in kept.collect()}


def test_stored_json_lines_hold_the_columns_of_the_table(spark, sf0001, tmp_path):
    target = C.replicate_orders(spark, sf0001, fmt="json_lines", target_path=str(tmp_path / "t"))
    lines = [r.value for r in spark.read.text(f"{target.path}/load=*/objects").collect()]
    assert lines and all(list(json.loads(line)) == C.TARGET_COLUMNS for line in lines)


@pytest.mark.parametrize("fmt", ["parquet", "json_lines"])
def test_many_loads_leave_few_to_read(spark, tmp_path, fmt):
    target = LoadTarget(spark, str(tmp_path / "t"), C.TARGET_SCHEMA, fmt=fmt, max_loads=4)
    for n in range(12):
        rows = spark.range(2).selectExpr("id", f"'v{n}' AS product_name", "timestamp_ntz'2026-03-01' AS create_time",
                                         "0 AS delete_sign", "'log' AS file", f"{n}L AS pos", "0 AS row_in_event")
        target.load(rows, f"batch-{n}")
        assert len(target._live_labels()) <= 4
    again = LoadTarget(spark, target.path, C.TARGET_SCHEMA, fmt=fmt)
    assert not again.load(rows, "batch-3") and [r.product_name for r in again.current().collect()] == ["v11", "v11"]


def _one_key(spark, n):
    return spark.range(1).selectExpr("id", f"'v{n}' AS product_name", "timestamp_ntz'2026-03-01' AS create_time",
                                     "0 AS delete_sign", "'log' AS file", f"{n}L AS pos", "0 AS row_in_event")


def test_loads_are_folded_without_rewriting_the_first_each_time(spark, tmp_path):
    target = LoadTarget(spark, str(tmp_path / "t"), C.TARGET_SCHEMA, max_loads=3)
    target.load(_one_key(spark, 0).withColumn("id", F.lit(7)), "snapshot")
    for n in range(1, 12):
        target.load(_one_key(spark, n), f"batch-{n}")
        live = LoadTarget(spark, target.path, C.TARGET_SCHEMA)._live_labels()
        assert live[0] == "snapshot" and len(live) <= 3
        assert {r.id: r.product_name for r in target.current().collect()} == {7: "v0", 0: f"v{n}"}


def test_a_series_writes_loads_together_and_commits_them_in_order(spark, tmp_path):
    target = LoadTarget(spark, str(tmp_path / "t"), C.TARGET_SCHEMA)
    both, broken = threading.Barrier(2, timeout=60), {"3"}

    def rows(label):
        if label in broken:
            raise ValueError("made-up fault")
        if label in ("1", "2"):
            both.wait()  # passes only while the other load is under way too
        return _one_key(spark, int(label))

    with pytest.raises(ValueError):
        target.load_series(["1", "2", "3", "4"], rows)
    assert [c.label for c in target._commits()] == ["1", "2"]
    broken.clear()
    target.load_series(["1", "2", "3", "4"], rows)
    assert [c.label for c in target._commits()] == ["1", "2", "3", "4"]
    assert [r.product_name for r in target.current().collect()] == ["v4"]


def test_merge_survives_a_stop_between_write_and_commit(spark, odd, tmp_path, monkeypatch):
    path = str(tmp_path / "merge")
    commit = LoadTarget._commit

    def stop_at_first_log_file(self, label, base=False):
        if label.startswith("log-"):
            raise KeyboardInterrupt
        commit(self, label, base)

    monkeypatch.setattr(LoadTarget, "_commit", stop_at_first_log_file)
    with pytest.raises(KeyboardInterrupt):
        C.incremental_cdc_merge(spark, odd, target_path=path)
    monkeypatch.setattr(LoadTarget, "_commit", commit)
    expected = C.cdc_upsert_sink(spark, odd)
    for _ in range(2):  # the rerun finishes the merge, one more changes nothing
        merged = C.incremental_cdc_merge(spark, odd, target_path=path)
        assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_a_text_key_does_not_stop_replication(spark, tmp_path):
    # Made-up messages: one table has a text key.
    def message(n, key):
        return json.dumps({"before": None, "after": {"id": key}, "op": "c", "ts_ms": 1,
                           "source": {"db": "crm", "table": "t", "file": "f", "pos": n, "row": 0}})

    rows = [(1, message(1, "u-7")), (2, message(2, 8))]
    feed = spark.createDataFrame(rows, "msg_offset bigint, value string").withColumn("received_at", F.current_timestamp())
    feed.write.parquet(str(tmp_path / "change_json.parquet"))
    assert [r.id for r in C.multi_table_replication(spark, str(tmp_path)).collect()] == [8]


def _made_up_log(spark):
    """Five orders over two log files, made up for the test. Order 1 changes all the time, takes its number
    from order 2 once and is deleted and inserted again; some changes have no number or repeat the last image."""
    rng = random.Random(5)
    rows, at = [("", 0, 0, "r", None, None, None, None, k, "n0", 0) for k in (1, 2, 3)], 0
    for i in range(600):
        at += rng.choice([10, 1 << 24])
        place = (f"log.{1 + i // 300}", at, i % 2)
        key, name = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, None]), rng.choice(["a", "b", None])
        op = rng.choice("cuuuud")
        before = (None, None, None) if op == "c" else (rng.choice([key, key, key, 2]), "old", 5)
        after = (None, None, None) if op == "d" else (key, name, rng.choice([5, None]))
        rows.append((*place, op, 1000 + i, *before, *after))
    return rows, spark.createDataFrame(rows, "file string, pos bigint, row_in_event int, op string, ts_ms bigint, before_id bigint, "
                                       "before_product_name string, before_create_time bigint, after_id bigint, "
                                       "after_product_name string, after_create_time bigint")


def _replayed_versions(rows):
    done, still_open = [], {}

    def end(key, at):
        if key in still_open:
            done.append((*still_open.pop(key), at))

    for file, pos, row, op, ts, before_id, _, _, after_id, name, created in sorted(rows, key=lambda r: r[:3]):
        if op == "d" or (op == "u" and before_id != after_id):
            end(before_id, ts)
        if op != "d" and after_id is not None and still_open.get(after_id, ())[4:6] != (name, created):
            end(after_id, ts)
            still_open[after_id] = (after_id, file, pos, row, name, created, ts)
    return sorted([*done, *((*v, None) for v in still_open.values())], key=str)


@pytest.mark.parametrize("busy", [[], [1], [1, 2, 9]])
def test_versions_are_the_same_whichever_orders_are_busy(spark, busy):
    rows, feed = _made_up_log(spark)
    got = [tuple(r) for r in cdc.versions(feed, busy).collect()]
    assert sorted(got, key=str) == _replayed_versions(rows)


def test_busy_orders_are_found_by_their_changes(spark, monkeypatch):
    _, feed = _made_up_log(spark)
    assert cdc.busy_keys(feed) == []  # few changes, however uneven
    monkeypatch.setattr(cdc, "FEW_CHANGES", 100)
    assert cdc.busy_keys(feed) == [1]
    assert cdc.busy_keys(feed.limit(0)) == []
