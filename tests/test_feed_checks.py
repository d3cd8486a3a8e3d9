"""Reports on faulty feeds against reference SQL, and the laws they keep."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.plans import feed_checks as K
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job, sql, key", [
    (K.fast_clock_losses, K.FAST_CLOCK_LOSSES_SQL, ["seq"]),
    (K.lost_change_report, K.LOST_CHANGES_SQL, ["msg_offset"]),
    (K.captured_table_schemas, K.CAPTURED_COLUMNS_SQL, ["db", "table_name", "column_name"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key)


def change(op, before, after, pos):
    source = {"db": "d", "table": "t", "file": "f", "pos": pos, "row": 0}
    return json.dumps({"op": op, "before": before, "after": after, "source": source})


def write_feed(spark, folder, messages):
    rows = spark.createDataFrame(list(enumerate(messages)), "msg_offset bigint, value string")
    rows.withColumn("received_at", F.current_timestamp()).write.parquet(f"{folder}/change_json.parquet")
    return str(folder)


def test_a_complete_feed_has_lost_nothing_and_a_gap_shows(spark, tmp_path):
    # Made-up changes of one row: layout differs between messages, content does not.
    one, two = {"id": 1, "v": "a", "n": None}, {"n": None, "v": "b", "id": 1}
    complete = [change("c", None, one, 1), change("u", {"v": "a", "n": None, "id": 1}, two, 2), change("d", two, None, 3), change("c", None, one, 4)]
    assert K.lost_change_report(spark, write_feed(spark, tmp_path / "all", complete)).count() == 0
    gaps = K.lost_change_report(spark, write_feed(spark, tmp_path / "gap", [complete[0], complete[2], complete[3], complete[3].replace('"pos": 4', '"pos": 5')]))
    assert sorted((r.msg_offset, r.problem, r.previous_offset) for r in gaps.collect()) == [(1, "different", 0), (3, "present", 2)]


def test_types_are_told_by_how_values_are_written(spark, tmp_path):
    row = {"id": 10**25, "v": [1], "w": {"x": 1}, "b": True, "f": 1.0, "s": "12é"}
    found = K.captured_table_schemas(spark, write_feed(spark, tmp_path / "f", [change("c", None, row, 1), change("c", None, {"f": 1, "s": None}, 2)]))
    types = {r.column_name: (r.types, r.null_count, r.longest_text) for r in found.collect()}
    assert types == {"id": (["integer"], 0, None), "v": (["array"], 0, None), "w": (["object"], 0, None), "b": (["boolean"], 0, None),
                     "f": (["fraction", "integer"], 0, None), "s": (["string"], 1, 4)}
