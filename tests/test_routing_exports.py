"""Routing, labelled folders, JSON exports and user window code."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.routing import parity_tag
from sluice.plans import exports as X
from sluice.plans import routing as RT
from sluice.plans import user_code as U
from sluice.sinks.labelled import read_labelled, write_labelled
from tests.helpers import assert_matches_sql

CASES = [
    (RT.route_side_outputs, RT.PARITY_ROUTES_SQL, ["seq"]),
    (RT.level_parity_routing, RT.PARITY_OUTPUTS_SQL, ["seq"]),
    (RT.labelled_sink, RT.PARITY_LABELS_SQL, ["seq"]),
    (U.window_apply, U.WINDOW_STATS_SQL, ["sensor_id", "window_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, key=key)


def test_parity_of_zero_to_nine_and_negatives(spark):
    df = spark.createDataFrame([(v,) for v in list(range(10)) + [-3, -4, None]], "v int")
    got = {r.v: r.t for r in df.select("v", parity_tag(F.col("v")).alias("t")).collect()}
    assert [v for v in range(10) if got[v] == "even"] == [0, 2, 4, 6, 8]
    assert [v for v in range(10) if got[v] == "odd"] == [1, 3, 5, 7, 9]
    assert got[-3] == "odd" and got[-4] == "even" and got[None] == "main"


def test_rewriting_one_label_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "labelled")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "v int, label string")
    write_labelled(rows, path)
    write_labelled(spark.createDataFrame([(9, "b")], "v int, label string"), path)
    back = sorted((r.v, r.label) for r in read_labelled(spark, path, "v int, label string").collect())
    assert back == [(1, "a"), (9, "b")]
    assert {"label=a", "label=b"} <= set(os.listdir(path))


def test_json_array_batches_cover_every_row_once(spark, sf001):
    batches = X.json_array_batches(spark, sf001).collect()
    snap = spark.read.parquet(f"{sf001}/order_snapshot.parquet")
    n = snap.count()
    ids = []
    for b in batches:
        arr = json.loads(b.payload)
        assert 1 <= b.row_count <= 5 and len(arr) == b.row_count
        assert all(list(o) == ["__DORIS_DELETE_SIGN__", "id", "product_name", "create_time"] for o in arr)
        ids.extend(o["id"] for o in arr)
    assert sorted(ids) == sorted(r.id for r in snap.select("id").collect())
    assert len({b.batch_id for b in batches}) == len(batches) >= -(-n // 5)


def test_json_lines_round_trip(spark, odd):
    out = X.json_lines_export(spark, odd).collect()
    snap = {r.id: r for r in spark.read.parquet(f"{odd}/order_snapshot.parquet").collect()}
    assert len(out) == len(snap)
    for r in out:
        obj = json.loads(r.line)
        assert list(obj) == ["id", "product_name", "create_time"]
        src = snap[r.id]
        assert obj["product_name"] == src.product_name
        expected = None if src.create_time is None else src.create_time.strftime("%Y-%m-%d %H:%M:%S")
        assert obj["create_time"] == expected
