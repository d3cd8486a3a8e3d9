"""The live table of order items, however its feed is delivered."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import order_items as I
from sluice.sources.tables import stream_table
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_items_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(I.live_order_items(spark, path), path, I.ITEMS_WITH_ORDERS_SQL, key=["item_id"])


def test_an_item_follows_its_order_after_a_stop(spark, tmp_path):
    # Made-up messages: an item comes before its order, which then changes and is deleted.
    def message(table, op, before, after, pos):
        return json.dumps({"op": op, "before": before, "after": after, "source": {"db": "test", "table": table, "file": "f", "pos": pos, "row": 0}})

    first, second = ({"id": 7, "product_name": name, "create_time": 0} for name in ("tea", "Tea "))
    steps = [
        ([message("order_item", "c", None, {"id": 1, "order_id": 7, "qty": 3}, 1)], ("unknown", None)),
        ([message("order", "u", first, second, 3), message("order", "c", None, first, 2)], ("present", "Tea ")),
        ([message("order", "d", second, None, 4)], ("removed", "Tea ")),
    ]
    feed, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    os.makedirs(feed)
    for n, (messages, expected) in enumerate(steps):
        rows = spark.createDataFrame([(10 * n + i, m) for i, m in enumerate(messages)], "msg_offset bigint, value string")
        rows.withColumn("received_at", F.current_timestamp()).write.mode("append").parquet(feed)
        targets = I.follow_order_items(stream_table(spark, feed, "change_json"), out, ck)
        assert [(r.item_id, r.qty, r.order_state, r.product_name) for r in I.items_with_orders(targets).collect()] == [(1, 3, *expected)]
