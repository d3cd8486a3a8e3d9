"""A live table of order items, each with the current data of its order.

Items and orders are captured from one raw change feed into a keyed target each. An item's row is
put together when the table is read, so an order that changes later changes its items' rows
without any of them being written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import ntz_from_millis
from sluice.operators import cdc
from sluice.plans.cdc import RAW_MESSAGES_CTE
from sluice.session import fresh_dir
from sluice.sinks.loads import LoadTarget
from sluice.sources.tables import stream_table_file
from sluice.streaming.runner import label_prefix, run_foreach_batch

FIELDS = {
    "order": {"product_name": "string", "create_time": "bigint"},
    "order_item": {"order_id": "bigint", "qty": "bigint"},
}


def row_states(messages: DataFrame, table: str, db: str = "test") -> DataFrame:
    """What each change message of a table leaves of a row: its image, whether it is ``removed``,
    and the log position. A removed row keeps the image from before."""
    env = cdc.parse_envelopes(messages, distinct=False).where(cdc.is_change() & (F.col("db") == db) & (F.col("table_name") == table))
    op, ids = F.col("env.op"), {side: F.col(f"env.{side}")["id"].try_cast("bigint") for side in ("before", "after")}

    def state(side: str, removed: bool, when: Column) -> Column:
        image = [F.col(f"env.{side}")[name].try_cast(kind).alias(name) for name, kind in FIELDS[table].items()]
        return F.when(when & ids[side].isNotNull(), F.struct(ids[side].alias("id"), *image, F.lit(removed).alias("removed")))

    gone = (op == "d") | ((op == "u") & ~ids["before"].eqNullSafe(ids["after"]))
    # Snapshot reads come first, in the order of the feed.
    is_read = op == "r"
    position = [F.when(is_read, "").otherwise(F.col("env.source.file")).alias("file"),
                F.when(is_read, F.col("msg_offset")).otherwise(F.col("env.source.pos")).alias("pos"), F.col("env.source.row").alias("row_in_event")]
    states = F.array(state("before", True, gone), state("after", False, op != "d"))
    return env.select(*position, F.explode(states).alias("s")).where("s IS NOT NULL").select("s.*", *cdc.POSITION)


def follow_order_items(messages: DataFrame, folder: str, checkpoint: str, *, every_ms: int | None = None) -> dict[str, LoadTarget]:
    """Capture orders and their items from a live feed of raw change messages into ``folder``.

    Every micro-batch is one labelled load per table; started again, the job goes on from its
    saved position, and a load that was applied is not applied twice."""
    spark, prefix = messages.sparkSession, label_prefix(checkpoint)
    targets = order_item_targets(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for table, target in targets.items():
            target.load(row_states(batch, table), f"{prefix}-{batch_id}")

    run_foreach_batch(messages, handle, checkpoint, every_ms=every_ms)
    return targets


def order_item_targets(spark: SparkSession, folder: str) -> dict[str, LoadTarget]:
    position = "removed boolean, file string, pos bigint, row_in_event int"
    return {table: LoadTarget(spark, f"{folder}/{table}", ", ".join(["id bigint", *map(" ".join, fields.items()), position]))
            for table, fields in FIELDS.items()}


def items_with_orders(targets: dict[str, LoadTarget]) -> DataFrame:
    """Every item that has not been removed, with its order as it is now."""
    items = targets["order_item"].current().where("NOT removed").select(F.col("id").alias("item_id"), "order_id", "qty")
    orders = targets["order"].current().select(
        F.col("id").alias("order_id"), F.when(F.col("removed"), "removed").otherwise("present").alias("order_state"),
        "product_name", ntz_from_millis(F.col("create_time")).alias("create_time"))
    return items.join(orders, "order_id", "left").select(
        "item_id", "order_id", "qty", F.coalesce("order_state", F.lit("unknown")).alias("order_state"), "product_name", "create_time")


def live_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with the current data of their orders, from the raw change feed."""
    out, ck = fresh_dir(spark, "order-items"), fresh_dir(spark, "order-items-ck")
    return items_with_orders(follow_order_items(stream_table_file(spark, folder, "change_json"), out, ck))


ITEMS_WITH_ORDERS_SQL = RAW_MESSAGES_CTE + """,
m AS (SELECT *, (before->>'$.id')::BIGINT AS b, (after->>'$.id')::BIGINT AS a FROM c WHERE db = 'test' AND tbl IN ('order', 'order_item')),
s AS (
  SELECT *, b AS id, before AS image, true AS removed FROM m WHERE b IS NOT NULL AND (op = 'd' OR (op = 'u' AND a IS DISTINCT FROM b))
  UNION ALL
  SELECT *, a, after, false FROM m WHERE a IS NOT NULL AND op <> 'd'),
k AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY tbl, id ORDER BY op <> 'r' DESC, file DESC, pos DESC, row_in_event DESC, msg_offset DESC) = 1)
SELECT i.id AS item_id, (i.image->>'$.order_id')::BIGINT AS order_id, (i.image->>'$.qty')::BIGINT AS qty,
       CASE WHEN o.id IS NULL THEN 'unknown' WHEN o.removed THEN 'removed' ELSE 'present' END AS order_state,
       o.image->>'$.product_name' AS product_name, make_timestamp((o.image->>'$.create_time')::BIGINT * 1000) AS create_time
FROM k i LEFT JOIN k o ON o.tbl = 'order' AND o.id = (i.image->>'$.order_id')::BIGINT
WHERE i.tbl = 'order_item' AND NOT i.removed
"""
