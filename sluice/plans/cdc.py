"""Change-data jobs over the order snapshot and change log, and over the raw
JSON change feed of several databases.

Order jobs read ``order_snapshot`` (the table when capture started) and
``order_changes`` (one envelope per row, log position ``(source_file,
source_pos, source_row)``). Raw-feed jobs read ``change_json`` (one JSON
envelope per message, ``msg_offset`` unique per message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import ntz_from_millis
from sluice.operators import cdc
from sluice.session import fresh_dir
from sluice.sinks.loads import LoadTarget
from sluice.sources.tables import SCHEMAS, read_table, stream_table_file
from sluice.streaming.runner import label_prefix, run_foreach_batch

AS_OF_MS = 1772625600000  # 2026-03-04 12:00:00 UTC
TARGET_SCHEMA = (
    "id bigint, product_name string, create_time timestamp_ntz, delete_sign int, "
    "file string, pos bigint, row_in_event int"
)
TARGET_COLUMNS = ["id", "product_name", "create_time"]


def order_feed(spark: SparkSession, folder: str, changes: DataFrame | None = None, distinct: bool = True
               ) -> DataFrame:
    """Snapshot and change log as one feed. Jobs that reduce each key to its
    latest change pass ``distinct=False``: a copy of an envelope has the same
    position, so it cannot change the result, and skipping the deduplication
    saves a shuffle of the whole log."""
    snapshot = read_table(spark, folder, "order_snapshot")
    changes = changes if changes is not None else read_table(spark, folder, "order_changes")
    return cdc.order_feed(snapshot, changes, distinct)


# ------------------------------------------------------------ changelog views


def cdc_snapshot_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as ``r`` envelopes, then each distinct change, as JSON."""
    return cdc.envelope_json(order_feed(spark, folder))


def cdc_changelog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed changelog rows (+I, -U, +U, -D) with their log positions."""
    rows = cdc.changelog_rows(order_feed(spark, folder))
    return rows.select(*cdc.POSITION, "kind", "id", "product_name", "create_time")


INSERT_SELECT_STATEMENT = """
SELECT file, pos, row_in_event, kind, id, product_name, create_time, 0 AS delete_sign
FROM order_changelog
"""


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog rows projected onto the target's columns plus a literal
    delete sign 0, keeping kind and position: the changelog is registered as
    a view and the projection is a SQL statement over it."""
    cdc_changelog_scan(spark, folder).createOrReplaceTempView("order_changelog")
    return spark.sql(INSERT_SELECT_STATEMENT)


# -------------------------------------------------------------- keyed states


def cdc_upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Latest image per key ever seen; source deletes are not applied."""
    state = cdc.as_typed_target(cdc.upsert_state(order_feed(spark, folder, distinct=False)))
    return state.select(*TARGET_COLUMNS)


def cdc_delete_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Latest image per key with deletes applied through a delete sign. The
    state, with sign and last log position per key, is written as a table;
    the visible rows are those with sign 0."""
    state = cdc.as_typed_target(cdc.delete_sign_state(order_feed(spark, folder, distinct=False)))
    path = fresh_dir(spark, "order-delete-sign")
    state.write.parquet(path)
    stored = spark.read.schema(state.schema).parquet(path)
    return stored.where(F.col("delete_sign") == 0).select(*TARGET_COLUMNS)


def cdc_table_as_of(spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """The table as it stood at commit time ``as_of_ms``: snapshot plus the
    changes committed by then, deletes applied."""
    changes = read_table(spark, folder, "order_changes").where(F.col("ts_ms") <= F.lit(as_of_ms))
    state = cdc.as_typed_target(cdc.delete_sign_state(order_feed(spark, folder, changes, distinct=False)))
    return state.where(F.col("delete_sign") == 0).select(*TARGET_COLUMNS)


def cdc_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's last change, enough to rebuild the table over the snapshot."""
    out = cdc.compacted_log(order_feed(spark, folder, distinct=False))
    return out.select("id", "op", "file", "pos", "row_in_event", "product_name", "create_time")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order, with the time it became valid and the time it ended."""
    busy = cdc.busy_keys(order_feed(spark, folder, distinct=False))
    return cdc.as_typed_target(cdc.versions(order_feed(spark, folder), busy))


def stale_warehouse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a replica without deletes still shows although the source removed them."""
    return cdc.as_typed_target(cdc.removed_keys(order_feed(spark, folder, distinct=False)))


# ------------------------------------------------------------ replication


def upsert_load_rows(feed: DataFrame) -> DataFrame:
    """Load rows for a target to which source deletes are not applied."""
    return cdc.as_typed_target(cdc.kept_images(cdc.effects(feed))).withColumn("delete_sign", F.lit(0))


def delete_sign_load_rows(feed: DataFrame) -> DataFrame:
    """Load rows carrying a delete sign: 1 for deletes and moved-away keys."""
    eff = cdc.effects(feed).withColumn("delete_sign", F.when(F.col("kind") == cdc.SET, 0).otherwise(1))
    return cdc.as_typed_target(eff)


def replicate_orders(
    spark: SparkSession,
    folder: str,
    *,
    fmt: str = "parquet",
    batch_rows: int = 5,
    deletes: bool = False,
    every_ms: int | None = 1000,
    follow: bool = False,
    target_path: str | None = None,
    checkpoint: str | None = None,
) -> LoadTarget:
    """Load the snapshot, then stream the change log into the target, one
    labelled load per micro-batch. Labels are ``<prefix>-<batch id>`` with a
    prefix fixed by the checkpoint folder, so a micro-batch replayed after a
    restart finds its label committed and is skipped. Positions are saved every
    ``every_ms``; the stream is drained unless it is to ``follow`` its source."""
    to_rows = delete_sign_load_rows if deletes else upsert_load_rows
    target = LoadTarget(spark, target_path or fresh_dir(spark, "ods_order"), TARGET_SCHEMA, fmt=fmt,
                        batch_rows=batch_rows)
    checkpoint = checkpoint or fresh_dir(spark, "ods_order-checkpoint")
    prefix = label_prefix(checkpoint)
    snapshot = read_table(spark, folder, "order_snapshot")
    target.load(to_rows(cdc.snapshot_feed(snapshot)), f"{prefix}-snapshot")

    def handle(batch: DataFrame, batch_id: int) -> None:
        target.load(to_rows(cdc.change_feed(batch, distinct=False)), f"{prefix}-{batch_id}")

    run_foreach_batch(stream_table_file(spark, folder, "order_changes"), handle, checkpoint, every_ms=every_ms,
                      follow=follow)
    return target


def order_replication_delete_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Replication into ``ods_order`` with a delete-sign column that is always
    0 (deletes not applied), loaded in JSON arrays of at most 3 rows."""
    target = replicate_orders(spark, folder, fmt="json_arrays", batch_rows=3, every_ms=500)
    return target.current().select(*TARGET_COLUMNS, "delete_sign")


def order_replication_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Replication into ``ods_order`` through labelled JSON-lines loads."""
    return replicate_orders(spark, folder, fmt="json_lines").current().select(*TARGET_COLUMNS)


def restartable_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous replication from the change stream; the result after the
    stream is drained. Restarting from the same checkpoint resumes where it
    stopped and replayed micro-batches are skipped by label."""
    return replicate_orders(spark, folder).current().select(*TARGET_COLUMNS)


def idempotent_load(spark: SparkSession, folder: str, batch_changes: int = 1_000_000) -> DataFrame:
    """Replication in successive labelled batches of about ``batch_changes`` log rows, in log
    order. The log is cut in one pass; replaying a batch changes nothing."""
    changes = read_table(spark, folder, "order_changes")
    target = LoadTarget(spark, fresh_dir(spark, "ods_order"), TARGET_SCHEMA)
    prefix = label_prefix(target.path)
    snapshot = read_table(spark, folder, "order_snapshot")
    target.load(upsert_load_rows(cdc.snapshot_feed(snapshot)), f"{prefix}-0")
    batches = max(2, -(-changes.count() // batch_changes))
    cut = fresh_dir(spark, "order-log-batches")
    ordered = changes.repartitionByRange(batches, "source_file", "source_pos", "source_row")
    ordered.withColumn("batch", F.spark_partition_id()).write.partitionBy("batch").parquet(cut)
    by_batch = spark.read.schema(f"{SCHEMAS['order_changes']}, batch int").parquet(cut)
    for n in range(batches):
        part = by_batch.where(F.col("batch") == n)
        target.load(upsert_load_rows(cdc.change_feed(part, distinct=False)), f"{prefix}-{n + 1}")
    # A replayed batch is recognised by its label and skipped.
    target.load(upsert_load_rows(cdc.snapshot_feed(snapshot)), f"{prefix}-0")
    return target.current().select(*TARGET_COLUMNS)


def incremental_cdc_merge(spark: SparkSession, folder: str, target_path: str | None = None) -> DataFrame:
    """Merge the change log into the target one log file at a time.

    The log is split by file in one pass; each file is then one labelled load, committed
    in log order. A run on the same target skips files that were merged, and repeats those
    whose load had not been committed when an earlier run stopped."""
    target = LoadTarget(spark, target_path or fresh_dir(spark, "order-merge"), TARGET_SCHEMA)
    target.load(upsert_load_rows(cdc.snapshot_feed(read_table(spark, folder, "order_snapshot"))), "snapshot")
    changes = read_table(spark, folder, "order_changes")
    split = fresh_dir(spark, "order-log-files")
    changes.repartition("source_file", F.pmod(F.col("source_pos"), F.lit(8))).write.partitionBy("source_file").parquet(split)
    by_file = spark.read.schema(changes.schema).parquet(split)
    # The log files, in log order; one row per file name.
    names = {f"log-{r.source_file}": r.source_file for r in by_file.select("source_file").distinct().orderBy("source_file").collect()}

    def changes_in_file(label: str) -> DataFrame:
        return upsert_load_rows(cdc.change_feed(by_file.where(F.col("source_file") == names[label]), distinct=False))

    target.load_series(list(names), changes_in_file)
    return target.current().select(*TARGET_COLUMNS)


# --------------------------------------------------------------- raw feed


def cdc_table_filter(spark: SparkSession, folder: str, databases=("test",), tables=("test.bin_log",)) -> DataFrame:
    """Raw messages of the listed databases and tables, unchanged, repeats included."""
    raw = read_table(spark, folder, "change_json")
    env = F.from_json(F.col("value"), cdc.ROUTING_SCHEMA)
    keep = cdc.capture_filter(list(databases), list(tables), env["source"]["db"], env["source"]["table"])
    return raw.where(F.coalesce(keep, F.lit(False))).select("msg_offset", "value", "received_at")


def _bin_log_changes(spark: SparkSession, folder: str) -> DataFrame:
    # One table's messages are picked before copies are dropped, so the rest is never shuffled.
    env = cdc.parse_envelopes(read_table(spark, folder, "change_json"), distinct=False)
    wanted = env.where(cdc.is_change() & (F.col("db") == "test") & (F.col("table_name") == "bin_log"))
    return wanted.drop("value").dropDuplicates(["msg_offset"])


PRICE_TYPE = "decimal(4,0)"


def cdc_decode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One typed load row per captured bin_log change: the after image (the
    before image for deletes), price as an exact decimal from its string, and
    the commit time as a timestamp."""
    rows = _bin_log_changes(spark, folder)
    image = cdc.load_image()
    return rows.select(
        "msg_offset", F.col("env.op").alias("op"), image["id"].try_cast("bigint").alias("id"),
        image["price"].try_cast(PRICE_TYPE).alias("price"), F.timestamp_millis(F.col("env.ts_ms")).alias("ts"),
    )


def bin_log_changelog_view(spark: SparkSession, folder: str) -> DataFrame:
    """test.bin_log as changelog rows: +I, -U/+U and -D, with positions."""
    rows = _bin_log_changes(spark, folder)
    op = F.col("env.op")

    def row(kind: str, side: str, when) -> F.Column:
        img = F.col(f"env.{side}")
        return F.when(when, F.struct(F.lit(kind).alias("kind"), img["id"].try_cast("bigint").alias("id"),
                                     img["price"].try_cast(PRICE_TYPE).alias("price")))

    arr = F.array(row("-U", "before", op == "u"), row("-D", "before", op == "d"), row("+U", "after", op == "u"),
                  row("+I", "after", op.isin("r", "c")))
    out = rows.select(
        "msg_offset", F.col("env.source.file").alias("file"), F.col("env.source.pos").alias("pos"),
        F.col("env.source.row").alias("row_in_event"), F.explode(arr).alias("e"),
    ).where(F.col("e").isNotNull())
    return out.select("msg_offset", "e.kind", "file", "pos", "row_in_event", "e.id", "e.price")


RAW_IMAGE_SCHEMA = (
    "before string, after string, source struct<db:string, table:string, file:string, pos:bigint, row:int>, "
    "op string"
)


def multi_table_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Every (database, table) in the feed replicated into its own keyed
    target: per key the image of its last change (deletes keep their before
    image), as the JSON object written in the message."""
    # One parse per message: images come back as their JSON text.
    raw = read_table(spark, folder, "change_json")
    env = raw.withColumn("env", F.from_json(F.col("value"), RAW_IMAGE_SCHEMA)).where(cdc.is_change())
    env = env.withColumn("db", F.col("env.source.db")).withColumn("table_name", F.col("env.source.table"))
    is_delete = F.col("env.op") == "d"
    image = F.when(is_delete, F.col("env.before")).otherwise(F.col("env.after"))
    key = F.get_json_object(image, "$.id").try_cast("bigint")
    order = F.struct(
        (F.col("env.op") != "r").alias("is_change"), F.col("env.source.file"), F.col("env.source.pos"),
        F.col("env.source.row"), F.col("msg_offset"),
    )
    keyed = env.select("db", "table_name", key.alias("id"), image.alias("image"), order.alias("o")).where(
        F.col("id").isNotNull())
    return keyed.groupBy("db", "table_name", "id").agg(F.max_by("image", "o").alias("image"))


def order_load_rows_from_json(batch: DataFrame) -> DataFrame:
    """Captured test.order messages to load rows (delete sign 0): the after
    image, or the before image for deletes; snapshot reads sort first."""
    env = cdc.parse_envelopes(batch, distinct=False).where(
        cdc.is_change() & cdc.capture_filter(["test"], ["test.order"], F.col("db"), F.col("table_name")))
    img = cdc.load_image()
    return env.select(
        img["id"].try_cast("bigint").alias("id"), img["product_name"].alias("product_name"),
        ntz_from_millis(img["create_time"].try_cast("bigint")).alias("create_time"), F.lit(0).alias("delete_sign"),
        F.when(F.col("env.op") == "r", F.lit("")).otherwise(F.col("env.source.file")).alias("file"),
        F.col("env.source.pos").alias("pos"), F.col("env.source.row").alias("row_in_event"),
    ).where(F.col("id").isNotNull())


def order_replication_batched_json(spark: SparkSession, folder: str, target_path: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Capture test.order from the raw feed and load it in JSON arrays of at
    most five rows, retrying failed loads; the result is each key's last
    loaded image. Run again on the same target and checkpoint, it resumes."""
    target = LoadTarget(spark, target_path or fresh_dir(spark, "ods_order"), TARGET_SCHEMA, fmt="json_arrays",
                        batch_rows=5)
    checkpoint = checkpoint or fresh_dir(spark, "ods_order-checkpoint")
    prefix = label_prefix(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        target.load(order_load_rows_from_json(batch), f"{prefix}-{batch_id}")

    run_foreach_batch(stream_table_file(spark, folder, "change_json"), handle, checkpoint, every_ms=1000,
                      follow=False)
    return target.current().select(*TARGET_COLUMNS, "delete_sign")


# Reference SQL (DuckDB) for the order and raw-feed jobs.

_ORDER_EFFECTS_CTE = """
WITH ch AS (SELECT DISTINCT * FROM order_changes),
feed AS (
  SELECT '' AS file, 0::BIGINT AS pos, 0 AS row_in_event, 'r' AS op, NULL::BIGINT AS ts_ms,
         NULL::BIGINT AS before_id, NULL::VARCHAR AS before_product_name, NULL::BIGINT AS before_create_time,
         id AS after_id, product_name AS after_product_name, epoch_ms(create_time) AS after_create_time
  FROM order_snapshot
  UNION ALL
  SELECT source_file, source_pos, source_row, op, ts_ms, before_id, before_product_name, before_create_time,
         after_id, after_product_name, after_create_time
  FROM ch WHERE ts_ms <= {as_of}),
eff AS (
  SELECT after_id AS id, after_product_name AS product_name, after_create_time AS create_time, 'set' AS kind,
         op, file, pos, row_in_event, ts_ms, after_id FROM feed WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT before_id, before_product_name, before_create_time, 'delete', op, file, pos, row_in_event, ts_ms, after_id
  FROM feed WHERE op = 'd'
  UNION ALL
  SELECT before_id, before_product_name, before_create_time, 'moved_from', op, file, pos, row_in_event, ts_ms, after_id
  FROM feed WHERE op = 'u' AND before_id IS DISTINCT FROM after_id)
"""

_ALL_CHANGES = "9223372036854775807"

UPSERT_TARGET_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """
SELECT id, product_name, make_timestamp(create_time * 1000) AS create_time
FROM eff WHERE kind <> 'delete' OR id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kind = 'delete', CASE kind WHEN 'delete' THEN '' ELSE file END DESC, pos DESC,
                           row_in_event DESC) = 1
"""

UPSERT_TARGET_WITH_SIGN_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """
SELECT id, product_name, make_timestamp(create_time * 1000) AS create_time, 0 AS delete_sign
FROM eff WHERE kind <> 'delete' OR id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kind = 'delete', CASE kind WHEN 'delete' THEN '' ELSE file END DESC, pos DESC,
                           row_in_event DESC) = 1
"""

_VISIBLE_TAIL = """
SELECT id, product_name, make_timestamp(create_time * 1000) AS create_time FROM (
  SELECT * FROM eff
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, pos DESC, row_in_event DESC) = 1)
WHERE kind = 'set'
"""

DELETE_SIGN_TARGET_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + _VISIBLE_TAIL

TABLE_AS_OF_SQL = _ORDER_EFFECTS_CTE.format(as_of=AS_OF_MS) + _VISIBLE_TAIL

REMOVED_ORDERS_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """
SELECT id, CASE kind WHEN 'delete' THEN 'deleted' ELSE 'rekeyed' END AS reason,
       CASE kind WHEN 'moved_from' THEN after_id END AS new_id, ts_ms AS removed_at, product_name,
       make_timestamp(create_time * 1000) AS create_time
FROM (
  SELECT * FROM eff WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, pos DESC, row_in_event DESC) = 1)
WHERE kind <> 'set'
"""

ORDER_VERSIONS_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """,
e AS (
  SELECT *, lag(kind) OVER w AS last_kind, lag(product_name) OVER w AS last_name, lag(create_time) OVER w AS last_time
  FROM eff WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY file, pos, row_in_event)),
k AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY file, pos, row_in_event) AS valid_to FROM e
  WHERE kind <> 'set' OR last_kind IS DISTINCT FROM 'set' OR last_name IS DISTINCT FROM product_name
     OR last_time IS DISTINCT FROM create_time)
SELECT id, file, pos, row_in_event, product_name, make_timestamp(create_time * 1000) AS create_time,
       ts_ms AS valid_from, valid_to
FROM k WHERE kind = 'set'
"""

COMPACTED_LOG_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """
SELECT id, CASE WHEN kind = 'set' THEN op ELSE 'd' END AS op, file, pos, row_in_event, product_name, create_time
FROM eff WHERE op <> 'r'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, pos DESC, row_in_event DESC) = 1
"""

CHANGELOG_ROWS_SQL = _ORDER_EFFECTS_CTE.format(as_of=_ALL_CHANGES) + """,
rows AS (
  SELECT file, pos, row_in_event, CASE WHEN before_id IS DISTINCT FROM after_id THEN '-D' ELSE '-U' END AS kind,
         before_id AS id, before_product_name AS product_name, before_create_time AS create_time
  FROM feed WHERE op = 'u'
  UNION ALL
  SELECT file, pos, row_in_event, '-D', before_id, before_product_name, before_create_time FROM feed WHERE op = 'd'
  UNION ALL
  SELECT file, pos, row_in_event,
         CASE WHEN op = 'u' AND before_id IS NOT DISTINCT FROM after_id THEN '+U' ELSE '+I' END,
         after_id, after_product_name, after_create_time
  FROM feed WHERE op IN ('r', 'c', 'u'))
SELECT file, pos, row_in_event, kind, id, product_name, make_timestamp(create_time * 1000) AS create_time FROM rows
"""

INSERT_SELECT_ROWS_SQL = """
SELECT *, 0 AS delete_sign FROM (""" + CHANGELOG_ROWS_SQL + """)
"""

RAW_MESSAGES_CTE = """
WITH raw AS (SELECT DISTINCT msg_offset, value FROM change_json),
j AS (
  SELECT msg_offset, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM raw),
e AS (
  SELECT msg_offset, value, doc->>'$.op' AS op, doc->>'$.source.db' AS db, doc->>'$.source.table' AS tbl,
         doc->>'$.source.file' AS file, (doc->>'$.source.pos')::BIGINT AS pos, (doc->>'$.source.row')::INT AS row_in_event,
         (doc->>'$.ts_ms')::BIGINT AS ts_ms, doc->'$.before' AS before, doc->'$.after' AS after
  FROM j),
c AS (SELECT * FROM e WHERE op IN ('r', 'c', 'u', 'd') AND db IS NOT NULL AND tbl IS NOT NULL)
"""

BIN_LOG_FILTERED_SQL = """
SELECT msg_offset, value, received_at FROM change_json
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND value->>'$.source.db' = 'test' AND value->>'$.source.table' = 'bin_log'
"""

BIN_LOG_LOAD_ROWS_SQL = RAW_MESSAGES_CTE + """
SELECT msg_offset, op,
       (CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id')::BIGINT AS id,
       TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END ->> '$.price' AS DECIMAL(4, 0)) AS price,
       make_timestamp(ts_ms * 1000) AS ts
FROM c WHERE db = 'test' AND tbl = 'bin_log'
"""

BIN_LOG_CHANGELOG_SQL = RAW_MESSAGES_CTE + """,
b AS (SELECT * FROM c WHERE db = 'test' AND tbl = 'bin_log')
SELECT msg_offset, '+I' AS kind, file, pos, row_in_event, (after->>'$.id')::BIGINT AS id,
       TRY_CAST(after->>'$.price' AS DECIMAL(4, 0)) AS price FROM b WHERE op IN ('r', 'c')
UNION ALL
SELECT msg_offset, '-U', file, pos, row_in_event, (before->>'$.id')::BIGINT,
       TRY_CAST(before->>'$.price' AS DECIMAL(4, 0)) FROM b WHERE op = 'u'
UNION ALL
SELECT msg_offset, '+U', file, pos, row_in_event, (after->>'$.id')::BIGINT,
       TRY_CAST(after->>'$.price' AS DECIMAL(4, 0)) FROM b WHERE op = 'u'
UNION ALL
SELECT msg_offset, '-D', file, pos, row_in_event, (before->>'$.id')::BIGINT,
       TRY_CAST(before->>'$.price' AS DECIMAL(4, 0)) FROM b WHERE op = 'd'
"""

LATEST_IMAGE_PER_TABLE_KEY_SQL = RAW_MESSAGES_CTE + """,
k AS (
  SELECT db, tbl AS table_name,
         (CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id')::BIGINT AS id,
         CASE WHEN op = 'd' THEN before ELSE after END AS image,
         op <> 'r' AS is_change, file, pos, row_in_event, msg_offset
  FROM c)
SELECT db, table_name, id, image::VARCHAR AS image FROM k WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db, table_name, id
                           ORDER BY is_change DESC, file DESC, pos DESC, row_in_event DESC, msg_offset DESC) = 1
"""

ORDER_LOADED_FROM_FEED_SQL = RAW_MESSAGES_CTE + """,
k AS (
  SELECT (CASE WHEN op = 'd' THEN before ELSE after END ->> '$.id')::BIGINT AS id,
         CASE WHEN op = 'd' THEN before ELSE after END ->> '$.product_name' AS product_name,
         make_timestamp((CASE WHEN op = 'd' THEN before ELSE after END ->> '$.create_time')::BIGINT * 1000)
           AS create_time,
         CASE WHEN op = 'r' THEN '' ELSE file END AS f, pos, row_in_event
  FROM c WHERE db = 'test' AND tbl = 'order')
SELECT id, product_name, create_time, 0 AS delete_sign FROM k WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY f DESC, pos DESC, row_in_event DESC) = 1
"""
