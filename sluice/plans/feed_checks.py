"""Reports on what is wrong with the feeds: clocks that run ahead, lost changes, drifting columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import window_start
from sluice.operators import watermark as wm
from sluice.operators.cdc import CHANGE_OPS, LOG_CHUNK_BITS
from sluice.operators.sequence import CHUNK, with_previous
from sluice.plans.cdc import RAW_MESSAGES_CTE
from sluice.plans.readings import ARRIVAL, DELAY_MS, WINDOW_MS, readings


def fast_clock_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose fast clocks pushed the shared watermark ahead, and how many punctual rows
    were dropped as late because of them.

    A reading is ahead when its time is later than its arrival. Each lost row is put down to
    the reading that had set the watermark it met, the first to arrive if several had that time.
    """
    arrived = F.unix_micros("arrived_at")
    is_ahead = F.col("ts_ms") > F.floor(arrived / 1000)
    # Of equal times the first to arrive is the greatest mark.
    mark = F.struct("ts_ms", (-arrived).alias("arrived"), (-F.col("seq")).alias("seq"), "sensor_id")
    rows = readings(spark, folder).select("seq", "sensor_id", "ts_ms", "arrived_at", mark.alias("mark"),
                                          F.when(~is_ahead, F.col("ts_ms")).alias("punctual_ms"))
    seen = wm.prefix_max(wm.prefix_max(rows, ARRIVAL, "mark", "cause"), ARRIVAL, "punctual_ms", "punctual_max")
    last = F.try_add(window_start(F.col("ts_ms"), WINDOW_MS), F.lit(WINDOW_MS - 1).cast("bigint"))

    def late(latest: Column) -> Column:
        return F.coalesce(last <= latest - F.lit(DELAY_MS + 1), F.lit(False))

    lost = seen.where(late(F.col("cause.ts_ms")) & ~late(F.col("punctual_max")))
    found = lost.groupBy("cause").agg(F.count(F.lit(1)).alias("lost_rows"), F.countDistinct("sensor_id").alias("lost_sensors"))
    return found.select((-F.col("cause.seq")).alias("seq"), "cause.sensor_id", "cause.ts_ms",
                        (F.col("cause.ts_ms") - F.floor(-F.col("cause.arrived") / 1000)).alias("ahead_ms"), "lost_rows", "lost_sensors")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages as JSON values (``doc``), with where they come from. Copies are still there."""
    raw = spark.read.parquet(f"{folder}/change_json.parquet").select("msg_offset", F.try_parse_json("value").alias("doc"))

    def field(path: str, kind: str) -> Column:
        return F.try_variant_get("doc", f"$.{path}", kind)

    found = raw.select("msg_offset", "doc", field("op", "string").alias("op"), field("source.db", "string").alias("db"),
                       field("source.table", "string").alias("table_name"), field("source.file", "string").alias("file"),
                       field("source.pos", "bigint").alias("pos"), field("source.row", "int").alias("row_in_event"))
    return found.where(F.col("op").isin(*CHANGE_OPS) & F.col("db").isNotNull() & F.col("table_name").isNotNull())


LOG_ORDER = ["is_change", "file", "pos", "row_in_event", "msg_offset"]


def lost_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages that do not follow from the earlier ones, for every captured table.

    The image an update or delete starts from must be the one its key was left with, and an
    insert must find none. Images are compared as JSON values, whatever their layout. A key is
    followed through the log in chunks, so one that changes all the time is spread over tasks.
    """
    def side(name: str) -> list[Column]:
        image = F.to_json(F.try_variant_get("doc", f"$.{name}", "variant"))
        return [F.try_variant_get("doc", f"$.{name}.id", "bigint").alias(f"{name}_id"), image.alias(name)]

    rows = _messages(spark, folder).select("msg_offset", "db", "table_name", "op", (F.col("op") != "r").alias("is_change"), "file", "pos",
                                           "row_in_event", *side("before"), *side("after")).dropDuplicates(["msg_offset"])
    op, same = F.col("op"), F.col("before_id") == F.col("after_id")

    def touch(key: str, check: Column, left: Column, when: Column) -> Column:
        return F.when(when & F.col(key).isNotNull(), F.struct(F.col(key).alias("id"), check.alias("check"), left.alias("left")))

    touches = F.array(
        touch("before_id", F.lit("image"), F.when((op == "u") & same, F.col("after")), op.isin("u", "d")),
        touch("after_id", F.when(op == "c", "absence"), F.col("after"), op.isin("r", "c") | ((op == "u") & ~F.coalesce(same, F.lit(False)))),
    )
    touched = rows.select("msg_offset", "db", "table_name", *LOG_ORDER[:-1], "before", F.explode(touches).alias("t"))
    touched = touched.where("t IS NOT NULL").select("*", F.struct("db", "table_name", "t.id").alias("key"),
                                                    F.struct("t.left", "msg_offset").alias("state"))
    chunk = F.struct("is_change", "file", F.shiftright("pos", LOG_CHUNK_BITS).alias("part"))
    followed = with_previous(touched.withColumn(CHUNK, chunk), "key", LOG_ORDER, "state", "earlier")
    left = F.col("earlier.left")
    problem = F.when(F.col("t.check") == "absence", F.when(left.isNotNull(), "present")).when(
        F.col("t.check") == "image", F.when(left.isNull(), "missing").when(left != F.col("before"), "different"))
    return followed.withColumn("problem", problem).where("problem IS NOT NULL").select(
        "msg_offset", "db", "table_name", "t.id", "problem", F.col("earlier.msg_offset").alias("previous_offset"))


def captured_table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of every captured table, as its change messages show them: JSON types, nulls,
    the longest text, and the first and last message that has the column."""
    def members(name: str) -> Column:
        return F.coalesce(F.map_entries(F.try_variant_get("doc", f"$.{name}", "map<string,variant>")),
                          F.array().cast("array<struct<key:string,value:variant>>"))

    def described(member: Column) -> Column:
        value = member["value"]
        kind = F.schema_of_variant(value)
        # Whole numbers too long for 64 bits are decimals; shorter decimals were written with a fraction.
        whole = (kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
        named = (F.when(whole, "integer").when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "fraction").when(kind == "STRING", "string")
                 .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object"))
        text = F.when(kind == "STRING", F.octet_length(F.try_variant_get(value, "$", "string")))
        return F.struct(member["key"].alias("column_name"), named.alias("type"), text.alias("length"))

    # Described first, so that only names, types and lengths are shuffled to drop copies.
    found = _messages(spark, folder).select("msg_offset", "db", "table_name", F.transform(F.concat(members("before"), members("after")), described).alias("m"))
    values = found.dropDuplicates(["msg_offset"]).select("msg_offset", "db", "table_name", F.explode("m").alias("m")).select("*", "m.*")
    return values.groupBy("db", "table_name", "column_name").agg(
        F.sort_array(F.collect_set("type")).alias("types"), F.count(F.lit(1)).alias("value_count"), F.count_if(F.col("type").isNull()).alias("null_count"),
        F.max("length").cast("bigint").alias("longest_text"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))


# Reference SQL (DuckDB).

FAST_CLOCK_LOSSES_SQL = """
WITH r AS (
  SELECT *, epoch_us(arrived_at) // 1000 AS arrived_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 4999 AS last FROM readings),
w AS (
  SELECT *, max(ts_ms) OVER a AS latest, max(CASE WHEN ts_ms <= arrived_ms THEN ts_ms END) OVER a AS punctual
  FROM r WINDOW a AS (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
lost AS (
  SELECT latest, sensor_id FROM w WHERE coalesce(last <= latest - 3001, false) AND NOT coalesce(last <= punctual - 3001, false)),
cause AS (
  SELECT * FROM r WHERE ts_ms IN (SELECT latest FROM lost)
  QUALIFY row_number() OVER (PARTITION BY ts_ms ORDER BY arrived_at, seq) = 1)
SELECT c.seq, c.sensor_id, c.ts_ms, c.ts_ms - c.arrived_ms AS ahead_ms, count(*) AS lost_rows, count(DISTINCT lost.sensor_id) AS lost_sensors
FROM lost JOIN cause c ON c.ts_ms = lost.latest GROUP BY ALL
"""

# Assumes that members of an image always come in the same order.
LOST_CHANGES_SQL = RAW_MESSAGES_CTE + """,
m AS (SELECT *, op <> 'r' AS is_change, (before->>'$.id')::BIGINT AS b, (after->>'$.id')::BIGINT AS a FROM c),
t AS (
  SELECT *, b AS id, 'image' AS chk, CASE WHEN op = 'u' AND a = b THEN after::VARCHAR END AS leaves FROM m WHERE op IN ('u', 'd') AND b IS NOT NULL
  UNION ALL
  SELECT *, a, CASE op WHEN 'c' THEN 'absence' END, after::VARCHAR FROM m
  WHERE a IS NOT NULL AND (op IN ('r', 'c') OR (op = 'u' AND a IS DISTINCT FROM b))),
p AS (
  SELECT *, lag(leaves) OVER w AS found, lag(msg_offset) OVER w AS previous_offset FROM t
  WINDOW w AS (PARTITION BY db, tbl, id ORDER BY is_change, file, pos, row_in_event, msg_offset)),
q AS (
  SELECT msg_offset, db, tbl AS table_name, id, previous_offset,
         CASE WHEN chk = 'absence' AND found IS NOT NULL THEN 'present' WHEN chk = 'image' AND found IS NULL THEN 'missing'
              WHEN chk = 'image' AND found <> before::VARCHAR THEN 'different' END AS problem FROM p)
SELECT msg_offset, db, table_name, id, problem, previous_offset FROM q WHERE problem IS NOT NULL
"""

CAPTURED_COLUMNS_SQL = RAW_MESSAGES_CTE + """,
i AS (SELECT msg_offset, db, tbl, before AS image FROM c UNION ALL SELECT msg_offset, db, tbl, after FROM c),
k AS (SELECT *, unnest(json_keys(image)) AS column_name FROM i WHERE json_type(image) = 'OBJECT'),
v AS (SELECT *, json_extract(image, '$."' || column_name || '"') AS value FROM k),
d AS (
  SELECT *, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            WHEN 'DOUBLE' THEN 'fraction' WHEN 'NULL' THEN NULL ELSE 'integer' END AS kind FROM v)
SELECT db, tbl AS table_name, column_name, coalesce(list_sort(list(DISTINCT kind) FILTER (kind IS NOT NULL)), []) AS types,
       count(*) AS value_count, count(*) FILTER (kind IS NULL) AS null_count,
       max(CASE kind WHEN 'string' THEN strlen(value->>'$') END) AS longest_text, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM d GROUP BY ALL
"""
