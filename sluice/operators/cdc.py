"""Change-data capture: change feeds, changelog rows and keyed merges.

A captured table arrives as a snapshot plus a log of change envelopes
(``op`` with ``before`` and ``after`` images and a log position). Every job
here works on one normalised *feed*: snapshot rows become ``op = 'r'``
envelopes at position ``('', 0, 0)``, before every change, and identical
envelopes (same log position) count once.

Merges never replay the log row by row. Each envelope yields one or two
*effects* on keys, and the state of a key is the effect with the greatest log
position: ``max_by`` per key, which Spark aggregates partially on the map
side, so a key changed millions of times, or one envelope delivered millions
of times, adds no skew. Because the position is kept with the state, a replayed
older change can never overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timefmt import millis_from_ntz, ntz_from_millis
from sluice.operators.sequence import CHUNK, with_next, with_previous
from sluice.session import default_buckets

POSITION = ["file", "pos", "row_in_event"]
ENVELOPE_KEY = ["source_db", "source_table", "source_file", "source_pos", "source_row"]

# Effect kinds: a key takes an image, a key is deleted, or a key-changing
# update moves a row away from its old key.
SET, DELETE, MOVED_FROM = "set", "delete", "moved_from"


def position_struct() -> Column:
    return F.struct(*[F.col(c) for c in POSITION])


def snapshot_feed(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as ``r`` envelopes at position ``('', 0, 0)``, which sorts
    before every logged change."""
    return snapshot.select(
        F.lit("").alias("file"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).alias("row_in_event"),
        F.lit("r").alias("op"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("bigint").alias("before_id"), F.lit(None).cast("string").alias("before_product_name"),
        F.lit(None).cast("bigint").alias("before_create_time"),
        F.col("id").alias("after_id"), F.col("product_name").alias("after_product_name"),
        millis_from_ntz(F.col("create_time")).alias("after_create_time"),
    )


def change_feed(changes: DataFrame, distinct: bool = True) -> DataFrame:
    """Change envelopes as feed rows. Identical copies share a log position;
    ``distinct`` drops them (a shuffle). Keyed states reduce by log position,
    where a copy changes nothing, so they pass ``distinct=False``."""
    rows = changes.dropDuplicates(ENVELOPE_KEY) if distinct else changes
    return rows.select(
        F.col("source_file").alias("file"), F.col("source_pos").alias("pos"), F.col("source_row").alias("row_in_event"),
        "op", "ts_ms", "before_id", "before_product_name", "before_create_time",
        "after_id", "after_product_name", "after_create_time",
    )


def order_feed(snapshot: DataFrame, changes: DataFrame, distinct: bool = True) -> DataFrame:
    """Snapshot then change envelopes, as one feed with columns file, pos,
    row_in_event, op, ts_ms and the before/after image fields (create times
    in epoch ms); copies dropped when ``distinct``."""
    return snapshot_feed(snapshot).unionByName(change_feed(changes, distinct))


def _image(side: str) -> list[Column]:
    return [
        F.col(f"{side}_id").alias("id"),
        F.col(f"{side}_product_name").alias("product_name"),
        F.col(f"{side}_create_time").alias("create_time"),
    ]


def effects(feed: DataFrame) -> DataFrame:
    """Per envelope, its effects on keys: id, the image (product_name,
    create_time in ms), the effect kind, the envelope's op, commit time, ``after_id`` and position."""
    key_change = (F.col("op") == "u") & ~F.col("before_id").eqNullSafe(F.col("after_id"))

    def effect(kind: str, side: str, when: Column) -> Column:
        return F.when(when, F.struct(*_image(side), F.lit(kind).alias("kind")))

    arr = F.array(
        effect(SET, "after", F.col("op").isin("r", "c", "u")),
        effect(DELETE, "before", F.col("op") == "d"),
        effect(MOVED_FROM, "before", key_change),
    )
    return (
        feed.select(*POSITION, "op", "ts_ms", "after_id", F.explode(arr).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.id", "e.product_name", "e.create_time", "e.kind", "op", "ts_ms", "after_id", *POSITION)
    )


def latest_per_key(eff: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each key's effect with the greatest log position (map-side combined)."""
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), position_struct())
    return eff.groupBy("id").agg(last.alias("last")).select("id", "last.*")


BEFORE_ALL = 1 << 62  # taken off a log position, puts it before the snapshot's


def kept_images(eff: DataFrame) -> DataFrame:
    """Effects on a target to which source deletes are not applied.

    A delete leaves the key its last image. Its own before image only counts for a key that
    nothing else tells of, so it takes a position before the snapshot."""
    gone = F.col("kind") == DELETE
    known = eff.where(~gone | F.col("id").isNotNull())
    return known.withColumns({"file": F.when(gone, "").otherwise(F.col("file")),
                              "pos": F.when(gone, F.col("pos") - F.lit(BEFORE_ALL)).otherwise(F.col("pos"))})


def upsert_state(feed: DataFrame) -> DataFrame:
    """Latest image per key ever seen, source deletes not applied; a key-changing update
    leaves the old key its before image. Columns id, product_name, create_time (ms) and the position."""
    return latest_per_key(kept_images(effects(feed)), ["product_name", "create_time", *POSITION])


def delete_sign_state(feed: DataFrame) -> DataFrame:
    """Latest state per key with deletes applied through a sign: 1 after a
    delete or after the key's row moved away, 0 after an image was set."""
    eff = effects(feed).withColumn("delete_sign", F.when(F.col("kind") == SET, 0).otherwise(1))
    return latest_per_key(eff, ["product_name", "create_time", "delete_sign", *POSITION])


def compacted_log(feed: DataFrame) -> DataFrame:
    """Each key's last change: op ('d' for deletes and for the old key of a
    key-changing update), position and the image it leaves."""
    eff = effects(feed.where(F.col("op") != "r"))
    eff = eff.withColumn("op", F.when(F.col("kind") == SET, F.col("op")).otherwise(F.lit("d")))
    return latest_per_key(eff, ["op", *POSITION, "product_name", "create_time"])


def removed_keys(feed: DataFrame) -> DataFrame:
    """Keys whose last change deleted them or moved their row to another key: the reason,
    the new key, the commit time and the image before the change."""
    eff = effects(feed).where(F.col("id").isNotNull())
    last = latest_per_key(eff, ["kind", "after_id", "ts_ms", "product_name", "create_time"])
    moved = F.col("kind") == MOVED_FROM
    return last.where(F.col("kind") != SET).select(
        "id", F.when(moved, "rekeyed").otherwise("deleted").alias("reason"), F.when(moved, F.col("after_id")).alias("new_id"),
        F.col("ts_ms").alias("removed_at"), "product_name", "create_time",
    )


LOG_CHUNK_BITS = 26  # 64 MB of log
FEW_CHANGES = 100_000  # about 10 MB, which one task follows in less than a second
MOST_BUSY_KEYS = 10_000


def busy_keys(feed: DataFrame) -> list[int]:
    """Keys with so many changes that following one of them would take up a good part of a task.

    They are found by a sketch of fixed size, in one pass over the keys of the log and without
    a shuffle of rows. ``feed`` may hold copies."""
    most = min(default_buckets(feed.sparkSession), MOST_BUSY_KEYS)
    key = F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id"))
    keys = feed.where(F.col("op") != "r").select(key.alias("id"))
    rows, top = keys.agg(F.count(F.lit(1)), F.expr(f"approx_top_k(id, {most}, {MOST_BUSY_KEYS})")).first()
    return [k.item for k in top or [] if k.item is not None and k["count"] > max(FEW_CHANGES, rows / most)]


def versions(feed: DataFrame, busy: list[int]) -> DataFrame:
    """Every version of every key: its image, the position and commit time that opened it
    (``valid_from``) and the commit time that ended it (``valid_to``, null while open).

    A change that repeats the open version's image opens none. Rows are shuffled once, by key.
    Only ``busy`` keys are followed through the log in chunks of its positions, so that they are
    spread over tasks. ``feed`` must hold each envelope once."""
    # What a change replaced or deleted is no part of a version: its image needn't be read or shuffled.
    feed = feed.withColumns({"before_product_name": F.lit(None).cast("string"), "before_create_time": F.lit(None).cast("bigint")})
    image = F.when(F.col("kind") == SET, F.struct("product_name", "create_time"))
    is_busy = F.col("id").isin(busy)
    chunk = F.when(is_busy, F.struct("file", F.shiftright("pos", LOG_CHUNK_BITS).alias("part")))
    eff = effects(feed).where(F.col("id").isNotNull()).select("id", *POSITION, "ts_ms", image.alias("open"), chunk.alias(CHUNK))
    x = with_previous(eff, "id", POSITION, "open", "before", cut=is_busy)
    kept = x.where(F.col("open").isNull() | ~F.col("open").eqNullSafe(F.col("before")))
    ended = with_next(kept, "id", POSITION, "ts_ms", "valid_to", cut=is_busy)
    return ended.where(F.col("open").isNotNull()).select(
        "id", *POSITION, "open.product_name", "open.create_time", F.col("ts_ms").alias("valid_from"), "valid_to")


def as_typed_target(state: DataFrame) -> DataFrame:
    """Create times from epoch ms to UTC zone-less timestamps."""
    return state.withColumn("create_time", ntz_from_millis(F.col("create_time")))


def changelog_rows(feed: DataFrame) -> DataFrame:
    """Typed changelog rows: r/c → +I; u → -U and +U, or -D and +I when the
    key changes; d → -D. Each row keeps its envelope's position."""
    key_change = (F.col("op") == "u") & ~F.col("before_id").eqNullSafe(F.col("after_id"))

    def row(kind: Column, side: str, when: Column, rank: int) -> Column:
        return F.when(when, F.struct(kind.alias("kind"), F.lit(rank).alias("rank"), *_image(side)))

    arr = F.array(
        row(F.when(key_change, "-D").otherwise("-U"), "before", F.col("op") == "u", 0),
        row(F.lit("-D"), "before", F.col("op") == "d", 0),
        row(F.when(key_change, "+I").when(F.col("op") == "u", "+U").otherwise("+I"), "after",
            F.col("op").isin("r", "c", "u"), 1),
    )
    out = (
        feed.select(*POSITION, F.explode(arr).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*POSITION, "e.kind", "e.rank", "e.id", "e.product_name", "e.create_time")
    )
    return out.withColumn("create_time", ntz_from_millis(F.col("create_time")))


def envelope_json(feed: DataFrame, db: str = "test", table: str = "order") -> DataFrame:
    """One JSON change envelope per feed row, nulls written as null: keys
    before, after, op, ts_ms and source (db, table, file, pos, row)."""

    def image(side: str, present: Column) -> Column:
        return F.when(present, F.struct(*_image(side)))

    doc = F.struct(
        image("before", F.col("op").isin("u", "d")).alias("before"),
        image("after", F.col("op").isin("r", "c", "u")).alias("after"),
        F.col("op"), F.col("ts_ms"),
        F.struct(F.lit(db).alias("db"), F.lit(table).alias("table"), F.col("file"), F.col("pos"),
                 F.col("row_in_event").alias("row")).alias("source"),
    )
    key = F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id"))
    return feed.select(
        *POSITION, key.alias("id"), "op", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json")
    )


# ------------------------------------------------------------ raw JSON feeds

ENVELOPE_SCHEMA = (
    "before map<string,string>, after map<string,string>, "
    "source struct<db:string, table:string, file:string, pos:bigint, row:int, snapshot:string>, "
    "op string, ts_ms bigint"
)
CHANGE_OPS = ["r", "c", "u", "d"]
# Just what routing a message needs: its kind and where it comes from.
ROUTING_SCHEMA = "op string, source struct<db:string, table:string>"


def parse_envelopes(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Parse raw messages, once per ``msg_offset`` when ``distinct`` (copies
    share their offset). Adds ``env`` (null for empty or truncated text) and
    ``db``/``table_name`` from its source."""
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA)
    rows = raw.dropDuplicates(["msg_offset"]) if distinct else raw
    return (
        rows
        .withColumn("env", env)
        .withColumn("db", F.col("env.source.db"))
        .withColumn("table_name", F.col("env.source.table"))
    )


def is_change(env: Column | None = None) -> Column:
    """A JSON object with op r, c, u or d and a source database and table."""
    env = F.col("env") if env is None else env
    return env.isNotNull() & env["op"].isin(*CHANGE_OPS) & env["source"]["db"].isNotNull() & env[
        "source"]["table"].isNotNull()


def capture_filter(databases: list[str], tables: list[str], db: Column, table: Column) -> Column:
    """Membership in capture lists: databases by name, tables as ``db.table``,
    both exact and case-sensitive."""
    return db.isin(*databases) & F.concat(db, F.lit("."), table).isin(*tables)


def load_image(env: Column | None = None) -> Column:
    """The image a change loads: after for r/c/u, before for deletes."""
    env = F.col("env") if env is None else env
    return F.when(env["op"] == "d", env["before"]).otherwise(env["after"])
