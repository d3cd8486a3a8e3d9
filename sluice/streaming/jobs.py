"""Streaming forms of the jobs.

Every function takes a streaming DataFrame (or a source path) and output
folders, starts a checkpointed query and returns it, drained unless
``every_ms`` lets it follow its source. Sinks are exactly-once: the file sink commits files per
micro-batch in its own log, and ``foreachBatch`` handlers write one folder per
batch id, so a batch replayed after a restart overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import cdc, ingest, windows
from sluice.operators import watermark as wm
from sluice.operators.routing import parity_tag
from sluice.sinks.labelled import write_outputs
from sluice.streaming.runner import run
from sluice.streaming.seen import write_once

OFFSETS_PER_SHELF = 10_000_000

# ------------------------------------------------------------------ helpers


def file_sink(stream: DataFrame, path: str, checkpoint: str, *, every_ms: int | None = None,
              follow: bool | None = None) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    return run(writer, checkpoint, every_ms=every_ms, follow=follow)


def event_time(ms: Column) -> Column:
    return F.timestamp_millis(ms)


# ---------------------------------------------------------- sources, routing


def copy_lines(lines: DataFrame, out: str, checkpoint: str, *, every_ms: int | None = None) -> StreamingQuery:
    """A raw line feed as an unbounded stream, copied unchanged (empty, junk
    and repeated lines included) into a table; restartable from the checkpoint."""
    return file_sink(lines.select("seq", "received_at", "line"), out, checkpoint, every_ms=every_ms)


def route_by_parity(readings: DataFrame, out: str, checkpoint_root: str, *,
                    every_ms: int | None = None) -> list[StreamingQuery]:
    """Each output (even, odd, main) written by its own sink and checkpoint,
    under ``out/tag=<name>``."""
    tagged = readings.select("seq", parity_tag(F.col("level")).alias("tag"))
    queries = []
    for name in ("even", "odd", "main"):
        part = tagged.where(F.col("tag") == name).select("seq")
        queries.append(file_sink(part, f"{out}/tag={name}", f"{checkpoint_root}/{name}", every_ms=every_ms))
    return queries


def parse_with_quarantine(lines: DataFrame, out: str, quarantine: str, checkpoint_root: str, *,
                          every_ms: int | None = None) -> list[StreamingQuery]:
    """Water-level lines parsed into readings; bad lines go, with their reason,
    to the quarantine table. Parsing never raises, so bad input never stops
    the stream."""
    parsed = ingest.parse_water_levels(lines)
    good = parsed.where(F.col("reason").isNull()).select("seq", "received_at", "sensor_id", "ts_ms", "level")
    bad = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return [
        file_sink(good, out, f"{checkpoint_root}/parsed", every_ms=every_ms),
        file_sink(bad, quarantine, f"{checkpoint_root}/quarantine", every_ms=every_ms),
    ]


# ------------------------------------------------------------------ windows


def windowed(readings: DataFrame, *, delay_ms: int, size_ms: int = 5000) -> DataFrame:
    """Readings with an event-time column and a watermark; the sensor groups
    by tumbling windows follow."""
    return readings.where(F.col("sensor_id").isNotNull()).withColumn("event_time", event_time(F.col("ts_ms"))) \
        .withWatermark("event_time", f"{delay_ms} milliseconds")


def _bounds() -> list[Column]:
    return [
        F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"),
    ]


def level_sums(readings: DataFrame, *, delay_ms: int = 2000, size_ms: int = 5000) -> DataFrame:
    """Per sensor and window: level sum and the time of the first-arriving row."""
    rows = windowed(readings.where(F.col("level").isNotNull()), delay_ms=delay_ms, size_ms=size_ms)
    agg = rows.groupBy("sensor_id", F.window("event_time", f"{size_ms} milliseconds").alias("w")).agg(
        F.sum(F.col("level").cast("bigint")).alias("level_sum"),
        F.min_by("ts_ms", F.struct("arrived_at", "seq")).alias("first_ts"),
    )
    return agg.select("sensor_id", *_bounds(), "level_sum", "first_ts")


def temperature_means(readings: DataFrame, *, delay_ms: int = 3000, size_ms: int = 5000) -> DataFrame:
    """Per sensor and window: mean temperature and row count."""
    rows = windowed(readings.where(F.col("temperature").isNotNull()), delay_ms=delay_ms, size_ms=size_ms)
    agg = rows.groupBy("sensor_id", F.window("event_time", f"{size_ms} milliseconds").alias("w")).agg(
        F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("row_count"),
    )
    return agg.select("sensor_id", *_bounds(), "avg_temperature", "row_count")


def closed_windows(aggregated: DataFrame, out: str, checkpoint: str, *, every_ms: int | None = None
                   ) -> StreamingQuery:
    """Emit each window once, when the watermark passes its end (append mode)."""
    return file_sink(aggregated, out, checkpoint, every_ms=every_ms)


def updated_windows(aggregated: DataFrame, out: str, checkpoint: str, *, every_ms: int | None = None
                    ) -> StreamingQuery:
    """Update mode: a window is emitted again whenever a row within grace
    changes it. Each micro-batch's updates are written under its batch id, so
    the final value of a window is its row from the latest batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")

    return run(aggregated.writeStream.outputMode("update").foreachBatch(handle), checkpoint, every_ms=every_ms)


def final_emissions(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The last emission of every window written by ``updated_windows``."""
    rows = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
    value_cols = [c for c in rows.columns if c not in key + ["batch_id", "batch"]]
    last = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return rows.groupBy(*key).agg(last.alias("l")).select(*key, "l.*")


# ------------------------------------- outputs judged by what arrived before

ARRIVAL = ("arrived_at", "seq")
LINE_ARRIVAL = ("received_at", "seq")


def per_batch_outputs(rows: DataFrame, time_col: str, outputs: Callable[[DataFrame, int | None], dict[str, DataFrame]],
                      out: str, checkpoint: str, *, every_ms: int | None = None, follow: bool | None = None
                      ) -> StreamingQuery:
    """Write labelled outputs of every micro-batch under ``out/batch=<id>/label=<name>``.

    ``outputs(batch, earlier)`` also gets the largest ``time_col`` of all earlier
    micro-batches. That value is kept in a log with one entry per batch, each holding the
    maximum through its batch: a batch reads one entry, and a replayed batch sees what it
    saw before and overwrites its own output.
    """
    log = f"{out}/_event_time_log"

    def seen_before(spark: SparkSession, batch_id: int) -> int | None:
        if batch_id == 0:
            return None
        return spark.read.schema("batch_id bigint, max_ts bigint").parquet(f"{log}/batch={batch_id - 1}").first()[1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = seen_before(spark, batch_id)
        write_outputs(outputs(batch, earlier), f"{out}/batch={batch_id}")
        known = [v for v in (earlier, batch.agg(F.max(time_col)).first()[0]) if v is not None]
        spark.createDataFrame([(batch_id, max(known, default=None))], "batch_id bigint, max_ts bigint").write.mode(
            "overwrite").parquet(f"{log}/batch={batch_id}")

    return run(rows.writeStream.foreachBatch(handle), checkpoint, every_ms=every_ms, follow=follow)


def batch_outputs(spark: SparkSession, out: str, label: str, schema: str) -> DataFrame:
    """One output of all micro-batches written by ``per_batch_outputs``."""
    rows = spark.read.schema(schema + ", batch int, label string").option("basePath", out).parquet(f"{out}/batch=*")
    return rows.where(F.col("label") == label).drop("batch", "label")


def tag_late_per_batch(readings: DataFrame, out: str, checkpoint: str, *, delay_ms: int = 3000, size_ms: int = 5000,
                       every_ms: int | None = None) -> StreamingQuery:
    """Write rows whose window had closed when they arrived, unchanged, as output ``late``.

    A row meets the watermark of every row that arrived before it: the largest
    event time of earlier micro-batches, combined with the running maximum in
    arrival order inside its own micro-batch, minus the delay and 1 ms. So the
    result does not depend on how the feed is cut into micro-batches, as long
    as they come in arrival order.
    """

    def outputs(batch: DataFrame, earlier: int | None) -> dict[str, DataFrame]:
        marked = wm.with_watermark(batch, list(ARRIVAL), "ts_ms", delay_ms, carried_max=earlier)
        tagged = wm.tag_late(marked, "ts_ms", size_ms).drop("watermark")
        return {"late": tagged.where("is_late").drop("is_late")}

    return per_batch_outputs(readings, "ts_ms", outputs, out, checkpoint, every_ms=every_ms)


def late_between_batches(readings: DataFrame, out: str, checkpoint: str, *, delay_ms: int = 3000, size_ms: int = 5000,
                         every_ms: int | None = None) -> StreamingQuery:
    """Late rows under a watermark that moves only between micro-batches: all rows of one
    are judged by the largest event time of earlier ones, whatever their own order."""

    def outputs(batch: DataFrame, earlier: int | None) -> dict[str, DataFrame]:
        seen = F.lit(None if earlier is None else earlier - delay_ms - 1).cast("bigint")
        tagged = wm.tag_late(batch.withColumn("watermark", seen), "ts_ms", size_ms)
        return {"late": tagged.where("is_late").drop("watermark", "is_late")}

    return per_batch_outputs(readings, "ts_ms", outputs, out, checkpoint, every_ms=every_ms)


def _split(parsed: DataFrame, time_col: str) -> DataFrame:
    """Event time of typed rows only, so that bad lines never move the watermark."""
    return parsed.withColumn("event_ms", F.when(F.col("reason").isNull(), F.col(time_col)))


WINDOW_COUNTS = "code string, window_start bigint, window_end bigint, row_count bigint, first_time_ms bigint, last_time_ms bigint"


def summarize_codes(lines: DataFrame, out: str, checkpoint: str, *, delay_ms: int = 10000, size_ms: int = 3000,
                    every_ms: int | None = None) -> StreamingQuery:
    """A live code/time feed to what each micro-batch adds to the ``summaries`` of a code's
    windows, and to ``quarantine``. The watermark starts ``delay_ms`` before the epoch."""

    def outputs(batch: DataFrame, earlier: int | None) -> dict[str, DataFrame]:
        good = F.col("reason").isNull()
        marked = wm.with_watermark(batch, list(LINE_ARRIVAL), "event_ms", delay_ms, offset_ms=0, floor=0,
                                   carried_max=earlier)
        on_time = wm.tag_late(marked, "event_ms", size_ms).where(good & ~F.col("is_late"))
        return {"summaries": windows.window_summary(on_time, "code", "time_ms", size_ms),
                "quarantine": batch.where(~good).select("seq", "received_at", "line", "reason")}

    return per_batch_outputs(_split(ingest.parse_code_times(lines), "time_ms"), "event_ms", outputs, out, checkpoint,
                             every_ms=every_ms)


# ----------------------------------------------------------------- text files


def ingest_text_files(spark: SparkSession, folder: str, out: str, checkpoint: str, *, on_error: str = "drop",
                      every_ms: int | None = None) -> StreamingQuery:
    """Comma-separated readings from a growing folder of text files, typed.

    Lines end with a line feed; one carriage return before it goes too. ``on_error`` is
    ``drop`` (bad lines are left out) or ``fail`` (a bad line ends the query with an error
    and nothing of its micro-batch is written)."""
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error is drop or fail, not {on_error}")
    lines = spark.readStream.option("lineSep", "\n").text(folder)
    parsed = ingest.parse_csv_readings(lines.select(F.regexp_replace("value", r"\r\z", "").alias("line")))
    good = F.col("reason").isNull()
    if on_error == "fail":
        error = F.raise_error(F.concat(F.col("reason"), F.lit(": "), F.col("line"))).cast("boolean")
        good = F.when(good, F.lit(True)).otherwise(error)
    return file_sink(parsed.where(good).select("sensor_id", "ts_ms", "temperature"), out, checkpoint, every_ms=every_ms)


# --------------------------------------------------------------- change data


def changelog_stream(changes: DataFrame, out: str, checkpoint: str, *, every_ms: int | None = None) -> StreamingQuery:
    """Changelog rows of a live change stream. Identical envelopes count once, however
    late a copy comes: positions seen are kept on disk, by log file."""

    def result(new: DataFrame) -> DataFrame:
        return cdc.changelog_rows(cdc.change_feed(new, distinct=False)).select(
            *cdc.POSITION, "kind", "id", "product_name", "create_time")

    return write_once(changes, cdc.ENVELOPE_KEY, F.xxhash64("source_db", "source_file"), "source_pos", result, out, checkpoint,
                      every_ms=every_ms)


def capture_json(raw: DataFrame, out: str, checkpoint: str, databases: list[str], tables: list[str], *,
                 every_ms: int | None = 3000, follow: bool = False) -> StreamingQuery:
    """Captured messages of the listed tables as unchanged JSON text, each
    message once across restarts, however late a copy comes: offsets seen are kept on disk."""
    env = F.from_json(F.col("value"), cdc.ROUTING_SCHEMA)
    # Filtered first: only offsets of the listed tables are remembered.
    kept = raw.withColumn("env", env).where(
        cdc.is_change() & cdc.capture_filter(databases, tables, F.col("env.source.db"), F.col("env.source.table")))
    rows = kept.select("msg_offset", F.col("env.op").alias("op"), F.col("value").alias("json"))
    shelf = F.floor(F.col("msg_offset") / F.lit(OFFSETS_PER_SHELF))
    return write_once(rows, ["msg_offset"], shelf, "msg_offset", lambda new: new, out, checkpoint, every_ms=every_ms, follow=follow)
