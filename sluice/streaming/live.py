"""Windows and timers on live feeds, with results that do not depend on micro-batches.

The state store's timers follow a watermark that moves between micro-batches only, so what
they emit depends on how a feed happens to be cut. Here every row meets the watermark of the
rows that arrived before it, wherever the cuts are. What later rows may still change (open
windows, armed timers) is carried from one micro-batch to the next as small tables and leaves
them when its time has passed, so a micro-batch costs its own rows and what is still open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import alerts, ingest, patterns, windows
from sluice.operators import watermark as wm
from sluice.operators.sequence import last_rows
from sluice.sinks.labelled import write_outputs
from sluice.streaming.jobs import ARRIVAL, LINE_ARRIVAL, batch_outputs
from sluice.streaming.runner import run

MARKS = "batch_id bigint, event_ms bigint, clock_us bigint"


@dataclass
class Marks:
    """The largest event time and arrival time so far; None before the first row."""

    event_ms: int | None = None
    clock_us: int | None = None

    def passed(self, last_ms: Column, delay_ms: int) -> Column:
        """Whether the watermark, ``delay_ms`` and 1 ms behind, has reached a time."""
        return F.lit(False) if self.event_ms is None else F.coalesce(last_ms <= F.lit(self.event_ms - delay_ms - 1), F.lit(False))


Tables = dict[str, DataFrame]
Step = Callable[[DataFrame, Marks, Marks, Tables], tuple]


def _last_marks(spark: SparkSession, out: str, before: int | None = None) -> tuple[int, Marks]:
    """The newest micro-batch (earlier than ``before``) whose state is complete, and its marks."""
    try:
        rows = spark.read.schema(MARKS).parquet(f"{out}/_carried/marks/*").collect()  # two rows at most
    except AnalysisException:
        rows = []
    newest = max((r for r in rows if before is None or r.batch_id < before), default=None)
    return (-1, Marks()) if newest is None else (newest.batch_id, Marks(newest.event_ms, newest.clock_us))


def carried(spark: SparkSession, out: str, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """A table carried out of a micro-batch, by default out of the newest one."""
    batch_id = _last_marks(spark, out)[0] if batch_id is None else batch_id
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/_carried/{name}/{batch_id % 2}")


def run_carrying(rows: DataFrame, event_col: str, arrival_col: str, states: dict[str, str], step: Step, out: str, checkpoint: str, *,
                 every_ms: int | None = None, follow: bool | None = None) -> StreamingQuery:
    """Run ``step`` on every micro-batch, with the tables that the one before carried over.

    ``step(batch, before, after, states)`` gets the marks before and after the micro-batch and
    returns its outputs, written under ``out/batch=<id>/label=<name>``, and the new states. Tables
    that it persists because both need them follow these two and are released here. States
    alternate between two folders: a micro-batch that is run again after a failure finds
    what it found before and overwrites what it wrote, and old states take no space.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, before = _last_marks(spark, out, batch_id)
        batch = batch.persist()
        shared: list[DataFrame] = []
        try:
            event, clock = batch.agg(F.max(event_col), F.max(F.unix_micros(arrival_col))).first()
            latest = [max((v for v in pair if v is not None), default=None) for pair in ((before.event_ms, event), (before.clock_us, clock))]
            held = {name: carried(spark, out, name, schema, last) for name, schema in states.items()}
            outputs, after, *shared = step(batch, before, Marks(*latest), held)
            write_outputs(outputs, f"{out}/batch={batch_id}")
            for name, table in after.items():
                table.write.mode("overwrite").parquet(f"{out}/_carried/{name}/{batch_id % 2}")
            spark.createDataFrame([(batch_id, *latest)], MARKS).coalesce(1).write.mode("overwrite").parquet(f"{out}/_carried/marks/{batch_id % 2}")
        finally:
            for table in (*shared, batch):
                table.unpersist()

    return run(rows.writeStream.foreachBatch(handle), checkpoint, every_ms=every_ms, follow=follow)


def _typed(parsed: DataFrame) -> DataFrame:
    """Event time of typed rows only, so that bad lines never move the watermark."""
    return parsed.withColumn("event_ms", F.when(F.col("reason").isNull(), F.col("ts_ms")))


def _bad_lines(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("reason").isNotNull()).select("seq", "received_at", "line", "reason")


# ---------------------------------------------------------- revised averages

WINDOW = ["sensor_id", "window_start", "window_end"]
OPEN_AVERAGES = ("sensor_id string, window_start bigint, window_end bigint, row_count bigint, total double, "
                 "last struct<received_at:timestamp,seq:bigint>, revisions bigint")
REVISIONS = ("sensor_id string, window_start bigint, window_end bigint, revision bigint, row_count bigint, "
             "avg_temperature double, last_seq bigint")


def publish_revised_averages(lines: DataFrame, out: str, checkpoint: str, *, delay_ms: int = 3000, size_ms: int = 5000,
                             grace_ms: int = 15000, every_ms: int | None = None) -> StreamingQuery:
    """Publish each window's average when the watermark reaches its end, and a revised one for
    every row that comes later but within the grace period.

    Outputs: ``results``; ``late``, the lines that miss the grace period; ``quarantine``. A window
    is held from its first row to the end of its grace period.
    """

    def step(batch: DataFrame, before: Marks, after: Marks, states: Tables) -> tuple[Tables, Tables]:
        marked = wm.with_watermark(batch, list(LINE_ARRIVAL), "event_ms", delay_ms, carried_max=before.event_ms)
        tagged = wm.tag_late(wm.tag_late(marked, "event_ms", size_ms), "event_ms", size_ms, grace_ms=grace_ms, out_col="missed")
        rows = windows.assign_window(tagged.where("reason IS NULL AND NOT missed"), "ts_ms", size_ms).select(
            *WINDOW, "is_late", F.lit(1).cast("bigint").alias("row_count"), F.col("temperature").alias("total"),
            F.struct("received_at", "seq").alias("last"), F.lit(0).cast("bigint").alias("revisions"))
        summed = [F.sum("row_count").alias("row_count"), F.sum("total").alias("total"), F.max("last").alias("last"),
                  F.max("revisions").alias("revisions")]
        in_time = rows.where("NOT is_late").drop("is_late").groupBy(*WINDOW).agg(*summed)
        held = states["averages"].unionByName(in_time).groupBy(*WINDOW).agg(*summed).withColumn("is_late", F.lit(False))

        # A window's story: what it held, then its late rows one by one.
        order = Window.partitionBy(*WINDOW).orderBy("is_late", "last")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        closed = after.passed(F.col("window_end") - 1, delay_ms)
        published = F.coalesce(F.max(F.when(~F.col("is_late"), F.greatest("revisions", F.lit(1)))).over(so_far), F.lit(0))
        story = held.unionByName(rows.where("is_late")).select(
            *WINDOW, "is_late", "revisions", F.sum("row_count").over(so_far).alias("row_count"), F.sum("total").over(so_far).alias("total"),
            F.max("last").over(so_far).alias("last"), F.lead(F.lit(1)).over(order).isNull().alias("is_last"),
            F.when(F.col("is_late"), published + F.sum(F.col("is_late").cast("int")).over(so_far) - 1).otherwise(0).alias("revision"))
        is_result = F.col("is_late") | (closed & (F.col("revisions") == 0))
        revisions = F.when(is_result, F.col("revision") + 1).otherwise(F.col("revisions"))
        over = after.passed(F.col("window_end") - 1 + grace_ms, delay_ms)
        still_open = story.where(F.col("is_last") & ~over).select(*WINDOW, "row_count", "total", "last", revisions.alias("revisions"))
        outputs = {"results": _averages(story.where(is_result)), "quarantine": _bad_lines(batch),
                   "late": tagged.where("missed").select("seq", "received_at", "line")}
        return outputs, {"averages": still_open}

    return run_carrying(_typed(ingest.parse_tsv_records(lines)), "event_ms", "received_at", {"averages": OPEN_AVERAGES}, step, out,
                        checkpoint, every_ms=every_ms)


def _averages(rows: DataFrame) -> DataFrame:
    return rows.select(*WINDOW, F.col("revision").cast("bigint").alias("revision"), "row_count",
                       (F.col("total") / F.col("row_count")).alias("avg_temperature"), F.col("last.seq").alias("last_seq"))


def revised_averages(spark: SparkSession, out: str) -> DataFrame:
    """All results published so far, and first ones of the windows that are still open."""
    still_open = carried(spark, out, "averages", OPEN_AVERAGES).where("revisions = 0").withColumn("revision", F.lit(0))
    return batch_outputs(spark, out, "results", REVISIONS).unionByName(_averages(still_open))


# ------------------------------------------------------ user code on windows

HELD_READINGS = "sensor_id string, ts_ms bigint, temperature double, level int, seq bigint, arrived_at timestamp"


def apply_to_closed_windows(readings: DataFrame, code: Callable[[DataFrame], DataFrame], out: str, checkpoint: str, *,
                            delay_ms: int = 3000, size_ms: int = 5000, every_ms: int | None = None) -> StreamingQuery:
    """Run user code once on each window, when the watermark reaches its end.

    ``code`` gets all rows of the windows that a micro-batch closes and returns the ``results``.
    Rows are held until then; those that come later are left out.
    """

    def step(batch: DataFrame, before: Marks, after: Marks, states: Tables) -> tuple[Tables, Tables]:
        marked = wm.with_watermark(batch, list(ARRIVAL), "ts_ms", delay_ms, carried_max=before.event_ms)
        in_time = wm.tag_late(marked, "ts_ms", size_ms).where("NOT is_late AND sensor_id IS NOT NULL")
        rows = states["readings"].unionByName(in_time.select(*states["readings"].columns))
        closed = after.passed(F.try_add(wm.window_start(F.col("ts_ms"), size_ms), F.lit(size_ms - 1).cast("bigint")), delay_ms)
        return {"results": code(rows.where(closed))}, {"readings": rows.where(~closed)}

    return run_carrying(readings, "ts_ms", "arrived_at", {"readings": HELD_READINGS}, step, out, checkpoint, every_ms=every_ms)


def window_results(spark: SparkSession, out: str, code: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Results of all closed windows, and of the open ones as they are."""
    return batch_outputs(spark, out, "results", schema).unionByName(code(carried(spark, out, "readings", HELD_READINGS)))


# ------------------------------------------------------------- rising runs

HELD_TEMPERATURES = "sensor_id string, ts_ms bigint, seq bigint, temperature double, rising boolean"
RISING_RUNS = "sensor_id string, first_seq bigint, seqs array<bigint>"
MATCHED = "sensor_id IS NOT NULL AND temperature IS NOT NULL"
TIME_ORDER = ["ts_ms", "seq"]


def match_rising_runs(readings: DataFrame, out: str, checkpoint: str, *, n: int = 3, delay_ms: int = 3000,
                      every_ms: int | None = None) -> StreamingQuery:
    """Publish every ``n`` successive readings of a sensor that are not below the one before them.

    Readings count in event-time order, once the watermark has reached them; those already
    behind it when they arrive are left out. Of what has been matched, a sensor keeps its last reading and
    the last ``n - 1`` that qualified. A busy sensor's readings are spread over tasks by time.
    """

    def step(batch: DataFrame, before: Marks, after: Marks, states: Tables) -> tuple[Tables, Tables]:
        marked = wm.with_watermark(batch, list(ARRIVAL), "ts_ms", delay_ms, carried_max=before.event_ms)
        in_time = marked.where(MATCHED).where("watermark IS NULL OR ts_ms > watermark").withColumn("rising", F.lit(None).cast("boolean"))
        rows = states["readings"].unionByName(in_time.select(*states["readings"].columns))
        reached = after.passed(F.col("ts_ms"), delay_ms)
        flagged = _flagged(rows.where(reached))
        context = last_rows(flagged, "sensor_id", TIME_ORDER, 1).unionByName(
            last_rows(flagged.where("rising"), "sensor_id", TIME_ORDER, n - 1)).distinct()
        return {"matches": _runs(flagged, n)}, {"readings": rows.where(~reached).unionByName(context)}

    return run_carrying(readings, "ts_ms", "arrived_at", {"readings": HELD_TEMPERATURES}, step, out, checkpoint, every_ms=every_ms)


def _flagged(rows: DataFrame) -> DataFrame:
    """Readings kept from earlier keep their flag: what came before them is gone."""
    compared = patterns.non_decreasing_flag(rows, "sensor_id", TIME_ORDER, "temperature")
    return compared.withColumn("rising", F.coalesce("rising", "qualifies")).select(*rows.columns)


def _runs(flagged: DataFrame, n: int) -> DataFrame:
    found = patterns.pattern_matches(flagged, "sensor_id", TIME_ORDER, ["seq"], n=n, flag_col="rising")
    return found.select("sensor_id", F.col("seqs")[0].alias("first_seq"), "seqs")


def rising_runs(spark: SparkSession, out: str, n: int = 3) -> DataFrame:
    """All matches published so far, and those with readings that the watermark has not reached."""
    return batch_outputs(spark, out, "matches", RISING_RUNS).unionByName(_runs(_flagged(carried(spark, out, "readings", HELD_TEMPERATURES)), n))


# ------------------------------------------------------------ sums and alerts

OPEN_SUMS = "sensor_id string, window_start bigint, window_end bigint, level_sum bigint, first struct<received_at:timestamp,seq:bigint,ts_ms:bigint>"
HELD_LEVELS = "sensor_id string, clock_us bigint, seq bigint, level bigint"
LEVEL_SUMS = "sensor_id string, window_start bigint, window_end bigint, level_sum bigint, first_ts bigint"
RISE_ALERTS = "sensor_id string, armed_at timestamp, fired_at timestamp"
ARRIVAL_CHUNK_US = 3_600_000_000


def monitor_levels(lines: DataFrame, out: str, checkpoint: str, *, delay_ms: int = 2000, size_ms: int = 5000, hold_ms: int = 10000,
                   every_ms: int | None = None) -> StreamingQuery:
    """One live water-level feed to ``sums`` per sensor and window, each once when it closes,
    ``alerts`` for rises that are not cancelled in time, and ``quarantine``.

    The clock of the alerts is the arrival of lines, so an alert is raised by the first line
    that arrives when its timer is due, whatever its sensor.
    """

    def step(batch: DataFrame, before: Marks, after: Marks, states: Tables) -> tuple[Tables, Tables]:
        marked = wm.with_watermark(batch, list(LINE_ARRIVAL), "event_ms", delay_ms, carried_max=before.event_ms)
        in_time = wm.tag_late(marked, "event_ms", size_ms).where("reason IS NULL AND NOT is_late")
        new = windows.assign_window(in_time, "ts_ms", size_ms).select(
            *WINDOW, F.col("level").cast("bigint").alias("level_sum"), F.struct("received_at", "seq", "ts_ms").alias("first"))
        sums = states["sums"].unionByName(new).groupBy(*WINDOW).agg(F.sum("level_sum").alias("level_sum"), F.min("first").alias("first")).persist()
        closed = after.passed(F.col("window_end") - 1, delay_ms)

        levels = batch.where("reason IS NULL").select(
            "sensor_id", F.unix_micros("received_at").alias("clock_us"), "seq", F.col("level").cast("bigint").alias("level"))
        order = ["clock_us", "seq"]
        changes = alerts.with_changes(states["levels"].unionByName(levels), "sensor_id", order, "level", ARRIVAL_CHUNK_US).persist()
        raised = alerts.toggle_alerts(changes, "sensor_id", order, "level", hold_ms=hold_ms * 1000,
                                      clock_end=F.lit(after.clock_us), chunk_ms=ARRIVAL_CHUNK_US)
        if before.clock_us is not None:
            raised = raised.where(F.col("fired_at") > before.clock_us)  # the others were raised then
        raised = raised.select("sensor_id", *[F.timestamp_micros(c).alias(c) for c in ("armed_at", "fired_at")])
        outputs = {"sums": _level_sums(sums.where(closed)), "alerts": raised, "quarantine": _bad_lines(batch)}
        after_batch = {"sums": sums.where(~closed), "levels": alerts.toggle_state(changes, "sensor_id", order, "level", ARRIVAL_CHUNK_US)}
        return outputs, after_batch, sums, changes

    return run_carrying(_typed(ingest.parse_water_levels(lines)), "event_ms", "received_at", {"sums": OPEN_SUMS, "levels": HELD_LEVELS},
                        step, out, checkpoint, every_ms=every_ms)


def _level_sums(rows: DataFrame) -> DataFrame:
    return rows.select(*WINDOW, "level_sum", F.col("first.ts_ms").alias("first_ts"))


def sums_and_alerts(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Sums of closed and open windows, and the alerts raised so far."""
    still_open = _level_sums(carried(spark, out, "sums", OPEN_SUMS))
    return batch_outputs(spark, out, "sums", LEVEL_SUMS).unionByName(still_open), batch_outputs(spark, out, "alerts", RISE_ALERTS)
