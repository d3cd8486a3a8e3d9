"""Export jobs: the order snapshot as JSON lines and as JSON-array loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import millis_from_ntz
from sluice.session import fresh_dir
from sluice.sinks.jsonfmt import json_array_batches as pack_arrays
from sluice.sinks.jsonfmt import json_object
from sluice.sources.tables import read_table

# Name of the hidden delete-sign column in the warehouse's load format.
DELETE_SIGN_KEY = "__DORIS_DELETE_SIGN__"
ARRAY_ROWS = 5


def json_array_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows as load objects (delete sign 0, create time in epoch ms),
    packed into JSON arrays of at most five objects; each array is one load."""
    snap = read_table(spark, folder, "order_snapshot")
    rows = snap.select(
        F.lit(0).alias(DELETE_SIGN_KEY), "id", "product_name", millis_from_ntz(F.col("create_time")).alias("create_time")
    )
    return pack_arrays(rows, ARRAY_ROWS, sort_cols=["id"])


def json_lines(snap: DataFrame) -> DataFrame:
    """One JSON object per row with keys id, product_name and create_time
    (``yyyy-MM-dd HH:mm:ss`` of the stored wall time), nulls kept."""
    created = F.date_format(F.col("create_time"), "yyyy-MM-dd HH:mm:ss").alias("create_time")
    return snap.select("id", json_object(F.col("id"), F.col("product_name"), created).alias("line"))


def json_lines_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot as files of JSON lines (no outer array) and return
    the written lines with their ids."""
    lines = json_lines(read_table(spark, folder, "order_snapshot"))
    path = fresh_dir(spark, "order-json-lines")
    lines.select("line").write.text(path)
    written = spark.read.text(path)
    parsed = F.from_json("value", "id bigint")
    return written.select(parsed["id"].alias("id"), F.col("value").alias("line"))
