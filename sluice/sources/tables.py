"""Typed readers for the input tables.

Every reader takes an explicit schema, so nothing is inferred from data and a
projection reads only the columns it needs from Parquet. A table lives at
``<folder>/<name>.parquet``, which may be a single file or a folder of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Typed sensor readings, the largest table.
    "readings": "seq bigint, sensor_id string, ts_ms bigint, temperature double, level int, arrived_at timestamp",
    # Raw text feeds: one delivered line each, with its arrival time.
    "water_lines": "seq bigint, received_at timestamp, line string",
    "reading_lines": "seq bigint, received_at timestamp, line string",
    "record_lines": "seq bigint, received_at timestamp, line string",
    "code_lines": "seq bigint, received_at timestamp, line string",
    # The captured table at the start of capture, and its change log.
    "order_snapshot": "id bigint, product_name string, create_time timestamp_ntz",
    "order_changes": (
        "before_id bigint, before_product_name string, before_create_time bigint, "
        "after_id bigint, after_product_name string, after_create_time bigint, "
        "source_db string, source_table string, source_file string, source_pos bigint, "
        "source_row int, op string, ts_ms bigint"
    ),
    # Raw change messages from several databases, one JSON envelope each.
    "change_json": "msg_offset bigint, value string, received_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream of new rows.

    New files dropped into the folder become new micro-batches; the query's
    checkpoint records which files were read, so a restart neither loses nor
    repeats rows.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream one table of a folder holding several tables.

    A table stored as a folder of part files is streamed from that folder, so
    new parts become new micro-batches. A table stored as one file is streamed
    from the enclosing folder with a file-name filter, since a stream source
    must be a folder.
    """
    path = table_path(folder, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if not single_file:
        return spark.readStream.schema(SCHEMAS[name]).parquet(path)
    return spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet").parquet(folder)
