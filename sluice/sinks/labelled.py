"""Labelled outputs: one table, one folder per label.

A job with several outputs (on-time and late rows, even and odd rows, main
and side results) writes them into one table with a label column, partitioned
by that label. A reader selects one output by filtering on the label, which
Spark turns into folder pruning. Rewriting one label replaces only its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_labelled(df: DataFrame, path: str, label_col: str = "label", mode: str = "overwrite") -> str:
    """Write ``df`` under ``path``, one folder per distinct label value.

    Dynamic partition overwrite replaces only the labels present in ``df``, so
    rewriting one output leaves the others in place. Labels without rows get
    no folder.
    """
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(label_col)
        .parquet(path)
    )
    return path


def read_labelled(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a labelled table back, the label restored as a column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_outputs(outputs: dict[str, DataFrame], path: str, label_col: str = "label") -> DataFrame:
    """Write several outputs of one job in one pass, one folder per output.

    The outputs are unioned by column name (a column missing from an output
    is null there) and written partitioned by label. Outputs derived from the
    same upstream plan share its shuffles, which Spark computes once, so a
    job can write its small side outputs (late rows, bad lines) next to its
    aggregates without copying all of its input. Returns the written table.
    """
    frames = [df.withColumn(label_col, F.lit(name)) for name, df in outputs.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    write_labelled(union, path, label_col)
    spark = union.sparkSession
    return spark.read.schema(union.schema).parquet(path)


def output(written: DataFrame, name: str, columns: list[str], label_col: str = "label") -> DataFrame:
    """One output of a table written by ``write_outputs``."""
    return written.where(F.col(label_col) == name).select(*columns)
