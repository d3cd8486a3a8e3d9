"""Routing jobs: readings sent to even/odd outputs by level, written per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.routing import parity_tag
from sluice.session import fresh_dir
from sluice.sinks.labelled import read_labelled, write_labelled
from sluice.sources.tables import read_table


def route_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's output: ``even`` or ``odd`` by level, ``main`` when the
    level is null."""
    rows = read_table(spark, folder, "readings")
    return rows.select("seq", parity_tag(F.col("level")).alias("tag"))


def level_parity_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The whole readings table as one bounded run, routed by level parity;
    each output is written as its own folder and read back."""
    rows = read_table(spark, folder, "readings").select("seq", "level", parity_tag(F.col("level")).alias("output"))
    path = write_labelled(rows, fresh_dir(spark, "level-parity"), label_col="output")
    return read_labelled(spark, path, "seq bigint, level int, output string").select("seq", "level", "output")


def labelled_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The parity outputs written into one table with a ``label`` column, one
    folder per label; the result is the table read back."""
    rows = read_table(spark, folder, "readings").select("seq", "level", parity_tag(F.col("level")).alias("label"))
    path = write_labelled(rows, fresh_dir(spark, "labelled-sink"))
    return read_labelled(spark, path, "seq bigint, level int, label string").select("seq", "level", "label")


PARITY_ROUTES_SQL = """
SELECT seq, CASE WHEN level IS NULL THEN 'main' WHEN ((level % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM readings
"""

PARITY_OUTPUTS_SQL = """
SELECT seq, level,
       CASE WHEN level IS NULL THEN 'main' WHEN ((level % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS output
FROM readings
"""

PARITY_LABELS_SQL = """
SELECT seq, level,
       CASE WHEN level IS NULL THEN 'main' WHEN ((level % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS label
FROM readings
"""
