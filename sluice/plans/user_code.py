"""User code per key and window.

``window_apply`` hands whole windows (all rows of a sensor's 5-second window,
never part of one) to a Python function as pandas DataFrames, one Arrow batch
at a time, and takes back zero or more rows per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import windows
from sluice.sources.tables import read_table

WINDOW_STATS_SCHEMA = (
    "sensor_id string, window_start bigint, window_end bigint, readings bigint, "
    "median_temperature double, temperature_spread double"
)


def temperature_window_stats(group: pd.DataFrame) -> pd.DataFrame:
    """Example user code, given whole windows: median and spread of each
    window's finite temperatures, and how many there are; windows without a
    finite temperature give no row."""
    finite = group[group["temperature"].notna() & np.isfinite(group["temperature"].astype("float64"))]
    g = finite.groupby(["sensor_id", "window_start", "window_end"], sort=False)["temperature"]
    out = g.agg(readings="count", median_temperature="median", low="min", high="max").reset_index()
    out["temperature_spread"] = out["high"] - out["low"]
    return out[["sensor_id", "window_start", "window_end", "readings", "median_temperature", "temperature_spread"]]


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Median and spread of temperature per sensor and 5-second window,
    computed by user code over each window's rows."""
    rows = read_table(spark, folder, "readings").select("sensor_id", "ts_ms", "temperature")
    return windows.window_apply(rows, "sensor_id", "ts_ms", 5000, temperature_window_stats, WINDOW_STATS_SCHEMA)


STATISTICS_SCHEMA = (
    "sensor_id string, window_start bigint, window_end bigint, row_count bigint, "
    "median_temperature double, temperature_spread double"
)


def median_and_spread(rows: pd.DataFrame) -> pd.DataFrame:
    """User code given whole windows: row count, median and spread; one NaN makes both NaN."""
    g = rows.groupby(["sensor_id", "window_start", "window_end"], sort=False)["temperature"]
    out = g.agg(row_count="size", median_temperature="median", low="min", high="max").reset_index()
    spoilt = g.agg(lambda t: t.isna().any()).to_numpy(bool)
    with np.errstate(invalid="ignore"):
        out["temperature_spread"] = out["high"] - out["low"]
    out.loc[spoilt, ["median_temperature", "temperature_spread"]] = np.nan
    return out.drop(columns=["low", "high"])[["sensor_id", "window_start", "window_end", "row_count",
                                              "median_temperature", "temperature_spread"]]


def window_statistics(readings: DataFrame, func=median_and_spread, schema: str = STATISTICS_SCHEMA) -> DataFrame:
    """Run a function over all readings with a temperature of each sensor and 5-second window."""
    rows = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "ts_ms", "temperature")
    return windows.window_apply(rows, "sensor_id", "ts_ms", 5000, func, schema)


def median_and_spread_per_window(readings: DataFrame) -> DataFrame:
    """``median_and_spread`` of every sensor and window."""
    found = window_statistics(readings)
    # pandas hands NaN back as null; no window here lacks a temperature.
    values = {c: F.coalesce(c, F.lit(float("nan"))) for c in ("median_temperature", "temperature_spread")}
    return found.withColumns(values)


WINDOW_STATS_SQL = """
SELECT sensor_id, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end,
       count(*) AS readings, median(temperature) AS median_temperature,
       max(temperature) - min(temperature) AS temperature_spread
FROM readings
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND temperature::VARCHAR NOT IN ('nan', 'inf', '-inf')
GROUP BY 1, 2, 3
"""
