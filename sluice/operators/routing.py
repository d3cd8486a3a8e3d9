"""Routing rows to named outputs.

Each row goes to exactly one output, chosen by a condition; rows no
condition claims stay in the ``main`` output. An output is a filter on the
tag, and a set of outputs is written once as a labelled table, so routing
adds no shuffle and the outputs always partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN = "main"


def tag_by(conditions: list[tuple[str, Column]], default: str = MAIN) -> Column:
    """The first output whose condition holds, else ``default``."""
    expr = None
    for name, cond in conditions:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def parity_tag(value: Column) -> Column:
    """``even`` when the value mod 2 is 0 (so −4 is even, −3 odd), ``odd``
    otherwise, ``main`` when the value is null."""
    return tag_by([("even", F.pmod(value, F.lit(2)) == 0), ("odd", F.pmod(value, F.lit(2)) != 0)])


def outputs(df: DataFrame, tag_col: str, names: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per named output (a filter on the tag)."""
    return {name: df.where(F.col(tag_col) == name) for name in names}
