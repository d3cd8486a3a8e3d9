"""Choose documents so that a corpus meets target weights per domain, language and source.

The weights form a tree. A token budget is handed down from the root: the children of
a node share its budget by weight, a child that cannot use its share leaves the
rest to its siblings, and only what a whole family cannot use goes back to the
families beside it. Each leaf then takes whole documents in a seeded random
order until its budget is reached, starting over in a new order (an epoch) if its
budget exceeds what it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import fresh_dir

NO_VALUE = "(none)"


def word_count(text: Column) -> Column:
    """Words of a text, its tokens for budgeting; null counts as empty."""
    text = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "))
    return F.when(text == "", 0).otherwise(F.size(F.split(text, " +"))).cast("long")


def _path(levels: Sequence[str]) -> Column:
    return F.concat_ws("/", *levels)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, float], budget: Column, max_epochs: int) -> DataFrame:
    """Add ``budget`` to a table of leaves (``levels``, ``tokens``).

    ``weights`` maps a node's path (``"web"``, ``"web/en"``) to its weight among its
    siblings. A node without one gets its share of its family's tokens; the weights
    divide what the others hold.
    """
    given = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    tree = leaves.withColumn("_usable", F.col("tokens") * F.lit(float(max_epochs)))
    root = tree.agg(F.sum("_usable").alias("_all"), F.sum("tokens").alias("_tokens"))
    parents = root.select(F.least(budget * F.col("_tokens"), F.col("_all")).alias("_budget"), F.lit("").alias("_parent"))
    for depth in range(1, len(levels) + 1):
        own = list(levels[:depth])
        nodes = tree.groupBy(*own).agg(F.sum("_usable").alias("_usable")).withColumn("_node", _path(own))
        nodes = nodes.withColumn("_parent", _path(own[:-1]) if depth > 1 else F.lit(""))
        if given is None:
            nodes = nodes.withColumn("_weight", F.col("_usable"))
        else:
            # Both kinds of weight are counted in tokens.
            family = Window.partitionBy("_parent")
            nodes = nodes.withColumn("_given", F.try_element_at(given, F.col("_node")))
            weighted = F.sum(F.when(F.col("_given").isNotNull(), F.col("_usable"))).over(family)
            given_part = F.col("_given") / F.greatest(F.sum("_given").over(family), F.lit(1e-12))
            nodes = nodes.withColumn("_weight", F.coalesce(given_part * weighted, F.col("_usable")))
        nodes = nodes.join(parents, "_parent")
        # Children fill up in the order in which growing equal shares per weight reach their limits.
        order = Window.partitionBy("_parent").orderBy(F.col("_usable") / F.greatest("_weight", F.lit(1e-12)), "_node")
        upto = order.rowsBetween(Window.unboundedPreceding, -1)
        onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.col("_budget") - F.coalesce(F.sum("_usable").over(upto), F.lit(0.0))
        rate = left / F.greatest(F.sum("_weight").over(onwards), F.lit(1e-12))
        nodes = nodes.withColumn("_rate", rate).withColumn("_full", F.col("_usable") <= F.col("_weight") * F.col("_rate"))
        rates = F.max(F.when(~F.col("_full"), F.col("_rate"))).over(Window.partitionBy("_parent"))
        nodes = nodes.withColumn("_share", F.when(F.col("_full"), F.col("_usable")).otherwise(F.least("_usable", F.col("_weight") * rates)))
        parents = nodes.select(F.col("_node").alias("_parent"), F.col("_share").alias("_budget"))
    return leaves.withColumn("_parent", _path(levels)).join(parents, "_parent").select(
        *leaves.columns, F.greatest(F.col("_budget"), F.lit(0.0)).alias("budget")
    )


def choose_mixture(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, float],
    share: float = 0.5,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The chosen documents: id, the level columns, ``n_tokens`` and ``epoch`` (from 0).

    ``share`` is the budget as a share of all tokens. A document chosen in several
    epochs has one row for each. A leaf overshoots its budget by less than one
    document. Null levels form a node named ``(none)``; empty texts hold no tokens and
    come along with whatever surrounds them in the order. Repeated rows count as documents.
    """
    spark = docs.sparkSession
    names = list(levels)
    # Texts are read once, for their sizes; all that follows works on this narrow table.
    sized_path = fresh_dir(spark, "document-sizes")
    docs.select(
        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("n_tokens"),
        *[F.coalesce(F.col(name) if column is None else column, F.lit(NO_VALUE)).cast("string").alias(f"_{name}") for name, column in levels.items()],
    ).write.parquet(sized_path)
    sized = spark.read.parquet(sized_path)
    keys = [f"_{name}" for name in names]

    leaves = sized.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))
    budgets = leaf_budgets(leaves, keys, weights, F.lit(share), max_epochs)
    budgets = budgets.withColumn("_epochs", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)))).withColumn(
        "_rest", F.col("budget") - F.col("_epochs") * F.col("tokens")
    )
    # A leaf's order is cut into about sqrt(n) sections of sqrt(n) documents: sections are
    # summed first, and only the one in which the budget ends is ordered row by row.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("id")), 11) / F.lit(float(1 << 53))
    placed = sized.join(budgets, keys).withColumn("_place", place).withColumn(
        "_section", F.floor(F.col("_place") * F.ceil(F.sqrt("n_docs")))
    )
    # Dealt out by section: left to itself, Spark would keep a large leaf in the task that joined it.
    placed = placed.repartition(*keys, "_section")
    sections = placed.groupBy(*keys, "_section").agg(F.sum("n_tokens").alias("_in_section"))
    before = Window.partitionBy(*keys).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.withColumn("_before", F.coalesce(F.sum("_in_section").over(before), F.lit(0)))
    placed = placed.join(sections, [*keys, "_section"])
    whole = placed.filter(F.col("_before") + F.col("_in_section") <= F.col("_rest")).withColumn("_taken", F.lit(1))
    cut = placed.filter((F.col("_before") + F.col("_in_section") > F.col("_rest")) & (F.col("_before") < F.col("_rest")))
    inside = Window.partitionBy(*keys).orderBy("_place", "id").rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn(
        "_taken", (F.col("_before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) < F.col("_rest")).cast("int")
    )
    later = placed.filter((F.col("_before") + F.col("_in_section") > F.col("_rest")) & (F.col("_before") >= F.col("_rest")))
    chosen = whole.unionByName(cut).unionByName(later.withColumn("_taken", F.lit(0)))
    times = (F.col("_epochs") + F.col("_taken")).cast("int")
    return chosen.filter(times > 0).select(
        F.col("id").alias(id_col),
        *[F.col(f"_{name}").alias(name) for name in names],
        "n_tokens",
        F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"),
    )
