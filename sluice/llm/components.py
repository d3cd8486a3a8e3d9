"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: ``(node, component)``.

    ``links`` has ids ``a`` and ``b``, in any order and number. Each round points the
    neighbours of every node to the smallest of them, first the larger ones, then the
    smaller; the number of rounds grows with the logarithm of the longest path. Rounds are
    written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def least_neighbours(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))

    def saved(pairs: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/links-{step}"
        pairs.filter("a > b").distinct().write.parquet(path)
        pairs = spark.read.parquet(path)
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    step = 0
    pairs, state = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), step)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(least_neighbours(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a > b").distinct()
        least = least_neighbours(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = smaller.unionByName(least.select("a", F.col("least").alias("b")))
        step += 1
        pairs, new_state = saved(smaller, step)
        if new_state == state:
            break
        state = new_state
    labels = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
