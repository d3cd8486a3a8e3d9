"""Find documents with equal text, whatever their white space, and the copy to keep.

Equal texts meet in three steps, so that a text copied a billion times never
gathers in one task: each task combines its own copies, then each digest's copies
are combined per salt, then the few salt winners are combined across salts. Every
step groups by the text itself beside its digest, so texts are joined only if
they are equal in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def without_spaces(text: Column) -> Column:
    """The text without any character of ``[\\x20\\x09-\\x0D]``; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most characters stays, then the smallest id.
    Null and blank texts are equal to each other. A null id counts as larger than
    any other. Rows that repeat both id and text are members of one group, each
    marked kept if theirs is the id that stays. Other columns are not read.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        without_spaces(F.col(text_col).cast("string")).alias("content"),
        F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"),
    ).withColumn("digest", F.sha2("content", 256))
    # The least of these structs is the row that stays.
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    per_salt = rows.groupBy("digest", "salt", "content").agg(F.min(rank).alias("best"), F.count("*").alias("n"))
    groups = per_salt.groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts")
    )
    # Rows find their group by digest and salt: a large group is spread over the salts again.
    keepers = groups.select("digest", F.explode("salts").alias("salt"), F.col("best.id").alias("keep_id"), "group_size")
    return rows.select("id", "digest", "salt").join(keepers, ["digest", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
