"""From raw documents to token ids: drop toxic texts and copies, balance the sources, encode.

Every stage takes and returns documents with all their columns, except the last, which
returns token ids. Stages are written to the shared folder and read back, so each runs on
what the one before it kept, and a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact_dedup import equal_texts
from sluice.llm.jaccard_join import similar_documents
from sluice.llm.mixing import choose_mixture
from sluice.llm.queries import mixing_levels, mixture_weights, tokenizer_file
from sluice.llm.tokens import encode_documents
from sluice.llm.toxicity import fit, without_toxic
from sluice.session import fresh_dir

# Of the tokens that reach the mixture, so many stay; lower it to weigh languages more strictly.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject. Texts without words stay."""
    return without_toxic(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "text"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts. Rows without an id stay."""
    copies = equal_texts(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Rows without an id stay."""
    copies = similar_documents(docs).filter("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to meet the mixture's weights, each once. Rows without an id stay."""
    chosen = choose_mixture(docs, mixing_levels(), mixture_weights(), share=MIXTURE_SHARE, max_epochs=1, seed=17)
    kept = docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.filter(F.col("doc_id").isNull()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", balance_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
