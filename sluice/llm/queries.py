"""The corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.alignment import align_tokens
from sluice.llm.byte_bpe import encode_bytewise
from sluice.llm.exact_dedup import equal_texts
from sluice.llm.jaccard_join import similar_documents
from sluice.llm.language_model import score_texts, train
from sluice.llm.mixing import choose_mixture
from sluice.llm.quality import clean_lines
from sluice.llm.ranked_search import search_documents
from sluice.llm.repeats import remove_repeats
from sluice.llm.secrets import find_secrets
from sluice.llm.token_counts import count_tokens
from sluice.llm.tokens import encode_documents
from sluice.llm.toxicity import fit, fold, score_toxicity

# A general mixture: half English, the rest shared by three languages; other nodes
# (domains, sources) weigh as much as they have.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
DOMAINS = 4


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count per document and digests of its ids and of the text decoded from them."""
    return encode_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens per document, and which exceed a 512-token context."""
    return count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), limit=512)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return equal_texts(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return find_secrets(documents(spark, folder))


def mixing_levels() -> dict:
    """Domain (a fixed grouping of sources), language and source of a document."""
    domain = F.concat(F.lit("domain"), F.pmod(F.crc32(F.encode(F.coalesce("source", F.lit("")), "utf-8")), F.lit(DOMAINS)))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixture_weights() -> dict[str, float]:
    """Equal weight for every domain, and the same language weights within each."""
    domains = [f"domain{i}" for i in range(DOMAINS)]
    return {d: 1 / DOMAINS for d in domains} | {f"{d}/{lang}": w for d in domains for lang, w in LANGUAGE_WEIGHTS.items()}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that meet the target weights, at most twice each, half as many tokens as there are."""
    return choose_mixture(documents(spark, folder), mixing_levels(), mixture_weights(), share=0.5, max_epochs=2, seed=17)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics per document and whether it survives line-by-line cleaning."""
    return clean_lines(documents(spark, folder)).drop("clean_text")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; every fifth one is kept out of the training."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 1
    model = train(docs.filter(~held_out).select("text"))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), *[
        "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    ])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of every third one are kept out of the training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit(docs, labels.filter(~held_out), "doc_id", "text")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to: 80 % of 5-word shingles in common."""
    return similar_documents(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 20-word passages that occurred earlier."""
    return remove_repeats(documents(spark, folder), keep_text=False)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return align_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def bytewise_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token count per document and digests of its ids and of the bytes decoded from them."""
    return encode_bytewise(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
