from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm.exact_dedup import equal_texts


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        kept = spark.createDataFrame(kept.toPandas(), docs.schema)
        if name == "exact duplicates":
            assert equal_texts(kept).filter("group_size > 1").count() == 0
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]


def test_whole_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(len(r.token_ids) == r.n_tokens for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name


def test_the_mixture_keeps_rows_without_an_id(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    kept = corpus_pipeline.balance_sources(spark, docs.unionByName(nameless), sf0001)
    assert kept.filter("doc_id IS NULL").count() == docs.count()
    assert 0 < kept.filter("doc_id IS NOT NULL").count() <= docs.count()
