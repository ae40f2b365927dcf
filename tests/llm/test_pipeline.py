"""The stages in a row, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from ferry.llm import poisson_mix
from ferry.llm.storage import stored


def test_each_stage_keeps_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001))
        assert docs.columns == columns
        after = {r.doc_id for r in docs.collect()}
        assert after and after <= before
        before = after
    tokens = corpus_pipeline.write_token_files(spark, docs, sf001)
    assert tokens.count() == docs.count() and {r.doc_id for r in tokens.collect()} == before


def test_token_files_keep_copies_apart(spark):
    docs = spark.range(400).selectExpr("id doc_id", "concat('text ', id) text", "'a' source")
    mixed = stored(poisson_mix.replicate(docs, spark.createDataFrame([("a", 5.0)], "source string, rate double")).drop("copy"))
    tokens = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
    ids = [r.doc_id for r in tokens]
    assert sorted(ids) == sorted(r.doc_id for r in mixed.collect())
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 0.05 * len(ids)
