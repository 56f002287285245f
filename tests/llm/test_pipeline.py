"""The corpus pipeline, stage by stage, on the small sample."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_columns_and_only_drops(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).checkpoint() if spark.sparkContext.getCheckpointDir() else stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() < docs.count(), name
        docs = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {r.doc_id: r.text or "" for r in docs.collect()}
