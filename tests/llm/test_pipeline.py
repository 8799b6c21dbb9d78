"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == before
