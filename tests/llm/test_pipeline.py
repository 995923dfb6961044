"""The corpus pipeline from documents to packed sequences, on odd and on empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def _save(spark, docs, folder):
    """Documents with made-up labels that find nothing toxic."""
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_on_odd_documents(spark, odd_docs, tmp_path):
    folder = _save(spark, odd_docs, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd_docs.columns and docs.count() > 0
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} <= {r.doc_id for r in odd_docs.collect()} - {1, 2}  # copies of document 0
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]


def test_pipeline_on_empty_tables(spark, odd_docs, tmp_path):
    assert corpus_pipeline.run(spark, _save(spark, odd_docs.where(F.lit(False)), tmp_path)).count() == 0
