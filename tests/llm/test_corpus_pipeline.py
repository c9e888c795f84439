"""The pipeline's steps one after the other, on invented rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_text_jobs import SCHEMA, invented


def test_steps_keep_the_columns_of_documents(spark, tmp_path):
    first = spark.createDataFrame(invented(60), SCHEMA)
    first.write.parquet(str(tmp_path / "documents.parquet"))
    docs = first
    for name, step in corpus_pipeline.STAGES:
        out = step(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        out = spark.read.parquet(str(tmp_path / name))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == first.columns
            assert 0 < out.count()
            docs = out
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}
