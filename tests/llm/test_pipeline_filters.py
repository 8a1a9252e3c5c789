"""The filtering stages of the pipeline drop rows and leave all columns as they are."""

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("stage", [pipeline.drop_toxic, pipeline.drop_poor])
def test_filters_keep_columns_named_like_their_scores(spark, sf001, stage):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    own = {"severity": "'s'", "_severity": "doc_id", "quality": "'q'", "Quality_": "doc_id + 1", "_quality": "doc_id + 2"}
    wide = docs.selectExpr("*", *[f"{value} as {name}" for name, value in own.items()])
    plain = {r["doc_id"] for r in stage(spark, docs, sf001).collect()}
    kept = stage(spark, wide, sf001)
    assert kept.columns == wide.columns
    rows = kept.select("doc_id", *own).collect()
    assert {r["doc_id"] for r in rows} == plain and 0 < len(plain) < docs.count()
    assert all(tuple(r)[1:] == ("s", r["doc_id"], "q", r["doc_id"] + 1, r["doc_id"] + 2) for r in rows)
