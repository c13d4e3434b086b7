"""The stages run one after another on odd documents and on none."""

import os

import pytest

import corpus_pipeline
from tests.llm.samples import documents, odd_texts


@pytest.mark.parametrize("texts", [odd_texts(), []])
def test_stages(spark, scratch, texts):
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    passage = " ".join((texts[30] if texts else "a").split()[:12])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "token_ids"]
    kept = {r.doc_id for r in out.collect()}
    assert len(kept) <= len(texts) and 30 not in kept
    assert not texts or len(kept) > 20
