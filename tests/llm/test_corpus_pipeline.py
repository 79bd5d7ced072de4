"""The whole corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from fareline.llm import bpe
from tests.llm.conftest import SCHEMA, odd_rows, sentence


def test_each_stage_removes_its_documents(spark, tmp_out):
    leak = sentence(800, 30)
    rows = odd_rows() + [(50, f"{sentence(60, 50)} {leak}", "aa", "s", None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(
        f"{tmp_out}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_out}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_out)
        assert docs.columns == SCHEMA.replace(" string", "").replace(" bigint", "").split(", ")
    left = {r.doc_id for r in docs.collect()}
    assert left == {3, 7, None, 8, 9, 10, 11} or left == {1, 7, None, 8, 9, 10, 11}
    found = corpus_pipeline.run(spark, tmp_out).collect()
    assert {r.doc_id for r in found} == left
    codec = bpe.load_codec(bpe.rank_path())
    assert all(codec.decode(bytes(r.ids)) == bytes(r.decoded) for r in found)
