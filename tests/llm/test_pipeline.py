"""The chain of stages from documents to token files."""

from __future__ import annotations

import corpus_pipeline
from hirelens.llm.mixing import mix_sources


def test_token_files_follow_the_mix(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    corpus_pipeline.mix(spark, docs, small_dir).write.parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), small_dir)
    order = [r.doc_id for r in mix_sources(docs, repeat_limit=1.5).orderBy("mix_position", "mix_pass", "doc_id").collect()]
    assert [r.doc_id for r in sorted(tokens.collect(), key=lambda r: r.start)] == order
    assert order != sorted(order)


def test_empty_tables_give_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
