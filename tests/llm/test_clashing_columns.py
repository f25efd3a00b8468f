"""Tables with column names that operators use themselves, and repeated ids."""

from __future__ import annotations

import pytest

from hirelens.llm.decontamination import drop_leaks
from hirelens.llm.mixing import mix_sources
from hirelens.llm.near_duplicates import keep_one_per_class
from hirelens.llm.samples import labelled_sample
from hirelens.llm.toxicity import drop_toxic, learn_toxicity

EXTRA = ["_text", "_name", "_id", "_row", "passes", "repeats", "mix_tokens", "_place", "_block", "source ", "key", "id"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{i * 31 + k}" for k in range(40)), f"s{i % 2}", *range(len(EXTRA))) for i in range(20)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *EXTRA])


def test_rows_keep_their_clashing_columns(spark, docs):
    labels = spark.createDataFrame([(i, 0) for i in range(5)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "nothing of this is in any text of the table at all today")], "item_id long, text string")
    want = sorted(map(tuple, docs.collect()))
    for kept in (drop_toxic(docs, learn_toxicity(docs, labels), 1.1), keep_one_per_class(docs), drop_leaks(docs, benchmark)):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == want
    mixed = mix_sources(docs, repeat_limit=1.0)
    others = [c for c in docs.columns if c != "mix_tokens"]
    assert mixed.columns == [*others, "mix_tokens", "mix_weight", "mix_pass", "mix_position"]
    assert {tuple(r) for r in mixed.select(*[f"`{c}`" for c in others]).collect()} == {
        tuple(r) for r in docs.select(*[f"`{c}`" for c in others]).collect()}


def test_samples_are_bounded_in_rows(spark):
    docs = spark.range(3000).selectExpr("1 AS doc_id", "concat('text ', id) AS text")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, "toxic", 10).count() == 1
