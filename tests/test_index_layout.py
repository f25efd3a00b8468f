"""The text index is made where the texts are, and says what joined word lists say."""

from __future__ import annotations

import pytest

from hirelens.operators import postings as P
from hirelens.operators import tokens as T
from hirelens.plans.common import words
from hirelens.session import materialise

#: Company names made up for the tests.
NAMES = ["宽度网络科技有限公司", "网络科X技有限", "ABC网络 (2024)·Ltd", "有限公", "", None, "Beldra & Co of Zürich", "𠀀网络"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, name, name, name) for i, name in enumerate(NAMES)],
                                 "job_id long, name string, company_name1 string, company_name2 string")


@pytest.fixture(scope="module")
def word_tables(spark):
    dictionary = spark.createDataFrame([(w,) for w in ["宽度", "网络", "网络科技", "有限", "有限公司", "科技有限公司", "技", "𠀀网"]], "term string")
    stopwords = spark.createDataFrame([("of",), ("有限公司",), ("Co",)], "term string")
    return dictionary, stopwords, spark.createDataFrame([("宽度", "带宽"), ("abc", "xyz")], "term string, replacement string")


def rows(df):
    return sorted(tuple(r) for r in df.select("doc_id", "field", "term", "pos", "dl").collect())


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_expressions_give_the_tokens_of_joined_word_lists(docs, word_tables, monkeypatch):
    got = rows(P.build_job_postings(docs, *word_tables))
    monkeypatch.setattr(T, "word_pattern", lambda dictionary: None)
    assert got == rows(P.build_job_postings(docs, *word_tables)) and len(got) > 40


def test_postings_are_made_without_a_shuffle(docs, word_tables):
    assert shuffles(P.build_job_postings(docs, *word_tables)) == 0


def test_statistics_count_terms_before_the_shuffle(spark, small_dir, docs, word_tables):
    forward = P.analysed_texts(docs, *word_tables)
    expected = P.term_statistics(P.listed_postings(forward).drop("dl"))
    assert sorted(map(tuple, P.forward_statistics(forward).collect())) == sorted(map(tuple, expected.collect()))
    assert T.word_pattern(words(spark, small_dir)[0]) is not None


def test_written_postings_are_sorted_in_runs_without_a_shuffle(docs, word_tables):
    forward = materialise(P.analysed_texts(docs, *word_tables), "forward-index")
    for run in (10, 1_000_000):
        assert rows(P.sorted_postings(forward, run)) == rows(P.listed_postings(forward))
    assert shuffles(P.sorted_postings(forward)) == 0
    one_run = [(r.term.encode(), r.field, r.doc_id, r.pos) for r in P.sorted_postings(forward.coalesce(1)).collect()]
    assert [r[:2] for r in one_run] == sorted(r[:2] for r in one_run)


def test_changed_statistics_count_terms_before_the_shuffle(docs, word_tables):
    forward = materialise(P.analysed_texts(docs, *word_tables), "forward-index")
    stats = materialise(P.forward_statistics(forward), "statistics")
    old, new = forward.where("doc_id < 3"), forward.where("doc_id = 0")
    left = forward.where("doc_id = 0 OR doc_id >= 3")
    moved = P.moved_terms(stats, old, new)
    assert "hashpartitioning(doc_id" not in moved._jdf.queryExecution().executedPlan().toString()
    want = P.forward_statistics(left)
    assert sorted(map(tuple, moved.where("df > 0").collect())) == sorted(map(tuple, want.select("field", "term", "df").collect()))
    lengths = P.moved_lengths(P.field_lengths(stats), old, new)
    assert sorted(map(tuple, lengths.collect())) == sorted(map(tuple, P.field_lengths(want).collect()))
