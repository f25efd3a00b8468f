"""Search semantics: phrase positions, filters, paging, and batch answers
equal to answering each request alone."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from hirelens.operators import filters as P
from hirelens.operators.matching import match_phrase
from hirelens.operators.ordering import date_order, order_by_date, page, page_after
from hirelens.operators.postings import with_field_lengths
from hirelens.plans.common import documents, job_index


def postings(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, field string, term string, pos int")
    return with_field_lengths(df)


def query(spark, rows):
    return spark.createDataFrame(rows, "qkey long, field string, term string, p int")


def test_phrase_needs_consecutive_positions(spark):
    post = postings(spark, [(1, "f", "a", 0), (1, "f", "b", 1),
                            (2, "f", "a", 0), (2, "f", "x", 1), (2, "f", "b", 2),
                            (3, "f", "b", 0), (3, "f", "a", 1)])
    got = {r.doc_id: r.freq for r in match_phrase(
        post, query(spark, [(0, "f", "a", 0), (0, "f", "b", 1)])).collect()}
    assert got == {1: 1}


def test_query_gap_accepts_any_token_but_document_gap_stays(spark):
    # Document 1 has "a ? b" (its middle token was a stop word), document 2
    # has "a b"; the query "a <gap> b" matches only document 1.
    post = postings(spark, [(1, "f", "a", 0), (1, "f", "b", 2),
                            (2, "f", "a", 0), (2, "f", "b", 1)])
    got = {r.doc_id for r in match_phrase(
        post, query(spark, [(0, "f", "a", 0), (0, "f", "b", 2)])).collect()}
    assert got == {1}


def test_repeated_query_term_counts_positions(spark):
    post = postings(spark, [(1, "f", "a", 0), (1, "f", "a", 1), (1, "f", "a", 2),
                            (2, "f", "a", 0)])
    got = {r.doc_id: r.freq for r in match_phrase(
        post, query(spark, [(0, "f", "a", 0), (0, "f", "a", 1)])).collect()}
    assert got == {1: 2}


def test_criteria_presence_rules():
    assert not P.present(None) and not P.present([])
    assert P.present(0) and P.present("") and P.present([0])


def test_id_texts_must_equal_decimal_text():
    assert P.canonical_ids(["1000", " 1002", "01003", "abc", "1000", "0", "-5"]) == [0, 1000]


def test_no_criteria_match_everything(spark, small_dir):
    docs = documents(spark, small_dir, with_categories=False)
    assert P.filter_jobs(docs).count() == docs.count()


def test_zero_is_a_salary_bound(spark, small_dir):
    docs = documents(spark, small_dir, with_categories=False)
    floor = P.filter_salary_floor(docs, 0)
    assert floor.count() == docs.where(F.col("salary_from") >= 0).count()
    assert floor.where(F.col("salary_from").isNull()).count() == 0


def test_pages_concatenate_to_the_full_order(spark, small_dir):
    docs = documents(spark, small_dir, with_categories=False).select("job_id", "start_date")
    full = [r.job_id for r in order_by_date(docs).orderBy("rank").collect()]
    paged = []
    for start in range(0, len(full) + 50, 50):
        paged += [r.job_id for r in page(docs, date_order(), start, 50).orderBy("rank").collect()]
    assert paged == full


def test_page_rejects_negative_values(spark, small_dir):
    docs = documents(spark, small_dir, with_categories=False)
    with pytest.raises(ValueError):
        page(docs, date_order(), -1, 20)
    assert page(docs, date_order(), 0, 0).count() == 0


def test_cursor_pages_follow_offset_pages(spark, small_dir):
    docs = documents(spark, small_dir, with_categories=False).select("job_id", "start_date")
    first = page(docs, date_order(), 0, 30).orderBy("rank").collect()
    last = first[-1]
    after = page_after(docs, last.start_date, last.job_id, 30).orderBy("position").collect()
    offset = page(docs, date_order(), 30, 30).orderBy("rank").collect()
    assert [r.job_id for r in after] == [r.job_id for r in offset]


def _request(row) -> dict:
    return {k: row[k] for k in ["within_ids", "district_ids", "function_ids", "salary_from",
                                "salary_to", "query", "start_at", "rows", "sort"]}


def _sample(valid_rows):
    """A few requests of every shape (which criteria are present, sort)."""
    seen, out = {}, []
    for r in sorted(valid_rows, key=lambda r: r.request_id):
        shape = (bool(r.within_ids), bool(r.district_ids), bool(r.function_ids),
                 r.salary_from is not None, r.salary_to is not None, r.query is not None,
                 r.sort == 2)
        if seen.get(shape, 0) < 1:
            seen[shape] = seen.get(shape, 0) + 1
            out.append(r)
    return out[:24]


@pytest.fixture(scope="module")
def index(spark, small_dir):
    return job_index(spark, small_dir)


def test_phrase_matches_are_not_moved(spark):
    """Phrases are sent to the texts, which are searched where they lie."""
    from hirelens.operators.postings import forward_statistics, listed_postings

    texts = spark.createDataFrame([(1, "company_name1", {0: "a", 1: "b", 3: "a", 4: "b"}, 4), (2, "company_name1", {0: "b", 1: "a"}, 2)],
                                  "doc_id long, field string, tokens map<int,string>, dl int")
    asked = query(spark, [(7, "company_name1", "a", 0), (7, "company_name1", "b", 1)])
    found = match_phrase(listed_postings(texts), asked, texts, forward_statistics(texts))
    assert [(r.qkey, r.doc_id, r.freq, r.dl) for r in found.collect()] == [(7, 1, 2, 4)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
