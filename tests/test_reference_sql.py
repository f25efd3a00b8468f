"""Each job with a plain-SQL statement of its result is compared with DuckDB
running that statement over the same tables: the smallest scale folder and
the folder of odd rows (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from hirelens.plans import  loading, text


def test_append_jobs_matches_sql(spark, small_dir):
    assert_same(loading.run_append_jobs(spark, small_dir), duck(small_dir),
                loading.APPENDED_JOBS_SQL)


@pytest.mark.parametrize("query", ["博恒", "博恒源务机中心", "兴云瑞", "Züdraras", "VEXBELVEX",
                                   "züdraras marwex holdings", "Beldra", "网络科技", "", "a"])
def test_company_match_other_queries(spark, small_dir, query):
    """Phrase match and scoring for queries that do occur in the data,
    including Latin, mixed case, a one-letter and an empty query."""
    expected = text.select_with(
        text.company_search_ctes(query),
        "SELECT doc_id AS job_id, sum(score) AS score FROM scored GROUP BY doc_id")
    got = text.run_match_company(spark, small_dir, query=query)
    assert_same(got, duck(small_dir), expected)
