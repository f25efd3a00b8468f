"""Posting history, similar titles, predicted categories and corrected names."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hirelens import schemas
from hirelens.operators.history import posting_history, postings_at


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def posting(job_id, updated_at=None, **values):
    row = {"job_id": job_id, "district_id": 1, "name": "", "company_name1": "", "company_name2": "", "updated_at": updated_at} | values
    return tuple(row.get(c) for c in schemas.JOB_COLUMNS)


@pytest.fixture(scope="module")
def no_words(spark):
    return (spark.createDataFrame([], "term string, length int"), spark.createDataFrame([], "term string"),
            spark.createDataFrame([], "term string, replacement string"))


def test_history_of_late_and_repeated_deliveries(spark):
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    jobs = spark.createDataFrame([posting(1, day(5), name="stored"), posting(2, None, name="no time")], schemas.JOBS)
    fed = [(posting(1, day(5), name="sent later"), day(9)), (posting(1, day(3), name="late"), day(8)), (posting(1, day(5, 7), name="same day"), day(6)),
           (posting(1, day(3), name="late"), day(8)), (posting(2, day(4), name="timed"), day(4)), (posting(3, day(4), name="only fed"), day(4))]
    changes = spark.createDataFrame([(*row, at) for row, at in fed], schemas.JOB_CHANGES)
    history = posting_history(jobs, changes)
    got = [tuple(r) for r in history.select("job_id", "version", "name", "valid_from", "valid_to").orderBy("job_id", "version").collect()]
    assert got == [(1, 1, "late", day(3), day(5)), (1, 2, "sent later", day(5), day(5, 7)), (1, 3, "same day", day(5, 7), None),
                   (2, 1, "no time", None, day(4)), (2, 2, "timed", day(4), None), (3, 1, "only fed", day(4), None)]
    names = lambda moment: {r["name"] for r in postings_at(history, moment).collect()}
    assert names(day(3, 1)) == {"late", "no time"}
    assert names(day(5)) == {"sent later", "timed", "only fed"}
