"""Runnable filter, order and paging jobs over the job documents.

Default arguments are example criteria; callers pass their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import filters as P
from hirelens.operators.ordering import date_order, order_by_date, page, page_after
from hirelens.plans.common import documents


def run_filter_ids(spark: SparkSession, tables_dir: str,
                   ids=("1000", "1001", "1005", " 1002", "abc", "01003", "1000")) -> DataFrame:
    """Documents whose id text is exactly one of ``ids``."""
    docs = documents(spark, tables_dir, with_categories=False)
    return P.filter_ids(docs, list(ids)).select("job_id")


def run_filter_districts(spark: SparkSession, tables_dir: str,
                         ids=(755, 101, 99999)) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False)
    return P.filter_districts(docs, list(ids)).select("job_id", "district_id")


def run_filter_functions(spark: SparkSession, tables_dir: str, ids=(1003, 1042)) -> DataFrame:
    return P.filter_functions(documents(spark, tables_dir), list(ids)).select("job_id", "n_shared")


def run_filter_salary_floor(spark: SparkSession, tables_dir: str, low=30000) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False)
    return P.filter_salary_floor(docs, low).select("job_id", "salary_from")


def run_filter_salary_ceiling(spark: SparkSession, tables_dir: str, high=45000) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False)
    return P.filter_salary_ceiling(docs, high).select("job_id", "salary_to")


EXAMPLE_CRITERIA = dict(within_ids=None, district_ids=[755, 120], function_ids=[1000, 1001],
                        salary_from=10000, salary_to=60000)


def run_filter_jobs(spark: SparkSession, tables_dir: str, criteria=None) -> DataFrame:
    criteria = EXAMPLE_CRITERIA if criteria is None else criteria
    return P.filter_jobs(documents(spark, tables_dir), **criteria).select("job_id")


def run_count_hits(spark: SparkSession, tables_dir: str, criteria=None) -> DataFrame:
    """Exact number of documents meeting the criteria; one row, 0 if none."""
    criteria = EXAMPLE_CRITERIA if criteria is None else criteria
    return (P.filter_jobs(documents(spark, tables_dir), **criteria)
            .agg(F.count(F.lit(1)).cast("long").alias("total")))


def run_filter_near(spark: SparkSession, tables_dir: str, lat=22.5, lon=114.0,
                    radius_km=5.0) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False)
    return P.filter_near(docs, lat, lon, radius_km).select("job_id", "distance_km")


def run_order_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_by_date(documents(spark, tables_dir, with_categories=False))


def run_page(spark: SparkSession, tables_dir: str, start_at: int = 40, rows: int = 20) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False).select("job_id", "start_date")
    return page(docs, date_order(), start_at, rows).select("rank", "job_id")


def run_page_after(spark: SparkSession, tables_dir: str,
                   cursor=(dt.datetime(2024, 6, 1), 5000), rows: int = 20) -> DataFrame:
    docs = documents(spark, tables_dir, with_categories=False)
    return page_after(docs, cursor[0], cursor[1], rows)


# ------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what the jobs above return with their default
# arguments, over the tables registered as views under their names.

#: Postings whose decimal id text equals a list item exactly.
IDS_MATCH_SQL = """
SELECT job_id FROM jobs
WHERE CAST(job_id AS VARCHAR) IN ('1000', '1001', '1005', ' 1002', 'abc', '01003', '1000')
"""

#: Postings in the listed districts.
DISTRICTS_MATCH_SQL = """
SELECT job_id, district_id FROM jobs WHERE district_id IN (755, 101, 99999)
"""

#: Postings sharing a category with the list, with the number shared.
FUNCTIONS_MATCH_SQL = """
SELECT j.job_id, CAST(count(DISTINCT c.category_id) AS INTEGER) AS n_shared
FROM jobs j JOIN job_categories c USING (job_id)
WHERE c.category_id IN (1003, 1042)
GROUP BY j.job_id
"""

#: Postings whose integer salary floor is at least 30000.
SALARY_FLOOR_SQL = """
SELECT job_id, CAST(trunc(salary_from) AS INTEGER) AS salary_from
FROM jobs WHERE trunc(salary_from) >= 30000
"""

#: Postings whose integer salary ceiling is at most 45000.
SALARY_CEILING_SQL = """
SELECT job_id, CAST(trunc(salary_to) AS INTEGER) AS salary_to
FROM jobs WHERE trunc(salary_to) <= 45000
"""

_EXAMPLE_MATCHES = """
SELECT j.job_id FROM jobs j
WHERE j.district_id IN (755, 120)
  AND EXISTS (SELECT 1 FROM job_categories c
              WHERE c.job_id = j.job_id AND c.category_id IN (1000, 1001))
  AND trunc(j.salary_from) >= 10000 AND trunc(j.salary_to) <= 60000
"""

#: Postings meeting all example criteria (salary containment).
CRITERIA_MATCH_SQL = _EXAMPLE_MATCHES

#: Number of postings meeting all example criteria.
CRITERIA_COUNT_SQL = f"SELECT count(*) AS total FROM ({_EXAMPLE_MATCHES}) m"

#: Postings within 5 km of (22.5, 114.0) by the haversine formula.
NEAR_POINT_SQL = """
SELECT job_id, distance_km FROM (
  SELECT job_id,
         2 * 6371.0088 * asin(least(1.0, sqrt(
             pow(sin(radians(CAST(lat AS DOUBLE) - 22.5) / 2), 2)
             + cos(radians(22.5)) * cos(radians(CAST(lat AS DOUBLE)))
               * pow(sin(radians(CAST(lon AS DOUBLE) - 114.0) / 2), 2)))) AS distance_km
  FROM jobs WHERE lat IS NOT NULL AND lon IS NOT NULL) d
WHERE distance_km <= 5
"""

_DATE_RANKS = """
SELECT row_number() OVER (ORDER BY start_date DESC NULLS LAST, job_id) AS rank,
       job_id, start_date
FROM jobs
"""

#: Every posting ranked newest start date first.
DATE_RANKS_SQL = _DATE_RANKS

#: Ranks 41 to 60 of the date order.
DATE_PAGE_SQL = f"SELECT rank, job_id FROM ({_DATE_RANKS}) r WHERE rank > 40 AND rank <= 60"

#: The 20 postings after the cursor (2024-06-01, 5000) in date order.
AFTER_CURSOR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_date DESC NULLS LAST, job_id) AS INTEGER)
         AS position, job_id, start_date
FROM jobs
WHERE start_date < TIMESTAMP '2024-06-01 00:00:00'
   OR (start_date = TIMESTAMP '2024-06-01 00:00:00' AND job_id > 5000)
   OR start_date IS NULL
QUALIFY position <= 20
"""
