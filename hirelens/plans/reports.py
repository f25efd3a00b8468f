"""Runnable reports over the posting table, and what they return as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import reports as R
from hirelens.operators.postings import build_suggestion_postings, write_suggestion_postings
from hirelens.session import materialise, run_folder
from hirelens.sources.tables import read_job_categories, read_jobs


def run_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Openings advertised again within 30 days, and the posting to keep."""
    return R.duplicate_postings(read_jobs(spark, tables_dir))


def run_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open postings, new postings and median pay by month and category."""
    return R.market_report(read_jobs(spark, tables_dir), read_job_categories(spark, tables_dir))


def run_build_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the companies' autocomplete records and their postings."""
    records = materialise(R.company_suggestions(read_jobs(spark, tables_dir)), "suggestions")
    write_suggestion_postings(build_suggestion_postings(records),
                              f"{run_folder(spark, 'suggestion-postings')}/postings")
    return records


# ------------------------------------------------------ reference SQL (DuckDB)

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

#: Postings of one opening, each at most 30 days after the one before.
DUPLICATE_POSTINGS_SQL = f"""
WITH keyed AS (
  SELECT job_id, start_date, district_id, lower(regexp_replace(name, '{_SPACE}', '', 'g')) AS title,
         lower(regexp_replace(company_name1, '{_SPACE}', '', 'g')) AS company
  FROM jobs WHERE start_date IS NOT NULL),
gaps AS (
  SELECT *, coalesce(start_date > lag(start_date) OVER w + INTERVAL 720 HOURS, false) AS gap
  FROM keyed WINDOW w AS (PARTITION BY district_id, title, company ORDER BY start_date)),
runs AS (
  SELECT *, sum(gap::INTEGER) OVER (PARTITION BY district_id, title, company ORDER BY start_date) AS run
  FROM gaps)
SELECT job_id, first_value(job_id) OVER (g ORDER BY start_date DESC, job_id DESC) AS keep_id,
       count(*) OVER g AS n_postings
FROM runs WINDOW g AS (PARTITION BY district_id, title, company, run)
QUALIFY count(*) OVER g > 1
"""

#: The market by month and category, and over all postings.
MARKET_REPORT_SQL = """
WITH months AS (
  SELECT unnest(generate_series(min(date_trunc('month', start_date)), max(date_trunc('month', start_date)),
                                INTERVAL 1 MONTH)) AS month
  FROM jobs),
pay AS (
  SELECT job_id, start_date, end_date, CAST(salary_from + salary_to AS DOUBLE) / 2 AS pay FROM jobs
  WHERE end_date IS NULL OR end_date >= start_date),
kinds AS (
  SELECT pay.*, l.category_id
  FROM pay JOIN (SELECT DISTINCT job_id, category_id FROM job_categories) l ON l.job_id = pay.job_id
  WHERE l.category_id IS NOT NULL
  UNION ALL SELECT *, NULL FROM pay)
SELECT CAST(month AS DATE) AS month, category_id, count(*) AS n_open,
       count(*) FILTER (WHERE start_date >= month) AS n_started, median(pay) AS median_pay
FROM months JOIN kinds ON start_date < month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date >= month)
GROUP BY month, category_id
"""

#: One autocomplete record per company.
COMPANY_SUGGESTIONS_SQL = f"""
WITH names AS (
  SELECT lower(regexp_replace(company_name1, '{_SPACE}', '', 'g')) AS company,
         regexp_replace(company_name1, '^{_SPACE}|{_SPACE}$', '', 'g') AS t1,
         regexp_replace(company_name2, '^{_SPACE}|{_SPACE}$', '', 'g') AS t2
  FROM jobs),
first AS (
  SELECT company, t1, sum(count(*)) OVER (PARTITION BY company) AS n_postings
  FROM names WHERE company <> '' GROUP BY company, t1
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, t1) = 1),
second AS (
  SELECT company, t2 FROM names WHERE t2 <> '' GROUP BY company, t2
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, t2) = 1)
SELECT row_number() OVER o AS suggestion_id, 1 AS type_id, row_number() OVER o AS sort_order,
       t1 AS searchtext_1, t2 AS searchtext_2, CAST(n_postings AS BIGINT) AS n_postings
FROM first LEFT JOIN second USING (company) WINDOW o AS (ORDER BY n_postings DESC, t1)
"""
