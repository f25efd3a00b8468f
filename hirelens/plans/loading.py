"""Runnable load jobs: checked scans, stand-in postings, keys, category
links and seeding, feed compaction, audits.  Defaults are example
parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import loading as L
from hirelens.operators.changes import changed_jobs, dedupe_change_feed, job_id_batch
from hirelens.session import run_folder
from hirelens.sources.tables import (read_categories, read_job_categories, read_job_changes,
                                     read_jobs, read_table, scan_jobs)
from hirelens.sources.wordfiles import load_pools

NOW = dt.datetime(2025, 1, 1)


def run_scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posting rows; rule-breaking rows are written to a quarantine."""
    valid, quarantine = scan_jobs(spark, tables_dir)
    quarantine.write.mode("errorifexists").parquet(f"{run_folder(spark, 'jobs-quarantine')}/rows")
    return valid


def run_changed_jobs(spark: SparkSession, tables_dir: str,
                     since=dt.datetime(2024, 1, 1), until=dt.datetime(2024, 6, 30, 23, 59, 59)
                     ) -> DataFrame:
    return changed_jobs(read_jobs(spark, tables_dir), until, since).select("job_id", "updated_at")


def run_job_id_batch(spark: SparkSession, tables_dir: str, last_id: int = 5000,
                     n: int = 1000) -> DataFrame:
    return job_id_batch(read_jobs(spark, tables_dir), last_id, n)


def run_dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_change_feed(read_job_changes(spark, tables_dir))


def run_generate_jobs(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 7) -> DataFrame:
    pools = load_pools(read_table(spark, tables_dir, "name_pools"))
    return L.generate_jobs(spark, pools, n, seed)


def run_assign_categories(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return L.assign_categories(read_jobs(spark, tables_dir), read_categories(spark, tables_dir), seed)


def run_assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.assign_ids(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir))


def run_append_jobs(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """The posting table with absent feed postings appended, written to a
    run folder and read back after a key-uniqueness check."""
    out = L.append_jobs(read_jobs(spark, tables_dir), read_job_changes(spark, tables_dir), now)
    path = f"{run_folder(spark, 'append-jobs')}/jobs"
    out.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    dup = written.groupBy("job_id").count().where("count > 1").limit(1).count()
    if dup:
        raise RuntimeError("appended posting table has repeated keys")
    return written


def run_seed_categories(spark: SparkSession, tables_dir: str, now=NOW) -> DataFrame:
    """The category table after seeding, written and count-checked."""
    categories = read_categories(spark, tables_dir)
    pools = read_table(spark, tables_dir, "name_pools")
    seeded, inserted = L.seed_categories(categories, pools, now)
    path = f"{run_folder(spark, 'categories')}/categories"
    seeded.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if written.count() != categories.count() + inserted:
        raise RuntimeError("seeded category count does not match the missing names")
    return written


def run_load_generated_jobs(spark: SparkSession, tables_dir: str, n: int = 10000,
                            seed: int = 7, now=NOW) -> DataFrame:
    """Seed categories, generate ``n`` postings, append them with new keys
    after the existing ones (in row_index order) and link each to one seeded
    category.  Written tables are reconciled against ``n``."""
    folder = run_folder(spark, "generated-load")
    jobs = read_jobs(spark, tables_dir)
    seeded, _ = L.seed_categories(read_categories(spark, tables_dir),
                                  read_table(spark, tables_dir, "name_pools"), now)
    seeded.write.mode("errorifexists").parquet(f"{folder}/categories")
    categories = spark.read.parquet(f"{folder}/categories")
    pools = load_pools(read_table(spark, tables_dir, "name_pools"))
    first = L.next_key(jobs, "job_id")
    generated = L.generate_jobs(spark, pools, n, seed).withColumn(
        "job_id", (F.col("row_index") + F.lit(first)).cast("long"))
    generated.select("job_id", "row_index", *schemas.JOB_COLUMNS[1:]).write.mode(
        "errorifexists").parquet(f"{folder}/new_jobs")
    new_jobs = spark.read.parquet(f"{folder}/new_jobs")
    links = L.assign_categories(new_jobs, categories, seed)
    links.write.mode("errorifexists").parquet(f"{folder}/new_links")
    new_links = spark.read.parquet(f"{folder}/new_links")
    inserted, linked = new_jobs.count(), new_links.count()
    if inserted != n or linked != n:
        raise RuntimeError(f"load mismatch: {inserted} postings, {linked} links, expected {n}")
    return new_jobs.join(new_links, "job_id").select("job_id", "row_index", "category_id")


def run_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.constraint_violations({
        "jobs": read_jobs(spark, tables_dir),
        "categories": read_categories(spark, tables_dir),
        "job_categories": read_job_categories(spark, tables_dir),
    })


# ------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what the load jobs above return with their default
# arguments, over the tables registered as views under their names.

#: Postings updated in (2024-01-01, 2024-06-30 23:59:59].
CHANGED_WINDOW_SQL = """
SELECT job_id, updated_at FROM jobs
WHERE updated_at > TIMESTAMP '2024-01-01 00:00:00'
  AND updated_at <= TIMESTAMP '2024-06-30 23:59:59'
"""

#: The 1000 smallest keys not above 5000, ranked.
KEY_BATCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_id) AS INTEGER) AS rank, job_id
FROM jobs WHERE job_id <= 5000
QUALIFY rank <= 1000
"""

#: Per posting of the change feed: newest version, deliveries, distinct
#: versions, late deliveries, first and last arrival.
FEED_SUMMARY_SQL = """
WITH late AS (
  SELECT a.job_id, count(*) AS late FROM job_changes a
  WHERE EXISTS (SELECT 1 FROM job_changes b
                WHERE b.job_id = a.job_id AND b.received_at < a.received_at
                  AND b.updated_at > a.updated_at)
  GROUP BY a.job_id)
SELECT c.job_id, max(c.updated_at) AS latest_updated_at, count(*) AS deliveries,
       count(DISTINCT (c.job_id, c.district_id, c.name, c.company_name1, c.company_name2,
                       c.start_date, c.end_date, c.salary_from, c.salary_to, c.lat, c.lon,
                       c.created_at, c.updated_at)) AS versions,
       coalesce(max(l.late), 0) AS late,
       min(c.received_at) AS first_received, max(c.received_at) AS last_received
FROM job_changes c LEFT JOIN late l USING (job_id)
GROUP BY c.job_id
"""

#: Posting rows that keep the NOT NULL, length and key rules.
VALID_JOBS_SQL = """
WITH k AS (SELECT job_id, count(*) AS n FROM jobs GROUP BY job_id)
SELECT j.job_id, j.district_id, j.name, j.company_name1, j.company_name2, j.start_date,
       j.end_date, j.salary_from, j.salary_to, j.lat, j.lon, j.created_at, j.updated_at
FROM jobs j JOIN k USING (job_id)
WHERE k.n = 1 AND j.district_id IS NOT NULL AND j.name IS NOT NULL
  AND j.company_name1 IS NOT NULL AND j.company_name2 IS NOT NULL
  AND length(j.name) <= 255 AND length(j.company_name1) <= 255
  AND length(j.company_name2) <= 255
"""

#: Feed postings absent from the table, keyed after its largest key in
#: order of first arrival.
NEW_KEYS_SQL = """
WITH batch AS (
  SELECT job_id AS source_job_id, min(received_at) AS first_seen FROM job_changes
  WHERE job_id NOT IN (SELECT job_id FROM jobs) GROUP BY job_id)
SELECT source_job_id,
       (SELECT coalesce(max(job_id), 999) FROM jobs)
         + row_number() OVER (ORDER BY first_seen, source_job_id) AS job_id,
       first_seen
FROM batch
"""

#: The posting table after appending the latest row of each absent feed
#: posting, keyed in order of that row's arrival.
APPENDED_JOBS_SQL = """
WITH latest AS (
  SELECT * FROM job_changes WHERE job_id NOT IN (SELECT job_id FROM jobs)
  QUALIFY row_number() OVER (PARTITION BY job_id
                             ORDER BY updated_at DESC, received_at DESC) = 1),
numbered AS (
  SELECT (SELECT max(job_id) FROM jobs)
           + row_number() OVER (ORDER BY received_at, job_id) AS new_id, *
  FROM latest)
SELECT job_id, CAST(NULL AS BIGINT) AS source_job_id, district_id, name, company_name1,
       company_name2, start_date, end_date, salary_from, salary_to, lat, lon,
       created_at, updated_at
FROM jobs
UNION ALL
SELECT new_id, job_id, district_id, name, company_name1, company_name2, start_date,
       end_date, salary_from, salary_to, lat, lon,
       coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00'),
       coalesce(updated_at, TIMESTAMP '2025-01-01 00:00:00')
FROM numbered
"""

#: The category table after adding the pool names it lacks.
SEEDED_CATEGORIES_SQL = r"""
WITH pool AS (
  SELECT idx, regexp_replace(value, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name
  FROM name_pools WHERE pool = 'category'),
have AS (
  SELECT regexp_replace(name, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS name FROM categories),
missing AS (
  SELECT name, min(idx) AS first_idx FROM pool
  WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM have) GROUP BY name)
SELECT category_id, name, created_at, updated_at FROM categories
UNION ALL
SELECT (SELECT max(category_id) FROM categories)
         + row_number() OVER (ORDER BY first_idx, name),
       name, TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00'
FROM missing
"""

#: Key, NOT NULL and length violations of the three relational tables.
VIOLATIONS_SQL = """
WITH jk AS (SELECT coalesce(CAST(job_id AS VARCHAR), '') AS key_text, * FROM jobs),
ck AS (SELECT coalesce(CAST(category_id AS VARCHAR), '') AS key_text, * FROM categories),
bk AS (SELECT concat_ws('|', coalesce(CAST(category_id AS VARCHAR), ''),
                        coalesce(CAST(job_id AS VARCHAR), ''),
                        coalesce(CAST(type_id AS VARCHAR), '')) AS key_text, * FROM job_categories),
flags AS (
  SELECT 'jobs' AS table_name, key_text, unnest([
      CASE WHEN job_id IS NULL THEN 'null:job_id' END,
      CASE WHEN district_id IS NULL THEN 'null:district_id' END,
      CASE WHEN name IS NULL THEN 'null:name' END,
      CASE WHEN company_name1 IS NULL THEN 'null:company_name1' END,
      CASE WHEN company_name2 IS NULL THEN 'null:company_name2' END,
      CASE WHEN length(name) > 255 THEN 'too_long:name' END,
      CASE WHEN length(company_name1) > 255 THEN 'too_long:company_name1' END,
      CASE WHEN length(company_name2) > 255 THEN 'too_long:company_name2' END]) AS rule
  FROM jk
  UNION ALL
  SELECT 'categories', key_text, unnest([
      CASE WHEN category_id IS NULL THEN 'null:category_id' END,
      CASE WHEN name IS NULL THEN 'null:name' END,
      CASE WHEN length(name) > 255 THEN 'too_long:name' END])
  FROM ck
  UNION ALL
  SELECT 'job_categories', key_text, unnest([
      CASE WHEN category_id IS NULL THEN 'null:category_id' END,
      CASE WHEN job_id IS NULL THEN 'null:job_id' END,
      CASE WHEN type_id IS NULL THEN 'null:type_id' END])
  FROM bk)
SELECT table_name, rule, key_text, count(*) AS rows FROM flags
WHERE rule IS NOT NULL GROUP BY table_name, rule, key_text
UNION ALL
SELECT 'jobs', 'duplicate_key', key_text, count(*) FROM jk GROUP BY job_id, key_text HAVING count(*) > 1
UNION ALL
SELECT 'categories', 'duplicate_key', key_text, count(*) FROM ck
GROUP BY category_id, key_text HAVING count(*) > 1
UNION ALL
SELECT 'job_categories', 'duplicate_key', key_text, count(*) FROM bk
GROUP BY category_id, job_id, type_id, key_text HAVING count(*) > 1
"""
