"""Runnable sync job: upsert changed postings from the feed into the
published job search table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.changes import latest_rows, newer_than_stored
from hirelens.operators.documents import to_documents
from hirelens.plans.common import documents, words
from hirelens.plans.documents import job_search_table, rebuild_search_table, upsert_documents
from hirelens.sources.catalog import PublishedTable
from hirelens.sources.tables import read_job_categories, read_job_changes


def sync_documents(table: PublishedTable, changes: DataFrame, job_categories: DataFrame,
                   word_tables, version: str, until, since=None) -> DataFrame:
    """Upsert the feed rows with ``since < updated_at <= until`` into the
    published table: per job_id the newest version wins over the stored
    document; postings of changed documents are rebuilt.  Replaying the same
    window changes nothing."""
    window = F.col("updated_at") <= F.lit(until).cast("timestamp_ntz")
    if since is not None:
        window = window & (F.col("updated_at") > F.lit(since).cast("timestamp_ntz"))
    feed = changes.where(window).select(*schemas.JOB_COLUMNS)
    latest = latest_rows(feed)
    candidates = to_documents(latest, job_categories)
    stored = table.read("documents")
    changed = newer_than_stored(candidates, stored)
    return upsert_documents(table, changed, *word_tables, version=version)


def run_sync_documents(spark: SparkSession, tables_dir: str,
                       since=dt.datetime(2024, 6, 1), until=dt.datetime(2024, 12, 31, 23, 59, 59)
                       ) -> DataFrame:
    """Publish the documents of the posting table, then sync the feed
    window into them."""
    table = job_search_table(spark, "sync")
    word_tables = words(spark, tables_dir)
    rebuild_search_table(table, documents(spark, tables_dir), *word_tables, version="0")
    out = sync_documents(table, read_job_changes(spark, tables_dir),
                         read_job_categories(spark, tables_dir), word_tables, "1", until, since)
    return out.select(*schemas.DOCUMENT_COLUMNS)
