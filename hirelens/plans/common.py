"""Shared inputs of the runnable jobs: tables, word files, the job index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.documents import to_documents
from hirelens.operators.postings import JobIndex, build_job_index, write_job_index
from hirelens.session import run_folder
from hirelens.sources.tables import read_job_categories, read_jobs
from hirelens.sources.wordfiles import word_files


def documents(spark: SparkSession, tables_dir: str, with_categories: bool = True) -> DataFrame:
    """Job documents built from the posting table (and the bridge)."""
    jobs = read_jobs(spark, tables_dir)
    links = read_job_categories(spark, tables_dir) if with_categories else None
    return to_documents(jobs, links)


def words(spark: SparkSession, tables_dir: str):
    """(dictionary, stopwords, synonyms) parsed from the word-file tables."""
    return word_files(spark, tables_dir)


def job_index(spark: SparkSession, tables_dir: str, materialise: bool = True) -> JobIndex:
    """The search index over the posting table.

    With ``materialise`` the documents, postings and statistics are written
    once under a fresh run folder of the shared folder and read back, so
    every later search reads sorted Parquet instead of re-tokenising.
    """
    docs = documents(spark, tables_dir)
    if not materialise:
        return build_job_index(docs, *words(spark, tables_dir))
    return write_job_index(docs, *words(spark, tables_dir), run_folder(spark, "job-index"))
