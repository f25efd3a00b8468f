"""Single cases that once went wrong: exact ids, huge pages, rare characters,
missing columns, and streams that stop half-way or start anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.filters import canonical_ids
from hirelens.operators.postings import TERM_ORDER, in_order
from hirelens.plans.common import documents, words
from hirelens.plans.documents import job_search_table, rebuild_search_table, run_purge_documents, run_write_documents
from hirelens.session import run_folder
from hirelens.sources.tables import read_job_categories, read_job_changes, read_jobs
from hirelens.streaming.sync import apply_change_batch


def test_ids_match_only_their_exact_text():
    largest = 2**63 - 1
    assert canonical_ids(["1000\n", " 1", "01", "٣", "7", str(largest), str(largest + 1), None]) == [7, largest]


def requests(spark, **columns):
    """Rows of made-up requests: each column lists its values by row."""
    n = len(next(iter(columns.values())))
    rows = [tuple(columns.get(f.name, [None] * n)[i] for f in schemas.SEARCH_REQUESTS) for i in range(n)]
    return spark.createDataFrame(rows, schemas.SEARCH_REQUESTS)


def test_missing_column_is_an_error(spark, small_dir):
    folder = run_folder(spark, "narrow-jobs")
    spark.read.parquet(f"{small_dir}/jobs.parquet").drop("salary_to").write.parquet(f"{folder}/jobs.parquet")
    with pytest.raises(ValueError, match="salary_to"):
        read_jobs(spark, folder)


def test_stopped_and_renumbered_batches_lose_nothing(spark, small_dir):
    table, word_tables = job_search_table(spark, "stops"), words(spark, small_dir)
    rebuild_search_table(table, documents(spark, small_dir), *word_tables, version="a")
    feed, links = read_job_changes(spark, small_dir), read_job_categories(spark, small_dir)
    new = [r.job_id for r in feed.join(read_jobs(spark, small_dir), "job_id", "left_anti")
           .select("job_id").distinct().orderBy("job_id").limit(2).collect()]
    publish, table.publish = table.publish, lambda version: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError, match="stopped"):
        apply_change_batch(table, feed.where(F.col("job_id") == new[0]), 3, links, word_tables)
    table.publish = publish
    apply_change_batch(table, feed.where(F.col("job_id") == new[0]), 3, links, word_tables)
    apply_change_batch(table, feed.where(F.col("job_id") == new[1]), 0, links, word_tables)
    assert table.read("documents").where(F.col("job_id").isin(new)).count() == 2


def test_written_and_purged_documents(spark, small_dir):
    assert run_write_documents(spark, small_dir).count() == read_jobs(spark, small_dir).count()
    assert run_purge_documents(spark, small_dir).count() == 0


def test_a_term_of_every_document_spans_several_sorted_parts(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "'name' AS field", "'shared' AS term", "0 AS pos")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        parts = (in_order(rows, *TERM_ORDER).groupBy(F.spark_partition_id().alias("part"))
                 .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("low").collect())
    finally:
        spark.conf.unset(setting)
    assert len(parts) > 4
    assert all(a.high < b.low for a, b in zip(parts, parts[1:]))
