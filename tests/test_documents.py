"""Document rendering and publishing: JSON round trip, versions switched
whole, purges that leave an empty published table."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows
from hirelens import schemas
from hirelens.plans.common import documents, words
from hirelens.plans.documents import (job_search_table, purge_documents, rebuild_search_table,
                                      run_export_documents_json)


def test_json_parses_back_to_the_documents(spark, small_dir):
    exported = run_export_documents_json(spark, small_dir)
    parsed = exported.select("job_id", F.from_json("json", schemas.DOCUMENTS, {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("d"))
    assert parsed.where(F.col("d.job_id") != F.col("job_id")).count() == 0
    back = parsed.select("d.*")
    want = documents(spark, small_dir).select(*schemas.DOCUMENT_COLUMNS)
    assert rows(tuple(r) for r in back.collect()) == rows(tuple(r) for r in want.collect())


def test_rebuild_switches_versions_and_drops_the_old_one(spark, small_dir):
    table = job_search_table(spark, "versiontest")
    docs = documents(spark, small_dir)
    word_tables = words(spark, small_dir)
    cut = docs.approxQuantile("job_id", [0.5], 0.0)[0]
    rebuild_search_table(table, docs.where(F.col("job_id") < cut), *word_tables, version="1")
    assert table.current_version() == "1"
    first = {r.job_id for r in spark.table(table.view("documents")).collect()}
    rebuild_search_table(table, docs, *word_tables, version="2")
    assert table.current_version() == "2"
    published = spark.table(table.view("documents"))
    assert {r.version for r in published.select("version").distinct().collect()} == {"2"}
    assert published.count() == docs.count() and first < {r.job_id for r in published.collect()}
    assert not spark.catalog.tableExists(f"{table.database}.jobs_documents_v1")
    postings = spark.table(table.view("postings"))
    assert postings.select("doc_id").distinct().count() <= docs.count()


def test_purge_publishes_empty_tables_and_is_repeatable(spark, small_dir):
    table = job_search_table(spark, "purgetest")
    rebuild_search_table(table, documents(spark, small_dir), *words(spark, small_dir),
                         version="1")
    assert purge_documents(table, version="2").count() == 0
    assert spark.table(table.view("postings")).count() == 0
    assert purge_documents(table, version="3").count() == 0
    assert table.current_version() == "3"
