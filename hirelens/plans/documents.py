"""Runnable document jobs: build, publish, rebuild, purge, export, check.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame;
tables it writes go to a fresh run folder under the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.loading import reconcile_load
from hirelens.operators.documents import attach_function_ids, document_json
from hirelens.operators.postings import (JobIndex, build_job_index, field_lengths, index_parts, moved_lengths,
                                         moved_terms, sorted_postings)
from hirelens.plans.common import documents, words
from hirelens.session import materialise, run_folder
from hirelens.sources.catalog import Part, PublishedTable, create_database, empty_like
from hirelens.sources.tables import read_job_categories, read_jobs

#: Parts of the published index.  A changed document replaces its postings and
#: its forward entries; changed terms and fields replace their statistics.
INDEX_PARTS = {
    "documents": Part(("job_id",)),
    "postings": Part(("doc_id",), "documents", ("job_id",)),
    "stats": Part(("field", "term"), result="""
        SELECT /*+ BROADCAST(l) */ s.field, s.term, s.df, l.n_docs, l.avg_len
        FROM {stats} s JOIN {lengths} l ON s.field = l.field WHERE s.df > 0"""),
    "forward": Part(("doc_id",), "documents", ("job_id",)),
    "lengths": Part(("field",)),
}


def published_table(spark: SparkSession, purpose: str, parts: dict[str, Part]) -> PublishedTable:
    """A published job table in a new database of its own."""
    database = f"hirelens_{purpose}_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, run_folder(spark, purpose))
    return PublishedTable(spark, database, "jobs", parts)


def job_search_table(spark: SparkSession, purpose: str) -> PublishedTable:
    """A published job search table: documents and their text index."""
    return published_table(spark, purpose, INDEX_PARTS)


def published_index(table: PublishedTable) -> JobIndex:
    """The index that searches read, all of one version."""
    current = table.snapshot()
    return JobIndex(*[current.read(part) for part in ("documents", "postings", "stats", "forward")])


def rebuild_search_table(table: PublishedTable, docs: DataFrame, dictionary: DataFrame,
                         stopwords: DataFrame, synonyms: DataFrame, version: str) -> DataFrame:
    """Build documents, postings and statistics as ``version``, check the
    loaded document count against the source, publish, drop the previous
    version.  Returns the published documents with their version."""
    expected = docs.count()
    table.replace(version, index_parts(docs, dictionary, stopwords, synonyms)
                  | {"lengths": lambda w: field_lengths(w["stats"])}, expected={"documents": expected})
    return table.read("documents").select(F.lit(version).alias("version"), "*")


def purge_documents(table: PublishedTable, version: str) -> DataFrame:
    """Delete every document (match-all) by publishing an empty version of
    all parts; returns the documents read through the published name."""
    frames = {part: empty_like(table.read(part)) for part in table.parts}
    table.replace(version, frames, expected={part: 0 for part in table.parts})
    return table.read("documents")


def upsert_documents(table: PublishedTable, new_docs: DataFrame, dictionary: DataFrame,
                     stopwords: DataFrame, synonyms: DataFrame, version: str) -> DataFrame:
    """Upsert documents by job_id: new documents replace stored ones with
    the same id, others stay.  Returns the documents read back after the write.

    Only the new documents, their postings, and the statistics of terms that
    they or the replaced documents hold are written, as changes on top of the
    stored tables.  Without new documents nothing is written or published.
    """
    new_docs = materialise(new_docs, "upsert-documents")
    size = new_docs.agg(F.count_distinct("job_id").alias("n"), F.min("job_id").alias("low"), F.max("job_id").alias("high")).first()
    if not size.n:
        return table.read("documents")
    current = table.snapshot()
    fresh = build_job_index(new_docs, dictionary, stopwords, synonyms)
    # What the replaced documents held: a look into the forward index, whose
    # files outside the range of the changed ids are skipped.
    replaced = (current.read("forward").where(F.col("doc_id").between(size.low, size.high))
                .join(new_docs.select(F.col("job_id").alias("doc_id")), "doc_id", "left_semi"))
    removed = materialise(replaced, "replaced-texts")

    def changed_terms(written: dict[str, DataFrame]) -> DataFrame:
        return (moved_terms(current.read("stats"), removed, written["forward"], every=False)
                .join(F.broadcast(written["lengths"]), "field")
                .select("field", "term", "df", "n_docs", "avg_len"))

    table.change(version, {
        "documents": new_docs.select(*current.read("documents").columns),
        "forward": fresh.forward,
        "postings": lambda w: sorted_postings(w["forward"]),
        "lengths": lambda w: moved_lengths(current.read("lengths"), removed, w["forward"]),
        "stats": changed_terms,
    }, expected={"documents": size.n})
    return table.read("documents")


def compact_documents(table: PublishedTable, version: str) -> None:
    """Merge all changes into a new base, laid out for lookups as a rebuild
    lays it out, and drop the old layers.  Searches give the same answers."""
    current = table.snapshot()
    if len(current.layers) == 1:
        return
    table.replace(version, {
        "documents": current.read("documents").repartitionByRange("job_id").sortWithinPartitions("job_id"),
        "forward": current.read("forward").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "field"),
        "postings": lambda w: sorted_postings(w["forward"]),
        "stats": current.read("stats"),
        "lengths": current.read("lengths"),
    }, expected={"documents": current.read("documents").count()})


# ------------------------------------------------------------- runnable jobs

def run_build_job_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the job documents, write them as the document table, check the
    written row count and return the table read back."""
    docs = documents(spark, tables_dir)
    path = f"{run_folder(spark, 'job-documents')}/documents"
    docs.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(schemas.DOCUMENTS).parquet(path)
    expected = read_jobs(spark, tables_dir).count()
    loaded = written.count()
    if loaded != expected:
        raise RuntimeError(f"document table holds {loaded} rows, expected {expected}")
    return written


def run_attach_function_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting's sorted distinct category ids."""
    return attach_function_ids(read_jobs(spark, tables_dir), read_job_categories(spark, tables_dir))


def run_export_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the documents, read them through the published name and
    render each as a JSON object."""
    table = published_table(spark, "export", {"documents": INDEX_PARTS["documents"]})
    table.replace("1", {"documents": documents(spark, tables_dir)})
    return document_json(table.read("documents"))


def run_rebuild_search_table(spark: SparkSession, tables_dir: str,
                             version: str = "20250101000000") -> DataFrame:
    """Rebuild the published job search table as ``version``.

    A first version is published before the rebuild so the job exercises
    the full switch: the rebuild writes new tables, repoints the views and
    drops the first version.
    """
    table = job_search_table(spark, "rebuild")
    docs = documents(spark, tables_dir)
    dictionary, stopwords, synonyms = words(spark, tables_dir)
    rebuild_search_table(table, docs, dictionary, stopwords, synonyms, version="0")
    out = rebuild_search_table(table, docs, dictionary, stopwords, synonyms, version=version)
    return out.select("version", *schemas.DOCUMENT_COLUMNS)


def run_write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all documents into a table that already holds those of the
    oldest postings, and read the table back."""
    table = job_search_table(spark, "write")
    word_tables = words(spark, tables_dir)
    docs = documents(spark, tables_dir)
    rebuild_search_table(table, docs.where(F.col("job_id") < 5000), *word_tables, version="0")
    return upsert_documents(table, docs, *word_tables, version="1").select(*schemas.DOCUMENT_COLUMNS)


def run_purge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the documents, then delete every one of them."""
    table = job_search_table(spark, "purge")
    rebuild_search_table(table, documents(spark, tables_dir), *words(spark, tables_dir), version="0")
    return purge_documents(table, version="1").select(*schemas.DOCUMENT_COLUMNS)


def run_reconcile_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the posting table with the document table written from it."""
    written = run_build_job_documents(spark, tables_dir)
    return reconcile_load(read_jobs(spark, tables_dir), written)


# ------------------------------------------------------ reference SQL (DuckDB)
# Plain SQL statements of what the document jobs return, over the tables
# registered as views under their names; the tests compare the jobs with them.

#: Job documents: truncated integer salaries, nested coordinates, sorted
#: distinct category ids (empty when unlinked).
JOB_DOCUMENTS_SQL = """
WITH links AS (
  SELECT job_id, list_sort(list_distinct(list(category_id))) AS function_ids
  FROM job_categories GROUP BY job_id)
SELECT j.job_id, j.name, j.company_name1, j.company_name2,
       CAST(trunc(j.salary_from) AS INTEGER) AS salary_from,
       CAST(trunc(j.salary_to) AS INTEGER) AS salary_to,
       j.district_id,
       coalesce(l.function_ids, CAST([] AS BIGINT[])) AS function_ids,
       CASE WHEN j.lat IS NULL OR j.lon IS NULL THEN NULL
            ELSE struct_pack(lat := CAST(j.lat AS DOUBLE), lon := CAST(j.lon AS DOUBLE)) END AS geo,
       j.created_at AS create_date, j.start_date, j.end_date, j.updated_at
FROM jobs j LEFT JOIN links l USING (job_id)
"""

#: Each posting's sorted distinct category ids.
FUNCTION_IDS_SQL = """
SELECT j.job_id,
       coalesce(list_sort(list_distinct(list(c.category_id) FILTER (WHERE c.category_id IS NOT NULL))),
                CAST([] AS BIGINT[])) AS function_ids
FROM jobs j LEFT JOIN job_categories c USING (job_id)
GROUP BY j.job_id
"""

#: The published table after a rebuild: the documents plus their version.
REBUILT_DOCUMENTS_SQL = f"""
SELECT '20250101000000' AS version, d.* FROM ({JOB_DOCUMENTS_SQL}) d
"""

#: The published table after a match-all purge: no rows.
PURGED_DOCUMENTS_SQL = f"""
SELECT d.* FROM ({JOB_DOCUMENTS_SQL}) d WHERE false
"""

#: Check of a complete document load: every posting written once.
RECONCILED_LOAD_SQL = """
SELECT count(DISTINCT job_id) AS expected, count(*) AS loaded,
       CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS ok
FROM jobs
"""
