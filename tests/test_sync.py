"""Keeping the published documents current from the change feed, in batch
and as a stream, against a brute-force statement of the newest-version rule."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import duck, rows
from hirelens import schemas
from hirelens.plans.common import documents, words
from hirelens.plans.documents import (JOB_DOCUMENTS_SQL, compact_documents, job_search_table, rebuild_search_table,
                                      upsert_documents)
from hirelens.operators.postings import term_statistics, updated_statistics
from hirelens.plans.sync import sync_documents
from hirelens.session import materialise, run_folder
from hirelens.sources.tables import read_job_categories, read_job_changes
from hirelens.streaming.sync import start_sync_stream

CONTENT = ", ".join(schemas.JOB_COLUMNS)


def expected_documents(tables_dir, feed_filter="true"):
    """Documents of the newest version per job_id, and the job_ids whose
    newest versions tie with different content (any one may win)."""
    con = duck(tables_dir)
    con.execute(f"""
        CREATE TEMP VIEW cand AS
        SELECT {CONTENT} FROM jobs
        UNION ALL SELECT {CONTENT} FROM job_changes WHERE {feed_filter}""")
    con.execute("""
        CREATE TEMP VIEW best AS
        SELECT c.* FROM cand c JOIN (SELECT job_id, max(updated_at) AS m FROM cand
                                     GROUP BY job_id) b
          ON c.job_id = b.job_id AND c.updated_at IS NOT DISTINCT FROM b.m""")
    ties = {r[0] for r in con.sql(f"""
        SELECT job_id FROM (SELECT DISTINCT {CONTENT} FROM best)
        GROUP BY job_id HAVING count(*) > 1""").fetchall()}
    con.execute(f"CREATE TEMP VIEW winners AS SELECT DISTINCT {CONTENT} FROM best")
    want = con.sql(JOB_DOCUMENTS_SQL.replace("FROM jobs j", "FROM winners j")).fetchall()
    return rows(want), ties


def without(found, ties):
    return [r for r in found if r[0] not in ties]


SINCE, UNTIL = dt.datetime(2024, 6, 1), dt.datetime(2024, 12, 31, 23, 59, 59)


def test_sync_window_keeps_newest_version(spark, small_dir):
    table = job_search_table(spark, "synctest")
    word_tables = words(spark, small_dir)
    rebuild_search_table(table, documents(spark, small_dir), *word_tables, version="0")
    feed, links = read_job_changes(spark, small_dir), read_job_categories(spark, small_dir)
    once = sync_documents(table, feed, links, word_tables, "1", UNTIL, SINCE)
    got = rows(tuple(r) for r in once.select(*schemas.DOCUMENT_COLUMNS).collect())
    want, ties = expected_documents(
        small_dir, "updated_at > TIMESTAMP '2024-06-01' AND updated_at <= TIMESTAMP '2024-12-31 23:59:59'")
    assert {r[0] for r in got} == {r[0] for r in want}
    assert without(got, ties) == without(want, ties)
    twice = sync_documents(table, feed, links, word_tables, "2", UNTIL, SINCE)
    again = rows(tuple(r) for r in twice.select(*schemas.DOCUMENT_COLUMNS).collect())
    assert again == got
    postings = table.read("postings")
    stats = rows(tuple(r) for r in table.read("stats").select(
        "field", "term", "df", "n_docs", "avg_len").collect())
    assert stats == rows(tuple(r) for r in term_statistics(postings.drop("dl")).collect())
    assert postings.select("doc_id").distinct().join(
        table.read("documents").selectExpr("job_id AS doc_id"), "doc_id", "left_anti").count() == 0


def _split_feed(tables_dir, folder, parts):
    """Write the change feed in arrival order as ``parts`` files."""
    feed = pq.read_table(os.path.join(tables_dir, "job_changes.parquet")).sort_by("received_at")
    step = -(-feed.num_rows // parts)
    os.makedirs(folder)
    for i in range(parts):
        pq.write_table(feed.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))


def _stream_into(spark, table, tables_dir, feed_folder, progress):
    query = start_sync_stream(spark, feed_folder, table, read_job_categories(spark, tables_dir),
                              words(spark, tables_dir), progress, max_files_per_trigger=1)
    query.awaitTermination()


def test_stream_restart_gives_the_same_table(spark, small_dir):
    folder = run_folder(spark, "sync-stream-test")
    _split_feed(small_dir, f"{folder}/all", 4)
    word_tables = words(spark, small_dir)

    one = job_search_table(spark, "streamone")
    rebuild_search_table(one, documents(spark, small_dir), *word_tables, version="a")
    _stream_into(spark, one, small_dir, f"{folder}/all", f"{folder}/p1")

    two = job_search_table(spark, "streamtwo")
    rebuild_search_table(two, documents(spark, small_dir), *word_tables, version="a")
    os.makedirs(f"{folder}/grow")
    for i in range(4):
        os.link(f"{folder}/all/part-{i}.parquet", f"{folder}/grow/part-{i}.parquet")
        _stream_into(spark, two, small_dir, f"{folder}/grow", f"{folder}/p2")
        if i == 1:
            # A replay of the same progress changes nothing.
            _stream_into(spark, two, small_dir, f"{folder}/grow", f"{folder}/p2")

    a = rows(tuple(r) for r in one.read("documents").select(*schemas.DOCUMENT_COLUMNS).collect())
    b = rows(tuple(r) for r in two.read("documents").select(*schemas.DOCUMENT_COLUMNS).collect())
    want, ties = expected_documents(small_dir)
    assert {r[0] for r in a} == {r[0] for r in want} == {r[0] for r in b}
    assert without(a, ties) == without(want, ties) == without(b, ties)


def test_statistics_move_by_deltas(spark):
    schema = "doc_id long, field string, term string, pos int"
    before = spark.createDataFrame(
        [(1, "a", "x", 0), (1, "a", "y", 1), (2, "a", "x", 0), (3, "b", "z", 0)], schema)
    added = spark.createDataFrame([(1, "a", "w", 0), (4, "a", "x", 0), (4, "a", "x", 1)],
                                  schema)
    removed = before.where("doc_id IN (1, 3)")
    after = before.where("doc_id NOT IN (1, 3)").unionByName(added)
    got = updated_statistics(term_statistics(before), removed, added)
    assert rows(tuple(r) for r in got.collect()) == rows(
        tuple(r) for r in term_statistics(after).collect())
    assert {r.field for r in got.collect()} == {"a"}


def _parts(read):
    """Rows of every part that searches read, in comparable form."""
    docs = rows(tuple(r) for r in read("documents").select(*schemas.DOCUMENT_COLUMNS).collect())
    postings = rows(tuple(r) for r in read("postings").select("doc_id", "field", "term", "pos", "dl").collect())
    stats = rows(tuple(r) for r in read("stats").select("field", "term", "df", "n_docs", "avg_len").collect())
    forward = rows((r.doc_id, r.field, tuple(sorted(r.tokens.items())), r.dl) for r in read("forward").collect())
    return docs, postings, stats, forward


def test_changes_write_only_changed_rows_and_equal_a_rebuild(spark, small_dir):
    """Three upserts of ten documents, which overlap and bring new ones."""
    word_tables = words(spark, small_dir)
    table = job_search_table(spark, "changes")
    docs = documents(spark, small_dir)
    ids = [r.job_id for r in docs.select("job_id").orderBy("job_id").collect()]
    rebuild_search_table(table, docs.where(F.col("job_id") != ids[5]), *word_tables, version="0")
    base = {part: sorted(spark.table(table.table_name(part, "0")).inputFiles()) for part in table.parts}
    ages = {path: os.path.getmtime(path.removeprefix("file:").replace("//", "/")) for paths in base.values() for path in paths}
    want = docs
    for n, first in enumerate((0, 5, 40), 1):
        changed = (want.where(F.col("job_id").isin(ids[first:first + 10]))
                   .withColumn("company_name2", F.concat(F.lit(f"Renamed {n} "), F.reverse("company_name2")))
                   .withColumn("company_name1", F.when(F.col("job_id") % 2 == 0, F.col("company_name1")).otherwise("")))
        want = materialise(want.where(~F.col("job_id").isin(ids[first:first + 10])).unionByName(changed), "wanted-documents")
        before = table.snapshot()
        assert upsert_documents(table, changed, *word_tables, version=str(n)).count() == len(ids)
        assert spark.table(table.table_name("documents", str(n))).count() == 10
        assert {r.doc_id for r in spark.table(table.table_name("postings", str(n))).collect()} <= set(ids[first:first + 10])
        # Readers of the version before still get all of its parts.
        assert before.read("documents").where(F.col("company_name2").startswith(f"Renamed {n} ")).count() == 0
        assert before.read("forward").join(before.read("documents"), F.col("doc_id") == F.col("job_id"), "left_anti").count() == 0
    assert {part: sorted(spark.table(table.table_name(part, "0")).inputFiles()) for part in table.parts} == base
    assert all(os.path.getmtime(path.removeprefix("file:").replace("//", "/")) == age for path, age in ages.items())

    rebuilt = job_search_table(spark, "rebuilt")
    rebuild_search_table(rebuilt, want, *word_tables, version="0")
    assert _parts(table.read) == _parts(rebuilt.read)
    assert _parts(lambda part: spark.table(table.view(part))) == _parts(rebuilt.read)
    compact_documents(table, version="4")
    assert table.snapshot().layers == ["4"] and _parts(table.read) == _parts(rebuilt.read)
    assert not spark.catalog.tableExists(table.table_name("documents", "0"))
