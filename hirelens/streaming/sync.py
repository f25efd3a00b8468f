"""Structured Streaming sync of the job search table from the change feed.

Each micro-batch is compacted to the newest row per job_id, turned into
documents, kept only where it beats the stored document, and published as
changes on top of the stored tables, which are merged into a new base after
every few batches.  Every attempt writes tables of its own, so a stop between
writing and publishing leaves nothing that the next attempt trips over.  Applying a batch again changes nothing, and late rows need no
watermark: the newest version wins whatever the order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.operators.changes import latest_rows, newer_than_stored
from hirelens.operators.documents import to_documents
from hirelens.plans.documents import compact_documents, upsert_documents
from hirelens.sources.catalog import PublishedTable


def batch_version(batch_id: int) -> str:
    """A version name for one attempt at a batch."""
    return f"b{batch_id:012d}_{uuid.uuid4().hex[:10]}"


#: Changes on top of the base that are merged into a new one.
MOST_CHANGES = 8


def apply_change_batch(table: PublishedTable, batch: DataFrame, batch_id: int,
                       job_categories: DataFrame, word_tables) -> None:
    """Upsert one micro-batch of feed rows; repeating it changes nothing."""
    feed = batch.select(*schemas.JOB_COLUMNS)
    candidates = to_documents(latest_rows(feed), job_categories)
    changed = newer_than_stored(candidates, table.read("documents"))
    upsert_documents(table, changed, *word_tables, version=batch_version(batch_id))
    if len(table.snapshot().layers) > MOST_CHANGES:
        compact_documents(table, version=batch_version(batch_id))


def start_sync_stream(spark: SparkSession, feed_path: str, table: PublishedTable,
                      job_categories: DataFrame, word_tables, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      base_path: str | None = None, available_now: bool = True):
    """Start the stream over the Parquet files at ``feed_path`` (a folder or
    glob); returns the running query."""
    reader = spark.readStream.schema(schemas.JOB_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    stream = reader.parquet(feed_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_change_batch(table, df, bid, job_categories,
                                                               word_tables))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
