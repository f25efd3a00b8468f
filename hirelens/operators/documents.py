"""Posting rows to search documents.

A document renames and retypes the posting columns, nests the coordinates
into ``geo`` and carries ``function_ids``, the sorted distinct category ids
linked to the posting through the category bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas

def empty_ids():
    return F.array().cast("array<bigint>")


def function_id_lists(job_categories: DataFrame) -> DataFrame:
    """``(job_id, function_ids)`` for every job_id in the bridge.

    One aggregation keyed on job_id with partial aggregation before the
    shuffle; each posting has at most a few links, so groups stay small.
    """
    return (job_categories.select("job_id", "category_id")
            .where(F.col("job_id").isNotNull() & F.col("category_id").isNotNull())
            .groupBy("job_id")
            .agg(F.array_sort(F.collect_set("category_id")).alias("function_ids")))


def attach_function_ids(jobs: DataFrame, job_categories: DataFrame) -> DataFrame:
    """Each posting's ascending distinct category ids; empty, never null."""
    lists = function_id_lists(job_categories)
    return (jobs.select("job_id").join(lists, "job_id", "left")
            .select("job_id", F.coalesce("function_ids", empty_ids()).alias("function_ids")))


def to_documents(jobs: DataFrame, job_categories: DataFrame | None = None) -> DataFrame:
    """Posting rows (the 13 posting columns) to job documents.

    Salaries are truncated toward zero to integers, ``geo`` is null when
    either coordinate is, texts are copied unchanged.  Without a bridge every
    ``function_ids`` is empty.
    """
    if job_categories is not None:
        rows = jobs.join(function_id_lists(job_categories), "job_id", "left")
        ids = F.coalesce("function_ids", empty_ids())
    else:
        rows = jobs
        ids = empty_ids()
    geo = F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit(None)).otherwise(
        F.struct(F.col("lat").cast("double").alias("lat"),
                 F.col("lon").cast("double").alias("lon")))
    return rows.select(
        F.col("job_id").cast("bigint").alias("job_id"),
        "name", "company_name1", "company_name2",
        F.col("salary_from").cast("int").alias("salary_from"),
        F.col("salary_to").cast("int").alias("salary_to"),
        F.col("district_id").cast("int").alias("district_id"),
        ids.alias("function_ids"),
        geo.alias("geo"),
        F.col("created_at").alias("create_date"),
        "start_date", "end_date", "updated_at",
    )


def document_json(documents: DataFrame) -> DataFrame:
    """``(job_id, json)``: each document rendered as one JSON object, with
    ISO-8601 timestamps, ``geo`` as an object and ``function_ids`` as an
    array, as search results are returned."""
    cols = [F.col(c) for c in schemas.DOCUMENT_COLUMNS]
    return documents.select(
        "job_id",
        F.to_json(F.struct(*cols),
                  {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                   "ignoreNullFields": "false"}).alias("json"))
