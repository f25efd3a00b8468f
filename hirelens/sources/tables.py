"""Reading the relational tables.

Tables are Parquet folders or files named ``<table>.parquet`` under a tables
folder.  Reads declare their schema, so a file whose columns cannot be read as
the declared types fails the job instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the declared types are enforced and a
    missing column is an error, not a column of nulls."""
    reader = spark.read
    if schema is not None:
        found = {c.lower() for c in reader.parquet(table_path(tables_dir, name)).columns}
        missing = [c for c in schema.names if c.lower() not in found]
        if missing:
            raise ValueError(f"table {name} has no column {', '.join(missing)}")
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jobs", schemas.JOBS)


def read_job_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_categories", schemas.JOB_CATEGORIES)


def read_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "categories", schemas.CATEGORIES)


def read_job_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_changes", schemas.JOB_CHANGES)


#: Longest text a name column may hold (the DDL's VARCHAR(255)).
NAME_LIMIT = 255
NAME_COLUMNS = ["name", "company_name1", "company_name2"]
REQUIRED_JOB_COLUMNS = ["job_id", "district_id", "name", "company_name1", "company_name2"]


def check_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posting rows into (valid rows, quarantine).

    A row is quarantined when a NOT NULL column is null, a name is longer than
    255 code points, or its job_id occurs more than once (every such row).
    The quarantine carries the posting columns plus ``rule``, the first rule
    broken.  Counting rows per key is a partial (map-side) aggregation, so a
    hot key never gathers its rows in one task.
    """
    key_counts = (jobs.where(F.col("job_id").isNotNull())
                  .groupBy("job_id").agg(F.count(F.lit(1)).alias("_n")))
    tagged = jobs.join(key_counts, "job_id", "left")
    rule = F.lit(None).cast("string")
    for c in reversed(NAME_COLUMNS):
        rule = F.when(F.length(c) > NAME_LIMIT, F.lit(f"too_long:{c}")).otherwise(rule)
    rule = F.when(F.col("_n") > 1, F.lit("duplicate_key")).otherwise(rule)
    for c in reversed(REQUIRED_JOB_COLUMNS):
        rule = F.when(F.col(c).isNull(), F.lit(f"null:{c}")).otherwise(rule)
    tagged = tagged.withColumn("rule", rule)
    valid = tagged.where(F.col("rule").isNull()).select(*schemas.JOB_COLUMNS)
    quarantine = tagged.where(F.col("rule").isNotNull()).select(*schemas.JOB_COLUMNS, "rule")
    return valid, quarantine


def scan_jobs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the posting table with its declared schema and check it."""
    return check_jobs(read_jobs(spark, tables_dir))
