"""Declared schemas of the posting tables and the document table."""

from pyspark.sql.types import (ArrayType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

#: Columns of the posting table, as the relational DDL declares them.
JOB_COLUMNS = ["job_id", "district_id", "name", "company_name1", "company_name2",
               "start_date", "end_date", "salary_from", "salary_to", "lat",
               "lon", "created_at", "updated_at"]

JOBS = StructType([
    StructField("job_id", LongType()),
    StructField("district_id", IntegerType()),
    StructField("name", StringType()),
    StructField("company_name1", StringType()),
    StructField("company_name2", StringType()),
    StructField("start_date", TimestampNTZType()),
    StructField("end_date", TimestampNTZType()),
    StructField("salary_from", DecimalType(10, 2)),
    StructField("salary_to", DecimalType(10, 2)),
    StructField("lat", DecimalType(10, 6)),
    StructField("lon", DecimalType(10, 6)),
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

JOB_CHANGES = StructType(JOBS.fields + [StructField("received_at", TimestampNTZType())])

CATEGORIES = StructType([
    StructField("category_id", LongType()),
    StructField("name", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

JOB_CATEGORIES = StructType([
    StructField("category_id", LongType()),
    StructField("job_id", LongType()),
    StructField("type_id", IntegerType()),
])

SEARCH_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("within_ids", ArrayType(StringType())),
    StructField("district_ids", ArrayType(IntegerType())),
    StructField("function_ids", ArrayType(LongType())),
    StructField("salary_from", DoubleType()),
    StructField("salary_to", DoubleType()),
    StructField("query", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("start_at", IntegerType()),
    StructField("rows", IntegerType()),
    StructField("next", StringType()),
    StructField("sort", IntegerType()),
    StructField("requested_at", TimestampNTZType()),
])

TYPED_INPUTS = StructType([
    StructField("input_id", LongType()),
    StructField("text", StringType()),
    StructField("typed_at", TimestampNTZType()),
])

#: Columns of a job document, in the order the document table stores them.
DOCUMENT_COLUMNS = ["job_id", "name", "company_name1", "company_name2",
                    "salary_from", "salary_to", "district_id", "function_ids",
                    "geo", "create_date", "start_date", "end_date", "updated_at"]

DOCUMENTS = StructType([
    StructField("job_id", LongType()),
    StructField("name", StringType()),
    StructField("company_name1", StringType()),
    StructField("company_name2", StringType()),
    StructField("salary_from", IntegerType()),
    StructField("salary_to", IntegerType()),
    StructField("district_id", IntegerType()),
    StructField("function_ids", ArrayType(LongType())),
    StructField("geo", StructType([StructField("lat", DoubleType()),
                                   StructField("lon", DoubleType())])),
    StructField("create_date", TimestampNTZType()),
    StructField("start_date", TimestampNTZType()),
    StructField("end_date", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
])

#: Positional postings: one row per remaining token of a document field.
POSTINGS = StructType([
    StructField("doc_id", LongType()),
    StructField("field", StringType()),
    StructField("term", StringType()),
    StructField("pos", IntegerType()),
])
