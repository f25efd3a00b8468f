"""From raw documents to token files for training, in five stages.

Toxic documents go, then near-duplicates but one of each class, then documents
that hold benchmark passages.  What is left is mixed towards even sources, and
its token ids are written.  Each stage is a function of the session, the
documents so far and the folder of tables, and works on its input alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.decontamination import drop_leaks
from hirelens.llm.mixing import mix_sources
from hirelens.llm.near_duplicates import keep_one_per_class
from hirelens.llm.token_counts import default_tokenizer
from hirelens.llm.token_files import read_token_files, write_token_files
from hirelens.llm.toxicity import drop_toxic, learn_toxicity
from hirelens.session import materialise, run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity.  The model learns from the
    labelled ones among them."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_toxic(docs, learn_toxicity(docs, labels), threshold=0.7)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_per_class(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of smaller sources again until no
    source is read more than 1.5 times as often as another.  The rows are
    sorted in the order of the mix."""
    mixed = mix_sources(docs, repeat_limit=1.5)
    return mixed.orderBy("mix_position", "mix_pass", "doc_id").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents in the order in which their Parquet files
    hold them, described by what is read back from them."""
    folder = run_folder(spark, "corpus-tokens")
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    write_token_files(placed, folder, default_tokenizer(), end_id=2, order_by=["part", "file", "row"])
    return read_token_files(spark, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table; each result is written and read
    again before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
