"""The corpus operators applied to the document tables, ready to run.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns
one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.decontamination import benchmark_leaks
from hirelens.llm.exact_dedup import exact_duplicates
from hirelens.llm.html_text import extract_main_text
from hirelens.llm.mixing import mix_sources
from hirelens.llm.near_duplicates import near_duplicates
from hirelens.llm.quality import learn_quality, score_quality
from hirelens.llm.rule_ledger import passes, rule_ledger
from hirelens.llm.samples import held_out
from hirelens.llm.secret_spans import find_secrets, learn_field
from hirelens.llm.token_counts import count_tokens, default_tokenizer
from hirelens.llm.token_files import read_token_files, write_token_files
from hirelens.llm.toxicity import learn_toxicity, score_toxicity
from hirelens.session import run_folder


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal documents and the one of each group that stays."""
    return exact_duplicates(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    fold = held_out(F.col("doc_id"), folds=3, fold=1)
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~fold)), threshold=0.7)
    return scored.select("doc_id", fold.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    fold = held_out(F.col("doc_id"), folds=5, fold=0)
    scored = score_quality(docs, learn_quality(docs, labels.where(~fold)), threshold=0.3)
    return scored.select("doc_id", fold.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern
    matches, and all spans as kind:start:end."""
    docs = _documents(spark, tables_dir)
    found = find_secrets(docs, learn_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(_documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every use of a document in the mix of sources."""
    return mix_sources(_documents(spark, tables_dir)).select(
        "doc_id", "source", "mix_tokens", "mix_weight", "mix_pass", "mix_position")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_documents(spark, tables_dir), default_tokenizer())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and read them back."""
    folder = run_folder(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), folder, default_tokenizer(), end_id=2)
    return read_token_files(spark, folder)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether it stays."""
    ledger = rule_ledger(_documents(spark, tables_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("web-2").alias("kept"), "failed")
