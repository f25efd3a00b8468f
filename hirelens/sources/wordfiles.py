"""Parsers for the analyser word files and the generator's name pools.

Each file arrives as a one-column table of lines (``read.text`` gives the
same shape for plain files).  Parsing is a projection plus ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import trim_blank
from hirelens.sources.tables import read_table

#: Characters trimmed from synonym sides: space, tab, ideographic space.
_SIDE_TRIM = r"^[ \t　]+|[ \t　]+$"


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """A plain text word file as a one-column table of lines."""
    return spark.read.text(path).withColumnRenamed("value", column)


def load_stopwords(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct trimmed stop terms; case is kept, blank lines dropped."""
    term = trim_blank(F.col(column))
    return (lines.select(term.alias("term")).where(F.length("term") > 0).distinct())


def parse_synonyms(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``term => replacement`` lines into (rules, quarantine).

    Valid lines hold ``=>`` exactly once, a non-empty right side without a
    comma, and a comma list of non-empty terms on the left.  Each left term
    maps to the trimmed right side; a term with several replacements keeps
    the smallest by code point.  Quarantined lines carry a reason.
    """
    line = F.col(column)
    parts = F.split(line, "=>", -1)
    right = F.regexp_replace(F.element_at(parts, -1), _SIDE_TRIM, "")
    left_items = F.transform(F.split(F.element_at(parts, 1), ",", -1),
                             lambda s: F.regexp_replace(s, _SIDE_TRIM, ""))
    reason = (F.when(F.size(parts) != 2, F.lit("arrow count"))
              .when(F.length(right) == 0, F.lit("empty replacement"))
              .when(right.contains(","), F.lit("comma in replacement"))
              .when(F.exists(left_items, lambda s: F.length(s) == 0), F.lit("empty term"))
              .otherwise(F.lit(None)))
    tagged = lines.select(line.alias("line"), left_items.alias("terms"),
                          right.alias("replacement"), reason.alias("reason"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line", "reason")
    rules = (tagged.where(F.col("reason").isNull())
             .select(F.explode("terms").alias("term"), "replacement")
             .groupBy("term").agg(F.min("replacement").alias("replacement")))
    return rules, quarantine


def load_synonyms(lines: DataFrame, column: str = "line") -> DataFrame:
    return parse_synonyms(lines, column)[0]


def load_dictionary(words: DataFrame, column: str = "term") -> DataFrame:
    """Distinct trimmed, lower-cased dictionary words with their length."""
    term = F.lower(trim_blank(F.col(column)))
    return (words.select(term.alias("term")).where(F.length("term") > 0).distinct()
            .select("term", F.length("term").cast("int").alias("length")))


def load_pools(pools: DataFrame) -> DataFrame:
    """Name pools keyed by (pool, idx), values unchanged, with pool_size for
    cyclic lookup (``idx = row_index mod pool_size``)."""
    rows = pools.select("pool", F.col("idx").cast("int").alias("idx"), "value")
    sizes = rows.groupBy("pool").agg(F.count(F.lit(1)).cast("int").alias("pool_size"))
    return rows.join(sizes, "pool").select("pool", "idx", "value", "pool_size")


def word_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dictionary, stopwords, synonyms) parsed from the tables folder."""
    dictionary = load_dictionary(read_table(spark, tables_dir, "segment_words"))
    stopwords = load_stopwords(read_table(spark, tables_dir, "stopword_lines"))
    synonyms = load_synonyms(read_table(spark, tables_dir, "synonym_rules"))
    return dictionary, stopwords, synonyms
