"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its content says so: after the first sentence mark or line
end past a least size.  Equal stretches in different texts so give equal
chunks.  Each distinct chunk gets an identifier, the place where it first
occurs, verified by its SHA-256 digest.  A text is then the list of its
chunks' identifiers, its recipe, and texts are equal if their recipes are.
Only digests and identifiers are shuffled; the texts are read once and stay
where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import materialise

#: Characters in a chunk: at least, and at most where no mark follows.
LEAST, MOST = 1024, 16384

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunks(text: Column, least: int = LEAST, most: int = MOST) -> Column:
    """The text in content-defined pieces, in order and without gaps."""
    cut = rf"(?s).{{{least - 1},{most - 1}}}?[.!?;\n]|.{{1,{most}}}"
    return F.when(text == "", F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(cut), F.lit(0)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal if they are after ``normalised``; null counts as empty.
    Of equal texts the row with the smallest id stays, one without an id only
    if no other has one; of repeated rows one stays.  Any other columns are
    ignored.  A group of any size is reduced in each task before the shuffle.
    """
    text = normalised(F.col(text_col))
    rows = materialise(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .select("id", F.sha2("text", 256).alias("text_sha256"),
                F.transform(chunks(F.col("text")), lambda c: F.unhex(F.sha2(c, 256))).alias("digests"))
        .withColumn("row", F.monotonically_increasing_id()), "chunk-digests")
    places = rows.select("row", F.posexplode("digests").alias("place", "digest"))
    identifiers = places.groupBy("digest").agg(F.min(F.struct("row", "place")).alias("chunk"))
    recipes = (places.join(identifiers, "digest").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("place", "chunk"))).alias("recipe"))
               .select("row", F.col("recipe.chunk").alias("recipe")))
    listed = materialise(rows.drop("digests").join(recipes, "row"), "recipes")
    groups = listed.groupBy("recipe").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"),
        F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
