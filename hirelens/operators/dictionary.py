"""Finding the words that texts are made of, for a segmentation dictionary.

A word is a character sequence that holds together (it is much more frequent
than its parts would make it by chance) and is free at both ends (many
different characters stand before and after it).  Both follow from counts of
all short substrings, which are added up before they are shuffled, so that a
very frequent one is no burden for a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.sizing import small_side
from hirelens.functions.text import HAN_CHAR
from hirelens.session import materialise


def han_runs(texts: DataFrame, text_col: str) -> DataFrame:
    """``(run)``: the distinct maximal runs of Han characters."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"({HAN_CHAR}+)"), 1)
    return texts.select(F.explode(found).alias("run")).distinct()


def _substrings(run: Column, longest: int) -> Column:
    """Every substring of up to ``longest`` characters, with the characters
    before and after it; null at the edges of the run."""
    n = F.length(run)

    def neighbour(inside: Column, place: Column) -> Column:
        return F.when(inside, F.substring(run, place, 1))

    def at(i: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), n - i + 1)), lambda size: F.struct(
            F.substring(run, i, size).alias("term"), neighbour(i > 1, i - 1).alias("before"),
            neighbour(i + size <= n, i + size).alias("after")))

    return F.flatten(F.transform(F.sequence(F.lit(1), n), at))


def mine_dictionary(texts: DataFrame, text_col: str, dictionary: DataFrame, longest: int = 6, least_count: int = 10,
                    least_cohesion: float = 10.0, least_freedom: float = 1.0) -> DataFrame:
    """``(term, occurrences, cohesion, freedom, known)``: words of two to
    ``longest`` Han characters.

    Occurrences count in the distinct runs of Han characters, at any offset.
    ``cohesion`` is how many times more frequent the word is than any split of
    it in two would be by chance.  ``freedom`` is the entropy of the characters
    before it or after it, whichever is less; the edge of a run counts as a new
    character each time.  ``known`` tells whether the dictionary has the word.
    """
    runs = materialise(han_runs(texts, text_col), "han-runs")
    total = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    cells = materialise(runs.select(F.inline(_substrings(F.col("run"), longest)))
                        .groupBy("term", "before", "after").agg(F.count(F.lit(1)).alias("n")), "substring-counts")
    # Parts of a word occur at least as often as the word itself.
    counts = materialise(cells.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "frequent-substrings")

    def entropy(side: str) -> DataFrame:
        """ln N - sum(n ln n) / N; a character of its own adds nothing to the sum."""
        per_character = cells.groupBy("term", side).agg(F.sum("n").alias("n"))
        weight = F.when(F.col(side).isNotNull(), F.col("n") * F.log("n")).otherwise(0.0)
        return per_character.groupBy("term").agg((F.log(F.sum("n")) - F.sum(weight) / F.sum("n")).alias(f"free_{side}"))

    words = counts.where(F.length("term") > 1)
    split = words.select("term", "n", F.explode(F.sequence(F.lit(1), F.length("term") - 1)).alias("cut")).select(
        "term", "n", F.expr("substring(term, 1, cut)").alias("head"), F.expr("substring(term, cut + 1)").alias("tail"))
    parts = small_side(counts.select(F.col("term").alias("part"), F.col("n").cast("double").alias("part_n")))
    chance = (split.join(parts.withColumnsRenamed({"part": "head", "part_n": "head_n"}), "head")
              .join(parts.withColumnsRenamed({"part": "tail", "part_n": "tail_n"}), "tail"))
    cohesion = (chance.groupBy("term", "n").agg(F.min(F.col("n") * F.lit(float(total)) / (F.col("head_n") * F.col("tail_n")))
                                                .alias("cohesion")).where(F.col("cohesion") >= least_cohesion))
    known = small_side(dictionary.select("term", F.lit(True).alias("known")).distinct())
    return (cohesion.join(entropy("before"), "term").join(entropy("after"), "term")
            .withColumn("freedom", F.least("free_before", "free_after")).where(F.col("freedom") >= least_freedom)
            .join(known, "term", "left")
            .select("term", F.col("n").alias("occurrences"), "cohesion", "freedom",
                    F.coalesce("known", F.lit(False)).alias("known")))
