"""Temperature mixing of sources.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), over the sum of all.  The exponent is
found by bisection for a target entropy of the weights, or as the smallest for
which no source is repeated too often.  The weights then become a training
order: each source is dealt into blocks, every pass over it goes through the
blocks in another order, and its last pass stops where its token budget ends.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.columns import on_numbered_columns
from hirelens.llm.token_counts import default_tokenizer, with_token_counts
from hirelens.session import materialise

#: Blocks of each source; a pass ends inside one of them.
BLOCKS = 1024

#: Halvings of the exponent's range in one job, and jobs.
HALVINGS, ROUNDS = 5, 5

_WHOLE = float(2**63)


def _measure(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy of the weights, and how often the most repeated source is read
    when the least repeated one is read once, for each exponent."""
    columns = []
    for a in exponents:
        power = F.exp(F.lit(a) * F.log("share"))
        columns += [F.sum(power), F.sum(power * a * F.log("share")), F.max(power / F.col("share")),
                    F.min(power / F.col("share"))]
    row = totals.where("share > 0").agg(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first()
    result = []
    for z, weighted, most, least in zip(row[0::4], row[1::4], row[2::4], row[3::4]):
        entropy = 0.0 if not z else math.log(z) - weighted / z
        result.append((entropy, most / least if least else 1.0))
    return result


def find_exponent(totals: DataFrame, repeat_limit: float | None = None, entropy: float | None = None) -> float:
    """Exponent for a target: the smallest that keeps repetition within
    ``repeat_limit``, or the one whose weights have ``entropy`` (in nats).

    Both fall as the exponent grows.  The source totals stay in Spark; a job
    evaluates the points of several halvings at once."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        n = 1 << HALVINGS
        points = [low + (high - low) * i / n for i in range(n + 1)]
        found = _measure(totals, points)
        fits = [r <= repeat_limit + 1e-12 if entropy is None else h <= entropy for h, r in found]
        first = next((i for i, ok in enumerate(fits) if ok), n)
        if first == 0:
            return low
        low, high = points[first - 1], points[first]
    return high


def mix_sources(docs: DataFrame, repeat_limit: float = 1.5, entropy: float | None = None,
                budget: float | None = None, seed: int = 0, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as it is used, with ``mix_tokens``,
    ``mix_weight`` (of its source), ``mix_pass`` (from 0) and ``mix_position``.

    Sorted by ``mix_position`` (0 to 1) the rows are a training order in which
    every stretch has about the target weights.  Tokens are those of the
    vocabulary in ``tokenizer_file``, or of the default one, so that scripts
    with and without spaces weigh alike.  Without a ``budget`` of tokens each document is used at
    least once; with one, a source may end before all its rows are used.  A
    source meets its budget to within one document (equal rows count as one).

    A null source is a source of its own; empty texts cost nothing and are
    used once; repeated rows are used alike.  The counted rows are written once
    and read again, since counting takes longer than reading.
    """
    mix = functools.partial(_mix_sources, repeat_limit=repeat_limit, entropy=entropy, budget=budget, seed=seed,
                            tokenizer_file=tokenizer_file or default_tokenizer())
    return on_numbered_columns(docs, mix, ("mix_tokens", "mix_weight", "mix_pass", "mix_position"),
                               source_col=source_col, id_col=id_col, text_col=text_col)


def _mix_sources(docs: DataFrame, repeat_limit: float, entropy: float | None, budget: float | None, seed: int,
                 source_col: str, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    source = F.col(source_col)
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    counted = with_token_counts(docs, tokenizer_file, "mix_tokens", text_col)
    sized = materialise(counted.withColumns({"_place": place, "_block": F.pmod(place, F.lit(BLOCKS))}), "mix-sizes")
    slim = sized.select(source.alias("source"), "mix_tokens", "_place", "_block")
    summed = slim.groupBy("source").agg(F.sum("mix_tokens").alias("tokens"))
    all_tokens = summed.agg(F.sum("tokens")).first()[0] or 0
    totals = materialise(summed.withColumn("share", F.col("tokens") / F.lit(float(max(all_tokens, 1)))), "mix-totals")
    exponent = find_exponent(totals, repeat_limit, entropy)
    sums = totals.where("share > 0").agg(
        F.sum(F.pow("share", F.lit(exponent))).alias("z"),
        F.min(F.pow("share", F.lit(exponent - 1))).alias("least")).first()
    z, least = sums["z"] or 1.0, sums["least"] or 1.0
    scale = 1 / least if budget is None else budget / max(all_tokens, 1) / z
    plan = totals.select(
        "source", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / z).otherwise(0.0).alias("mix_weight"),
        F.when(F.col("share") > 0, F.round(F.pow("share", F.lit(exponent - 1)) * scale, 9)).otherwise(1.0).alias("repeats"),
        "tokens").withColumn("passes", F.floor("repeats"))
    cuts = materialise(_last_pass(slim, plan, seed), "mix-plan")
    listed = sized.join(cuts, source.eqNullSafe(F.col("_source")))
    order = _block_order(seed, F.col("passes"), F.col("_block"))
    partial = (F.struct(order, F.col("_place")) <= F.struct("_cut_block", "_cut_place")) | (
        (F.col("mix_tokens") == 0) & (F.col("passes") == 0))
    used = F.when(F.coalesce(partial, F.lit(False)), F.col("passes") + 1).otherwise(F.col("passes"))
    listed = listed.withColumn("mix_pass", F.explode(F.slice(F.sequence(F.lit(0).cast("long"), used), F.lit(1), used.cast("int"))))
    fraction = (_block_order(seed, F.col("mix_pass"), F.col("_block")) / _WHOLE + 1) / 2
    return listed.withColumn("mix_position", F.least(F.lit(1.0), (F.col("mix_pass") + fraction) / F.col("repeats"))).select(
        *docs.columns, "mix_tokens", "mix_weight", "mix_pass", "mix_position")


def _block_order(seed: int, number: Column, block: Column) -> Column:
    """Place of a block in the order of one pass."""
    return F.xxhash64(F.lit(seed), number.cast("long"), block.cast("long"))


def _last_pass(slim: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The plan with the last block and row that each source's last, partial
    pass still takes; null where there is no such pass.

    Running sums go over the blocks of a source, a fixed number, and over the
    rows of the one block in which the budget ends."""
    rest = plan.select(F.col("source").alias("_source"), "mix_weight", "repeats", "passes",
                       (F.col("tokens") * (F.col("repeats") - F.col("passes"))).alias("_left"))
    sizes = slim.groupBy("source", "_block").agg(F.sum("mix_tokens").alias("size"))
    order = _block_order(seed, F.col("passes"), F.col("_block"))
    running = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    last_block = (sizes.join(rest, sizes["source"].eqNullSafe(rest["_source"])).where("_left > 0")
                  .withColumn("_order", order).withColumn("_before", F.coalesce(F.sum("size").over(running), F.lit(0)))
                  .where("_before < _left").groupBy("_source")
                  .agg(F.max(F.struct("_order", "_block", "_before", "_left")).alias("b"))
                  .select(F.col("_source").alias("s"), "b.*"))
    inner = Window.partitionBy("s").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    last_row = (slim.withColumnRenamed("_block", "own")
                .join(last_block, F.col("source").eqNullSafe(F.col("s")) & (F.col("own") == F.col("_block")))
                .withColumn("_used", F.col("_before") + F.coalesce(F.sum("mix_tokens").over(inner), F.lit(0)))
                .where("_used < _left").groupBy("s")
                .agg(F.max("_order").alias("_cut_block"), F.max("_place").alias("_cut_place")))
    return rest.join(last_row, rest["_source"].eqNullSafe(last_row["s"]), "left").drop("s", "_left")
