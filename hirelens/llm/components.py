"""Connected components of a graph held in a DataFrame.

Alternates two steps until every component is a star around its smallest
node: link every larger neighbour of a node to the node's smallest neighbour,
then do so for the smaller neighbours.
Both are joins with a pre-aggregated minimum, so a node with very many
neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import materialise


def _relink(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges (u, v) moved from u to u's smallest neighbour m."""
    return (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether each larger end has one edge and is never a smaller end."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("larger")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("larger")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.larger").alias("edges"), F.min("end.larger").alias("least"))
            .where("edges > 1 OR edges = 1 AND least = 0").isEmpty())


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of the edges (columns u and v of any
    ordered type); the component is its smallest node.  Every round is written
    to the shared folder, so a lost executor costs one round at most."""
    stars = materialise(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), purpose)
    while not _all_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _relink(both.where("v > u"), least)
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = _relink(down, least).unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        stars = materialise(small, purpose)
    roots = stars.select(F.col("v").alias("node")).distinct()
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
