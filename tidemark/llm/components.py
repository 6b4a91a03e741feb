"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import shared


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it is connected with) for links ``a, b``.

    Each round points every node and its neighbours at the smallest node
    among them, first for larger neighbours, then for smaller ones, until
    every component is a star.  Minima are combined before the shuffle, so a
    node with very many neighbours is no bottleneck.  Nodes without links to
    others are left out.
    """
    edges = shared.stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while before != (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()):
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = larger.where("a <> b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        smaller = stars.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        edges = shared.stored(smaller.union(own).where("a <> b").distinct(), "links")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
