"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthbook.llm.tables import written


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(smallest, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (every a is above its b)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Two steps alternate until every component is a star around its smallest node, which
    takes a number of passes logarithmic in its size. Nodes are only ever joined to one
    row each, so a node with very many neighbours is no bottleneck. Every pass is written
    to shared storage. An empty table gives an empty result.
    """
    links = edges.filter("a is not null and b is not null and a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while True:
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or sums[0] == 0:
            break
        before = sums
        links = written(_to_smallest_below(_to_smallest_neighbour(links)), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
