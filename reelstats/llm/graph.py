"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    tied = _lowest_neighbours(both).where("v > u")
    return tied.select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    tied = _lowest_neighbours(edges)
    ends = F.explode(F.array("u", "v")).alias("u")
    return tied.select(ends, F.col("low").alias("v")).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (u, v): component is the smallest node it reaches.

    Loops and repeated edges don't matter; an edge with a null end is left out. Each round
    is checkpointed, and rounds go on until the edges no longer change.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("real"))
    edges = edges.where("real").select("u", "v").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
