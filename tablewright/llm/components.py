"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. Only minima are
    gathered per node, and the number of rounds grows with the logarithm of the
    longest chain. Checkpoints cut the lineage of each round.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = both.join(low, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).where("a > b")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        edges = to_smallest(to_smallest(edges, True).distinct(), False).distinct().checkpoint()
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
