"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triset.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the undirected edges (a, b).

    Each turn ties the larger neighbours of every node, then its smaller ones, to the smallest
    neighbour, until every node hangs from the smallest of its component. The number of turns
    grows with the logarithm of the longest path. Edges with a null end and loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    down = lambda e: e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = down(edges).checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = down(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        edges = down(small).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
