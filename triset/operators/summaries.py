"""Summary algebra over DataFrames: summarise members, absorb a batch, merge by survivor map.

Every operation is a sum of (n, s, q), so it is order-free and runs as a hash
aggregate with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.summary import sum_arrays_agg, summary_aggs


def summarise(members: DataFrame, keys: list[str], d: int = FEATURES, x: str = "x") -> DataFrame:
    """keys..., n, s, q from member points (one row per group with at least one member)."""
    return members.groupBy(*keys).agg(*summary_aggs(F.col(x), d))


def add_summaries(parts: DataFrame, keys: list[str], d: int = FEATURES) -> DataFrame:
    """Sum rows of (n, s, q) per key: the union of two summary tables, or a merge by survivor."""
    return parts.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"), sum_arrays_agg("s", d).alias("s"), sum_arrays_agg("q", d).alias("q")
    )


def absorb(saved: DataFrame, routed: DataFrame, d: int = FEATURES) -> DataFrame:
    """Saved summaries plus the points routed to them, in one aggregate.

    ``saved``: set_kind, cluster_key, n, s, q. ``routed``: set_kind, cluster_key, x for
    points placed in a cluster (held-back points excluded). Clusters with no routed
    point keep their values; routed points never create a cluster.
    """
    keys = ["set_kind", "cluster_key"]
    batch = summarise(routed.where(F.col("cluster_key").isNotNull()), keys, d)
    batch = batch.join(saved.select(*keys), keys, "left_semi")
    parts = saved.select(*keys, "n", "s", "q").unionByName(batch.select(*keys, "n", "s", "q"))
    return add_summaries(parts, keys, d)


def merge_by_survivor(clusters: DataFrame, survivors: DataFrame, keys: list[str], d: int = FEATURES) -> DataFrame:
    """Fold each cluster into its survivor: ``survivors`` maps keys... + cluster_key to survivor."""
    mapped = clusters.join(survivors, keys + ["cluster_key"]).select(
        *keys, F.col("survivor").alias("cluster_key"), "n", "s", "q"
    )
    return add_summaries(mapped, keys + ["cluster_key"], d)
