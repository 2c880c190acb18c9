"""Cluster-to-cluster distances, merge candidates, greedy merge resolution and the last-round fold.

Clusters are scored against the collected cluster set of their own model as
literals (one row per cluster on each side), never by joining a table to itself.
Pair distance = min(d(u -> v), d(v -> u)), each direction scaled by the target's
spread; a flat target makes that direction +inf.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import (
    MAX_CLUSTERS,
    ClusterSet,
    candidates,
    nearest_pair,
    nearest_pair_udf,
    pair_distance_array,
    pair_distances_numpy,
    threshold,
)
from triset.functions.summary import centre, spread
from triset.session import checkpoint_root

DEFAULT_METHOD = "udf"
#: clusters in a block of the blocked search, on average
BLOCK_CLUSTERS = 2000


def _sets_by_model(clusters: DataFrame, d: int) -> dict[int, ClusterSet]:
    grouped: dict[int, list[dict]] = defaultdict(list)
    rows = clusters.select("model_id", "set_kind", "cluster_key", "n", "s", "q").limit(MAX_CLUSTERS + 1).collect()
    if len(rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters; refusing to inline them")
    for r in rows:
        grouped[int(r["model_id"])].append(r.asDict())
    return {m: ClusterSet.from_rows(rs, d) for m, rs in grouped.items()}


def _per_model(sets: dict[int, ClusterSet], build) -> Column:
    expr = None
    for m in sorted(sets):
        e = build(sets[m])
        expr = F.when(F.col("model_id") == F.lit(m), e) if expr is None else expr.when(F.col("model_id") == F.lit(m), e)
    return expr if expr is not None else F.lit(None)


def _with_stats(clusters: DataFrame) -> DataFrame:
    return clusters.withColumn("_c", centre("s", "n")).withColumn("_sd", spread("s", "q", "n"))


def side_pair_distances(clusters: DataFrame, d: int = FEATURES) -> DataFrame:
    """model_id, key_a, key_b, distance for every pair of side clusters with key_a < key_b."""
    side = clusters.where(F.col("set_kind") == "CS")
    sets = {m: s.subset("CS") for m, s in _sets_by_model(side, d).items()}

    def build(cs: ClusterSet) -> Column:
        if cs.size == 0:
            return F.array()
        later = F.filter(candidates(cs), lambda c: c["key"] > F.col("cluster_key"))
        return F.transform(later, lambda c: F.struct(
            c["key"].alias("key_b"), pair_distance_array(F.col("_c"), F.col("_sd"), c).alias("distance")))

    st = _with_stats(side)
    return (
        st.select("model_id", F.col("cluster_key").alias("key_a"), F.explode(_per_model(sets, build)).alias("_p"))
        .select("model_id", "key_a", F.col("_p.key_b").alias("key_b"), F.col("_p.distance").alias("distance"))
    )


def _nearest_by_model(rows: DataFrame, sets: dict[int, ClusterSet], thr: float, exclude_self: bool,
                      method: str) -> Column:
    """struct(distance, cluster_key) of each row cluster's nearest target of its own model, below thr."""
    if method == "udf":
        # a filter on the result would otherwise run it a second time, in a Python worker of its own
        nearest = nearest_pair_udf(sets, thr, exclude_self).asNondeterministic()
        return nearest(F.col("model_id"), F.col("cluster_key"), F.col("_c"), F.col("_sd"))
    return _per_model(sets, lambda ts: nearest_pair(F.col("_c"), F.col("_sd"), F.col("cluster_key"), ts, thr, exclude_self))


def few_clusters(clusters: DataFrame) -> bool:
    """Whether the clusters are few enough to be collected and sent to every task."""
    return clusters.limit(MAX_CLUSTERS + 1).count() <= MAX_CLUSTERS


def nearest_by_blocks(left: DataFrame, right: DataFrame, thr: float, d: int) -> DataFrame:
    """model_id, key1, key2, distance: for each cluster of ``left`` the nearest other one of ``right`` in its model, below ``thr``.

    Both hold clusters of any number; a cluster isn't compared with itself. Clusters are cut into blocks by
    their centres. A pair of clusters below the threshold differs in each dimension by less than thr times
    the larger of both spreads, so blocks whose ranges lie farther apart never meet.
    """
    checkpoint_root(left.sparkSession)

    def blocks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        parts = max(1, rows.count() // BLOCK_CLUSTERS)
        cut = (_with_stats(rows).select("model_id", "set_kind", "cluster_key", "_c", "_sd")
               .repartitionByRange(parts, "model_id", *[F.get("_c", F.lit(i)) for i in range(d)]).withColumn("block", F.spark_partition_id()).checkpoint())
        cut = cut.toDF(*cut.columns)  # both sides may come from one table, and Spark tells columns apart by their origin
        side = lambda f, column: F.array(*[f(F.get(column, F.lit(i))) for i in range(d)])
        return cut, cut.groupBy("model_id", "block").agg(side(F.min, "_c").alias("low"), side(F.max, "_c").alias("high"), side(F.max, "_sd").alias("sd"))

    (a, a_boxes), (b, b_boxes) = blocks(left), blocks(right)
    x, y = a_boxes.alias("x"), b_boxes.alias("y")
    apart = lambda i: (F.greatest(F.get("x.low", i) - F.get("y.high", i), F.get("y.low", i) - F.get("x.high", i))
                       > thr * F.greatest(F.get("x.sd", i), F.get("y.sd", i)) * (1 + 1e-9))
    near = x.join(y, "model_id").where(~F.exists(F.sequence(F.lit(0), F.lit(d - 1)), apart)).select("model_id", F.col("x.block").alias("i"), F.col("y.block").alias("j"))
    met = near.checkpoint()

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        best_key, best = np.zeros(left.num_rows, np.int64), np.full(left.num_rows, np.inf)
        if left.num_rows and right.num_rows:
            stack = lambda table, name: np.array(table.column(name).to_pylist(), float).reshape(table.num_rows, -1)
            order = np.argsort(right.column("cluster_key").to_numpy())
            keys, kinds = right.column("cluster_key").to_numpy()[order], np.array(right.column("set_kind").to_pylist())[order]
            centres, spreads, step = stack(right, "_c")[order], stack(right, "_sd")[order], max(1, 2_000_000 // (len(keys) * d))
            own, own_kind, c, sd = left.column("cluster_key").to_numpy(), np.array(left.column("set_kind").to_pylist()), stack(left, "_c"), stack(left, "_sd")
            for lo in range(0, len(own), step):
                part = slice(lo, lo + step)
                distance = pair_distances_numpy(c[part], sd[part], centres, spreads)
                distance[(own[part, None] == keys) & (own_kind[part, None] == kinds)] = np.inf
                at = distance.argmin(axis=1)
                best_key[part], best[part] = keys[at], distance[np.arange(len(at)), at]
        hit = best < thr
        model = left.column("model_id").filter(pa.array(hit))
        return pa.table({"model_id": model.cast(pa.int32()), "key1": left.column("cluster_key").filter(pa.array(hit)).cast(pa.int32()),
                         "key2": pa.array(best_key[hit], pa.int32()), "distance": pa.array(best[hit])})

    dealt = lambda rows, name: rows.withColumnRenamed("block", name).join(met, ["model_id", name]).groupBy("model_id", "i", "j")
    found = dealt(a, "i").cogroup(dealt(b, "j")).applyInArrow(compared, "model_id int, key1 int, key2 int, distance double")
    best = found.groupBy("model_id", "key1").agg(F.min(F.struct("distance", "key2")).alias("_b"))
    return best.select("model_id", "key1", "_b.key2", "_b.distance")


def close_side_pairs(clusters: DataFrame, d: int = FEATURES, method: str = DEFAULT_METHOD,
                     sets: dict[int, ClusterSet] | None = None) -> DataFrame:
    """model_id, key1, key2, distance: each side cluster's nearest other side cluster below the threshold.

    ``method``: ``udf`` scores Arrow batches of side clusters with numpy against
    their model's collected side set; ``array`` scores one literal candidate array
    with higher-order functions. Both give equal answers. ``sets`` may pass the
    collected cluster sets when the caller already holds them.
    """
    side = clusters.where(F.col("set_kind") == "CS")
    if sets is None and not few_clusters(side):
        return nearest_by_blocks(side, side, threshold(d), d)
    sets = sets if sets is not None else _sets_by_model(side, d)
    sets = {m: s.subset("CS") for m, s in sets.items()}
    best = _nearest_by_model(side, sets, threshold(d), True, method)
    return (
        _with_stats(side).select("model_id", F.col("cluster_key").alias("key1"), best.alias("_b"))
        .where(F.col("_b.cluster_key").isNotNull())
        .select("model_id", "key1", F.col("_b.cluster_key").alias("key2"), F.col("_b.distance").alias("distance"))
    )


def side_to_main_nearest(clusters: DataFrame, d: int = FEATURES, method: str = DEFAULT_METHOD,
                         sets: dict[int, ClusterSet] | None = None) -> DataFrame:
    """model_id, side_key, main_key, distance: each side cluster's nearest main cluster below the threshold."""
    side, main = clusters.where(F.col("set_kind") == "CS"), clusters.where(F.col("set_kind") == "DS")
    if sets is None and not few_clusters(main):
        return nearest_by_blocks(side, main, threshold(d), d).withColumnsRenamed({"key1": "side_key", "key2": "main_key"})
    sets = sets if sets is not None else _sets_by_model(main, d)
    sets = {m: s.subset("DS") for m, s in sets.items()}
    best = _nearest_by_model(side, sets, threshold(d), False, method)
    return (
        _with_stats(side).select("model_id", F.col("cluster_key").alias("side_key"), best.alias("_b"))
        .where(F.col("_b.cluster_key").isNotNull())
        .select("model_id", "side_key", F.col("_b.cluster_key").alias("main_key"), F.col("_b.distance").alias("distance"))
    )


def model_drift(clusters: DataFrame, old_model: int, new_model: int, d: int = FEATURES,
                method: str = DEFAULT_METHOD) -> DataFrame:
    """cluster_key, old_key, distance, centre_shift, n, old_n, stale for every main cluster of ``new_model``.

    Each current main cluster of the newer model is paired with the nearest current
    main cluster of the older one by the cluster-cluster distance the merges use
    (ties to the lower key); centre_shift is the plain Euclidean distance between
    their centres. ``stale`` marks a cluster with no older cluster within the
    threshold: the older model no longer describes it.
    """
    main = clusters.where(F.col("set_kind") == "DS")
    old_sets = _sets_by_model(main.where(F.col("model_id") == old_model), d)
    old = old_sets.get(old_model, ClusterSet.from_rows([], d))
    new = main.where(F.col("model_id") == new_model)
    # the new clusters are scored against the old model's set, so they carry its id
    rows = _with_stats(new.withColumn("model_id", F.lit(old_model)))
    best = _nearest_by_model(rows, {old_model: old}, float("inf"), False, method)
    # one row per old main cluster, already size-checked when it was collected
    old_rows = F.broadcast(
        _with_stats(main.where(F.col("model_id") == old_model))
        .select(F.col("cluster_key").alias("old_key"), F.col("n").alias("old_n"), F.col("_c").alias("_old_c"))
    )
    thr = threshold(d)
    shift = F.sqrt(F.aggregate(F.zip_with("_c", "_old_c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    return (
        rows.select("cluster_key", "n", "_c", best.alias("_b"))
        .select("cluster_key", "n", "_c", F.col("_b.cluster_key").alias("old_key"), F.col("_b.distance").alias("distance"))
        .join(old_rows, "old_key", "left")
        .select(
            "cluster_key", "old_key", "distance", shift.alias("centre_shift"), "n", "old_n",
            (F.col("old_key").isNull() | (F.col("distance") >= F.lit(thr))).alias("stale"),
        )
    )


def resolve_merges(keys: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    """Greedy merge in ascending key1: key2 joins key1 when both still exist; chains are followed.

    ``pairs`` holds one candidate (key1, key2) per side cluster, so this loop runs
    over one small row per cluster, never over points.
    """
    parent = {k: k for k in keys}
    alive = set(keys)
    for key1, key2 in sorted(pairs):
        if key1 != key2 and key1 in alive and key2 in alive:
            alive.discard(key2)
            parent[key2] = key1

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    return {k: root(k) for k in keys}


def merge_groups(pairs: DataFrame) -> DataFrame:
    """``pairs`` (model_id, key1, key2: each cluster's nearest other one) with root, equal for all pairs that are tied by a chain.

    Following nearest neighbours ends in two clusters that are each other's. Every turn doubles the steps taken.
    """
    checkpoint_root(pairs.sparkSession)
    at, before = pairs.select("model_id", "key1", "key2", F.col("key2").alias("end")).checkpoint(), None
    nearest = at.select("model_id", F.col("key1").alias("end"), F.col("key2").alias("back"))
    while True:
        rooted = at.join(nearest, ["model_id", "end"]).select("model_id", "key1", "key2", "end", F.least("end", "back").alias("root"))
        now = rooted.agg(F.sum(F.xxhash64("model_id", "key1", "root").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return rooted.drop("end")
        ahead = at.select("model_id", F.col("key1").alias("end"), F.col("end").alias("further"))
        at, before = at.join(ahead, ["model_id", "end"]).select("model_id", "key1", "key2", F.col("further").alias("end")).checkpoint(), now


def resolve_side_merges(clusters: DataFrame, d: int = FEATURES) -> DataFrame:
    """model_id, cluster_key, survivor for every current side cluster.

    Merges in one group of close clusters don't touch another, so each group is resolved in a task of its own.
    """
    def resolved(group: pa.Table) -> pa.Table:
        close = list(zip(group.column("key1").to_pylist(), group.column("key2").to_pylist()))
        ends = resolve_merges(sorted({key for pair in close for key in pair}), close)
        return pa.table({"model_id": pa.array([group.column("model_id")[0].as_py()] * len(ends), pa.int32()),
                         "cluster_key": pa.array(ends.keys(), pa.int32()), "survivor": pa.array(ends.values(), pa.int32())})

    close = merge_groups(close_side_pairs(clusters, d).select("model_id", "key1", "key2"))
    merged = close.groupBy("model_id", "root").applyInArrow(resolved, "model_id int, cluster_key int, survivor int")
    side = clusters.where(F.col("set_kind") == "CS").select("model_id", "cluster_key")
    return side.join(merged, ["model_id", "cluster_key"], "left").select("model_id", "cluster_key", F.coalesce("survivor", "cluster_key").alias("survivor"))


def fold_targets(clusters: DataFrame, d: int = FEATURES) -> DataFrame:
    """model_id, set_kind, cluster_key, target_kind, target_key: where each cluster ends after the fold."""
    near = side_to_main_nearest(clusters, d)
    c = clusters.select("model_id", "set_kind", "cluster_key")
    j = c.join(
        near.select("model_id", F.col("side_key").alias("cluster_key"), "main_key", F.lit("CS").alias("set_kind")),
        ["model_id", "set_kind", "cluster_key"], "left",
    )
    return j.select(
        "model_id", "set_kind", "cluster_key",
        F.when(F.col("main_key").isNotNull(), F.lit("DS")).otherwise(F.col("set_kind")).alias("target_kind"),
        F.coalesce(F.col("main_key"), F.col("cluster_key")).alias("target_key"),
    )

