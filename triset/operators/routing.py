"""Routing points against frozen cluster summaries: main, else side, else held back.

The cluster side is a small collected ``ClusterSet`` (one row per cluster, size
checked), so each operator here is a narrow projection over the points: no join,
no shuffle, and the result cannot depend on row order.

Scoring methods: ``udf`` (default) scores Arrow batches with numpy; ``expr``
inlines the clusters as unrolled column expressions; ``array`` scores one literal
candidate array with higher-order functions. All three give equal answers. The
unrolled expression grows into a generated method too large for the JIT, so the
vectorised batch form is the default.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triset import FEATURES
from triset.functions.distance import (
    ROUTE_TYPE,
    ClusterSet,
    all_distances,
    nearest_cluster,
    nearest_cluster_array,
    nearest_udf,
    route_udf,
    threshold,
)


DEFAULT_METHOD = "udf"


def _nearest(points: DataFrame, clusters: ClusterSet, thr: float, method: str):
    if method == "udf":
        return nearest_udf(clusters, thr)(F.col("x"))
    if method == "array":
        return nearest_cluster_array("x", clusters, thr)
    return nearest_cluster("x", clusters, thr)


def nearest_main(points: DataFrame, clusters: ClusterSet, d: int = FEATURES, method: str = DEFAULT_METHOD) -> DataFrame:
    """point_id, cluster_key, distance of the nearest eligible main cluster (both null when none)."""
    best = _nearest(points, clusters.subset("DS"), threshold(d), method)
    return points.select("point_id", best.alias("_b")).select(
        "point_id", F.col("_b.cluster_key").alias("cluster_key"), F.col("_b.distance").alias("distance")
    )


def nearest_side(points: DataFrame, clusters: ClusterSet, d: int = FEATURES, method: str = DEFAULT_METHOD) -> DataFrame:
    """For points with no eligible main cluster: the nearest eligible side cluster, or nulls."""
    thr = threshold(d)
    main = _nearest(points, clusters.subset("DS"), thr, method)
    side = _nearest(points, clusters.subset("CS"), thr, method)
    return (
        points.select("point_id", main.alias("_m"), side.alias("_b"))
        .where(F.col("_m.distance").isNull())
        .select("point_id", F.col("_b.cluster_key").alias("cluster_key"), F.col("_b.distance").alias("distance"))
    )


def route(points: DataFrame, clusters: ClusterSet, d: int = FEATURES, keep: list[str] | None = None,
          method: str = DEFAULT_METHOD) -> DataFrame:
    """point_id (+ keep), set_kind, cluster_key, distance: DS if any main cluster is eligible,
    else CS if any side cluster is, else RS with null key and distance."""
    thr = threshold(d)
    keep = keep or []
    if method == "udf":
        r = route_udf(clusters, thr)(F.col("x"))
        return points.select("point_id", *keep, r.alias("_r")).select(
            "point_id", *keep, F.col("_r.set_kind").alias("set_kind"),
            F.col("_r.cluster_key").alias("cluster_key"), F.col("_r.distance").alias("distance"),
        )
    main = _nearest(points, clusters.subset("DS"), thr, method)
    side = _nearest(points, clusters.subset("CS"), thr, method)
    scored = points.select("point_id", *keep, main.alias("_m"), side.alias("_c"))
    has_m = F.col("_m.distance").isNotNull()
    has_c = F.col("_c.distance").isNotNull()
    return scored.select(
        "point_id", *keep,
        F.when(has_m, F.lit("DS")).when(has_c, F.lit("CS")).otherwise(F.lit("RS")).alias("set_kind"),
        F.when(has_m, F.col("_m.cluster_key")).when(has_c, F.col("_c.cluster_key")).cast("int").alias("cluster_key"),
        F.when(has_m, F.col("_m.distance")).when(has_c, F.col("_c.distance")).alias("distance"),
    )


def route_sets(points: DataFrame, clusters: dict[int, ClusterSet], thr: float) -> DataFrame:
    """``points`` (data_set, x and others) with set_kind, cluster_key and distance, each routed among the clusters of its own data set.

    The rule is that of ``route``, for any number of cluster sets in one pass over the points. A data set
    without clusters has all its points held back.
    """
    parts = {g: [(sub.centres.T.copy(), sub.sds.T.copy(), np.asarray(sub.keys), sub.flat()) for sub in (c.subset("DS"), c.subset("CS")) if sub.size]
             for g, c in clusters.items()}
    kinds = {g: [kind for kind in ("DS", "CS") if kind in c.kinds] for g, c in clusters.items()}
    columns = points.columns

    def routed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            number, x = batch.column("data_set").to_numpy(), batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            kind, key, distance = np.full(len(x), "RS", object), np.zeros(len(x), np.int64), np.full(len(x), np.inf)
            for g in np.unique(number).tolist():
                for name, (centres, sds, keys, flat) in zip(kinds.get(g, ()), parts.get(g, ())):
                    left = np.flatnonzero((number == g) & (kind == "RS"))
                    step = max(1, 200_000 // len(keys))
                    for rows in (left[at : at + step] for at in range(0, len(left), step)):
                        squares = np.zeros((len(rows), len(keys)))
                        with np.errstate(divide="ignore", invalid="ignore"):
                            for values, c, sd in zip(x[rows].T, centres, sds):
                                squares += ((values[:, None] - c) / sd) ** 2
                        squares[:, flat] = np.inf
                        best = squares.argmin(axis=1)
                        least = np.sqrt(squares[np.arange(len(rows)), best])
                        hit = least < thr
                        kind[rows[hit]], key[rows[hit]], distance[rows[hit]] = name, keys[best[hit]], least[hit]
            held = kind == "RS"
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind, pa.string()), pa.array(key.astype(np.int32), mask=held), pa.array(distance, mask=held)],
                                             [*columns, "set_kind", "cluster_key", "distance"])

    return points.mapInArrow(routed, T.StructType([*points.schema.fields, *ROUTE_TYPE.fields]))


def point_cluster_distances(points: DataFrame, clusters: ClusterSet, d: int = FEATURES) -> DataFrame:
    """point_id, cluster_key, distance (+inf for flat clusters), eligible: one row per point and main cluster."""
    main = clusters.subset("DS")
    thr = threshold(d)
    return (
        points.select("point_id", F.explode(all_distances("x", main)).alias("_p"))
        .select("point_id", F.col("_p.cluster_key").alias("cluster_key"), F.col("_p.distance").alias("distance"))
        .withColumn("eligible", F.col("distance") < F.lit(thr))
    )
