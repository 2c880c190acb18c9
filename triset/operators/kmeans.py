"""k-means steps: best-of-several labelling, outlier screen, main clusters, side clusters.

k is capped by the number of distinct points, and among several seeded starts the lowest
within-cluster sum of squares wins. Labels are numbered 0..k-1 in order of each cluster's smallest
point_id, so that they do not depend on the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triset.operators.joint_kmeans import fit_sets, label_sets
from triset.session import checkpoint_root


@dataclass(frozen=True)
class KMeansOptions:
    starts: int = 5
    # fits stop on the tolerance; reaching this many iterations is reported
    max_iter: int = 1000
    tol: float = 1e-6
    # partitions of the fitted input; by default as many as the session's shuffle partitions
    partitions: int | None = None


def kmeans_label(points: DataFrame, k: int, seed: int, options: KMeansOptions = KMeansOptions(),
                 x: str = "x", keep: list[str] | None = None, n: int | None = None) -> DataFrame:
    """point_id (+ keep), label for every point: k-means with the best of several seeded starts.

    All starts share each pass over the points. The input is laid out by point_id and
    persisted first, so a fit depends only on the points and the seed, not on how the input
    arrived. The labels are computed once, into the checkpoint folder.
    """
    keep = keep or []
    if k < 1:
        raise ValueError("k must be at least 1")
    n = points.count() if n is None else n
    if n == 0:
        return points.select("point_id", *keep, F.lit(0).alias("label")).limit(0)
    data = (
        points.select(F.lit(0).alias("data_set"), "point_id", F.col(x).alias("x"), *[F.col(c).alias(f"_{c}") for c in keep if c != x])
        .repartition(options.partitions or int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "point_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fits = fit_sets(data, {0: k}, {0: n}, seed, max(1, options.starts), options.max_iter, options.tol)
        checkpoint_root(points.sparkSession)
        kept = [F.col("x" if c == x else f"_{c}").alias(c) for c in keep]
        return label_sets(data, fits).select("point_id", *kept, "label").checkpoint()
    finally:
        data.unpersist()


def screen_k(k: int, screen_factor: int, batch: int, points_per_cluster: int = 10) -> int:
    """Clusters for the outlier screen: least(screen_factor * k, floor(batch / points_per_cluster)), at least 1."""
    return max(1, min(screen_factor * k, batch // points_per_cluster))


def screen_outliers(batch: DataFrame, k: int, screen_factor: int, seed: int,
                    options: KMeansOptions = KMeansOptions(starts=1), n: int | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """point_id (+ keep), held_back: over-cluster the batch; points alone in their cluster are held back."""
    keep = keep or []
    n = batch.count() if n is None else n
    labels = kmeans_label(batch, screen_k(k, screen_factor, n), seed, options, keep=keep, n=n)
    singles = [r["label"] for r in labels.groupBy("label").count().where(F.col("count") == 1).collect()]
    # the singleton labels are a short literal list (at most the screen's cluster count)
    held = F.col("label").isin(singles) if singles else F.lit(False)
    return labels.select("point_id", *keep, held.alias("held_back"))


def retained_k(k: int, rs_factor: int, r: int) -> int:
    """Groups for the held-back points: least(rs_factor * k, 1 + floor(r / 2))."""
    return min(rs_factor * k, 1 + r // 2)


def group_retained(held: DataFrame, k: int, rs_factor: int, seed: int, first_key: int = 0,
                   options: KMeansOptions = KMeansOptions(starts=3), r: int | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """point_id, set_kind ('CS' or 'RS'), cluster_key for held-back points.

    With r >= 2 points, k-means with retained_k clusters; groups of two or more
    become side clusters keyed from ``first_key`` in order of their smallest
    point_id; the others stay held back.
    """
    keep = keep or []
    r = held.count() if r is None else r
    if r < 2:
        return held.select("point_id", *keep, F.lit("RS").alias("set_kind"), F.lit(None).cast("int").alias("cluster_key"))
    labels = kmeans_label(held, retained_k(k, rs_factor, r), seed, options, keep=keep, n=r)
    groups = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_size"), F.min("point_id").alias("_first"))
    big = groups.where(F.col("_size") >= 2).orderBy("_first").select("label").collect()
    mapping = F.create_map(*[v for i, row in enumerate(big) for v in (F.lit(row["label"]), F.lit(first_key + i))])
    key = mapping[F.col("label")] if big else F.lit(None).cast("int")
    return labels.select(
        "point_id", *keep,
        F.when(key.isNotNull(), F.lit("CS")).otherwise(F.lit("RS")).alias("set_kind"),
        key.cast("int").alias("cluster_key"),
    )
