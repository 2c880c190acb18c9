"""Placing the points that stored runs have not seen, without clustering again."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import ClusterSet, threshold
from triset.operators.joint_kmeans import MAX_CENTRES
from triset.operators.routing import route_sets
from triset.plans.common_sql import USABLE_POINTS_SQL
from triset.session import checkpoint_root
from triset.sources import table
from triset.sources.observations import usable_points


def member_clusters(members: DataFrame, d: int) -> dict[int, ClusterSet]:
    """The clusters of each data set by the mean and spread of their members (data_set, set_kind, cluster_key, x).

    The spread is exactly 0 where all members agree, which sums of squares can't promise.
    """
    each = lambda f: F.array(*[f(F.get("x", F.lit(i))) for i in range(d)])
    rows = members.groupBy("data_set", "set_kind", "cluster_key").agg(F.count("*").alias("n"), each(F.avg).alias("centre"), each(F.stddev_pop).alias("sd"))
    found: dict[int, list] = {}
    for r in sorted(rows.collect()):  # one row for each cluster
        found.setdefault(r.data_set, []).append(r)
    return {g: ClusterSet(tuple(r.set_kind for r in rows), tuple(r.cluster_key for r in rows), np.array([r.n for r in rows], float),
                          np.array([r.centre for r in rows]), np.array([r.sd for r in rows])) for g, rows in found.items()}


def place_unseen(points: DataFrame, assignments: DataFrame, d: int = FEATURES, most_clusters: int = MAX_CENTRES) -> DataFrame:
    """run_id, point_id, set_kind, cluster_key and distance of every point (point_id, x) that a run has not assigned.

    Each goes to the nearest main cluster of that run, else to the nearest side cluster, else is held back,
    and leaves the clusters as they are. Assignments and points meet once, whatever the number of runs. Runs are
    taken together as long as they have no more than ``most_clusters`` clusters.
    """
    checkpoint_root(points.sparkSession)
    rows = assignments.select("run_id", "point_id", "set_kind", "cluster_key").distinct()
    sizes = rows.where("cluster_key is not null").groupBy("run_id").agg(F.countDistinct("set_kind", "cluster_key").alias("clusters"))
    runs = rows.select("run_id").distinct().join(sizes, "run_id", "left").na.fill(0).orderBy("run_id").collect()  # one row for each run
    if not runs:
        return points.sparkSession.createDataFrame([], "run_id int, point_id long, set_kind string, cluster_key int, distance double")
    by_point = rows.groupBy("point_id").agg(F.collect_list(F.struct("run_id", "set_kind", "cluster_key")).alias("seen"))
    known = points.select("point_id", "x").join(by_point, "point_id", "left").checkpoint()

    waves, room = [], 0
    for run in runs:
        if not waves or run.clusters > room:
            waves.append([])
            room = most_clusters
        waves[-1].append(run.run_id)
        room -= run.clusters
    placed = []
    for wave in waves:
        members = known.select("x", F.explode("seen").alias("s")).select("x", F.col("s.run_id").alias("data_set"), "s.set_kind", "s.cluster_key")
        clusters = member_clusters(members.where(F.col("data_set").isin(wave) & F.col("cluster_key").isNotNull() & F.col("set_kind").isin("DS", "CS")), d)
        unseen = F.array_except(F.array(*map(F.lit, wave)), F.coalesce("seen.run_id", F.array().cast("array<int>")))
        placed.append(route_sets(known.select("point_id", "x", F.explode(unseen).alias("data_set")), clusters, threshold(d)))
    return reduce(DataFrame.unionByName, placed).select(F.col("data_set").alias("run_id"), "point_id", "set_kind", "cluster_key", "distance")


def catch_up_runs(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Every usable point that a stored run has not assigned, placed in that run's own clusters."""
    return place_unseen(usable_points(table(spark, tables, "observations"), d), table(spark, tables, "run_assignments"), d)


CATCH_UP_RUNS_SQL = f"""WITH {USABLE_POINTS_SQL},
asg AS (SELECT DISTINCT run_id, point_id, set_kind, cluster_key FROM run_assignments),
e AS (SELECT run_id, set_kind, cluster_key, i, avg(x[i]) AS c, CASE WHEN min(x[i]) = max(x[i]) THEN 0 ELSE stddev_pop(x[i]) END AS sd
      FROM asg JOIN pts USING (point_id), range(1, 11) t(i) WHERE cluster_key IS NOT NULL AND set_kind IN ('DS', 'CS') GROUP BY ALL),
k AS (SELECT run_id, set_kind, cluster_key, list(c ORDER BY i) AS c, list(sd ORDER BY i) AS s FROM e GROUP BY ALL HAVING min(sd) > 0),
unseen AS (SELECT r.run_id, p.point_id, p.x FROM (SELECT DISTINCT run_id FROM asg) r, pts p
           WHERE NOT EXISTS (FROM asg a WHERE a.run_id = r.run_id AND a.point_id = p.point_id)),
near AS (
  SELECT * FROM (SELECT u.run_id, point_id, set_kind, cluster_key,
                        sqrt(list_sum(list_transform(range(1, 11), lambda i: ((x[i] - c[i]) / s[i]) * ((x[i] - c[i]) / s[i])))) AS distance
                 FROM unseen u JOIN k ON k.run_id = u.run_id)
  WHERE distance < 2 * sqrt(10) QUALIFY row_number() OVER (PARTITION BY run_id, point_id ORDER BY set_kind DESC, distance, cluster_key) = 1)
SELECT u.run_id, u.point_id, coalesce(n.set_kind, 'RS') AS set_kind, n.cluster_key, n.distance
FROM unseen u LEFT JOIN near n ON n.run_id = u.run_id AND n.point_id = u.point_id"""
