"""Routing jobs against a frozen saved model, absorbing a batch, and label-seeded summaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import MAX_CLUSTERS, ClusterSet, nearest_udf, threshold
from triset.operators import routing
from triset.operators.rounds import plan_rounds
from triset.operators.summaries import absorb, summarise
from triset.plans.common_sql import CURRENT_MODEL_SQL, MODEL1_DISTANCES_SQL, RUN1_ROUNDS_SQL, USABLE_POINTS_SQL
from triset.plans.ingest import LINE_FIELDS_SQL
from triset.session import checkpoint_root
from triset.sources import table
from triset.sources.models import current_model_rows, model_clusters
from triset.sources.observations import usable_points
from triset.sources.point_files import typed_points
from triset.sources.runs import run_settings


def _points(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    return usable_points(table(spark, tables, "observations"), d)


def _model(spark: SparkSession, tables: str, model_id: int, d: int = FEATURES) -> ClusterSet:
    return model_clusters(table(spark, tables, "model_clusters"), model_id, d)


def point_cluster_distances(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """Scaled distance of every usable point to every main cluster of a saved model."""
    return routing.point_cluster_distances(_points(spark, tables, d), _model(spark, tables, model_id, d), d)


POINT_CLUSTER_DISTANCES_SQL = f"""WITH {MODEL1_DISTANCES_SQL}
SELECT point_id, cluster_key, distance, distance < 2 * sqrt(10) AS eligible FROM dist WHERE set_kind = 'DS'"""


def nearest_main_cluster(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """For each usable point, the nearest eligible main cluster of a saved model, or nulls."""
    return routing.nearest_main(_points(spark, tables, d), _model(spark, tables, model_id, d), d)


NEAREST_MAIN_CLUSTER_SQL = f"""WITH {MODEL1_DISTANCES_SQL}
SELECT p.point_id, b.cluster_key, b.distance FROM pts p LEFT JOIN best b ON b.point_id = p.point_id AND b.set_kind = 'DS'"""


def nearest_side_cluster(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """For points near no main cluster, the nearest eligible side cluster, or nulls."""
    return routing.nearest_side(_points(spark, tables, d), _model(spark, tables, model_id, d), d)


NEAREST_SIDE_CLUSTER_SQL = f"""WITH {MODEL1_DISTANCES_SQL}
SELECT p.point_id, c.cluster_key, c.distance FROM pts p
LEFT JOIN best c ON c.point_id = p.point_id AND c.set_kind = 'CS'
WHERE p.point_id NOT IN (SELECT point_id FROM best WHERE set_kind = 'DS')"""


def route_points(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """Each usable point: nearest eligible main cluster, else side cluster, else held back."""
    return routing.route(_points(spark, tables, d), _model(spark, tables, model_id, d), d)


ROUTE_POINTS_SQL = f"WITH {MODEL1_DISTANCES_SQL}\nSELECT * FROM routed"


def explain_outliers(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """For each point that no main cluster takes: the main cluster it came closest to, and the feature that kept it out.

    point_id, set_kind ('CS' or 'RS'), nearest_main, distance, feature (from 1), deviation (in spreads,
    with its sign) and share (of the squared distance). Flat main clusters are passed over.
    """
    clusters = _model(spark, tables, model_id, d)
    main = clusters.subset("DS")
    shapes = spark.createDataFrame([(k, c.tolist(), s.tolist()) for k, c, s in zip(main.keys, main.centres, main.sds)],
                                   "nearest_main int, _centre array<double>, _sd array<double>")
    out = routing.route(_points(spark, tables, d), clusters, d, keep=["x"]).where(F.col("set_kind") != "DS")
    near = out.select("point_id", "set_kind", "x", nearest_udf(main, float("inf"))(F.col("x")).alias("_b"))
    # one row per main cluster, size-checked when the model was collected
    rows = near.select("*", F.col("_b.cluster_key").alias("nearest_main")).join(F.broadcast(shapes), "nearest_main", "left")
    scaled = rows.withColumn("_z", F.transform("x", lambda v, i: F.try_divide(v - F.get("_centre", i), F.get("_sd", i))))
    sizes = F.transform("_z", F.abs)
    worst = scaled.withColumn("feature", F.array_position(sizes, F.array_max(sizes)).cast("int"))
    deviation, distance = F.get("_z", F.col("feature") - 1), F.col("_b.distance")
    return worst.select("point_id", "set_kind", "nearest_main", distance.alias("distance"), "feature",
                        deviation.alias("deviation"), (deviation * deviation / (distance * distance)).alias("share"))


EXPLAIN_OUTLIERS_SQL = f"""WITH {MODEL1_DISTANCES_SQL},
near AS (SELECT point_id, cluster_key, distance FROM dist WHERE set_kind = 'DS' AND distance < 'inf'::DOUBLE
         QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_key) = 1),
z AS (SELECT n.point_id, n.cluster_key, n.distance,
             list_transform(range(1, 11), lambda i: (p.x[i] - c.centre[i]) / c.sd[i]) AS z
      FROM near n JOIN pts p ON p.point_id = n.point_id
      JOIN mc c ON c.model_id = 1 AND c.set_kind = 'DS' AND c.cluster_key = n.cluster_key),
f AS (SELECT *, list_position(list_transform(z, lambda v: abs(v)), list_max(list_transform(z, lambda v: abs(v)))) AS feature FROM z)
SELECT r.point_id, r.set_kind, f.cluster_key AS nearest_main, f.distance, f.feature, f.z[f.feature] AS deviation,
       f.z[f.feature] * f.z[f.feature] / (f.distance * f.distance) AS share
FROM routed r LEFT JOIN f ON f.point_id = r.point_id WHERE r.set_kind <> 'DS'"""


def propose_labels(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """A class for each unlabelled point, and for each labelled point that lies nearer another class.

    Classes are the known labels from 0, with the mean and spread of their points. point_id,
    true_cluster as stored, proposed (-1 when no class is near enough) and the distance to it.
    """
    points = _points(spark, tables, d)
    each = lambda f: F.array(*[f(F.get("x", F.lit(i))) for i in range(d)])
    rows = (points.where(F.col("true_cluster") >= 0).groupBy("true_cluster")
            .agg(F.count(F.lit(1)).alias("n"), each(F.avg).alias("centre"), each(F.stddev_pop).alias("sd"))
            .orderBy("true_cluster").limit(MAX_CLUSTERS + 1).collect())
    if len(rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} classes")
    classes = ClusterSet(("DS",) * len(rows), tuple(r.true_cluster for r in rows), np.array([r.n for r in rows], float),
                         np.array([r.centre for r in rows], float).reshape(-1, d), np.array([r.sd for r in rows], float).reshape(-1, d))
    best = points.select("point_id", "true_cluster", nearest_udf(classes, threshold(d))(F.col("x")).alias("_b"))
    proposed = best.select("point_id", "true_cluster", F.coalesce("_b.cluster_key", F.lit(-1)).alias("proposed"), "_b.distance")
    return proposed.where(~F.col("true_cluster").eqNullSafe(F.col("proposed")))


PROPOSE_LABELS_SQL = f"""WITH {USABLE_POINTS_SQL},
e AS (SELECT true_cluster, i, avg(x[i]) AS c, stddev_pop(x[i]) AS sd FROM pts, range(1, 11) t(i) WHERE true_cluster >= 0 GROUP BY ALL),
k AS (SELECT true_cluster AS label, list(c ORDER BY i) AS c, list(sd ORDER BY i) AS s FROM e GROUP BY 1 HAVING min(sd) > 0),
near AS (
  SELECT * FROM (SELECT point_id, label, sqrt(list_sum(list_transform(range(1, 11), lambda i: ((x[i] - c[i]) / s[i]) * ((x[i] - c[i]) / s[i])))) AS distance
                 FROM pts, k)
  WHERE distance < 2 * sqrt(10) QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, label) = 1)
SELECT p.point_id, p.true_cluster, coalesce(n.label, -1) AS proposed, n.distance
FROM pts p LEFT JOIN near n ON n.point_id = p.point_id WHERE p.true_cluster IS DISTINCT FROM coalesce(n.label, -1)"""


def route_point_files(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES) -> DataFrame:
    """Route the typed points of the raw text files against a saved model."""
    pts = typed_points(table(spark, tables, "point_lines"), d)
    return routing.route(pts, _model(spark, tables, model_id, d), d)


ROUTE_POINT_FILES_SQL = (
    "WITH " + LINE_FIELDS_SQL + """,
typed AS (SELECT point_id, x FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY file_name DESC, line_no DESC) AS rn FROM valid) WHERE rn = 1),
""" + CURRENT_MODEL_SQL.lstrip() + """,
dist AS (
  SELECT p.point_id, c.set_kind, c.cluster_key,
         CASE WHEN len(list_filter(c.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
              ELSE sqrt(list_sum(list_transform(range(1, 11),
                     lambda i: ((p.x[i] - c.centre[i]) / c.sd[i]) * ((p.x[i] - c.centre[i]) / c.sd[i])))) END AS distance
  FROM typed p, mc c WHERE c.model_id = 1),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id, set_kind ORDER BY distance, cluster_key) AS rn
                        FROM dist WHERE distance < 2 * sqrt(10)) WHERE rn = 1)
SELECT p.point_id,
       CASE WHEN m.point_id IS NOT NULL THEN 'DS' WHEN c.point_id IS NOT NULL THEN 'CS' ELSE 'RS' END AS set_kind,
       coalesce(m.cluster_key, c.cluster_key) AS cluster_key, coalesce(m.distance, c.distance) AS distance
FROM typed p
LEFT JOIN best m ON m.point_id = p.point_id AND m.set_kind = 'DS'
LEFT JOIN best c ON c.point_id = p.point_id AND c.set_kind = 'CS'"""
)


def approx_distance_quantiles(spark: SparkSession, tables: str, model_id: int = 1, d: int = FEATURES,
                              accuracy: int = 10_000) -> DataFrame:
    """Per main cluster: routed points and approximate median and 90th percentile of their distances."""
    routed = routing.route(_points(spark, tables, d), _model(spark, tables, model_id, d), d)
    return (
        routed.where(F.col("set_kind") == "DS")
        .groupBy("cluster_key")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.percentile_approx("distance", 0.5, accuracy).alias("p50"),
            F.percentile_approx("distance", 0.9, accuracy).alias("p90"),
        )
    )


def _run_round(spark: SparkSession, tables: str, run_id: int, d: int = FEATURES):
    """Usable points (stored once) and the run's split."""
    settings = run_settings(table(spark, tables, "run_config"), run_id)
    settings.check()
    checkpoint_root(spark)
    pts = _points(spark, tables, d).checkpoint()
    split = plan_rounds(pts, settings.rounds, settings.batch_frac, settings.salt)
    return pts, split


def absorb_batch(spark: SparkSession, tables: str, run_id: int = 1, model_id: int = 1, batch_round: int = 2,
                 d: int = FEATURES) -> DataFrame:
    """Saved model summaries plus the points of one round routed against them (frozen while routing)."""
    pts, split = _run_round(spark, tables, run_id, d)
    batch = pts.where(split.round_column() == batch_round)
    models = table(spark, tables, "model_clusters")
    saved = current_model_rows(models.where(F.col("model_id") == model_id))
    clusters = ClusterSet.collect(saved, d)
    routed = routing.route(batch, clusters, d, keep=["x"])
    return absorb(saved.select("set_kind", "cluster_key", "n", "s", "q"), routed, d)


ABSORB_BATCH_SQL = f"""WITH {RUN1_ROUNDS_SQL}, {CURRENT_MODEL_SQL},
dist AS (
  SELECT p.point_id, p.x, c.set_kind, c.cluster_key,
         CASE WHEN len(list_filter(c.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
              ELSE sqrt(list_sum(list_transform(range(1, 11),
                     lambda i: ((p.x[i] - c.centre[i]) / c.sd[i]) * ((p.x[i] - c.centre[i]) / c.sd[i])))) END AS distance
  FROM rounds p, mc c WHERE c.model_id = 1 AND p.round = 2),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id, set_kind ORDER BY distance, cluster_key) AS rn
                 FROM dist WHERE distance < 2 * sqrt(10)) WHERE rn = 1),
choice AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY set_kind DESC) AS r2 FROM best) WHERE r2 = 1),
e AS (SELECT set_kind, cluster_key, i, x[i] AS v FROM choice, range(1, 11) t(i)),
add AS (SELECT set_kind, cluster_key, i, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL),
m AS (SELECT c.set_kind, c.cluster_key, t.i, c.n, c.s[t.i] AS s, c.q[t.i] AS q FROM mc c, range(1, 11) t(i)
      WHERE c.model_id = 1)
SELECT m.set_kind, m.cluster_key, any_value(m.n + coalesce(a.n, 0))::BIGINT AS n,
       list(m.s + coalesce(a.s, 0) ORDER BY m.i) AS s, list(m.q + coalesce(a.q, 0) ORDER BY m.i) AS q
FROM m LEFT JOIN add a ON a.set_kind = m.set_kind AND a.cluster_key = m.cluster_key AND a.i = m.i
GROUP BY m.set_kind, m.cluster_key"""


def truth_seeded_summaries(spark: SparkSession, tables: str, run_id: int = 1, d: int = FEATURES) -> DataFrame:
    """Main cluster summaries from the known labels (>= 0) of round 1, without k-means."""
    pts, split = _run_round(spark, tables, run_id, d)
    first = pts.where((split.round_column() == 1) & (F.col("true_cluster") >= 0))
    return summarise(first.withColumn("cluster_key", F.col("true_cluster")), ["cluster_key"], d)


TRUTH_SEEDED_SUMMARIES_SQL = f"""WITH {RUN1_ROUNDS_SQL},
e AS (SELECT true_cluster AS cluster_key, i, x[i] AS v FROM rounds, range(1, 11) t(i)
      WHERE round = 1 AND true_cluster >= 0),
a AS (SELECT cluster_key, i, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL)
SELECT cluster_key, any_value(n) AS n, list(s ORDER BY i) AS s, list(q ORDER BY i) AS q FROM a GROUP BY cluster_key"""


def truth_seeded_route_counts(spark: SparkSession, tables: str, run_id: int = 1, d: int = FEATURES) -> DataFrame:
    """Per round 2..rounds: points routed to the frozen label-seeded summaries, own-class hits, left-overs."""
    pts, split = _run_round(spark, tables, run_id, d)
    rnd = split.round_column()
    first = pts.where((rnd == 1) & (F.col("true_cluster") >= 0)).withColumn("cluster_key", F.col("true_cluster"))
    seeds = summarise(first, ["cluster_key"], d).withColumn("set_kind", F.lit("DS"))
    clusters = ClusterSet.collect(seeds, d)
    later = pts.where(rnd >= 2).withColumn("round", rnd)
    routed = routing.route(later, clusters.subset("DS"), d, keep=["round", "true_cluster"])
    hit = F.col("set_kind") == "DS"
    counts = routed.groupBy("round").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(hit, 1)).alias("routed"),
        F.count(F.when(hit & (F.col("cluster_key") == F.col("true_cluster")), 1)).alias("own_class"),
        F.count(F.when(~hit & (F.col("true_cluster") == -1), 1)).alias("outliers_left"),
    )
    grid = spark.range(2, split.rounds + 1).select(F.col("id").cast("int").alias("round"))
    j = grid.join(counts, "round", "left").na.fill(0)
    return j.select(
        "round", "points", "routed", "own_class", (F.col("points") - F.col("routed")).alias("left_over"), "outliers_left"
    )


TRUTH_SEEDED_ROUTE_COUNTS_SQL = f"""WITH {RUN1_ROUNDS_SQL},
e AS (SELECT true_cluster AS cluster_key, i, x[i] AS v FROM rounds, range(1, 11) t(i)
      WHERE round = 1 AND true_cluster >= 0),
a AS (SELECT cluster_key, i, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL),
c AS (SELECT cluster_key, any_value(n) AS n,
             list(s / n ORDER BY i) AS centre,
             list(sqrt(greatest(q / n - (s / n) * (s / n), 0)) ORDER BY i) AS sd
      FROM a GROUP BY cluster_key),
dist AS (
  SELECT p.point_id, p.round, p.true_cluster, c.cluster_key,
         CASE WHEN len(list_filter(c.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
              ELSE sqrt(list_sum(list_transform(range(1, 11),
                     lambda i: ((p.x[i] - c.centre[i]) / c.sd[i]) * ((p.x[i] - c.centre[i]) / c.sd[i])))) END AS distance
  FROM rounds p, c WHERE p.round >= 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_key) AS rn
                        FROM dist WHERE distance < 2 * sqrt(10)) WHERE rn = 1),
j AS (SELECT r.round, r.true_cluster, b.cluster_key FROM rounds r LEFT JOIN best b USING (point_id) WHERE r.round >= 2)
SELECT g.round::INT AS round, count(j.round) AS points, count(j.cluster_key) AS routed,
       count(*) FILTER (WHERE j.cluster_key = j.true_cluster) AS own_class,
       count(j.round) - count(j.cluster_key) AS left_over,
       count(*) FILTER (WHERE j.round IS NOT NULL AND j.cluster_key IS NULL AND j.true_cluster = -1) AS outliers_left
FROM range(2, 6) g(round) LEFT JOIN j ON j.round = g.round GROUP BY g.round"""

