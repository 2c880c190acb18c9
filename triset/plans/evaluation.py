"""Evaluation jobs: stored run assignments scored against the known labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.operators import evaluation as ev
from triset.operators.reports import agreement, stability
from triset.operators.routing import route
from triset.operators.summaries import summarise
from triset.plans.clustering import cluster_observations
from triset.plans.common_sql import LABELLED_ASSIGNMENTS_SQL, USABLE_POINTS_SQL
from triset.session import checkpoint_root
from triset.sources import table
from triset.sources.models import model_clusters
from triset.sources.observations import current_labels, usable_points
from triset.sources.runs import distinct_assignments


def overlap(spark: SparkSession, tables: str, run_id: int | None = None) -> DataFrame:
    """run_id, true_cluster, set_kind, cluster_key, points (the small table every score derives from).

    Computed once and checkpointed to the session's checkpoint folder: sizes, matches
    and the outlier row each read it, and without the cut each branch could plan (and
    run) the join of all assignments with all labels again. A run without labelled points
    has a single row, of 0 points and no class. With ``run_id`` only that run is read.
    """
    checkpoint_root(spark)
    assignments = table(spark, tables, "run_assignments")
    if run_id is not None:
        assignments = assignments.where(F.col("run_id") == run_id)
    return _overlap(assignments, current_labels(table(spark, tables, "observations")))


def _overlap(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    counts = ev.overlap_counts(ev.labelled_assignments(assignments, labels)).checkpoint()
    unlabelled = assignments.select("run_id").distinct().join(counts, "run_id", "left_anti")
    return counts.unionByName(unlabelled.withColumn("points", F.lit(0).cast("bigint")), allowMissingColumns=True)


def truth_predicted_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Known class by predicted cluster: shared points per run."""
    return overlap(spark, tables).where("points > 0").select(
        "run_id", "true_cluster", "set_kind", "cluster_key", F.col("points").cast("bigint").alias("points")
    )


TRUTH_PREDICTED_OVERLAP_SQL = f"WITH {LABELLED_ASSIGNMENTS_SQL}\nSELECT * FROM ovl"


def match_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each known class's best-overlapping main cluster per run."""
    return ev.match_clusters(overlap(spark, tables))


MATCH_CLUSTERS_SQL = f"WITH {LABELLED_ASSIGNMENTS_SQL}\nSELECT * FROM matched"


def pair_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """TP, FP, FN, TN and sizes for every matched class and cluster pair."""
    return ev.pair_confusion(overlap(spark, tables))


PAIR_CONFUSION_SQL = f"WITH {LABELLED_ASSIGNMENTS_SQL}\nSELECT * FROM confusion"


def pair_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, precision, recall and F1 for every matched pair."""
    return ev.scores(ev.pair_confusion(overlap(spark, tables))).select(
        "run_id", "true_cluster", "accuracy", "precision", "recall", "f1"
    )


# Scores of the matched pairs and of the outlier row (1.0 on a zero denominator there).
SCORES_SQL = LABELLED_ASSIGNMENTS_SQL + """,
pscore AS (
  SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / (tp + fp) AS precision, tp / (tp + fn) AS recall
  FROM confusion),
oscore AS (
  SELECT *, CASE WHEN tp + fp + fn + tn = 0 THEN 1.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 1.0 ELSE tp / (tp + fn) END AS recall
  FROM outl),
metrics AS (
  SELECT run_id, true_cluster, pred_cluster, true_size, pred_size, tp, fp, tn, fn, accuracy, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM pscore
  UNION ALL
  SELECT run_id, -1, -1, true_size, pred_size, tp, fp, tn, fn, accuracy, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
  FROM oscore)"""

PAIR_SCORES_SQL = f"WITH {SCORES_SQL}\nSELECT run_id, true_cluster, accuracy, precision, recall, f1 FROM metrics WHERE true_cluster >= 0"


def outlier_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Outlier detection per run: known outliers against side-cluster and held-back points."""
    return ev.outlier_scores(overlap(spark, tables)).select(
        "run_id", "true_size", "pred_size", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"
    )


OUTLIER_SCORES_SQL = f"""WITH {SCORES_SQL}
SELECT run_id, true_size, pred_size, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM metrics WHERE true_cluster = -1"""


def evaluate_run(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """Metric rows of one run: each matched class with counts and scores, plus the outlier row."""
    rows = ev.metric_rows(overlap(spark, tables, run_id))
    return rows.drop("run_id")


EVALUATE_RUN_SQL = f"WITH {SCORES_SQL}\nSELECT * EXCLUDE (run_id) FROM metrics WHERE run_id = 1"


def cluster_and_score(spark: SparkSession, tables: str, run_id: int = 1, work_dir: str | None = None) -> DataFrame:
    """Cluster all points anew with a run's settings and score that result: the columns of ``evaluate_run``.

    The labels that were scored are among the files of the clustering run.
    """
    labels = cluster_observations(spark, tables, run_id, work_dir)
    in_main = F.col("cluster") >= 0
    fresh = labels.select(F.lit(run_id).alias("run_id"), "point_id", F.when(in_main, "DS").otherwise("RS").alias("set_kind"),
                          F.when(in_main, F.col("cluster")).alias("cluster_key"))
    return ev.metric_rows(_overlap(fresh, current_labels(table(spark, tables, "observations")))).drop("run_id")


def score_saved_models(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Every saved model's scores when it routes the labelled points: one row per model_id.

    points, main_points (in main clusters), classes_matched, and the plain means of precision, recall,
    f1 and accuracy over the metric rows. Shows which state to route new data with.
    """
    checkpoint_root(spark)
    points = usable_points(table(spark, tables, "observations"), d).where(F.col("true_cluster").isNotNull()).checkpoint()
    models = table(spark, tables, "model_clusters")
    ids = [r.model_id for r in models.select("model_id").distinct().orderBy("model_id").collect()]
    routed = [route(points, model_clusters(models, m, d), d, keep=["true_cluster"]).withColumn("run_id", F.lit(m)) for m in ids]
    counts = ev.overlap_counts(reduce(DataFrame.unionByName, routed)).checkpoint()
    none = spark.createDataFrame([(m, 0) for m in ids], "run_id int, points long")  # keeps models that no point reaches
    overlap = counts.unionByName(none, allowMissingColumns=True)
    totals = overlap.groupBy("run_id").agg(
        F.sum("points").alias("points"), F.sum(F.when(F.col("set_kind") == "DS", F.col("points")).otherwise(0)).alias("main_points"))
    means = ev.macro_scores(ev.metric_rows(overlap))
    return totals.join(means, "run_id").select(
        F.col("run_id").alias("model_id"), "points", "main_points", (F.col("rows") - 1).alias("classes_matched"),
        "precision", "recall", "f1", "accuracy")


def evaluate_macro_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Plain means of precision, recall, F1 and accuracy over each run's metric rows."""
    return ev.macro_scores(ev.metric_rows(overlap(spark, tables)))


EVALUATE_MACRO_SCORES_SQL = f"""WITH {SCORES_SQL}
SELECT run_id, count(*) AS rows, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
       avg(accuracy) AS accuracy
FROM metrics GROUP BY run_id"""


def run_agreement(spark: SparkSession, tables: str, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """Cross count of two runs' labels over the points both runs assigned."""
    return agreement(distinct_assignments(table(spark, tables, "run_assignments")), run_a, run_b)


RUN_AGREEMENT_SQL = """
WITH a AS (SELECT DISTINCT run_id, point_id, CASE WHEN set_kind = 'DS' THEN cluster_key ELSE -1 END AS label
           FROM run_assignments)
SELECT x.label AS label_1, y.label AS label_2, count(*) AS points
FROM a x JOIN a y ON x.point_id = y.point_id AND x.run_id = 1 AND y.run_id = 2 GROUP BY ALL"""


def cluster_stability(spark: SparkSession, tables: str, run_a: int = 1, run_b: int = 2) -> DataFrame:
    """How well each main cluster of one run is reproduced by another run over their shared points.

    Two runs that differ only in seed or split should find the same clusters; a
    main cluster whose points scatter over several clusters, or into side clusters
    and held-back points, in the other run is one to treat with care.
    """
    return stability(agreement(distinct_assignments(table(spark, tables, "run_assignments")), run_a, run_b))


CLUSTER_STABILITY_SQL = """
WITH a AS (SELECT DISTINCT run_id, point_id, CASE WHEN set_kind = 'DS' THEN cluster_key ELSE -1 END AS label
           FROM run_assignments),
x AS (SELECT x.label AS label_1, y.label AS label_2, count(*) AS points
      FROM a x JOIN a y ON x.point_id = y.point_id AND x.run_id = 1 AND y.run_id = 2 GROUP BY ALL),
r AS (SELECT label_1, sum(points) AS points FROM x GROUP BY label_1),
c AS (SELECT label_2, sum(points) AS size_2 FROM x GROUP BY label_2),
m AS (SELECT label_1, label_2, points AS overlap FROM (
        SELECT *, row_number() OVER (PARTITION BY label_1 ORDER BY points DESC, label_2) AS rn
        FROM x WHERE label_2 >= 0) WHERE rn = 1)
SELECT r.label_1::INT AS label_1, r.points::BIGINT AS points, m.label_2::INT AS label_2,
       m.overlap::BIGINT AS overlap, m.overlap::DOUBLE / r.points AS share,
       m.overlap::DOUBLE / (r.points + c.size_2 - m.overlap) AS jaccard
FROM r LEFT JOIN m ON m.label_1 = r.label_1 LEFT JOIN c ON c.label_2 = m.label_2
WHERE r.label_1 >= 0"""


def summarise_assignments(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Each stored cluster's n, per-dimension sum and sum of squares from its usable member points.

    Repeated assignment rows collapse map-side (plain distinct) before any shuffle.
    """
    asg = (
        table(spark, tables, "run_assignments")
        .where(F.col("set_kind").isin("DS", "CS"))
        .select("run_id", "point_id", "set_kind", "cluster_key")
        .distinct()
    )
    pts = usable_points(table(spark, tables, "observations"), d).select("point_id", "x")
    return summarise(asg.join(pts, "point_id"), ["run_id", "set_kind", "cluster_key"], d)


SUMMARISE_ASSIGNMENTS_SQL = f"""WITH {USABLE_POINTS_SQL},
a AS (SELECT DISTINCT run_id, point_id, set_kind, cluster_key FROM run_assignments WHERE set_kind IN ('DS', 'CS')),
e AS (SELECT a.run_id, a.set_kind, a.cluster_key, i, p.x[i] AS v FROM a JOIN pts p USING (point_id), range(1, 11) t(i)),
g AS (SELECT run_id, set_kind, cluster_key, i, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL)
SELECT run_id, set_kind, cluster_key, any_value(n) AS n, list(s ORDER BY i) AS s, list(q ORDER BY i) AS q
FROM g GROUP BY ALL"""
