"""Choosing the distance from which a saved model calls a point an outlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import threshold
from triset.operators.cuts import best_cuts, f1
from triset.operators.routing import route_sets
from triset.plans.common_sql import CURRENT_MODEL_SQL, USABLE_POINTS_SQL
from triset.session import checkpoint_root
from triset.sources import table
from triset.sources.models import model_clusters
from triset.sources.observations import usable_points


def calibrate_threshold(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """For each saved model, the threshold that best tells the known outliers from class members.

    A labelled point is reported as an outlier if the nearest main cluster is at the threshold or farther.
    model_id, threshold, reported, known (outliers), tp, f1, and default_f1, the F1 of the usual threshold.
    Without labelled points the threshold is null.
    """
    checkpoint_root(spark)
    models = table(spark, tables, "model_clusters")
    ids = [r.model_id for r in models.select("model_id").distinct().orderBy("model_id").collect()]
    points = usable_points(table(spark, tables, "observations"), d).where("true_cluster is not null")
    each = points.select("x", (F.col("true_cluster") == -1).alias("outlier"), F.explode(F.array(*map(F.lit, ids)).cast("array<int>")).alias("data_set"))
    main = {m: model_clusters(models, m, d).subset("DS") for m in ids}
    near = route_sets(each, main, float("inf")).select(
        F.col("data_set").alias("model_id"), "outlier", F.coalesce("distance", F.lit(float("inf"))).alias("distance")).checkpoint()
    far = F.col("distance") >= threshold(d)
    usual = near.groupBy("model_id").agg(f1(F.count(F.when(far & F.col("outlier"), 1)), F.count(F.when(far, 1)), F.count(F.when(F.col("outlier"), 1))).alias("default_f1"))
    every = spark.createDataFrame([(m,) for m in ids], "model_id int")
    found = every.join(best_cuts(near, "model_id", "distance", "outlier"), "model_id", "left").join(usual, "model_id", "left")
    return found.na.fill(0, ["reported", "known", "tp", "f1", "default_f1"]).select("model_id", "threshold", "reported", "known", "tp", "f1", "default_f1")


CALIBRATE_THRESHOLD_SQL = f"""WITH {USABLE_POINTS_SQL}, {CURRENT_MODEL_SQL},
dist AS (
  SELECT c.model_id, p.point_id, any_value(p.true_cluster = -1) AS outlier,
         min(CASE WHEN len(list_filter(c.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
                  ELSE sqrt(list_sum(list_transform(range(1, 11), lambda i: ((p.x[i] - c.centre[i]) / c.sd[i]) * ((p.x[i] - c.centre[i]) / c.sd[i])))) END) AS distance
  FROM pts p, mc c WHERE c.set_kind = 'DS' AND p.true_cluster IS NOT NULL GROUP BY ALL),
cuts AS (
  SELECT model_id, distance, count(*) OVER w AS reported, count(*) FILTER (WHERE outlier) OVER w AS tp,
         count(*) FILTER (WHERE outlier) OVER (PARTITION BY model_id) AS known
  FROM dist WINDOW w AS (PARTITION BY model_id ORDER BY distance DESC)),
usual AS (
  SELECT model_id, 2 * count(*) FILTER (WHERE outlier AND distance >= 2 * sqrt(10))
                   / (count(*) FILTER (WHERE distance >= 2 * sqrt(10)) + count(*) FILTER (WHERE outlier)) AS default_f1 FROM dist GROUP BY ALL)
SELECT model_id, distance AS threshold, reported, known, tp, 2 * tp / (reported + known) AS f1, default_f1
FROM cuts JOIN usual USING (model_id) QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY 2 * tp / (reported + known) DESC, distance DESC) = 1"""
