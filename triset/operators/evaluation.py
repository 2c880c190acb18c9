"""Scoring a clustering run against known labels.

Everything is derived from one small table, the overlap counts per
(run_id, true_cluster, set_kind, cluster_key): a single shuffle join of the
assignments with the current labels on point_id, then one aggregate. Sizes,
matches, confusion counts and scores are all sums over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_assignments(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Assignments (repeats collapsed) of points whose current label is not null, with that label.

    Repeats collapse in a plain distinct, whose map-side partial de-duplication runs
    before any shuffle: a point repeated in a large share of the rows never sends
    all its copies to one task. The de-duplicated rows then meet the labels in a
    join on point_id.
    """
    a = assignments.select("run_id", "point_id", "set_kind", "cluster_key").distinct()
    lab = labels.where(F.col("true_cluster").isNotNull()).select("point_id", "true_cluster")
    return a.join(lab, "point_id")


def overlap_counts(population: DataFrame) -> DataFrame:
    """run_id, true_cluster, set_kind, cluster_key, points (distinct points; one row per point and run)."""
    return population.groupBy("run_id", "true_cluster", "set_kind", "cluster_key").agg(
        F.count(F.lit(1)).alias("points")
    )


def match_clusters(overlap: DataFrame) -> DataFrame:
    """run_id, true_cluster, pred_cluster, overlap: the main cluster sharing most points with each label >= 0."""
    ds = overlap.where((F.col("set_kind") == "DS") & (F.col("true_cluster") >= 0))
    w = Window.partitionBy("run_id", "true_cluster").orderBy(F.col("points").desc(), F.col("cluster_key"))
    return (
        ds.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("run_id", "true_cluster", F.col("cluster_key").alias("pred_cluster"), F.col("points").alias("overlap"))
    )


def pair_confusion(overlap: DataFrame) -> DataFrame:
    """run_id, true_cluster, pred_cluster, true_size, pred_size, tp, fp, fn, tn per matched pair."""
    total = overlap.groupBy("run_id").agg(F.sum("points").alias("total"))
    true_size = overlap.groupBy("run_id", "true_cluster").agg(F.sum("points").alias("true_size"))
    pred_size = (
        overlap.where(F.col("set_kind") == "DS")
        .groupBy("run_id", F.col("cluster_key").alias("pred_cluster"))
        .agg(F.sum("points").alias("pred_size"))
    )
    m = match_clusters(overlap)
    j = m.join(true_size, ["run_id", "true_cluster"]).join(pred_size, ["run_id", "pred_cluster"]).join(total, "run_id")
    return j.select(
        "run_id", "true_cluster", "pred_cluster",
        F.col("true_size").cast("bigint").alias("true_size"),
        F.col("pred_size").cast("bigint").alias("pred_size"),
        F.col("overlap").cast("bigint").alias("tp"),
        (F.col("pred_size") - F.col("overlap")).cast("bigint").alias("fp"),
        (F.col("true_size") - F.col("overlap")).cast("bigint").alias("fn"),
        (F.col("total") - F.col("pred_size") - (F.col("true_size") - F.col("overlap"))).cast("bigint").alias("tn"),
    )


def _ratio(num: Column, den: Column, when_zero: float | None) -> Column:
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if when_zero is None else F.when(den == 0, F.lit(when_zero)).otherwise(r)


def scores(df: DataFrame, zero: float | None = None) -> DataFrame:
    """Add accuracy, precision, recall, f1 from tp, fp, fn, tn (``zero`` on a zero denominator)."""
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    out = (
        df.withColumn("accuracy", _ratio(F.col("tp") + F.col("tn"), total, zero))
        .withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp"), zero))
        .withColumn("recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"), zero))
    )
    pr = F.col("precision") + F.col("recall")
    return out.withColumn(
        "f1", F.when(pr == 0, F.lit(0.0)).otherwise(2 * F.col("precision") * F.col("recall") / pr)
    )


def outlier_confusion(overlap: DataFrame) -> DataFrame:
    """run_id, true_size, pred_size, tp, fp, fn, tn for outlier detection (label -1 vs CS/RS)."""
    is_true = F.col("true_cluster") == -1
    is_pred = F.col("set_kind").isin("CS", "RS")
    agg = overlap.groupBy("run_id").agg(
        F.sum("points").alias("total"),
        F.sum(F.when(is_true, F.col("points")).otherwise(0)).alias("true_size"),
        F.sum(F.when(is_pred, F.col("points")).otherwise(0)).alias("pred_size"),
        F.sum(F.when(is_true & is_pred, F.col("points")).otherwise(0)).alias("tp"),
    )
    return agg.select(
        "run_id",
        F.col("true_size").cast("bigint").alias("true_size"),
        F.col("pred_size").cast("bigint").alias("pred_size"),
        F.col("tp").cast("bigint").alias("tp"),
        (F.col("pred_size") - F.col("tp")).cast("bigint").alias("fp"),
        (F.col("true_size") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("total") - F.col("pred_size") - (F.col("true_size") - F.col("tp"))).cast("bigint").alias("tn"),
    )


def outlier_scores(overlap: DataFrame) -> DataFrame:
    """Outlier detection scores per run; precision, recall or accuracy is 1.0 on a zero denominator."""
    return scores(outlier_confusion(overlap), zero=1.0)


def metric_rows(overlap: DataFrame) -> DataFrame:
    """Per run: one row per matched pair plus the outlier row (-1, -1), with counts and scores."""
    pairs = scores(pair_confusion(overlap))
    out = outlier_scores(overlap).select(
        "run_id", F.lit(-1).alias("true_cluster"), F.lit(-1).alias("pred_cluster"),
        "true_size", "pred_size", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1",
    )
    cols = ["run_id", "true_cluster", "pred_cluster", "true_size", "pred_size", "tp", "fp", "tn", "fn",
            "accuracy", "precision", "recall", "f1"]
    return pairs.select(*cols).unionByName(out.select(*cols))


def macro_scores(metrics: DataFrame) -> DataFrame:
    """run_id, rows, precision, recall, f1, accuracy: plain means over a run's metric rows."""
    return metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.avg("accuracy").alias("accuracy"),
    )
