"""The best cut of a score: where to divide scored rows so that what lies beyond matches what is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triset.session import checkpoint_root


def f1(tp: Column, reported: Column, known: Column) -> Column:
    """2 tp / (reported + known), 0 if nothing is reported or known."""
    return F.coalesce(F.try_divide(2.0 * tp, reported + known), F.lit(0.0))


def best_cuts(scores: DataFrame, key: str, score: str, known: str) -> DataFrame:
    """For each ``key`` the cut t with the highest F1 when rows with ``score`` >= t are reported, ``known`` (boolean) being the truth.

    Columns: key, threshold, reported, known, tp, f1. Every score is tried; of equally good cuts the largest wins.
    Rows are dealt by ranges of the score. Running counts inside a range start from the totals of
    the ranges above, so no task sorts all scores of a key.
    """
    checkpoint_root(scores.sparkSession)
    cuts = scores.groupBy(key, score).agg(F.count("*").alias("_n"), F.count(F.when(F.col(known), 1)).alias("_k"))
    ranged = cuts.repartitionByRange(key, F.desc(score)).withColumn("_range", F.spark_partition_id()).checkpoint()
    above = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(key)
    # one row for each key and range
    before = ranged.groupBy(key, "_range").agg(F.sum("_n").alias("_rn"), F.sum("_k").alias("_rk")).select(
        key, "_range", F.coalesce(F.sum("_rn").over(above), F.lit(0)).alias("_bn"), F.coalesce(F.sum("_rk").over(above), F.lit(0)).alias("_bk"),
        F.sum("_rk").over(total).alias("known"))
    upto = Window.partitionBy(key, "_range").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.withColumn("_in", F.sum("_n").over(upto)).withColumn("_ik", F.sum("_k").over(upto)).join(before, [key, "_range"])
    reported, tp = F.col("_in") + F.col("_bn"), F.col("_ik") + F.col("_bk")
    rated = counted.select(key, "known", F.struct(f1(tp, reported, F.col("known")).alias("f1"), F.col(score).alias("threshold"),
                                                  reported.alias("reported"), tp.alias("tp")).alias("_cut"))
    best = rated.groupBy(key).agg(F.max("_cut").alias("_cut"), F.max("known").alias("known"))
    return best.select(key, "_cut.threshold", "_cut.reported", "known", "_cut.tp", "_cut.f1")
