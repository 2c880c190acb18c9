"""Reports over stored assignments: round tallies, text lines, final labels and set listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER_ROUNDS = "The intermediate results:"
HEADER_LABELS = "The clustering results:"


def final_labels(assignments: DataFrame) -> DataFrame:
    """run_id, point_id, cluster: the main cluster key, or -1 for side-cluster and held-back points."""
    return assignments.select(
        "run_id", "point_id",
        F.when(F.col("set_kind") == "DS", F.col("cluster_key")).otherwise(F.lit(-1)).cast("int").alias("cluster"),
    )


def round_grid(last_round: DataFrame) -> DataFrame:
    """run_id, round for round 1..last_round of each run (one small row per run and round)."""
    return last_round.select("run_id", F.explode(F.sequence(F.lit(1), F.col("last_round"))).alias("round"))


def round_tally(assignments: DataFrame) -> DataFrame:
    """run_id, round, ds_points, cs_clusters, cs_points, rs_points placed up to each round."""
    per_round = assignments.groupBy("run_id", "round").agg(
        F.count(F.when(F.col("set_kind") == "DS", 1)).alias("ds"),
        F.count(F.when(F.col("set_kind") == "CS", 1)).alias("cs"),
        F.count(F.when(F.col("set_kind") == "RS", 1)).alias("rs"),
    )
    first_seen = (
        assignments.where((F.col("set_kind") == "CS") & F.col("cluster_key").isNotNull())
        .groupBy("run_id", "cluster_key").agg(F.min("round").alias("round"))
        .groupBy("run_id", "round").agg(F.count(F.lit(1)).alias("new_cs"))
    )
    last = assignments.groupBy("run_id").agg(F.max("round").alias("last_round"))
    grid = round_grid(last)
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(per_round, ["run_id", "round"], "left").join(first_seen, ["run_id", "round"], "left").na.fill(0)
    return j.select(
        "run_id", "round",
        F.sum("ds").over(w).cast("bigint").alias("ds_points"),
        F.sum("new_cs").over(w).cast("bigint").alias("cs_clusters"),
        F.sum("cs").over(w).cast("bigint").alias("cs_points"),
        F.sum("rs").over(w).cast("bigint").alias("rs_points"),
    )


def round_lines(tally: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """keys..., line_no, text: line 0 is the header, line r is 'Round r: ds,cs_clusters,cs_points,rs'."""
    keys = keys or []
    body = tally.select(
        *keys, F.col("round").cast("int").alias("line_no"),
        F.format_string("Round %d: %d,%d,%d,%d", "round", "ds_points", "cs_clusters", "cs_points", "rs_points")
        .alias("text"),
    )
    header = tally.select(*keys).distinct().select(*keys, F.lit(0).alias("line_no"), F.lit(HEADER_ROUNDS).alias("text"))
    return header.unionByName(body)


def outlier_set(assignments: DataFrame) -> DataFrame:
    """run_id, point_id, set_kind, cluster_key of points held back or in side clusters."""
    return assignments.where(F.col("set_kind").isin("RS", "CS")).select(
        "run_id", "point_id", "set_kind",
        F.when(F.col("set_kind") == "CS", F.col("cluster_key")).cast("int").alias("cluster_key"),
    )


def predicted_main_sizes(assignments: DataFrame) -> DataFrame:
    """run_id, cluster_key, points: distinct points per main cluster."""
    return (
        assignments.where(F.col("set_kind") == "DS")
        .groupBy("run_id", "cluster_key")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def singleton_clusters(assignments: DataFrame) -> DataFrame:
    """run_id, point_id, cluster_key of side clusters that hold exactly one point."""
    cs = assignments.where(F.col("set_kind") == "CS")
    sizes = cs.groupBy("run_id", "cluster_key").agg(F.count(F.lit(1)).alias("_n"), F.min("point_id").alias("point_id"))
    return sizes.where(F.col("_n") == 1).select("run_id", "point_id", "cluster_key")


def retained_cluster_count(assignments: DataFrame, config: DataFrame) -> DataFrame:
    """run_id, round, held (held-back points placed by the round), groups for re-clustering them."""
    held = (
        assignments.where(F.col("set_kind") == "RS").groupBy("run_id", "round").agg(F.count(F.lit(1)).alias("_h"))
    )
    last = assignments.groupBy("run_id").agg(F.max("round").alias("last_round"))
    grid = round_grid(last).join(config.select("run_id", "k", "rs_factor"), "run_id")
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(held, ["run_id", "round"], "left").na.fill(0, ["_h"])
    cum = j.select("run_id", "round", "k", "rs_factor", F.sum("_h").over(w).cast("bigint").alias("held"))
    groups = F.when(F.col("held") == 0, F.lit(0)).otherwise(
        F.least((F.col("rs_factor") * F.col("k")).cast("bigint"), 1 + F.floor(F.col("held") / 2))
    )
    return cum.select("run_id", "round", "held", groups.cast("bigint").alias("groups"))


def agreement(assignments: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """label_1, label_2, points over points assigned in both runs (label = DS key, else -1).

    One aggregation by point_id over both runs (map-side partial) instead of a join.
    """
    lab = F.when(F.col("set_kind") == "DS", F.col("cluster_key")).otherwise(F.lit(-1))
    both = (
        assignments.where(F.col("run_id").isin(run_a, run_b))
        .groupBy("point_id")
        .agg(
            # a struct keeps a null label apart from "not assigned in this run"
            F.max(F.when(F.col("run_id") == run_a, F.struct(lab.alias("l")))).alias("a"),
            F.max(F.when(F.col("run_id") == run_b, F.struct(lab.alias("l")))).alias("b"),
        )
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .select(F.col("a.l").alias("label_1"), F.col("b.l").alias("label_2"))
    )
    return both.groupBy(F.col("label_1").cast("int").alias("label_1"), F.col("label_2").cast("int").alias("label_2")).agg(
        F.count(F.lit(1)).alias("points")
    )


def stability(cross: DataFrame) -> DataFrame:
    """label_1, points, label_2, overlap, share, jaccard from a cross count of two runs' labels.

    For every main cluster of the first run (label_1 >= 0): its shared points, the
    main cluster of the second run holding most of them (ties to the lower label;
    null when none of them is in a main cluster there), that overlap, the share of
    the cluster it covers and the Jaccard index of the two clusters over shared
    points. ``cross`` has one row per label pair, so every step here runs on a
    table of at most (clusters + 1)^2 rows.
    """
    rows = cross.groupBy("label_1").agg(F.sum("points").alias("points"))
    cols = cross.groupBy("label_2").agg(F.sum("points").alias("size_2"))
    w = Window.partitionBy("label_1").orderBy(F.col("points").desc(), F.col("label_2"))
    best = (
        cross.where(F.col("label_2") >= 0)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("label_1", "label_2", F.col("points").alias("overlap"))
    )
    return (
        rows.where(F.col("label_1") >= 0)
        .join(best, "label_1", "left")
        .join(cols, "label_2", "left")
        .select(
            F.col("label_1").cast("int").alias("label_1"),
            F.col("points").cast("bigint").alias("points"),
            F.col("label_2").cast("int").alias("label_2"),
            F.col("overlap").cast("bigint").alias("overlap"),
            (F.col("overlap") / F.col("points")).alias("share"),
            (F.col("overlap") / (F.col("points") + F.col("size_2") - F.col("overlap"))).alias("jaccard"),
        )
    )


def new_side_keys(assignments: DataFrame, issued_max: int | None) -> DataFrame:
    """old_key, min_point_id, members, new_key: fresh keys in order of each group's smallest point_id."""
    groups = (
        assignments.where(F.col("set_kind") == "CS")
        .groupBy(F.col("cluster_key").alias("old_key"))
        .agg(F.min("point_id").alias("min_point_id"), F.countDistinct("point_id").alias("members"))
    )
    # one row per new side cluster: the ordering runs on that small table only
    w = Window.orderBy("min_point_id", "old_key")
    base = -1 if issued_max is None else issued_max
    return groups.withColumn("new_key", (F.lit(base) + F.row_number().over(w)).cast("int"))


def labels_text(labels: DataFrame) -> DataFrame:
    """Sortable text lines of a result file: the header, then 'point_id,cluster' by numeric point_id."""
    head = labels.sparkSession.createDataFrame([(0, None, HEADER_LABELS)], "_part int, point_id bigint, value string")
    body = labels.select(
        F.lit(1).alias("_part"), "point_id",
        F.concat_ws(",", F.col("point_id").cast("string"), F.col("cluster").cast("string")).alias("value"),
    )
    return head.unionByName(body)


def write_labels(labels: DataFrame, path: str) -> None:
    """Write the result file: header line, then one 'point_id,cluster' line per point, by point_id.

    A range-partitioned sort writes ordered part files in parallel; the header sorts first.
    """
    labels_text(labels).orderBy("_part", "point_id").select("value").write.mode("errorifexists").text(path)


def write_runs(lines: DataFrame, order: str, path: str) -> None:
    """Write ``value`` as text, a folder ``run_id=N`` for each run, in the order of ``order`` (nulls first).

    All runs are written by one job; the part files of a folder follow each other.
    """
    (lines.repartitionByRange("run_id", order).sortWithinPartitions("run_id", order)
     .select("run_id", "value").write.partitionBy("run_id").text(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write small text reports (one file) in line order."""
    lines.orderBy("line_no").select(F.col("text").alias("value")).coalesce(1).write.mode("errorifexists").text(path)
