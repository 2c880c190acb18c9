"""Clustering jobs: k-means steps of the first round, whole runs, round reports and resuming a model."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.operators.batch_clustering import ClusteringResult, cluster_points
from triset.operators.batch_clustering import held_back_history as _held_back_history
from triset.operators.kmeans import KMeansOptions, group_retained, kmeans_label as _kmeans_label
from triset.operators.kmeans import screen_outliers as _screen
from triset.operators.reports import round_lines, write_labels, write_lines
from triset.operators.rounds import plan_rounds
from triset.operators.summaries import summarise
from triset.session import checkpoint_root, new_work_dir
from triset.sources import table
from triset.sources.models import collect_summaries, current_model_rows, next_version, validate_model_state
from triset.sources.observations import usable_points
from triset.sources.point_files import typed_points
from triset.sources.runs import RunSettings, run_settings


def _first_round(spark: SparkSession, tables: str, run_id: int = 1, d: int = FEATURES):
    settings = run_settings(table(spark, tables, "run_config"), run_id)
    settings.check()
    checkpoint_root(spark)
    pts = usable_points(table(spark, tables, "observations"), d).select("point_id", "x").checkpoint()
    split = plan_rounds(pts, settings.rounds, settings.batch_frac, settings.salt)
    batch = pts.where(split.round_column() == 1)
    return settings, batch, split.round_counts()[0]


def kmeans_label(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """Labels 0..k-1 of the first round's points: best of several seeded k-means starts."""
    settings, batch, _ = _first_round(spark, tables, run_id)
    return _kmeans_label(batch, settings.k, settings.seed, KMeansOptions(starts=4)).select("point_id", "label")


def screen_outliers(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """First-round points with held_back = alone in their cluster of an over-clustering."""
    settings, batch, n = _first_round(spark, tables, run_id)
    return _screen(batch, settings.k, settings.screen_factor, settings.seed, n=n).select("point_id", "held_back")


def init_main_clusters(spark: SparkSession, tables: str, run_id: int = 1, d: int = FEATURES) -> DataFrame:
    """The k main cluster summaries from the screened first round."""
    settings, batch, n = _first_round(spark, tables, run_id, d)
    screened = _screen(batch, settings.k, settings.screen_factor, settings.seed, n=n, keep=["x"])
    kept = screened.where(~F.col("held_back")).select("point_id", "x")
    labels = _kmeans_label(kept, settings.k, settings.seed, KMeansOptions(starts=4), keep=["x"])
    return summarise(labels.withColumnRenamed("label", "cluster_key"), ["cluster_key"], d)


def compress_retained(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """Held-back first-round points grouped into side clusters of two or more; the rest stay held back."""
    settings, batch, n = _first_round(spark, tables, run_id)
    screened = _screen(batch, settings.k, settings.screen_factor, settings.seed, n=n, keep=["x"])
    held = screened.where(F.col("held_back")).select("point_id", "x")
    return group_retained(held, settings.k, settings.rs_factor, settings.seed, 0).select(
        "point_id", "set_kind", "cluster_key"
    )


def write_outputs(result: ClusteringResult) -> None:
    """The run's files, in a new folder ``output-...``: result file by point_id, round report text, final summaries."""
    folder = f"{result.work_dir}/output-{uuid.uuid4().hex[:8]}"
    write_labels(result.labels, f"{folder}/labels")
    write_lines(round_lines(result.report), f"{folder}/rounds")
    result.summaries.write.parquet(f"{folder}/summaries")


def run_clustering(spark: SparkSession, tables: str, run_id: int = 1, d: int = FEATURES,
                   work_dir: str | None = None) -> ClusteringResult:
    """Cluster all usable observation points with one run's settings, in ``work_dir`` or a new folder."""
    settings = run_settings(table(spark, tables, "run_config"), run_id)
    settings.check()
    pts = usable_points(table(spark, tables, "observations"), d).select("point_id", "x")
    result = cluster_points(pts, settings, work_dir or new_work_dir(spark, f"cluster-run{run_id}"), d)
    write_outputs(result)
    return result


def cluster_observations(spark: SparkSession, tables: str, run_id: int = 1, work_dir: str | None = None) -> DataFrame:
    """point_id, cluster of every usable point after a full run: main key 0..k-1, or -1.

    With the ``work_dir`` of a run that was stopped, it goes on after its last completed round.
    """
    return run_clustering(spark, tables, run_id, work_dir=work_dir).labels


def cluster_round_report(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """Per round: points in main clusters, side clusters, side points and held-back points."""
    return run_clustering(spark, tables, run_id).report


def held_back_history(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """For every point a run held back: the first round it was held back, how many rounds it
    stayed there, the round it joined a side cluster (if ever) and its final label.

    Audits the outlier decisions of a run: which points were set aside early, which
    later found a side cluster, and which of those ended in a main cluster.
    """
    return _held_back_history(run_clustering(spark, tables, run_id))


def cluster_point_file(spark: SparkSession, tables: str, file_name: str | None = None, k: int = 10,
                       seed: int = 7, d: int = FEATURES) -> DataFrame:
    """Cluster the typed points of one raw point file (the first by name unless given)."""
    lines = table(spark, tables, "point_lines")
    if file_name is None:
        file_name = lines.agg(F.min("file_name")).first()[0]
    pts = typed_points(lines.where(F.col("file_name") == file_name), d).select("point_id", "x")
    settings = RunSettings(0, k, 5, 0.2, seed, "", 10, 7, None, "batch")
    result = cluster_points(pts, settings, new_work_dir(spark, "cluster-file"), d)
    write_outputs(result)
    return result.labels


def resume_clustering_from_model(spark: SparkSession, tables: str, run_id: int = 5, d: int = FEATURES,
                                 work_dir: str | None = None) -> DataFrame:
    """Continue from a saved model: rounds 2.. of the run's split, labels for their points.

    The saved state is validated first. The new state is written as the next version of the model, in
    ``model_clusters`` of the work folder ``work_dir`` (a new one unless given): appended to the table it
    replaces the old state whole, without the clusters that were merged.
    """
    settings = run_settings(table(spark, tables, "run_config"), run_id)
    settings.check()
    if settings.model_id is None:
        raise ValueError(f"run {run_id} names no saved model")
    models = table(spark, tables, "model_clusters").where(F.col("model_id") == settings.model_id)
    flagged = validate_model_state(models, d).where(F.col("set_kind") == "DS").limit(1).collect()
    if flagged:
        raise ValueError(f"model {settings.model_id} has a main cluster breaking rule {flagged[0]['rule']}")
    cur = current_model_rows(models)
    start = collect_summaries(cur)
    issued = models.where(F.col("set_kind") == "CS").agg(F.max("cluster_key")).first()[0]
    pts = usable_points(table(spark, tables, "observations"), d).select("point_id", "x")
    work = work_dir or new_work_dir(spark, f"resume-run{run_id}")
    result = cluster_points(pts, settings, work, d, start=start, issued_cs_key=issued)
    write_outputs(result)
    next_version(models, settings.model_id, result.summaries).write.parquet(f"{work}/model_clusters")
    return result.labels
