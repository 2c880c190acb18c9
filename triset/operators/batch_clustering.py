"""Five-round batch clustering with main (DS), side (CS) and held-back (RS) sets.

Data flow per run:

* The points are split into exact-size random rounds (``plan_rounds``) and written
  once, partitioned by round, so each round reads only its own files.
* Round 1 (fresh runs): an over-clustering k-means screen holds back points alone
  in their cluster; k-means with k on the rest gives the main clusters; the
  held-back points are re-clustered into side clusters of two or more.
* Later rounds: every point of the round is routed against the summaries frozen
  at the start of the round (one narrow scoring pass), the routed points are
  added to their clusters in one aggregate, held-back points are re-clustered,
  close side clusters are merged greedily, and the last round folds side
  clusters into near main clusters.

Only summaries (one row per cluster) and counts reach the driver. Points keep the
key they got when placed; merges and folds are recorded in a small alias map that
is applied once, with a broadcast join, when the labels are written. After every
round the state (summaries, aliases, held-back points, placements) is written to
its own folder under the run's work folder, so a stopped run resumes from the last
completed round.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import MAX_CLUSTERS, ClusterSet
from triset.operators import pairs
from triset.operators.kmeans import KMeansOptions, group_retained, kmeans_label, screen_outliers
from triset.operators.rounds import RoundSplit, plan_rounds
from triset.operators.routing import route
from triset.operators.summaries import summarise
from triset.sources.runs import RunSettings

SUMMARY_SCHEMA = "set_kind string, cluster_key int, n bigint, s array<double>, q array<double>"
ALIAS_SCHEMA = "set_kind string, cluster_key int, to_kind string, to_key int"
REPORT_SCHEMA = "round int, ds_points bigint, cs_clusters bigint, cs_points bigint, rs_points bigint"


@dataclass
class ClusterState:
    """Driver-side state: one small row per live cluster, plus the alias map of retired side clusters."""

    clusters: dict[tuple[str, int], dict] = field(default_factory=dict)
    aliases: dict[tuple[str, int], tuple[str, int]] = field(default_factory=dict)
    next_cs_key: int = 0
    rs_points: int = 0
    report: list[tuple] = field(default_factory=list)

    def add(self, kind: str, key: int, n: int, s, q) -> None:
        cur = self.clusters.get((kind, key))
        if cur is None:
            self.clusters[(kind, key)] = {"n": int(n), "s": np.asarray(s, float), "q": np.asarray(q, float)}
        else:
            cur["n"] += int(n)
            cur["s"] = cur["s"] + np.asarray(s, float)
            cur["q"] = cur["q"] + np.asarray(q, float)

    def retire(self, kind: str, key: int, to_kind: str, to_key: int) -> None:
        """Fold cluster (kind, key) into (to_kind, to_key) and remember where its points went."""
        c = self.clusters.pop((kind, key))
        self.add(to_kind, to_key, c["n"], c["s"], c["q"])
        self.aliases[(kind, key)] = (to_kind, to_key)

    def rows(self) -> list[dict]:
        return [
            {"set_kind": k, "cluster_key": key, "n": c["n"], "s": c["s"].tolist(), "q": c["q"].tolist()}
            for (k, key), c in sorted(self.clusters.items())
        ]

    def cluster_set(self, d: int) -> ClusterSet:
        if len(self.clusters) > MAX_CLUSTERS:
            raise ValueError(f"more than {MAX_CLUSTERS} live clusters")
        return ClusterSet.from_rows(self.rows(), d)

    def tally(self, rnd: int) -> tuple:
        ds = sum(c["n"] for (k, _), c in self.clusters.items() if k == "DS")
        cs = [c["n"] for (k, _), c in self.clusters.items() if k == "CS"]
        row = (rnd, ds, len(cs), sum(cs), self.rs_points)
        self.report.append(row)
        return row

    def final(self, kind: str, key: int) -> tuple[str, int]:
        seen = 0
        while (kind, key) in self.aliases:
            kind, key = self.aliases[(kind, key)]
            seen += 1
            if seen > len(self.aliases):
                raise RuntimeError("alias cycle")
        return kind, key


@dataclass
class ClusteringResult:
    labels: DataFrame
    report: DataFrame
    summaries: DataFrame
    work_dir: str
    split: RoundSplit
    # (round, folder) of every completed round, in order
    rounds: tuple[tuple[int, str], ...] = ()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def _write_small(spark: SparkSession, rows: list, schema: str, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def _save_state(spark: SparkSession, folder: str, state: ClusterState, history: list[str], rnd: int) -> None:
    """One small record per round: summaries (one row per cluster), aliases, counters, report.

    Floats go through JSON unchanged (shortest round-trip form). The record is written
    last, so a round folder with it is complete.
    """
    meta = json.dumps({
        "round": rnd, "next_cs_key": state.next_cs_key, "rs_points": state.rs_points,
        "report": state.report, "history": history,
        "clusters": state.rows(),
        "aliases": [[a[0], a[1], b[0], b[1]] for a, b in sorted(state.aliases.items())],
    })
    _write_small(spark, [(meta,)], "meta string", f"{folder}/meta")


def _load_latest(spark: SparkSession, work_dir: str, before: int | None = None
                 ) -> tuple[ClusterState, list[str], int] | None:
    """State of the last completed round (below ``before`` when given), or None."""
    rounds_dir = f"{work_dir}/rounds"
    if not _exists(spark, rounds_dir):
        return None
    fs, p = _hadoop_fs(spark, rounds_dir)
    best = None
    for st in fs.listStatus(p):
        folder = st.getPath().toString()
        if _exists(spark, f"{folder}/meta/_SUCCESS"):
            meta = json.loads(spark.read.parquet(f"{folder}/meta").first()["meta"])
            if before is not None and meta["round"] >= before:
                continue
            if best is None or meta["round"] > best[0]["round"]:
                best = (meta, folder)
    if best is None:
        return None
    meta, folder = best
    state = ClusterState(next_cs_key=meta["next_cs_key"], rs_points=meta["rs_points"],
                         report=[tuple(r) for r in meta["report"]])
    for r in meta["clusters"]:
        state.add(r["set_kind"], r["cluster_key"], r["n"], r["s"], r["q"])
    for a in meta["aliases"]:
        state.aliases[(a[0], a[1])] = (a[2], a[3])
    return state, meta["history"] + [folder], meta["round"]


def _completed_split(spark: SparkSession, work_dir: str) -> str | None:
    """The folder of the split record, which is written once the points are complete."""
    if not _exists(spark, work_dir):
        return None
    fs, p = _hadoop_fs(spark, work_dir)
    folders = sorted(st.getPath().toString() for st in fs.listStatus(p) if st.getPath().getName().startswith("split-"))
    return next((f for f in folders if _exists(spark, f"{f}/_SUCCESS")), None)


def _add_summaries(state: ClusterState, df: DataFrame, d: int) -> int:
    """Collect a small per-cluster aggregate (set_kind, cluster_key, n, s, q) into the state.

    Returns the number of points it adds (the sum of n), so callers can keep the
    held-back count without counting points again.
    """
    added = 0
    for r in df.collect():  # one row per cluster
        state.add(r["set_kind"], r["cluster_key"], r["n"], r["s"], r["q"])
        added += int(r["n"])
    return added


def cluster_table(spark: SparkSession, states: dict[int, ClusterState]) -> DataFrame:
    """model_id and summaries of all live clusters of these states.

    Made from Arrow data: a table of Python rows keeps a Python worker in every task, beside
    the one that scores the clusters, and idle workers hold on to their memory.
    """
    rows = [{"model_id": model, **r} for model, state in states.items() for r in state.rows()]
    sums = pa.list_(pa.float64())
    schema = pa.schema([("model_id", pa.int32()), ("set_kind", pa.string()), ("cluster_key", pa.int32()),
                        ("n", pa.int64()), ("s", sums), ("q", sums)])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), "model_id int, " + SUMMARY_SCHEMA)


def merge_side(spark: SparkSession, state: ClusterState, d: int) -> int:
    """Merge close side clusters greedily in key order; returns the number of merges."""
    cs_keys = [key for (k, key) in state.clusters if k == "CS"]
    if len(cs_keys) < 2:
        return 0
    close = pairs.close_side_pairs(cluster_table(spark, {0: state}), d, sets={0: state.cluster_set(d)}).select(
        "key1", "key2").collect()
    survivors = pairs.resolve_merges(cs_keys, [(r["key1"], r["key2"]) for r in close])
    merged = 0
    for key in sorted(cs_keys):
        if survivors[key] != key:
            state.retire("CS", key, "CS", survivors[key])
            merged += 1
    return merged


def fold_side(spark: SparkSession, state: ClusterState, d: int) -> int:
    """Last round: add every side cluster near a main cluster into it; returns the number folded."""
    if not any(k == "CS" for k, _ in state.clusters) or not any(k == "DS" for k, _ in state.clusters):
        return 0
    near = pairs.side_to_main_nearest(cluster_table(spark, {0: state}), d, sets={0: state.cluster_set(d)}).select(
        "side_key", "main_key").collect()
    for r in near:
        state.retire("CS", r["side_key"], "DS", r["main_key"])
    return len(near)


def _regroup(spark, state: ClusterState, rs: DataFrame, r_count: int, settings: RunSettings, rnd: int, d: int,
             options: KMeansOptions, folder: str) -> DataFrame:
    """Re-cluster the ``r_count`` held-back points; new side clusters get fresh keys. Returns the new RS table."""
    if r_count >= 2:
        grouped = group_retained(rs, settings.k, settings.rs_factor, settings.seed + rnd, state.next_cs_key,
                                 options, r=r_count, keep=["x"])
        grouped.where(F.col("set_kind") == "CS").select("point_id", "set_kind", "cluster_key").write.parquet(
            f"{folder}/placed_cs"
        )
        new = summarise(grouped.where(F.col("set_kind") == "CS"), ["set_kind", "cluster_key"], d)
        before = len(state.clusters)
        grouped_points = _add_summaries(state, new, d)
        state.next_cs_key += len(state.clusters) - before
        grouped.where(F.col("set_kind") == "RS").select("point_id", "x").write.parquet(f"{folder}/rs")
        state.rs_points = r_count - grouped_points
    else:
        rs.select("point_id", "x").write.parquet(f"{folder}/rs")
        state.rs_points = r_count
    return spark.read.parquet(f"{folder}/rs")


def cluster_points(points: DataFrame, settings: RunSettings, work_dir: str, d: int = FEATURES,
                   start: list[dict] | None = None, issued_cs_key: int | None = None,
                   main_options: KMeansOptions = KMeansOptions(starts=4),
                   screen_options: KMeansOptions = KMeansOptions(starts=1),
                   retained_options: KMeansOptions = KMeansOptions(starts=2)) -> ClusteringResult:
    """Run (or resume) the batch clustering of ``points`` (point_id, x) with the run's settings.

    ``start``: summaries of a saved model to continue from; round 1 is then taken as
    already summarised and skipped. ``work_dir`` holds every table the run writes;
    running again with the same ``work_dir`` continues after the last completed round.
    """
    settings.check()
    spark = points.sparkSession
    split_dir = _completed_split(spark, work_dir)
    if split_dir is None:
        # an attempt that stops early leaves its own folders behind, which no later one reads
        attempt = uuid.uuid4().hex[:8]
        pts_dir, split_dir = f"{work_dir}/points-{attempt}", f"{work_dir}/split-{attempt}"
        base = points.select("point_id", "x").persist(StorageLevel.MEMORY_AND_DISK)
        split = plan_rounds(base, settings.rounds, settings.batch_frac, settings.salt)
        base.withColumn("round", split.round_column()).write.partitionBy("round").parquet(pts_dir)
        _write_small(spark, [(json.dumps({"n": split.n, "size": split.size, "boundaries": split.boundaries, "points": pts_dir}),)],
                     "meta string", split_dir)
        base.unpersist()
    meta = json.loads(spark.read.parquet(split_dir).first()["meta"])
    split = RoundSplit(meta["n"], meta["size"], settings.rounds, settings.salt,
                       tuple(tuple(b) for b in meta["boundaries"]))
    table = spark.read.parquet(meta["points"])

    loaded = _load_latest(spark, work_dir)
    first_round = 2 if start is not None else 1
    if loaded is not None:
        state, history, done = loaded
    else:
        state, history, done = ClusterState(), [], first_round - 1
        if start is not None:
            for r in start:
                state.add(r["set_kind"], r["cluster_key"], r["n"], r["s"], r["q"])
            state.next_cs_key = 0 if issued_cs_key is None else issued_cs_key + 1
    rs_path = f"{history[-1]}/rs" if history else None
    rs = spark.read.parquet(rs_path) if rs_path else spark.createDataFrame([], "point_id bigint, x array<double>")

    for rnd in range(done + 1, settings.rounds + 1):
        folder = f"{work_dir}/rounds/r{rnd:03d}-{uuid.uuid4().hex[:8]}"
        batch = table.where(F.col("round") == rnd).select("point_id", "x")
        if split.round_counts()[rnd - 1] == 0:
            # an empty round changes nothing: same sets, same counts
            rs.write.parquet(f"{folder}/rs")
            rs = spark.read.parquet(f"{folder}/rs")
            state.tally(rnd)
            _save_state(spark, folder, state, history, rnd)
            history = history + [folder]
            continue
        if rnd == 1:
            n_batch = split.round_counts()[0]
            screened = screen_outliers(batch, settings.k, settings.screen_factor, settings.seed,
                                       screen_options, n=n_batch, keep=["x"])
            kept = screened.where(~F.col("held_back")).select("point_id", "x")
            n_kept = kept.count()
            if n_kept < settings.k:
                raise ValueError(f"only {n_kept} points left after the outlier screen; need at least k={settings.k}")
            labels = kmeans_label(kept, settings.k, settings.seed, main_options, keep=["x"], n=n_kept)
            labels.select("point_id", F.lit("DS").alias("set_kind"), F.col("label").alias("cluster_key")).write.parquet(
                f"{folder}/placed"
            )
            _add_summaries(
                state, summarise(labels.withColumn("set_kind", F.lit("DS")).withColumnRenamed("label", "cluster_key"),
                                 ["set_kind", "cluster_key"], d), d)
            new_rs = screened.where(F.col("held_back")).select("point_id", "x")
            rs_all, r_count = new_rs, n_batch - n_kept
        else:
            frozen = state.cluster_set(d)
            route(batch, frozen, d, keep=["x"]).write.parquet(f"{folder}/routed")
            routed = spark.read.parquet(f"{folder}/routed")
            placed = _add_summaries(
                state, summarise(routed.where(F.col("set_kind") != "RS"), ["set_kind", "cluster_key"], d), d)
            routed.where(F.col("set_kind") != "RS").select("point_id", "set_kind", "cluster_key").write.parquet(
                f"{folder}/placed"
            )
            rs_all = rs.unionByName(routed.where(F.col("set_kind") == "RS").select("point_id", "x"))
            # every point of the round is placed or held back: the round's size is known exactly
            r_count = state.rs_points + split.round_counts()[rnd - 1] - placed
        rs = _regroup(spark, state, rs_all, r_count, settings, rnd, d, retained_options, folder)
        if rnd >= 2:
            merge_side(spark, state, d)
        if rnd == settings.rounds:
            fold_side(spark, state, d)
        state.tally(rnd)
        _save_state(spark, folder, state, history, rnd)
        history = history + [folder]

    return _finish(spark, state, history, rs, work_dir, split)


def _finish(spark: SparkSession, state: ClusterState, history: list[str], rs: DataFrame, work_dir: str,
            split: RoundSplit) -> ClusteringResult:
    placed = None
    for folder in history:
        for sub in ("placed", "placed_cs"):
            if _exists(spark, f"{folder}/{sub}/_SUCCESS"):
                part = spark.read.parquet(f"{folder}/{sub}")
                placed = part if placed is None else placed.unionByName(part)
    held = rs.select("point_id", F.lit("RS").alias("set_kind"), F.lit(None).cast("int").alias("cluster_key"))
    everything = held if placed is None else placed.unionByName(held)
    keys = [(k, key) for k, key in state.aliases] + list(state.clusters)
    alias_rows = [(k, key) + state.final(k, key) for k, key in keys]
    # one row per cluster ever issued (bounded by MAX_CLUSTERS per round), so a broadcast is safe
    alias = spark.createDataFrame(alias_rows, ALIAS_SCHEMA)
    labelled = everything.join(F.broadcast(alias), ["set_kind", "cluster_key"], "left").select(
        "point_id",
        F.when(F.coalesce(F.col("to_kind"), F.col("set_kind")) == "DS",
               F.coalesce(F.col("to_key"), F.col("cluster_key"))).otherwise(F.lit(-1)).cast("int").alias("cluster"),
    )
    labels_path = f"{work_dir}/labels-{uuid.uuid4().hex[:8]}"
    labelled.write.parquet(labels_path)
    report = spark.createDataFrame(state.report, REPORT_SCHEMA)
    summaries = spark.createDataFrame(
        [(r["set_kind"], r["cluster_key"], r["n"], r["s"], r["q"]) for r in state.rows()], SUMMARY_SCHEMA
    )
    rounds = tuple((int(_ROUND_FOLDER.search(f).group(1)), f) for f in history)
    return ClusteringResult(spark.read.parquet(labels_path), report, summaries, work_dir, split, rounds)


_ROUND_FOLDER = re.compile(r"/r(\d+)-[0-9a-f]+/?$")


def held_back_history(result: ClusteringResult) -> DataFrame:
    """point_id, first_held, rounds_held, grouped_round, cluster for every point the run held back.

    A point is held back in a round when it enters that round's re-clustering: it is
    then either still held back after the round (``rs``) or grouped into a new side
    cluster (``placed_cs``). ``grouped_round`` is the round it joined a side cluster
    (null if it never did) and ``cluster`` its final label, so a held-back point that
    ends in a main cluster was folded there with its side cluster. Built from the
    tables each round wrote, with one aggregation by point_id.
    """
    spark = result.labels.sparkSession
    parts = []
    for rnd, folder in result.rounds:
        for sub, grouped in (("rs", False), ("placed_cs", True)):
            if _exists(spark, f"{folder}/{sub}/_SUCCESS"):
                parts.append(spark.read.parquet(f"{folder}/{sub}").select(
                    "point_id", F.lit(rnd).alias("round"), F.lit(grouped).alias("grouped")))
    if not parts:
        return spark.createDataFrame([], "point_id bigint, first_held int, rounds_held int, grouped_round int, "
                                         "cluster int")
    held = parts[0]
    for p in parts[1:]:
        held = held.unionByName(p)
    per_point = held.groupBy("point_id").agg(
        F.min("round").alias("first_held"),
        F.count(F.lit(1)).alias("rounds_held"),
        F.min(F.when(F.col("grouped"), F.col("round"))).alias("grouped_round"),
    )
    return per_point.join(result.labels, "point_id", "left").select(
        "point_id", F.col("first_held").cast("int").alias("first_held"),
        F.col("rounds_held").cast("int").alias("rounds_held"),
        F.col("grouped_round").cast("int").alias("grouped_round"), "cluster",
    )
