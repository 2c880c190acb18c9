"""Batch clustering of many data sets at once, each with its own rounds, clusters and labels.

The steps are those of ``batch_clustering``, but every pass over the points serves all data sets of a
wave, so the number of Spark jobs doesn't grow with the number of data sets. A wave holds as many data
sets as the driver and the tasks can keep cluster centres for.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import threshold
from triset.operators import pairs
from triset.operators.batch_clustering import REPORT_SCHEMA, ClusterState, cluster_table
from triset.operators.joint_kmeans import MAX_CENTRES, fit_sets, label_sets
from triset.operators.kmeans import retained_k, screen_k
from triset.operators.rounds import round_key
from triset.operators.routing import route_sets
from triset.operators.summaries import summarise
from triset.sources.runs import RunSettings

MAIN_STARTS, RETAINED_STARTS = 4, 2


@dataclass
class JointResult:
    labels: DataFrame  # data_set, point_id, cluster
    report: DataFrame  # data_set and the columns of a round report


def rounds_by_set(points: DataFrame, rounds: int, batch_frac: float, salt: str) -> DataFrame:
    """``points`` (data_set, point_id and others) with their round: in each data set a random split into rounds of ceil(batch_frac * n) points.

    The order is that of ``rounds``. Points are ranked inside short ranges of the hash, so no data set is sorted in one task.
    """
    keyed = points.withColumn("_h", round_key(salt)).withColumn("_range", F.substring("_h", 1, 4))
    earlier = Window.partitionBy("data_set").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # 65,536 rows at most for each data set
    before = keyed.groupBy("data_set", "_range").agg(F.count("*").alias("_n")).select(
        "data_set", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy("data_set")).alias("_all"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("data_set", "_range").orderBy("_h", "point_id"))
    placed = F.floor((rank - 1) / F.ceil(F.col("_all") * F.lit(batch_frac))) + 1
    return keyed.join(before, ["data_set", "_range"]).withColumn("round", F.least(placed, F.lit(rounds)).cast("int")).drop("_h", "_range", "_before", "_all")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _add_members(states: dict[int, ClusterState], placed: DataFrame, d: int) -> dict[int, int]:
    """Add placed points (with x) to the clusters of their data sets; returns how many each data set placed."""
    added = dict.fromkeys(states, 0)
    for r in summarise(placed, ["data_set", "set_kind", "cluster_key"], d).collect():  # one row for each cluster of the wave
        states[r.data_set].add(r.set_kind, r.cluster_key, r.n, r.s, r.q)
        added[r.data_set] += r.n
    return added


def _retire_close(spark: SparkSession, states: dict[int, ClusterState], d: int, last: bool) -> None:
    """Merge close side clusters of each data set; in the last round, side clusters near a main cluster join it."""
    def near(search):
        if not any(kind == "CS" for state in states.values() for kind, _ in state.clusters):
            return {}
        table = cluster_table(spark, states)
        found: dict[int, list[tuple[int, int]]] = {}
        for r in search(table, d, sets={g: state.cluster_set(d) for g, state in states.items()}).drop("distance").collect():
            found.setdefault(r[0], []).append((r[1], r[2]))
        return found

    for g, close in near(pairs.close_side_pairs).items():
        keys = [key for kind, key in states[g].clusters if kind == "CS"]
        for key, survivor in sorted(pairs.resolve_merges(keys, close).items()):
            if key != survivor:
                states[g].retire("CS", key, "CS", survivor)
    if last:
        for g, close in near(pairs.side_to_main_nearest).items():
            for side, main in close:
                states[g].retire("CS", side, "DS", main)


def _cluster_wave(points: DataFrame, counts: dict[tuple[int, int], int], settings: RunSettings, folder: str, d: int, points_per_screen_cluster: int) -> JointResult:
    spark, k, seed = points.sparkSession, settings.k, settings.seed
    states = {g: ClusterState() for g, _ in counts}
    placements, held = [], None
    for rnd in range(1, settings.rounds + 1):
        path, batch = f"{folder}/round-{rnd}", points.where(F.col("round") == rnd).select("data_set", "point_id", "x")
        sizes = {g: counts.get((g, rnd), 0) for g in states}
        if rnd == 1:
            screen = fit_sets(batch, {g: screen_k(k, settings.screen_factor, n, points_per_screen_cluster) for g, n in sizes.items()}, sizes, seed, 1)
            alone = {g: np.where(fit.sizes == 1, -1, 0) for g, fit in screen.items()}
            screened = _stored(label_sets(batch, screen, alone), f"{path}/screened")
            kept = screened.where("label = 0").drop("label")
            main = fit_sets(kept, dict.fromkeys(states, k), {g: int(fit.sizes[fit.sizes > 1].sum()) for g, fit in screen.items()}, seed, MAIN_STARTS)
            routed = _stored(label_sets(kept, main).select("data_set", "point_id", "x", F.lit("DS").alias("set_kind"), F.col("label").alias("cluster_key")), f"{path}/placed")
            fresh = screened.where("label = -1").drop("label")
        else:
            routed = route_sets(batch, {g: state.cluster_set(d) for g, state in states.items()}, threshold(d)).drop("distance")
            routed = _stored(routed, f"{path}/placed")
            fresh = routed.where("set_kind = 'RS'").select("data_set", "point_id", "x")
            routed = routed.where("set_kind <> 'RS'")
        placements.append(routed)
        added = _add_members(states, routed, d)
        held = fresh if held is None else held.unionByName(fresh)
        waiting = {g: state.rs_points + sizes[g] - added[g] for g, state in states.items()}

        groups = fit_sets(held, {g: retained_k(k, settings.rs_factor, n) if n > 1 else 0 for g, n in waiting.items()}, waiting, seed + rnd, RETAINED_STARTS)
        keys = {}
        for g, fit in groups.items():  # new side clusters get keys never used before, in order of their smallest point
            new = fit.sizes > 1
            keys[g] = np.where(new, states[g].next_cs_key + np.cumsum(new) - 1, -1)
            states[g].next_cs_key += int(new.sum())
        grouped = _stored(label_sets(held, groups, keys), f"{path}/held")
        side = grouped.where("label >= 0").select("data_set", "point_id", "x", F.lit("CS").alias("set_kind"), F.col("label").alias("cluster_key"))
        placements.append(side)
        added = _add_members(states, side, d)
        held = grouped.where("label = -1").drop("label")
        for g, state in states.items():
            state.rs_points = waiting[g] - added[g]
        if rnd > 1:
            _retire_close(spark, states, d, last=rnd == settings.rounds)
        for state in states.values():
            state.tally(rnd)

    ends = [(g, *cluster, state.final(*cluster)) for g, state in states.items() for cluster in [*state.clusters, *state.aliases]]
    # one row for each cluster of the wave that ends as a main cluster or part of one
    main = spark.createDataFrame([(g, kind, key, end[1]) for g, kind, key, end in ends if end[0] == "DS"], "data_set int, set_kind string, cluster_key int, cluster int")
    placed = reduce(DataFrame.unionByName, placements).drop("x").join(F.broadcast(main), ["data_set", "set_kind", "cluster_key"], "left")
    labels = placed.select("data_set", "point_id", "cluster").unionByName(held.select("data_set", "point_id", F.lit(None).cast("int").alias("cluster")))
    report = spark.createDataFrame([(g, *row) for g, state in states.items() for row in state.report], "data_set int, " + REPORT_SCHEMA)
    return JointResult(_stored(labels.withColumn("cluster", F.coalesce("cluster", F.lit(-1))), f"{folder}/labels"), report)


def cluster_sets(points: DataFrame, settings: RunSettings, work_dir: str, d: int = FEATURES, points_per_screen_cluster: int = 10) -> JointResult | None:
    """Cluster each data set of ``points`` (data_set int, point_id, x) by itself; None if there are no points.

    A data set that is too small for k main clusters gets fewer, at worst none. The outlier screen of the first
    round has one cluster for each ``points_per_screen_cluster`` points at most. ``work_dir`` takes the intermediate tables.
    """
    settings.check()
    if settings.k < 1 or not (counts := points.groupBy("data_set").count().collect()):
        return None
    most = max((2 * centres + 20) * 2 * starts for centres, starts in (
        (settings.screen_factor * settings.k, 1), (settings.k, MAIN_STARTS), (settings.rs_factor * settings.k, RETAINED_STARTS)))
    per_wave = max(1, MAX_CENTRES // most)
    number = {r.data_set: at // per_wave for at, r in enumerate(sorted(counts))}
    waves = points.sparkSession.createDataFrame(list(number.items()), "data_set int, wave int")
    split = rounds_by_set(points.select("data_set", "point_id", "x"), settings.rounds, settings.batch_frac, settings.salt)
    split.join(F.broadcast(waves), "data_set").write.partitionBy("wave", "round").parquet(f"{work_dir}/points")
    table = points.sparkSession.read.parquet(f"{work_dir}/points")
    sizes = {(r.data_set, r.round): r["count"] for r in table.groupBy("data_set", "round").count().collect()}
    results = [_cluster_wave(table.where(F.col("wave") == wave), {key: n for key, n in sizes.items() if number[key[0]] == wave}, settings,
                             f"{work_dir}/wave-{wave}", d, points_per_screen_cluster) for wave in range(max(number.values()) + 1)]
    return JointResult(reduce(DataFrame.unionByName, [r.labels for r in results]), reduce(DataFrame.unionByName, [r.report for r in results]))
