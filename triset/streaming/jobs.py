"""Streaming jobs: upserted points, routing, running summaries, hourly monitoring, watermarks, rounds.

All jobs read observations with ``readStream`` (file order = arrival order),
keep their progress in a checkpoint under the job's folder, and run with an
``availableNow`` trigger: everything that has arrived is processed in
micro-batches of at most ``max_files`` files and the job stops; running it again
with the same ``out_dir`` continues after the last committed batch.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import ClusterSet
from triset.functions.features import feed_name, unusable_reason, usable_x
from triset.operators import batch_clustering as bc
from triset.operators.routing import route
from triset.operators.summaries import summarise
from triset.plans.common_sql import MODEL1_DISTANCES_SQL, USABLE_POINTS_SQL
from triset.session import new_work_dir
from triset.sources import table
from triset.sources.models import collect_summaries, current_model_rows
from triset.sources.observations import current_rows
from triset.sources.runs import RunSettings
from triset.streaming.batch_log import BatchLog, is_dir

HOUR_MICROS = 3_600_000_000
POINT_ROW_SCHEMA = ("point_id bigint, obs_id bigint, ingested_at timestamp, true_cluster int, "
                    "x array<double>, source string, usable boolean")


def observation_stream(spark: SparkSession, tables: str, source: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Observations as a stream: ``source`` (a folder of parquet files) or the table in ``tables``."""
    path = source or f"{tables.rstrip('/')}/observations.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    # a single file: stream it through a glob over its folder
    folder, name = os.path.split(path)
    return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_per_point(stream: DataFrame, d: int) -> DataFrame:
    """Streaming aggregate: each point's latest delivery so far (state store keyed by point_id).

    In update mode only points whose current row changed in a micro-batch are emitted.
    """
    row = F.struct(
        "obs_id", "ingested_at", "true_cluster", "x", feed_name("source").alias("source"),
        usable_x("x", d).alias("usable"),
    )
    return (
        stream.groupBy("point_id")
        .agg(F.max_by(row, F.struct("ingested_at", "obs_id")).alias("r"))
        .select("point_id", "r.obs_id", "r.ingested_at", "r.true_cluster", "r.x", "r.source", "r.usable")
    )


def _current(log_rows: DataFrame) -> DataFrame:
    """Latest logged row per point (duplicates from replayed batches collapse)."""
    return current_rows(log_rows.drop("batch")).where(F.col("usable"))


def ingest_observations_stream(spark: SparkSession, tables: str, out_dir: str | None = None,
                               source: str | None = None, max_files: int | None = None,
                               d: int = FEATURES) -> DataFrame:
    """Maintain a points table keyed by point_id from the observation stream; quarantine unusable rows.

    Returns the table's current content: one row per point whose current row is usable.
    """
    out = out_dir or new_work_dir(spark, "points-stream")
    log = BatchLog(spark, f"{out}/points_log", POINT_ROW_SCHEMA)
    stream = observation_stream(spark, tables, source, max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)

    q1 = (
        _latest_per_point(stream, d).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/checkpoints/points").trigger(availableNow=True).start()
    )
    bad = stream.select("obs_id", "point_id", "x", unusable_reason("x", d).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    q2 = (
        bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/checkpoints/quarantine").trigger(availableNow=True).start()
    )
    _run(q1)
    _run(q2)
    return read_points_table(spark, out)


def read_points_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current content of a streamed points table."""
    log = BatchLog(spark, f"{out_dir}/points_log", POINT_ROW_SCHEMA)
    return _current(log.read()).select("point_id", "obs_id", "ingested_at", "true_cluster", "x", "source")


INGEST_OBSERVATIONS_STREAM_SQL = f"""WITH {USABLE_POINTS_SQL}
SELECT p.point_id, c.obs_id, p.ingested_at, p.true_cluster, p.x, replace(lower(trim(p.source)), '‑', '-') AS source
FROM pts p JOIN cur c USING (point_id)"""


def _model(spark: SparkSession, tables: str, model_id: int, d: int) -> tuple[DataFrame, ClusterSet]:
    saved = current_model_rows(table(spark, tables, "model_clusters").where(F.col("model_id") == model_id))
    saved = saved.select("set_kind", "cluster_key", "n", "s", "q", "version")
    return saved, ClusterSet.collect(saved, d)


ROUTED_SCHEMA = ("point_id bigint, obs_id bigint, ingested_at timestamp, usable boolean, "
                 "set_kind string, cluster_key int, distance double")


def stream_route_observations(spark: SparkSession, tables: str, model_id: int = 1, out_dir: str | None = None,
                              source: str | None = None, max_files: int | None = None,
                              d: int = FEATURES) -> DataFrame:
    """Route each point's current row against a fixed saved model; routing is upserted by point_id."""
    out = out_dir or new_work_dir(spark, "route-stream")
    _, clusters = _model(spark, tables, model_id, d)
    log = BatchLog(spark, f"{out}/routed_log", ROUTED_SCHEMA)
    stream = observation_stream(spark, tables, source, max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        good = route(batch.where("usable").select("point_id", "obs_id", "ingested_at", "usable", "x"), clusters, d,
                     keep=["obs_id", "ingested_at", "usable"])
        gone = batch.where(~F.col("usable")).select(
            "point_id", "obs_id", "ingested_at", "usable", F.lit(None).cast("string").alias("set_kind"),
            F.lit(None).cast("int").alias("cluster_key"), F.lit(None).cast("double").alias("distance"),
        )
        log.append(good.unionByName(gone), batch_id)

    q = (
        _latest_per_point(stream, d).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/checkpoints/routed").trigger(availableNow=True).start()
    )
    _run(q)
    return _current(log.read()).select("point_id", "set_kind", "cluster_key", "distance")


STREAM_ROUTE_OBSERVATIONS_SQL = f"WITH {MODEL1_DISTANCES_SQL}\nSELECT * FROM routed"

PLACED_SCHEMA = "point_id bigint, obs_id bigint, ingested_at timestamp, x array<double>, set_kind string, cluster_key int"
SUMMARY_LOG_SCHEMA = "model_id int, version int, set_kind string, cluster_key int, n bigint, s array<double>, q array<double>"


def first_placements():
    """The per-point state function for streaming rounds: a point passes once, with its first
    usable delivery (the latest of those in that micro-batch); later deliveries are dropped,
    so a correction never places a point a second time. Built as a closure so it ships to
    executors by value."""

    def first(key, frames, state):
        if state.exists:
            return
        best = None
        for pdf in frames:
            if len(pdf) == 0:
                continue
            top = pdf.sort_values(["ingested_us", "obs_id"]).iloc[-1]
            cand = (int(top["ingested_us"]), int(top["obs_id"]))
            if best is None or cand > best[0]:
                best = (cand, [float(v) for v in top["x"]])
        if best is None:
            return
        state.update((True,))
        yield pd.DataFrame({"point_id": [int(key[0])], "x": [best[1]]})

    return first


def contribution_changes():
    """The per-point state function: when a point's current row changes, retract the old
    contribution and add the new one. Built as a closure so it ships to executors by value."""

    def changes(key, frames, state):
        best = None
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                cand = (int(row.ingested_us), int(row.obs_id))
                if best is None or cand > best[0]:
                    best = (cand, row)
        if best is None:
            return
        old = state.get if state.exists else None
        if old is not None and (int(old[0]), int(old[1])) >= best[0]:
            return
        out = []
        if old is not None and old[2] in ("DS", "CS"):
            out.append((old[2], int(old[3]), -1, list(old[4])))
        row = best[1]
        kind = row.set_kind if isinstance(row.set_kind, str) else None
        placed = kind in ("DS", "CS")
        xs = [float(v) for v in row.x] if placed else None
        if placed:
            out.append((kind, int(row.cluster_key), 1, xs))
        state.update((best[0][0], best[0][1], kind, int(row.cluster_key) if placed else None, xs))
        if out:
            yield pd.DataFrame(out, columns=["set_kind", "cluster_key", "sign", "x"])

    return changes


def net_changes(placed: BatchLog, batch_id: int) -> DataFrame:
    """set_kind, cluster_key, x and sign: what a micro-batch adds to the clusters (1) and takes back (-1).

    ``placed`` has the latest delivery of each point in every micro-batch. A delivery that is newer than all
    logged before replaces them; an older one changes nothing.
    """
    columns = ["set_kind", "cluster_key", "x"]
    new = placed.read(before=batch_id + 1).where(F.col("batch") == batch_id).drop("batch")
    if not placed.attempts(before=batch_id):
        return new.where(F.col("cluster_key").isNotNull()).select(*columns, F.lit(1.0).alias("sign"))
    known = placed.read(before=batch_id).join(new.select("point_id"), "point_id", "left_semi")
    old = current_rows(known).select("point_id", F.struct("ingested_at", "obs_id").alias("_order"), F.struct(*columns, F.lit(-1.0).alias("sign")).alias("_old"))
    newer = F.col("_order").isNull() | (F.struct("ingested_at", "obs_id") > F.col("_order"))
    changes = new.join(old, "point_id", "left").where(newer).select(F.inline(F.array(F.struct(*columns, F.lit(1.0).alias("sign")), "_old")))
    return changes.where(F.col("cluster_key").isNotNull())


def stream_absorb_summaries(spark: SparkSession, tables: str, model_id: int = 1, out_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None,
                            d: int = FEATURES) -> DataFrame:
    """Running (n, s, q) per cluster of a saved model plus the routed points' current rows.

    Routing is always against the saved model. A log holds every point's current
    contribution, so a correction retracts the old values; each micro-batch adds
    the net change of every cluster to the previous state and writes it as a new version.
    """
    out = out_dir or new_work_dir(spark, "absorb-stream")
    saved, clusters = _model(spark, tables, model_id, d)
    base_version = int(saved.agg(F.max("version")).first()[0])
    saved_rows = collect_summaries(saved, tuple(saved.columns))
    log = BatchLog(spark, f"{out}/model_log", SUMMARY_LOG_SCHEMA)
    stream = observation_stream(spark, tables, source, max_files)
    placed = BatchLog(spark, f"{out}/placed_log", PLACED_SCHEMA)
    deliveries = stream.select("point_id", "obs_id", "ingested_at", "x", usable_x("x", d).alias("usable"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        latest = current_rows(batch)
        routed = route(latest.where("usable"), clusters, d, keep=["obs_id", "ingested_at", "x"])
        unusable = latest.where(~F.col("usable")).select(
            "point_id", "obs_id", "ingested_at", F.lit(None).cast("array<double>").alias("x"),
            F.lit("RS").alias("set_kind"), F.lit(None).cast("int").alias("cluster_key"),
        )
        placed.append(routed.drop("distance").unionByName(unusable), batch_id)
        agg = net_changes(placed, batch_id).groupBy("set_kind", "cluster_key").agg(
            F.sum("sign").cast("bigint").alias("n"),
            F.array(*[F.sum(F.col("sign") * F.col("x")[i]) for i in range(d)]).alias("s"),
            F.array(*[F.sum(F.col("sign") * F.col("x")[i] * F.col("x")[i]) for i in range(d)]).alias("q"),
        ).collect()
        chosen = log.attempts(before=batch_id)
        if chosen:
            previous = spark.read.parquet(chosen[-1][1])
            start = collect_summaries(previous, tuple(previous.columns))
        else:
            start = saved_rows
        state = {(r["set_kind"], r["cluster_key"]): [r["n"], np.array(r["s"]), np.array(r["q"])] for r in start}
        for r in agg:
            cur = state[(r["set_kind"], r["cluster_key"])]
            cur[0] += r["n"]
            cur[1] = cur[1] + np.array(r["s"])
            cur[2] = cur[2] + np.array(r["q"])
        version = base_version + batch_id + 1
        out_rows = [(model_id, version, k, key, int(v[0]), v[1].tolist(), v[2].tolist())
                    for (k, key), v in sorted(state.items())]
        log.append(spark.createDataFrame(out_rows, SUMMARY_LOG_SCHEMA).coalesce(1), batch_id)

    q = (
        deliveries.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{out}/checkpoints/absorb").trigger(availableNow=True).start()
    )
    _run(q)
    latest = log.latest()
    if latest is None:
        return saved.select("set_kind", "cluster_key", "n", "s", "q")
    return latest.select("set_kind", "cluster_key", "n", "s", "q")


STREAM_ABSORB_SUMMARIES_SQL = f"""WITH {MODEL1_DISTANCES_SQL},
e AS (SELECT r.set_kind, r.cluster_key, i, p.x[i] AS v FROM routed r JOIN pts p USING (point_id), range(1, 11) t(i)
      WHERE r.set_kind IN ('DS', 'CS')),
add AS (SELECT set_kind, cluster_key, i, count(*) AS n, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL),
m AS (SELECT c.set_kind, c.cluster_key, t.i, c.n, c.s[t.i] AS s, c.q[t.i] AS q FROM mc c, range(1, 11) t(i)
      WHERE c.model_id = 1)
SELECT m.set_kind, m.cluster_key, any_value(m.n + coalesce(a.n, 0))::BIGINT AS n,
       list(m.s + coalesce(a.s, 0) ORDER BY m.i) AS s, list(m.q + coalesce(a.q, 0) ORDER BY m.i) AS q
FROM m LEFT JOIN add a ON a.set_kind = m.set_kind AND a.cluster_key = m.cluster_key AND a.i = m.i
GROUP BY m.set_kind, m.cluster_key"""

ARRIVAL_SCHEMA = "source string, obs_id bigint, point_id bigint, unusable boolean, hour_no bigint, day_no bigint"
HOURLY_SCHEMA = ("source string, hour_no bigint, deliveries bigint, distinct_obs bigint, distinct_points bigint, "
                 "unusable bigint")


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source", "hour_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("obs_id").alias("distinct_obs"),
        F.countDistinct("point_id").alias("distinct_points"),
        F.countDistinct(F.when(F.col("unusable"), F.col("obs_id"))).alias("unusable"),
    )


def stream_arrivals_by_hour(spark: SparkSession, tables: str, out_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None,
                            d: int = FEATURES) -> DataFrame:
    """Deliveries, distinct deliveries, distinct points and unusable deliveries per feed and arrival hour.

    Each micro-batch appends its arrivals to a log partitioned by arrival day, then
    recomputes only the hours of the days it touched, reading just those partitions.
    """
    out = out_dir or new_work_dir(spark, "arrivals-stream")
    arrivals = BatchLog(spark, f"{out}/arrivals", ARRIVAL_SCHEMA)
    hourly = BatchLog(spark, f"{out}/hourly", HOURLY_SCHEMA)
    stream = observation_stream(spark, tables, source, max_files).select(
        feed_name("source").alias("source"), "obs_id", "point_id", (~usable_x("x", d)).alias("unusable"),
        F.floor(F.unix_micros("ingested_at") / F.lit(HOUR_MICROS)).cast("bigint").alias("hour_no"),
    ).withColumn("day_no", F.floor(F.col("hour_no") / 24).cast("bigint"))

    def update(batch: DataFrame, batch_id: int) -> None:
        arrivals.append(batch, batch_id, partition_by=["day_no"])
        touched = [r["day_no"] for r in batch.select("day_no").distinct().collect()]
        if touched:
            rows = arrivals.read(before=batch_id + 1).where(F.col("day_no").isin(touched))
            hourly.append(_hourly(rows), batch_id)

    q = (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{out}/checkpoints/arrivals").trigger(availableNow=True).start()
    )
    _run(q)
    return read_hourly(spark, out)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monitoring table: per (feed, hour) the row of the latest batch that touched it."""
    rows = BatchLog(spark, f"{out_dir}/hourly", HOURLY_SCHEMA).read()
    latest = rows.groupBy("source", "hour_no").agg(F.max("batch").alias("batch"))
    cur = rows.join(latest, rows["source"].eqNullSafe(latest["source"]) & (rows["hour_no"] == latest["hour_no"])
                    & (rows["batch"] == latest["batch"]), "left_semi")
    return cur.select(
        "source", F.timestamp_micros(F.col("hour_no") * F.lit(HOUR_MICROS)).alias("hour"),
        "deliveries", "distinct_obs", "distinct_points", "unusable",
    )


STREAM_ARRIVALS_BY_HOUR_SQL = """
SELECT replace(lower(trim(source)), '‑', '-') AS source,
       make_timestamp((epoch_us(ingested_at) // 3600000000) * 3600000000) AS hour,
       count(*) AS deliveries, count(DISTINCT obs_id) AS distinct_obs, count(DISTINCT point_id) AS distinct_points,
       count(DISTINCT obs_id) FILTER (WHERE NOT coalesce(x IS NOT NULL AND len(x) = 10
             AND len(list_filter(x, lambda v: v IS NULL OR NOT isfinite(v))) = 0, false)) AS unusable
FROM observations GROUP BY 1, 2"""


def stream_late_watermark(spark: SparkSession, tables: str, model_id: int = 1, lateness: str = "24 hours",
                          out_dir: str | None = None, source: str | None = None, max_files: int | None = None,
                          d: int = FEATURES) -> DataFrame:
    """Hourly routing counts by observation time; deliveries that arrive too late are dropped.

    A delivery is too late when it arrived more than ``lateness`` after it was
    measured: a per-row rule, so the answer does not depend on micro-batching (a
    watermark alone only guarantees to keep rows inside the delay). The watermark on
    observed_at with the same delay closes hourly windows and evicts their state; a
    window is written (append mode, exactly-once file sink) once the watermark passes
    its end. Exact re-deliveries are dropped inside the watermark.
    """
    out = out_dir or new_work_dir(spark, "late-watermark")
    _, clusters = _model(spark, tables, model_id, d)
    delay = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    limit_us = F.unix_micros(F.lit("2000-01-01").cast("timestamp") + F.expr(f"INTERVAL {lateness}")) - F.unix_micros(
        F.lit("2000-01-01").cast("timestamp"))
    stream = observation_stream(spark, tables, source, max_files)
    usable = stream.where(usable_x("x", d) & (delay <= limit_us)).select("obs_id", "point_id", "observed_at", "x")
    routed = route(usable, clusters, d, keep=["obs_id", "observed_at"])
    counts = (
        routed.withWatermark("observed_at", lateness)
        .dropDuplicates(["obs_id", "observed_at"])
        .groupBy(F.window("observed_at", "1 hour").alias("w"), "set_kind")
        .agg(F.count(F.lit(1)).alias("points"))
        .select(F.col("w.start").alias("hour"), "set_kind", "points")
    )
    q = (
        counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/hourly")
        .option("checkpointLocation", f"{out}/checkpoints/hourly").trigger(availableNow=True).start()
    )
    _run(q)
    rows = spark.read.schema("hour timestamp, set_kind string, points bigint").parquet(f"{out}/hourly")
    return rows.groupBy("hour", "set_kind").agg(F.sum("points").cast("bigint").alias("points"))


def stream_round_batches(spark: SparkSession, tables: str, model_id: int = 1, k: int = 10, rs_factor: int = 7,
                         seed: int = 11, out_dir: str | None = None, source: str | None = None,
                         max_files: int | None = None, d: int = FEATURES) -> DataFrame:
    """Streaming clustering: every micro-batch is one round against the state left by the previous one.

    Starting from a saved model, each batch's newly arrived points are routed against the
    frozen state, absorbed in one aggregate, held-back points are re-clustered into new
    side clusters and close side clusters merged. A point is placed once, with its first
    usable delivery (the tables of earlier rounds have the points seen), so corrections
    arriving later never count a point twice. Returns one report row per batch
    (round = batch number + 1): ds_points, cs_clusters, cs_points, rs_points.
    """
    out = out_dir or new_work_dir(spark, "round-stream")
    saved, _ = _model(spark, tables, model_id, d)
    start = collect_summaries(saved, tuple(saved.columns))
    issued = table(spark, tables, "model_clusters").where(
        (F.col("model_id") == model_id) & (F.col("set_kind") == "CS")
    ).agg(F.max("cluster_key")).first()[0]
    settings = RunSettings(0, k, 1, 1.0, seed, "", 10, rs_factor, model_id, "stream")
    stream = observation_stream(spark, tables, source, max_files)
    usable = stream.where(usable_x("x", d)).select("point_id", "obs_id", "ingested_at", "x")

    def one_round(batch: DataFrame, batch_id: int) -> None:
        rnd = batch_id + 1
        loaded = bc._load_latest(spark, out, before=rnd)
        if loaded is None:
            state = bc.ClusterState(next_cs_key=0 if issued is None else issued + 1)
            for r in start:
                state.add(r["set_kind"], r["cluster_key"], r["n"], r["s"], r["q"])
            history, rs = [], spark.createDataFrame([], "point_id bigint, x array<double>")
        else:
            state, history, _ = loaded
            rs = spark.read.parquet(f"{history[-1]}/rs")
        firsts = current_rows(batch)
        if history:
            seen = spark.read.parquet(*[f"{h}/routed" for h in history]).select("point_id")
            firsts = firsts.join(seen, "point_id", "left_anti")
        folder = f"{out}/rounds/r{rnd:06d}-{os.urandom(4).hex()}"
        frozen = state.cluster_set(d)
        route(firsts.select("point_id", "x"), frozen, d, keep=["x"]).write.parquet(f"{folder}/routed")
        routed = spark.read.parquet(f"{folder}/routed")
        bc._add_summaries(state, summarise(routed.where(F.col("set_kind") != "RS"), ["set_kind", "cluster_key"], d), d)
        routed.where(F.col("set_kind") != "RS").select("point_id", "set_kind", "cluster_key").write.parquet(
            f"{folder}/placed")
        rs_all = rs.unionByName(routed.where(F.col("set_kind") == "RS").select("point_id", "x"))
        bc._regroup(spark, state, rs_all, rs_all.count(), settings, rnd, d, bc.KMeansOptions(starts=2), folder)
        bc.merge_side(spark, state, d)
        state.tally(rnd)
        bc._save_state(spark, folder, state, history, rnd)

    q = (
        usable.writeStream.foreachBatch(one_round)
        .option("checkpointLocation", f"{out}/checkpoints/rounds").trigger(availableNow=True).start()
    )
    _run(q)
    loaded = bc._load_latest(spark, out)
    rows = loaded[0].report if loaded else []
    return spark.createDataFrame(rows, bc.REPORT_SCHEMA)

