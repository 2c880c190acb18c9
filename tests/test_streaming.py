"""Streaming jobs equal their batch answers for any micro-batch split, across stops and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, compare_rows, duck, rows_of_spark
from triset.streaming import jobs


@pytest.fixture(scope="module")
def split_source(data_root, tmp_path_factory):
    """The sf0.01 observations cut into 6 files in arrival order, in two drops."""
    tables = os.path.join(data_root, "sf0.01")
    t = pq.read_table(os.path.join(tables, "observations.parquet"))
    root = tmp_path_factory.mktemp("obs")
    first, later = root / "first", root / "all"
    first.mkdir()
    later.mkdir()
    step = (t.num_rows + 5) // 6
    for i in range(6):
        part = t.slice(i * step, step)
        pq.write_table(part, later / f"part-{i}.parquet")
        if i < 3:
            pq.write_table(part, first / f"part-{i}.parquet")
    return tables, str(first), str(later)


def test_points_table_equals_batch(spark, split_source, scratch):
    tables, first, later = split_source
    out = os.path.join(scratch, "points")
    jobs.ingest_observations_stream(spark, tables, out_dir=out, source=later, max_files=2)
    df = jobs.ingest_observations_stream(spark, tables, out_dir=out, source=later, max_files=2)
    assert_same(df, duck(tables), jobs.INGEST_OBSERVATIONS_STREAM_SQL)


def test_restart_continues_without_double_counting(spark, split_source, scratch):
    tables, first, later = split_source
    out = os.path.join(scratch, "route")
    part = jobs.stream_route_observations(spark, tables, out_dir=out, source=later, max_files=1)
    assert part.count() > 0
    again = jobs.stream_route_observations(spark, tables, out_dir=out, source=later, max_files=3)
    assert_same(again, duck(tables), jobs.STREAM_ROUTE_OBSERVATIONS_SQL)


def test_micro_batch_boundaries_do_not_matter(spark, split_source, scratch):
    tables, first, later = split_source
    a = jobs.stream_absorb_summaries(spark, tables, out_dir=os.path.join(scratch, "a1"), source=later, max_files=1)
    b = jobs.stream_absorb_summaries(spark, tables, out_dir=os.path.join(scratch, "a2"), source=later, max_files=6)
    assert compare_rows(rows_of_spark(a), rows_of_spark(b)) is None
    assert_same(a, duck(tables), jobs.STREAM_ABSORB_SUMMARIES_SQL)


def test_hourly_arrivals(spark, split_source, scratch):
    tables, first, later = split_source
    df = jobs.stream_arrivals_by_hour(spark, tables, out_dir=os.path.join(scratch, "h"), source=later, max_files=2)
    assert_same(df, duck(tables), jobs.STREAM_ARRIVALS_BY_HOUR_SQL)


def test_watermark_drops_late_rows(spark, split_source, scratch):
    from pyspark.sql import functions as F

    from triset.functions.features import usable_x
    from triset.operators.routing import route
    from triset.sources import table
    from triset.sources.models import model_clusters

    tables, first, later = split_source
    obs = table(spark, tables, "observations").where(usable_x("x")).dropDuplicates(["obs_id"])
    late = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")) > 3_600_000_000
    routed = route(obs.select("point_id", "obs_id", "observed_at", "x"), model_clusters(table(spark, tables, "model_clusters"), 1),
                   keep=["obs_id", "observed_at"])
    routed = routed.join(obs.select("obs_id", late.alias("late")), "obs_id")
    hours = routed.groupBy(F.window("observed_at", "1 hour")["start"].alias("hour"), "set_kind")
    batch = {(r["hour"], r["set_kind"]): (r["n"], r["on_time"]) for r in hours.agg(
        F.count("*").alias("n"), F.count(F.when(~F.col("late"), 1)).alias("on_time")).collect()}
    strict = jobs.stream_late_watermark(spark, tables, out_dir=os.path.join(scratch, "w"), source=later, max_files=1,
                                        lateness="1 hour").collect()
    loose = jobs.stream_late_watermark(spark, tables, out_dir=os.path.join(scratch, "w2"), source=later, max_files=1,
                                       lateness="30 days").collect()
    assert strict and loose
    # deliveries more than an hour late are dropped, all others counted
    assert all(r["points"] == batch[(r["hour"], r["set_kind"])][1] for r in strict)
    assert sum(batch[(r["hour"], r["set_kind"])][0] - r["points"] for r in strict) > 0
    assert all(r["points"] == batch[(r["hour"], r["set_kind"])][0] for r in loose)


def test_round_batches_report(spark, split_source, scratch):
    tables, first, later = split_source
    rep = jobs.stream_round_batches(spark, tables, out_dir=os.path.join(scratch, "r"), source=first, max_files=1)
    rows = sorted(rep.collect())
    assert [r["round"] for r in rows] == [1, 2, 3]
    assert all(rows[i]["ds_points"] <= rows[i + 1]["ds_points"] for i in range(len(rows) - 1))
    # every point is placed once, whatever later files correct: the saved model's points plus the
    # distinct points with a usable delivery in the stream
    con = duck(tables)
    saved = con.execute(
        "SELECT sum(n) FROM (SELECT *, row_number() OVER (PARTITION BY model_id, set_kind, cluster_key "
        "ORDER BY version DESC) AS rn FROM model_clusters WHERE model_id = 1) WHERE rn = 1").fetchall()[0][0]
    usable = con.execute(
        f"SELECT count(DISTINCT point_id) FROM read_parquet('{first}/*.parquet') WHERE x IS NOT NULL "
        "AND len(x) = 10 AND len(list_filter(x, lambda v: v IS NULL OR NOT isfinite(v))) = 0").fetchall()[0][0]
    last = rows[-1]
    assert last["ds_points"] + last["cs_points"] + last["rs_points"] == saved + usable


def test_streams_keep_no_state_for_each_point(spark, split_source, scratch):
    tables, first, later = split_source
    for job, name in ((jobs.stream_absorb_summaries, "absorb"), (jobs.stream_round_batches, "rounds")):
        job(spark, tables, out_dir=f"{scratch}/{name}", source=first)
        assert os.path.isdir(f"{scratch}/{name}/checkpoints/{name}/commits")
        assert not os.path.exists(f"{scratch}/{name}/checkpoints/{name}/state")
