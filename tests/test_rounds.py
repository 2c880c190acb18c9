"""Exact-size rounds against a brute-force ranking, for several sizes and forced multi-level narrowing."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from triset.operators.rounds import assign_rounds, plan_rounds, sample_points, select_ranks, round_key, first_fraction_per_group


def brute(ids, rounds, frac, salt):
    n = len(ids)
    size = math.ceil(frac * n)
    order = sorted(ids, key=lambda i: (hashlib.md5(f"{salt}{i}".encode()).hexdigest(), i))
    return {pid: min(rounds, (rank - 1) // size + 1) for rank, pid in enumerate(order, start=1)}


@pytest.mark.parametrize("n", [1, 2, 3, 6, 7, 11, 250])
def test_rounds_match_brute_force(spark, n):
    ids = [i * 7919 + 3 for i in range(n)]
    df = spark.createDataFrame([(i,) for i in ids], "point_id bigint")
    got = {r["point_id"]: r["round"] for r in assign_rounds(df, 5, 0.2, "s1").collect()}
    assert got == brute(ids, 5, 0.2, "s1")


def test_select_ranks_narrows_in_several_passes(spark):
    ids = list(range(1, 400))
    df = spark.createDataFrame([(i,) for i in ids], "point_id bigint").select("point_id", round_key("x").alias("h"))
    order = sorted(ids, key=lambda i: (hashlib.md5(f"x{i}".encode()).hexdigest(), i))
    ranks = [1, 57, 200, 399]
    got = select_ranks(df, ranks, exact_rows=3, step=1)
    assert {r: got[r][1] for r in ranks} == {r: order[r - 1] for r in ranks}


def test_round_counts_and_empty_rounds(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "point_id bigint")
    split = plan_rounds(df, 5, 0.2, "")
    assert split.round_counts() == [2, 2, 2, 1, 0]
    counts = {r["round"]: r["count"] for r in df.groupBy(split.round_column().alias("round")).count().collect()}
    assert counts == {1: 2, 2: 2, 3: 2, 4: 1}


def test_rounds_ignore_layout(spark):
    df = spark.createDataFrame([(i * 13,) for i in range(300)], "point_id bigint")
    a = {r["point_id"]: r["round"] for r in assign_rounds(df.repartition(7), 5, 0.2, "z").collect()}
    b = {r["point_id"]: r["round"] for r in assign_rounds(df.coalesce(1).orderBy(F.desc("point_id")), 5, 0.2, "z").collect()}
    assert a == b


def test_sample_is_seeded_and_close_to_fraction(spark):
    df = spark.createDataFrame([(i,) for i in range(20000)], "point_id bigint")
    a = sorted(r[0] for r in sample_points(df.repartition(5), 0.1, 42).collect())
    b = sorted(r[0] for r in sample_points(df.repartition(3), 0.1, 42).collect())
    assert a == b
    assert abs(len(a) - 2000) <= 4 * math.sqrt(2000) + 5
    assert len(set(a)) == len(a)


def test_first_fraction_per_group_with_small_blocks(spark):
    rows = [("f1", i) for i in range(1, 101) if i % 3] + [("f2", i) for i in range(1, 20)] + [("f3", 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint")
    got = sorted(tuple(r) for r in first_fraction_per_group(df, "file_name", "line_no", 0.1, block_rows=4).collect())
    want = []
    for f in ("f1", "f2", "f3"):
        lines = sorted(ln for g, ln in rows if g == f)
        want += [(f, ln) for ln in lines[: math.floor(0.1 * len(lines))]]
    assert got == sorted(want)
