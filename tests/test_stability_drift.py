"""Run-to-run cluster stability and saved-model drift on small hand-built tables."""

import math
from collections import Counter

import numpy as np
import pytest

from triset.operators.pairs import model_drift
from triset.operators.reports import agreement, stability

ASG_SCHEMA = "run_id int, point_id bigint, set_kind string, cluster_key int, round int"


def brute_stability(rows, run_a, run_b):
    label = {}
    for run, pid, kind, key, _ in set(rows):
        label[(run, pid)] = key if kind == "DS" else -1
    shared = [p for (r, p) in label if r == run_a and (run_b, p) in label]
    cross = Counter((label[(run_a, p)], label[(run_b, p)]) for p in shared)
    out = {}
    for l1 in {a for a, _ in cross if a is not None and a >= 0}:
        pts = sum(c for (a, _), c in cross.items() if a == l1)
        cands = sorted(((-c, b) for (a, b), c in cross.items() if a == l1 and b is not None and b >= 0))
        if not cands:
            out[l1] = (pts, None, None, None, None)
            continue
        ov, l2 = -cands[0][0], cands[0][1]
        size2 = sum(c for (_, b), c in cross.items() if b == l2)
        out[l1] = (pts, l2, ov, ov / pts, ov / (pts + size2 - ov))
    return out


def test_stability_matches_brute_force(spark):
    rows = [
        # cluster 0 of run 1: three points in cluster 5 of run 2, one in cluster 6
        (1, 1, "DS", 0, 1), (1, 2, "DS", 0, 1), (1, 3, "DS", 0, 2), (1, 4, "DS", 0, 2),
        (2, 1, "DS", 5, 1), (2, 2, "DS", 5, 1), (2, 3, "DS", 5, 3), (2, 4, "DS", 6, 3),
        # cluster 1 of run 1: a tie between clusters 7 and 6 goes to the lower label
        (1, 5, "DS", 1, 1), (1, 6, "DS", 1, 1), (2, 5, "DS", 7, 2), (2, 6, "DS", 6, 2),
        # cluster 2 of run 1 scatters into side clusters and held-back points: no match
        (1, 7, "DS", 2, 1), (1, 8, "DS", 2, 1), (2, 7, "CS", 3, 1), (2, 8, "RS", None, 1),
        # side points of run 1 are not main clusters; a point only in run 1 is not shared
        (1, 9, "CS", 4, 2), (2, 9, "DS", 5, 2), (1, 10, "DS", 0, 4),
        # repeated rows collapse
        (1, 1, "DS", 0, 1), (2, 1, "DS", 5, 1),
    ]
    df = spark.createDataFrame(rows, ASG_SCHEMA).distinct()
    got = {r["label_1"]: (r["points"], r["label_2"], r["overlap"], r["share"], r["jaccard"])
           for r in stability(agreement(df, 1, 2)).collect()}
    want = brute_stability(rows, 1, 2)
    assert set(got) == set(want) == {0, 1, 2}
    for k, w in want.items():
        g = got[k]
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or math.isclose(a, b)
    assert got[1][1] == 6
    assert got[2][1] is None


MODEL_SCHEMA = "model_id int, set_kind string, cluster_key int, n bigint, s array<double>, q array<double>"


def summary(points):
    p = np.asarray(points, float)
    return len(p), p.sum(axis=0).tolist(), (p * p).sum(axis=0).tolist()


def test_model_drift(spark):
    a = summary([[0, 0], [2, 2], [0, 2], [2, 0]])             # centre (1,1), sd (1,1)
    a_moved = summary([[0.5, 0], [2.5, 2], [0.5, 2], [2.5, 0]])  # centre (1.5,1)
    flat = summary([[20, 20], [20, 22]])                      # zero spread in the first dimension
    near_flat = summary([[19, 20], [21, 22], [19, 22], [21, 20]])
    far = summary([[90, 90], [92, 92], [90, 92], [92, 90]])
    rows = [(1, "DS", 0, *a), (1, "DS", 1, *flat), (1, "CS", 2, *far),
            (2, "DS", 3, *a_moved), (2, "DS", 4, *near_flat), (2, "DS", 5, *far)]
    clusters = spark.createDataFrame(rows, MODEL_SCHEMA)
    for method in ("udf", "array"):
        got = {r["cluster_key"]: r for r in model_drift(clusters, 1, 2, d=2, method=method).collect()}
        assert got[3]["old_key"] == 0 and math.isclose(got[3]["distance"], 0.5)
        assert math.isclose(got[3]["centre_shift"], 0.5) and not got[3]["stale"]
        assert (got[3]["n"], got[3]["old_n"]) == (4, 4)
        # the flat old cluster is reached through the new cluster's own spread
        assert got[4]["old_key"] == 1 and not got[4]["stale"]
        # the old side cluster right on top of 5 is not a main cluster; the nearest main one
        # is the flat cluster (through 5's spread, about 99.7 against 127 to cluster 0)
        assert got[5]["old_key"] == 1 and got[5]["stale"]
    # no older model at all: every cluster is stale
    empty = {r["cluster_key"]: r for r in model_drift(clusters, 9, 2, d=2).collect()}
    assert all(r["old_key"] is None and r["stale"] for r in empty.values())
