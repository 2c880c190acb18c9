"""Scaled distances: three scoring forms agree; flat clusters, ties and threshold edges."""

import math

import numpy as np
import pytest

from triset.functions.distance import ClusterSet, threshold
from triset.operators.routing import route


def clusters_from(rows):
    return ClusterSet.from_rows(
        [{"set_kind": k, "cluster_key": key, "n": n, "s": s, "q": q} for k, key, n, s, q in rows], d=2)


def summary(points):
    p = np.asarray(points, float)
    return len(p), p.sum(axis=0).tolist(), (p * p).sum(axis=0).tolist()


@pytest.mark.parametrize("method", ["udf", "expr", "array"])
def test_route_methods_agree_and_follow_rules(spark, method):
    a = summary([[0, 0], [2, 2], [0, 2], [2, 0]])          # centre (1,1), sd (1,1)
    b = summary([[10, 0], [12, 2], [10, 2], [12, 0]])      # centre (11,1), sd (1,1)
    flat = summary([[5, 5], [5, 6]])                       # sd 0 in the first dimension
    side = summary([[30, 30], [32, 32], [30, 32], [32, 30]])
    cs = clusters_from([("DS", 0, *a), ("DS", 1, *b), ("DS", 2, *flat), ("CS", 7, *side)])
    pts = spark.createDataFrame([
        (1, [1.0, 1.0]),    # on centre of 0
        (2, [6.0, 1.0]),    # midway between 0 and 1 (distance 5 each, above 2*sqrt(2)) -> not DS
        (3, [5.0, 5.5]),    # near the flat cluster only: +inf there
        (4, [31.0, 31.0]),  # side cluster
        (5, [100.0, 100.0]),
    ], "point_id bigint, x array<double>")
    got = {r["point_id"]: (r["set_kind"], r["cluster_key"]) for r in route(pts, cs, d=2, method=method).collect()}
    assert got == {1: ("DS", 0), 2: ("RS", None), 3: ("RS", None), 4: ("CS", 7), 5: ("RS", None)}


@pytest.mark.parametrize("method", ["udf", "expr", "array"])
def test_tie_goes_to_lower_key(spark, method):
    a = summary([[0, 0], [2, 2], [0, 2], [2, 0]])
    b = summary([[2, 0], [4, 2], [2, 2], [4, 0]])
    cs = clusters_from([("DS", 4, *b), ("DS", 3, *a)])
    pts = spark.createDataFrame([(1, [2.0, 1.0])], "point_id bigint, x array<double>")
    r = route(pts, cs, d=2, method=method).first()
    assert (r["set_kind"], r["cluster_key"]) == ("DS", 3)
    assert math.isclose(r["distance"], 1.0)


def test_threshold_is_strict():
    assert threshold(10) == 2 * math.sqrt(10)


def test_negative_rounding_variance_is_zero():
    cs = ClusterSet.from_rows([{"set_kind": "CS", "cluster_key": 0, "n": 3, "s": [3.0000001, 3.0],
                                "q": [3.0000001, 3.0]}], d=2)
    assert (cs.sds >= 0).all()
    assert cs.flat()[0]


def _model_rows(model_id, rows):
    return [(model_id, k, key, n, s, q) for k, key, n, s, q in rows]


@pytest.fixture()
def two_models(spark):
    a = summary([[0, 0], [2, 2], [0, 2], [2, 0]])          # centre (1,1), sd (1,1)
    near_a = summary([[1, 1], [3, 3], [1, 3], [3, 1]])     # centre (2,2): close to a
    twin = summary([[1, 1], [3, 3], [1, 3], [3, 1]])       # same as near_a: a tie, lower key wins
    flat = summary([[2, 2], [2, 3]])                       # zero spread in one dimension
    far = summary([[40, 40], [42, 42], [40, 42], [42, 40]])
    rows = _model_rows(1, [("DS", 0, *a), ("CS", 5, *near_a), ("CS", 9, *twin), ("CS", 6, *flat),
                           ("CS", 7, *far)])
    rows += _model_rows(2, [("DS", 3, *far), ("CS", 1, *a), ("CS", 2, *far), ("CS", 4, *flat)])
    return spark.createDataFrame(rows, "model_id int, set_kind string, cluster_key int, n bigint, "
                                       "s array<double>, q array<double>")


def test_pair_methods_agree(two_models):
    from triset.operators.pairs import close_side_pairs, side_to_main_nearest

    def rows(df):
        return sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.collect())

    for job in (close_side_pairs, side_to_main_nearest):
        by_udf = rows(job(two_models, d=2, method="udf"))
        by_array = rows(job(two_models, d=2, method="array"))
        assert by_udf == by_array
    close = {(m, k1): k2 for m, k1, k2, _ in rows(close_side_pairs(two_models, d=2))}
    # 5 and 9 are identical: each one's nearest other is the other one
    assert close[(1, 5)] == 9 and close[(1, 9)] == 5
    # a flat side cluster still pairs through the other cluster's spread
    assert close[(1, 6)] == 5
    # 1 -> flat 4 is +inf, but 4 -> 1 through 1's spread is sqrt(1 + 1.5^2) < 2 sqrt(2)
    assert close[(2, 1)] == 4
    assert (1, 7) not in close and (2, 2) not in close
    # the two models never mix
    assert all(k2 in {1, 2, 4} for (m, _), k2 in close.items() if m == 2)


def test_pair_distance_kernel_directions():
    from triset.functions.distance import pair_distances_numpy
    c = np.array([[0.0, 0.0]])
    sd = np.array([[1.0, 1.0]])
    centres = np.array([[3.0, 4.0], [3.0, 4.0]])
    sds = np.array([[5.0, 5.0], [0.0, 1.0]])
    got = pair_distances_numpy(c, sd, centres, sds)
    # forward scaled by the target (1.0), backward by the row (5.0): the smaller wins
    assert math.isclose(got[0, 0], 1.0)
    # a flat target makes the forward direction +inf; the backward one still counts
    assert math.isclose(got[0, 1], 5.0)
    assert pair_distances_numpy(c, np.array([[0.0, 1.0]]), centres[:1], np.array([[0.0, 1.0]]))[0, 0] == np.inf


def test_routing_among_many_clusters_takes_little_memory():
    import tracemalloc

    import pandas as pd

    from triset.functions.distance import ClusterSet, route_udf

    rng = np.random.default_rng(1)
    clusters = ClusterSet(("DS",) * 1500, tuple(range(1500)), np.ones(1500), rng.normal(size=(1500, 10)) * 50, np.ones((1500, 10)))
    x = pd.Series(list(clusters.centres[:1000]))
    tracemalloc.start()
    got = route_udf(clusters, 6.0).func(x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.cluster_key.tolist() == list(range(1000)) and peak < 50e6
