"""k-means labelling: the nearest-mean law at convergence, label counts and layouts."""

import numpy as np
import pytest

from triset.operators.kmeans import KMeansOptions, kmeans_label


def blobs(seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10]], float)
    pts = [c + rng.normal(0, 1, 3) for c in centres for _ in range(40)]
    # odd rows: the same position several times, and one far point
    pts += [np.array([5.0, 5.0, 5.0])] * 4 + [np.array([40.0, -40.0, 0.0])]
    return [(i, [float(v) for v in p]) for i, p in enumerate(pts)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_each_point_nearest_its_own_mean(spark, partitions):
    rows = blobs()
    df = spark.createDataFrame(rows, "point_id bigint, x array<double>")
    opts = KMeansOptions(starts=3, max_iter=200, tol=1e-9, partitions=partitions)
    got = {r["point_id"]: r["label"] for r in kmeans_label(df, 5, 11, opts).collect()}
    assert sorted(got) == [i for i, _ in rows]
    x = np.array([p for _, p in rows])
    lab = np.array([got[i] for i, _ in rows])
    assert sorted(set(lab)) == list(range(5))
    means = np.array([x[lab == j].mean(axis=0) for j in range(5)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(x)), lab]
    assert (own <= dist.min(axis=1) + 1e-9).all()
    # labels are numbered by each cluster's smallest point_id
    firsts = [min(i for i, _ in rows if got[i] == j) for j in range(5)]
    assert firsts == sorted(firsts)


def test_fewer_distinct_points_than_k(spark):
    # six rows at two positions: only two clusters can exist
    rows = [(i, [1.0, 1.0] if i % 2 else [4.0, 4.0]) for i in range(6)]
    df = spark.createDataFrame(rows, "point_id bigint, x array<double>")
    got = {r["point_id"]: r["label"] for r in kmeans_label(df, 4, 1, KMeansOptions(starts=2)).collect()}
    assert set(got.values()) == {0, 1}
    assert got[0] == 0 and got[1] == 1
    assert len({got[i] for i in (0, 2, 4)}) == 1 and len({got[i] for i in (1, 3, 5)}) == 1
