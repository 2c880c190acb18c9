"""k-means of several data sets at once, against its laws."""

import tracemalloc

import numpy as np
import pytest

from triset.operators import joint_kmeans
from triset.operators.joint_kmeans import _kernels, fit_sets, label_sets


def table(spark, sets):
    rows = [(g, 1000 * g + i, v.tolist()) for g, x in sets.items() for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "data_set int, point_id long, x array<double>").repartition(5)


def check(sets, labels, wanted):
    for g, x in sets.items():
        mine = np.array([labels[1000 * g + i] for i in range(len(x))])
        k = min(wanted[g], len(np.unique(x, axis=0)))
        assert sorted(set(mine.tolist())) == list(range(k))
        assert [int(np.flatnonzero(mine == c)[0]) for c in range(k)] == sorted(np.flatnonzero(mine == c)[0] for c in range(k))
        means = np.array([x[mine == c].mean(axis=0) for c in range(k)])
        away = ((x[:, None] - means) ** 2).sum(axis=2)
        assert (away[np.arange(len(x)), mine] <= away.min(axis=1) + 1e-5).all()


def test_data_sets_of_unequal_size(spark):
    rng = np.random.default_rng(2)
    blobs = np.concatenate([rng.standard_normal((60, 3)) * 0.1 + 10 * c for c in range(5)])
    sets = {0: blobs, 1: rng.standard_normal((400, 3)), 2: np.array([[1.0, 2, 3]] * 9), 3: np.array([[0.0, 0, 0]]),
            4: np.repeat(np.eye(3), 20, axis=0), 5: rng.standard_normal((12, 3))}
    wanted = {0: 5, 1: 7, 2: 4, 3: 2, 4: 3, 5: 12, 6: 3}
    points = table(spark, sets)
    fits = fit_sets(points, wanted, {g: len(x) for g, x in sets.items()} | {6: 0}, seed=3, starts=3)
    assert sorted(fits) == [0, 1, 2, 3, 4, 5]
    labels = {r.point_id: r.label for r in label_sets(points, fits).collect()}
    check(sets, labels, wanted)
    assert [labels[i] for i in range(300)] == [i // 60 for i in range(300)]
    assert fits[0].sizes.tolist() == [60] * 5


def test_the_layout_of_the_points_does_not_matter(spark):
    x = np.random.default_rng(4).standard_normal((300, 2)).round(2)
    one = table(spark, {0: x})
    found = [fit_sets(points, {0: 6}, {0: 300}, seed=1, starts=2)[0] for points in (one, one.repartition(2))]
    np.testing.assert_allclose(found[0].centres, found[1].centres, atol=1e-9)


def test_too_many_centres(spark):
    with pytest.raises(ValueError, match="fewer data sets"):
        fit_sets(spark.range(1), {g: 1000 for g in range(100)}, {g: 5000 for g in range(100)}, seed=1)


@pytest.mark.parametrize("values, most", [(2_000_000, 5), (1200, 30)])
def test_few_passes_over_all_points(spark, monkeypatch, values, most):
    """Many clusters in few groups settle slowly, but nearly all steps need only a part of the points."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.standard_normal((1000, 2)) + c for c in ([0, 0], [30, 0], [0, 30])] + [rng.uniform(-99, 99, (20, 2))])
    passes, sums = [], joint_kmeans._sums
    monkeypatch.setattr(joint_kmeans, "_sums", lambda *args: passes.append(1) or sums(*args))
    monkeypatch.setattr(joint_kmeans, "VALUES_PER_TASK", values)
    points = table(spark, {0: x}).persist()
    fits = fit_sets(points, {0: 30}, {0: len(x)}, seed=3)
    check({0: x}, {r.point_id: r.label for r in label_sets(points, fits).collect()}, {0: 30})
    points.unpersist()
    assert len(passes) <= most


def test_settling_many_points_holds_no_distance_table():
    """Steps with a part of the points end where plain k-means does, in memory that doesn't grow with points times clusters."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(10, 4))[rng.integers(10, size=20_000)] * 30 + rng.normal(size=(20_000, 4))
    start = x[rng.choice(len(x), 200, replace=False)]
    expected = start
    for _ in range(30):
        near = np.concatenate([((part[:, None] - expected) ** 2).sum(axis=2).argmin(axis=1) for part in np.split(x, 20)])
        expected = np.stack([x[near == c].mean(axis=0) for c in range(200)])
    tracemalloc.start()
    centres = _kernels()[-1](x, start, None, None, 0.0, 30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(centres, expected, rtol=0, atol=1e-9)
    assert peak < len(x) * len(start) * 8 / 2


def test_drawn_points_stand_for_all():
    """Steps with a tenth of the points lead close to where all points lead, also past a cluster that is small and one far away."""
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.uniform(0, 1, (40_000, 2)) * [4, 1], rng.normal(size=(30, 2)) + [0, 50], rng.normal(size=(5, 2)) + [900, 0]])
    nearest, *_, settle = _kernels()
    start = np.array([[0.3, 0.5], [1.0, 0.5], [2.5, 0.5], [0, 50.0], [900, 0.0]])
    near = nearest(x, start)[0]
    n, s = np.bincount(near, minlength=5), np.stack([np.bincount(near, column, 5) for column in x.T], axis=1)
    everything = settle(x, start, n, s, 1e-9, 1000)
    drawn = x[(rng.uniform(size=len(x)) < 0.1) | (near > 2)]
    found = settle(drawn, start, n, s, 1e-9, 1000, n)
    assert np.abs(everything - start).max() > 0.3
    np.testing.assert_allclose(found, everything, atol=0.1)
    np.testing.assert_allclose(settle(x, start, n, s, 1e-9, 1000, n), everything, atol=1e-9)


def test_passes_when_edge_points_are_too_many_for_a_task(spark, monkeypatch):
    """Drawn points settle the centres nearly as well as all, so few passes follow."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.standard_normal((10_000, 2)) + c for c in ([0, 0], [30, 0], [0, 30])])
    passes, sums = [], joint_kmeans._sums
    monkeypatch.setattr(joint_kmeans, "_sums", lambda *args: passes.append(1) or sums(*args))
    monkeypatch.setattr(joint_kmeans, "VALUES_PER_TASK", 1200)
    points = table(spark, {0: x}).persist()
    fits = fit_sets(points, {0: 12}, {0: len(x)}, seed=3)
    check({0: x}, {r.point_id: r.label for r in label_sets(points, fits).collect()}, {0: 12})
    points.unpersist()
    assert len(passes) <= 25
