"""Cluster pairs, merges and model versions, for more clusters than the driver takes."""

import numpy as np
import pytest

from triset.functions.distance import MAX_CLUSTERS, pair_distances_numpy, threshold
from triset.operators import pairs
from triset.sources.models import current_model_rows, next_version


def clusters(rng, model, kind, n, width):
    """n clusters of 2 dimensions: centres over a square of ``width``, spreads up to 1, some flat."""
    centre, sd = rng.uniform(0, width, (n, 2)).round(3), rng.uniform(0.1, 1, (n, 2)) * (rng.random((n, 1)) > 0.05)
    size = rng.integers(2, 9, n)
    rows = [(model, kind, int(k), int(m), (c * m).tolist(), ((c**2 + s**2) * m).tolist()) for k, m, c, s in zip(rng.permutation(n), size, centre, sd)]
    return sorted(rows)


def table(spark, rows):
    return spark.createDataFrame(rows, "model_id int, set_kind string, cluster_key int, n long, s array<double>, q array<double>").repartition(8)


def expected(left, right):
    """The nearest other cluster of each one, by all pairs."""
    stats = lambda rows: (np.array([r[4] for r in rows]) / np.array([[r[3]] for r in rows]), np.array([r[5] for r in rows]) / np.array([[r[3]] for r in rows]))
    (c, q), (d, p) = stats(left), stats(right)
    sd, other_sd = np.sqrt(np.maximum(q - c * c, 0)), np.sqrt(np.maximum(p - d * d, 0))
    found = {}
    for lo in range(0, len(left), 500):
        distance = pair_distances_numpy(c[lo : lo + 500], sd[lo : lo + 500], d, other_sd)
        for i, row in enumerate(distance, lo):
            if left is right:
                row[i] = np.inf
            if row.min() < threshold(2):
                found[left[i][2]] = right[int(row.argmin())][2], row.min()
    return found


@pytest.fixture(scope="module")
def many(spark):
    rng = np.random.default_rng(8)
    sides = {m: clusters(rng, m, "CS", 7000 + 100 * m, 900) for m in (1, 2, 3)}
    mains = {m: clusters(rng, m, "DS", 50, 900) for m in (1, 3)}
    rows = [r for part in (*sides.values(), *mains.values()) for r in part]
    assert sum(map(len, sides.values())) > MAX_CLUSTERS
    return sides, mains, table(spark, rows).persist()


def check(got, wanted):
    assert {(r[0], r[1]): r[2] for r in got} == {(m, k): v[0] for m, near in wanted.items() for k, v in near.items()}
    assert all(abs(r[3] - wanted[r[0]][r[1]][1]) < 1e-9 for r in got)


def test_nearest_of_many_clusters(many):
    sides, mains, rows = many
    near = {m: expected(side, side) for m, side in sides.items()}
    got = pairs.close_side_pairs(rows, 2).collect()
    check(got, near)
    side, main = rows.where("set_kind = 'CS'"), rows.where("set_kind = 'DS'")
    check(pairs.nearest_by_blocks(side, main, threshold(2), 2).collect(), {m: expected(sides[m], mains[m]) for m in mains})

    wanted = {(m, k): s for m, close in near.items() for k, s in pairs.resolve_merges([r[2] for r in sides[m]], [(a, b) for a, (b, _) in close.items()]).items()}
    assert {(r.model_id, r.cluster_key): r.survivor for r in pairs.resolve_side_merges(rows, 2).collect()} == wanted
    assert len(set(wanted.values())) < len(wanted)
    rows.unpersist()


def test_chains_of_close_clusters_are_one_group(spark):
    """Each cluster is nearer to the next than to the one before, so that a single chain ties them all."""
    at = np.cumsum([0.0, *(2.8 - 0.01 * np.arange(150))])
    rows = [(1, "CS", int(k), 2, [2 * x, 0.0], [2 * (x * x + 1), 2.0]) for k, x in zip(np.random.default_rng(3).permutation(len(at)), at.tolist())]
    close = pairs.close_side_pairs(table(spark, rows), 2)
    found = pairs.merge_groups(close.select("model_id", "key1", "key2")).collect()
    assert len(found) == len(at) and len({r.root for r in found}) == 1
    wanted = pairs.resolve_merges([r[2] for r in rows], [(r.key1, r.key2) for r in found])
    assert {r.cluster_key: r.survivor for r in pairs.resolve_side_merges(table(spark, rows), 2).collect()} == wanted
    assert pairs.resolve_side_merges(table(spark, rows).limit(0), 2).collect() == []


def test_merged_clusters_do_not_come_back(spark):
    old = spark.createDataFrame([(m, v, kind, key, 3, [1.0], [2.0]) for m, v, kind, key in ((1, 1, "DS", 0), (1, 2, "DS", 0), (1, 1, "CS", 0), (1, 1, "CS", 1), (2, 1, "CS", 0))],
                                "model_id int, version int, set_kind string, cluster_key int, n long, s array<double>, q array<double>")
    for live in ([("DS", 0, 9, [3.0], [9.0]), ("CS", 2, 2, [1.0], [1.0])], [("DS", 0, 11, [4.0], [9.0])]):
        summaries = spark.createDataFrame(live, "set_kind string, cluster_key int, n long, s array<double>, q array<double>")
        old = old.unionByName(next_version(old, 1, summaries).drop("written_at"))
        now = current_model_rows(old)
        assert sorted(map(tuple, now.where("model_id = 1").select("set_kind", "cluster_key", "n", "s", "q").collect())) == sorted(live)
        assert now.where("model_id = 2").count() == 1
