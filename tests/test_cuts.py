"""The best cut against trying every one."""

import random

from triset.operators.cuts import best_cuts


def test_equals_trying_every_cut(spark):
    rng = random.Random(6)
    rows = [(key, rng.choice([rng.random(), round(rng.random(), 1), float("inf")]), rng.random() < 0.3) for key in (1, 2, 3) for _ in range(200 * key)]
    rows += [(4, 0.5, False), (4, 0.7, False), (5, float("inf"), True)]
    wanted = {}
    for key in range(1, 6):
        mine = [r[1:] for r in rows if r[0] == key]
        known = sum(k for _, k in mine)
        cuts = []
        for t in {s for s, _ in mine}:
            reported, tp = sum(s >= t for s, _ in mine), sum(s >= t and k for s, k in mine)
            cuts.append((2 * tp / (reported + known), t, reported, tp))
        f1, t, reported, tp = max(cuts)
        wanted[key] = (t, reported, known, tp, f1)
    df = spark.createDataFrame(rows, "model_id int, distance double, outlier boolean").repartition(5)
    assert {r[0]: tuple(r)[1:] for r in best_cuts(df, "model_id", "distance", "outlier").collect()} == wanted
    assert best_cuts(df.limit(0), "model_id", "distance", "outlier").collect() == []
