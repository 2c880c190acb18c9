"""Nearest neighbours against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from triset.llm import neighbours


def vectors(n, d=32, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, d)) + 2 * rng.standard_normal((5, d))[rng.integers(0, 5, n)]).astype(np.float32)


def expected(x, queries, k):
    out = {}
    for q in queries:
        score = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        out[q] = [(i, score[i]) for i in np.lexsort((np.arange(len(x)), score)) if i != q][:k]
    return out


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 700)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 12)
    x = vectors(3000)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(rows, F.col("vec_id") % 100 == 0).collect()
    want = expected(x, range(0, 3000, 100), 10)
    found = {(r.query_id, r.vec_id): r.score for r in got}
    hits = [(q, i) for q, near in want.items() for i, _ in near if (q, i) in found]
    assert len(got) == 300 and len(hits) >= 0.95 * 300
    assert all(abs(found[q, i] - s) < 1e-12 for q, near in want.items() for i, s in near if (q, i) in found)


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (6, None), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]),
            (10, [1.0]), (11, []), (None, [1.0, 1.0]), (100, [2.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 100), (0, 2, 3), (0, 3, 5), (100, 1, 0), (100, 2, 3), (100, 3, 5)]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).collect() == []
