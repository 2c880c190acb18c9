"""Whitening against a full eigendecomposition."""

import numpy as np

from triset.llm import whitening
from triset.llm.whitening import fit_whitening, leading_components, stepped_vectors, whiten


def expected(x):
    fit = np.unique(x, axis=0)
    away = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(away.T @ away / len(fit))
    return fit, variances[::-1], axes[:, ::-1]


def test_whitened_values(spark):
    rng = np.random.default_rng(4)
    values = (rng.standard_normal((700, 24)) * np.linspace(0.8, 1.2, 24) + 3).astype(np.float32)
    values = np.concatenate([values, values[:50], np.repeat(values[:1], 200, axis=0)])
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(values)], "vec_id long, embedding array<float>, x int").repartition(5)
    vectors = stepped_vectors(rows)
    model = fit_whitening(vectors)
    x = np.floor(256 * values.astype(float)).astype(int)
    fit, variances, axes = expected(x)
    assert model.n == len(fit) == 700 and model.sums.tolist() == fit.sum(axis=0).tolist() and model.identity_error < 1e-12
    np.testing.assert_allclose(model.explained, variances[:4] / variances.sum(), rtol=1e-12)
    wanted = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
    got = sorted(whiten(vectors, model).collect())
    assert [r.vec_id for r in got] == list(range(len(values)))
    assert [r.deviation for r in got] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values = np.array([r.whitened for r in got])
    np.testing.assert_allclose(values * np.sign(values[0] * wanted[0]), wanted, atol=1e-9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = stepped_vectors(df)
    model = fit_whitening(vectors)
    assert model.n == 3 and len(model.variances) == 1 and model.explained.round(12).tolist() == [1.0]
    got = sorted((str(r.vec_id), r.deviation, round(abs(r.whitened[0]), 6)) for r in whiten(vectors, model).collect())
    assert got == [("1", 768**2, 1.224745), ("1", 768**2, 1.224745), ("3", 768**2, 1.224745), ("None", 0, 0.0)]
    assert fit_whitening(stepped_vectors(df.limit(0))) is None
    assert len(fit_whitening(stepped_vectors(df.where("vec_id = 1"))).variances) == 0


def test_deviation_beyond_a_long(spark):
    rows = [(i, [float(2**40 * i), 1.0]) for i in range(3)]
    vectors = stepped_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.deviation for r in whiten(vectors, fit_whitening(vectors)).collect()} == {0: None, 1: 0, 2: None}


def test_components_of_hard_spectra():
    rng = np.random.default_rng(5)
    for spectrum in (np.ones(40), np.geomspace(1e8, 1e-8, 60), np.linspace(1, 1.02, 200), np.r_[5.0, 5.0, 3.0, np.zeros(50)], np.ones(3), np.r_[1.0]):
        turn = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
        matrix = turn * np.sort(spectrum)[::-1] @ turn.T
        values, axes = leading_components(lambda q: matrix @ q, len(spectrum), 4)
        wanted = [v for v in np.sort(spectrum)[::-1][:4] if v > 1e-12 * spectrum.max()]
        np.testing.assert_allclose(values, wanted, rtol=1e-10)
        assert np.abs(matrix @ axes - axes * values).max() <= 1e-11 * spectrum.max()


def test_few_vectors_take_one_task_a_pass(spark, monkeypatch):
    """Also where the session deals out rows to many partitions."""
    rows = spark.createDataFrame([(i, np.random.default_rng(i).standard_normal(6).tolist()) for i in range(90)], "vec_id long, embedding array<double>")
    partitions, total = [], whitening.total
    monkeypatch.setattr(whitening, "total", lambda vectors, *args: partitions.append(vectors.rdd.getNumPartitions()) or total(vectors, *args))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert fit_whitening(stepped_vectors(rows)).n == 90
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(partitions) == {1}
