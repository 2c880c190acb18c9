"""Ordinal regression, and the quality and toxicity ratings built on it: held-out accuracy on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from triset.llm.ordinal import fit
from triset.llm.quality import good_documents, rate_quality
from triset.llm.toxicity import rate_toxicity


def test_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (3000, 12))
    score = x @ np.array([2, 1, -2, 0, 0, 0, 0, 0, 0, 0, 0, 0]) + rng.logistic(size=3000) * 0.3
    grades = np.digitize(score, [-0.5, 0.5, 1.5])
    rows, ids = np.nonzero(x)
    model = fit(rows[rows < 2000], ids[rows < 2000].astype(np.uint64), np.ones((rows < 2000).sum()), grades[:2000], penalty=1e-3)
    tails = model.tails(rows[rows >= 2000] - 2000, ids[rows >= 2000].astype(np.uint64), np.ones((rows >= 2000).sum()), 1000)
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(tails, axis=1) <= 0).all()
    assert np.abs(tails.sum(axis=1) - grades[2000:]).mean() < 0.4


def texts(spark, grade_of):
    rng = random.Random(4)
    clean = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    rows = []
    for i in range(900):
        grade, words = i % 3, clean(rng.randrange(20, 200))
        rows.append((i, grade_of(grade, words, rng), grade, -1.0))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, expected_grade double")


def held_out_error(docs, rate):
    ratings = docs.where("doc_id % 4 != 0").select("doc_id", "grade")
    rated = rate(docs, ratings)
    assert rated.count() == 900 and rated.columns == ["doc_id", "text", "grade", "expected_grade", "tail_probabilities"]
    return rated.where("doc_id % 4 = 0").agg(F.avg(F.abs(F.col("expected_grade") - F.col("grade")))).first()[0]


def test_quality_on_held_out_texts(spark):
    def junk(grade, words, rng):  # the lower the grade, the more words carry symbols
        return " ".join(w + "%%" if rng.random() < (2 - grade) / 2 else w for w in words)

    assert held_out_error(texts(spark, junk), rate_quality) < 0.25


def test_toxicity_on_held_out_texts(spark):
    def insult(grade, words, rng):  # invented insults, inflected, one or two kinds by severity
        for word in [[], ["gnarfle"], ["gnarfle", "blorkest"]][grade]:
            words.insert(rng.randrange(len(words)), word[:6] + rng.choice(["", "s", "ing"]) + "!")
        return " ".join(words)

    assert held_out_error(texts(spark, insult), rate_toxicity) < 0.35


def test_odd_texts_and_few_ratings(spark, documents, no_documents, odd_texts):
    none = spark.createDataFrame([], "doc_id long, grade int")
    same = spark.createDataFrame([(3, 1), (10, 1), (None, 0), (17, None), (999, 0)], "doc_id long, grade int")
    for rate in (rate_quality, rate_toxicity):
        assert rate(documents, none).count() == len(odd_texts)
        assert {r.expected_grade for r in rate(documents, same).collect()} == {1.0}
        assert rate(no_documents, same).count() == 0
    assert good_documents(documents, none).count() == len(odd_texts)
