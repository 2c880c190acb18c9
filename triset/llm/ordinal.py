"""Cumulative-link ordinal regression over sparse text features.

Grades are 0..K-1. All thresholds share one weight vector: with the score s = w.x of a text,
P(grade <= k) = sigmoid(threshold_k - s). An L1 penalty keeps only the weights that matter, so the
model that travels to the executors is small whatever the size of the feature space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from triset.llm.batches import binary, slices, texts_of

#: (texts, sorted ids or None for all) -> (row of each feature, feature id, value); a text has each
#: feature once at most, and only features among the given ids are wanted
Features = Callable[[list[bytes], np.ndarray | None], tuple[np.ndarray, np.ndarray, np.ndarray]]


def among(ids: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Which of ``ids`` are in the sorted array ``known``; all of them if that is None."""
    if known is None or not len(known):
        return np.full(ids.shape, known is None)
    return known[np.minimum(np.searchsorted(known, ids), len(known) - 1)] == ids


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    ids: np.ndarray  # sorted feature ids that have a weight
    weights: np.ndarray
    thresholds: np.ndarray  # increasing, one fewer than there are grades

    def tails(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for each of n texts and each threshold k."""
        score = np.zeros(n)
        hit = among(ids, self.ids)
        if hit.any():
            score = np.bincount(rows[hit], self.weights[np.searchsorted(self.ids, ids[hit])] * values[hit], n)
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit(rows: np.ndarray, ids: np.ndarray, values: np.ndarray, grades: np.ndarray, *, penalty: float,
        only_raise: bool = False,
        min_texts: int = 5, steps: int = 200, rate: float = 0.3) -> OrdinalModel:
    """Proximal gradient steps, scaled per weight by past gradients, on the mean log loss plus L1.

    With ``only_raise`` no weight is negative: a feature can raise the grade but never lower it.
    """
    n, top = len(grades), int(grades.max(initial=0))
    if not n or grades.min() == top:  # nothing to tell apart: always that grade
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.full(top, -50.0))
    known, column, texts = np.unique(ids, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(texts >= min_texts)
    place = np.full(len(known), -1)
    place[kept] = np.arange(len(kept))
    column = place[column]
    rows, column, values = rows[column >= 0], column[column >= 0], values[column >= 0]

    share = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    limits = np.log(share / (1 - share))
    weights, past, past_limits = np.zeros(len(kept)), np.full(len(kept), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        score = np.bincount(rows, weights[column] * values, n)
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        slope = (1 - upper - lower) / n
        chance = np.maximum(upper - lower, 1e-12)
        gradient = np.bincount(column, slope[rows] * values, len(kept))
        past += gradient**2
        step = rate / np.sqrt(past)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        if only_raise:
            weights = np.maximum(weights, 0)
        pull = np.bincount(grades, -upper * (1 - upper) / chance, top + 1)[:-1] + np.bincount(grades, lower * (1 - lower) / chance, top + 1)[1:]
        past_limits += (pull / n) ** 2
        limits = np.maximum.accumulate(limits - rate * (pull / n) / np.sqrt(past_limits))
    used = weights != 0
    return OrdinalModel(known[kept][used], weights[used], limits)


def train(docs: DataFrame, grades: DataFrame, features: Features, *, penalty: float, max_rows: int, only_raise: bool = False) -> OrdinalModel:
    """Fit on the graded texts, or on ``max_rows`` of them chosen by a hash of their ids if there are more.

    ``grades`` has doc_id and grade. Rows with a null id or grade are left out; an id that has
    several grades counts with its lowest. Tasks turn texts into features, so only those of at most ``max_rows`` texts
    reach the driver.
    """
    sample = (grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")

    def extracted(batches):
        for batch in slices(batches):
            rows, ids, values = features(texts_of(batch), None)
            order = np.argsort(rows, kind="stable")
            counts = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), binary(ids[order].astype(np.uint64), counts), binary(values[order].astype(np.float32), counts)],
                ["grade", "ids", "values"])

    table = texts.mapInArrow(extracted, "grade int, ids binary, values binary").toArrow()
    ids = [np.frombuffer(x, np.uint64) for x in table["ids"].to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in table["values"].to_pylist()]
    rows = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    flat = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return fit(rows, flat(ids, np.uint64), flat(values, np.float32).astype(float), table["grade"].to_numpy().astype(np.int64), penalty=penalty, only_raise=only_raise)


def graded(docs: DataFrame, model: OrdinalModel, features: Features) -> DataFrame:
    """Every row of ``docs`` with expected_grade and tail_probabilities, P(grade > k) for each k.

    Columns of those names in ``docs`` are replaced. A null text counts as empty.
    """
    docs = docs.drop("expected_grade", "tail_probabilities")
    names = docs.columns

    def scored(batches):
        for batch in slices(batches):
            tails = model.tails(*features(texts_of(batch), model.ids), batch.num_rows)
            lists = pa.ListArray.from_arrays(np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1], pa.array(tails.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails.sum(axis=1)), lists], [*names, "expected_grade", "tail_probabilities"])

    schema = StructType([*docs.schema.fields]).add("expected_grade", DoubleType()).add("tail_probabilities", ArrayType(DoubleType()))
    return docs.mapInArrow(scored, schema)
