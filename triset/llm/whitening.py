"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components come from Chebyshev-filtered subspace iteration. The covariance is never formed: Spark
applies it to a block of directions in one pass over the centred vectors. A polynomial of such passes
damps the unwanted part of the spectrum, QR and a Rayleigh-Ritz step turn what is left into estimates
of the components, and this repeats until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.session import checkpoint_root

#: vectors are kept as whole multiples of 1 / STEPS, so that counts and sums are exact
STEPS = 256
#: components of vectors that a task takes at least in one pass, as starting it costs as much
VALUES_PER_TASK = 1_000_000
#: passes of one filter, and the greatest factor by which it may raise one direction over another
DEGREE, MOST_GAIN = 8, 1e10
#: residuals, as shares of the largest variance: certified at once below the first; accepted below the second once they stop falling
CERTIFIED, ACCEPTED = 2e-14, 1e-11


@dataclass(frozen=True)
class Whitening:
    n: int  # distinct vectors fitted
    sums: np.ndarray  # their sum in each dimension
    axes: np.ndarray  # one unit component in each column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def stepped_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and x, the floor of STEPS times each component, of every usable row.

    Vectors that are null, empty or hold a null, NaN or infinity are left out, and so are those whose
    length differs from the commonest one. Repeated rows and null ids stay.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & (F.size("v") > 0)
    usable = rows.select("vec_id", values.alias("v")).where(F.coalesce(sound, F.lit(False)))
    sizes = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return usable.where(F.size("v") == (sizes.d if sizes else 0)).select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))


def _stack(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def total(vectors: DataFrame, dimension: int, part: Callable[[np.ndarray], np.ndarray], tasks: int | None = None) -> np.ndarray:
    """The sum of ``part(x)``, a matrix of fixed shape, over all vectors.

    Each task adds up its own vectors, and Spark adds up the tasks row by row, so the driver gets one matrix.
    ``tasks`` is the number of partitions, if known: a single one has the whole sum.
    """
    height, width = part(np.zeros((1, dimension))).shape

    def partial(batches):
        sums = np.zeros((height, width))
        for batch in batches:
            if batch.num_rows:
                sums += part(_stack(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height)), *map(pa.array, np.ascontiguousarray(sums.T))], ["row", *names])

    names = [f"c{i}" for i in range(width)]
    rows = vectors.select("x").mapInArrow(partial, "row long, " + ", ".join(f"{c} double" for c in names))
    if tasks != 1:
        rows = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    table = rows.toPandas().sort_values("row")
    return table[names].to_numpy()


def leading_components(apply: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int, seed: int = 7, most_filters: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit eigenvectors (columns); fewer if its rank is smaller.

    ``apply`` multiplies the covariance with a block of directions.
    """
    block = min(dimension, max(4 * wanted, dimension // 4, 16))
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, block)))[0]
    best = np.inf
    for _ in range(most_filters):
        image = apply(q)
        ritz, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        live = min(wanted, int((ritz > 1e-12 * ritz[0]).sum())) if ritz[0] > 0 else 0
        if not live:
            return ritz[:0], q[:, :0]
        residual = np.linalg.norm(image - q * ritz, axis=0)[:live].max() / ritz[0]
        if residual <= CERTIFIED or best / 2 < residual <= ACCEPTED:
            return ritz[:live], q[:, :live]
        best = min(best, residual)

        # the filter maps variances from 0 to the block's smallest into [-1, 1], where the polynomial stays small
        half = max(ritz[-1], 1e-6 * ritz[live - 1]) / 2
        degree = int(np.clip(np.log(MOST_GAIN) / np.arccosh(max(ritz[0] / half - 1, 1 + 1e-9)), 1, DEGREE))
        before, now = q, image / half - q
        for _ in range(degree - 1):
            before, now = now, 2 * (apply(now) / half - now) - before
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {most_filters} filters: residual {best:.1e}")


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector of ``x`` once; None if there is no vector. Directions without variance have no component."""
    checkpoint_root(vectors.sparkSession)
    stored = vectors.select("x").distinct().checkpoint()
    size = stored.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("d")).first()
    n, d = size.n, size.d
    if not n:
        return None
    tasks = -(-n * d // VALUES_PER_TASK)
    distinct = stored.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = total(distinct, d, lambda x: x.sum(axis=0, keepdims=True), tasks)[0]
        mean = sums / n
        variance = total(distinct, d, lambda x: ((x - mean) ** 2).sum(axis=0, keepdims=True), tasks).sum() / n

        def apply(q: np.ndarray) -> np.ndarray:
            return total(distinct, d, lambda x: (x - mean).T @ ((x - mean) @ q), tasks) / n

        variances, axes = leading_components(apply, d, components)
        error = 0.0
        if len(variances):
            scaled = axes / np.sqrt(variances)
            square = lambda w: w.T @ w
            error = float(np.abs(total(distinct, d, lambda x: square((x - mean) @ scaled), tasks) / n - np.eye(len(variances))).max())
        return Whitening(n, sums, axes, variances, variances / variance if len(variances) else variances, error)
    finally:
        distinct.unpersist()


def _squares(away: np.ndarray, bound: float) -> list[int | None]:
    """The exact sum of squares of each row of whole numbers; None where it doesn't fit a long."""
    if bound < 2**62:
        return (away**2).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in away.tolist()]
    return [s if s < 2**63 else None for s in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened (one value for each component) of every row of ``vectors`` (vec_id, x).

    deviation is the squared distance to the mean times n squared, exactly; null if it is beyond a long.
    """
    mean, scaled, n = model.sums / model.n, model.axes / np.sqrt(model.variances), model.n
    sums = model.sums.astype(np.int64)

    def projected(batches):
        for batch in batches:
            if batch.num_rows:
                x = _stack(batch)
                bound = float(((np.abs(x).astype(float) * n + np.abs(sums)) ** 2).sum(axis=1).max())
                away = n * x - sums if bound < 2**62 else n * x.astype(object) - sums.astype(object)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(_squares(away, bound), pa.int64()), pa.array(list((x - mean) @ scaled))],
                                                 ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(projected, "vec_id long, deviation long, whitened array<double>")


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every usable embedding, one row each, with how well they were fitted."""
    vectors = stepped_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(s)) for s in model.explained])
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
