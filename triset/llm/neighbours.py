"""Nearest neighbours through randomly rotated one-bit codes.

Each vector, less a common centre and scaled to length one, is rotated at random and kept as its
signs, with two correction scalars: its distance to the centre and the inner product of the rotated
vector with its own code. Signs and scalars give an estimate of every query's distance together with
an error bound. Only vectors that the bound can't rule out are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: standard errors that the bounds allow for
BOUND = 2.5
#: vectors and queries that one task compares
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000


def rotation(dimension: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and inner product with the own code, of each vector."""
    away = vectors - centre
    radius = np.linalg.norm(away, axis=1)
    turned = (away / np.where(radius, radius, 1)[:, None]) @ turn.T
    return np.packbits(turned > 0, axis=1), radius, np.where(radius, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]), 1)


def bounds(codes: np.ndarray, radius: np.ndarray, own: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distance of each query (rows) to each coded vector."""
    d = len(centre)
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    away = queries - centre
    length = np.linalg.norm(away, axis=1)
    turned = ((away / np.where(length, length, 1)[:, None]) @ turn.T).astype(np.float32)
    inner = turned @ signs.T / (np.sqrt(d) * own)
    error = BOUND * np.sqrt(np.maximum(1 - own**2, 0)) / (own * np.sqrt(max(d - 1, 1)))
    scale, base = 2 * length[:, None] * radius, length[:, None] ** 2 + radius**2
    return base - scale * (inner + error), base - scale * (inner - error)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, coded: tuple, query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray,
                     turn: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the k nearest vectors of the block for each query, itself left out."""
    found = []
    for start in range(0, len(queries), 64):
        part = queries[start : start + 64]
        low, high = bounds(*coded, part, centre, turn)
        for query, vector, least, most in zip(query_ids[start : start + 64], part, low, high):
            other = ids != query
            # the k-th smallest upper bound: at least k vectors lie within it
            reach = np.partition(most[other], k - 1)[k - 1] if other.sum() > k else np.inf
            near = np.flatnonzero(other & (least <= reach))
            exact = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            if len(near) > k:
                kept = exact <= np.partition(exact, k - 1)[k - 1]
                near, exact = near[kept], exact[kept]
            order = np.lexsort((ids[near], exact))[:k]
            found += [(int(query), int(ids[near[i]]), float(exact[i])) for i in order]
    return found


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that take part in a search.

    Vectors that are null, empty, zero or hold a null, NaN or infinity are left out, and so are null
    ids. Of rows that share a vec_id, the one with the smallest vector counts.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    return rows.select("vec_id", values.alias("vector")).where("vec_id is not null").where(F.coalesce(sound, F.lit(False))).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(rows: DataFrame, is_query, k: int = 10, *, fit_rows: int = 10_000, seed: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest vectors of each query.

    ``is_query`` is a condition on vec_id. Every other vector is a candidate; ties go to the smaller
    vec_id. The centre comes from ``fit_rows`` vectors chosen by a hash of their ids; every vector is
    coded and scanned. Vectors whose length differs from the commonest one take no part. Blocks of vectors
    meet blocks of queries, so no task holds more than one of each.
    """
    rows = usable_vectors(rows)
    by_size = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.sum(F.when(is_query, 1).otherwise(0)).alias("queries"))
    most = by_size.orderBy(F.desc("n"), "d").first()
    d, n, queries = (most.d, most.n, most.queries) if most else (1, 0, 0)
    rows = rows.where(F.size("vector") == d)
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id")).limit(fit_rows).collect()]).reshape(-1, d)
    centre = sample.mean(axis=0) if len(sample) else np.zeros(d)

    vector_blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1
    turn = rotation(d, seed)
    stack = lambda batch, name: batch.column(name).combine_chunks().flatten().to_numpy().reshape(-1, d)

    def coded(batches):
        for batch in batches:
            if batch.num_rows:
                codes, radius, own = encode(batch.column("vector").flatten().to_numpy().reshape(-1, d), centre, turn)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(radius), pa.array(own)],
                                                 [*batch.schema.names, "code", "radius", "own"])

    def compared(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint8).reshape(vectors.num_rows, -1)
            found = nearest_in_block(vectors.column("vec_id").to_numpy(), stack(vectors, "vector"), (codes, vectors.column("radius").to_numpy(), vectors.column("own").to_numpy()),
                                     queries.column("vec_id").to_numpy(), stack(queries, "vector"), centre, turn, k)
        query, vector, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.float64())})

    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = rows.mapInArrow(coded, "vec_id long, vector array<double>, code binary, radius double, own double")
    left = index.withColumn("a", block(vector_blocks)).withColumn("b", every(query_blocks)).groupBy("a", "b")
    right = rows.where(is_query).withColumn("b", block(query_blocks)).withColumn("a", every(vector_blocks)).groupBy("a", "b")
    found = left.cogroup(right).applyInArrow(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose vec_id is divisible by 100."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
