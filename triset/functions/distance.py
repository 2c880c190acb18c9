"""Scaled (diagonal Mahalanobis) distances between points and cluster summaries.

d(x -> c) = sqrt(sum_i ((x_i - centre_i) / sd_i)^2), +inf when any sd_i is 0.

The cluster side is always a small table (one row per cluster), so it is
collected once and inlined into the plan as literals: scoring a point against
K clusters is then a narrow, code-generated projection with no join and no
shuffle. ``ClusterSet.collect`` refuses tables above ``MAX_CLUSTERS`` rows.
A vectorised numpy kernel with the same arithmetic backs the Arrow
``pandas_udf`` form, for cluster sets too wide to inline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triset import FEATURES

INF = float("inf")
MAX_CLUSTERS = 20_000
NEAREST_TYPE = T.StructType(
    [T.StructField("distance", T.DoubleType()), T.StructField("cluster_key", T.IntegerType())]
)


def threshold(d: int = FEATURES) -> float:
    """Eligibility threshold 2 * sqrt(d); a cluster is eligible when distance < threshold."""
    return 2.0 * math.sqrt(d)


@dataclass(frozen=True)
class ClusterSet:
    """A small, driver-side set of cluster summaries with derived centre and spread."""

    kinds: tuple[str, ...]
    keys: tuple[int, ...]
    n: np.ndarray
    centres: np.ndarray
    sds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.keys)

    @property
    def width(self) -> int:
        return self.centres.shape[1] if self.centres.ndim == 2 else 0

    @staticmethod
    def from_rows(rows, d: int = FEATURES) -> "ClusterSet":
        """Rows with set_kind, cluster_key, n, s, q; sorted by (set_kind, cluster_key)."""
        rows = sorted(rows, key=lambda r: (r["set_kind"], r["cluster_key"]))
        if not rows:
            return ClusterSet((), (), np.zeros(0), np.zeros((0, d)), np.zeros((0, d)))
        n = np.array([float(r["n"]) for r in rows])
        s = np.array([list(r["s"]) for r in rows], dtype=float)
        q = np.array([list(r["q"]) for r in rows], dtype=float)
        c = s / n[:, None]
        sd = np.sqrt(np.maximum(q / n[:, None] - c * c, 0.0))
        return ClusterSet(
            tuple(r["set_kind"] for r in rows),
            tuple(int(r["cluster_key"]) for r in rows),
            n,
            c,
            sd,
        )

    @staticmethod
    def collect(df: DataFrame, d: int = FEATURES, max_clusters: int = MAX_CLUSTERS) -> "ClusterSet":
        """Collect a cluster summary table after checking it is small enough to inline."""
        cols = df.select("set_kind", "cluster_key", "n", "s", "q")
        rows = cols.limit(max_clusters + 1).collect()
        if len(rows) > max_clusters:
            raise ValueError(f"cluster table has more than {max_clusters} rows; refusing to inline it")
        return ClusterSet.from_rows([r.asDict() for r in rows], d)

    def subset(self, kind: str) -> "ClusterSet":
        idx = [i for i, k in enumerate(self.kinds) if k == kind]
        return ClusterSet(
            tuple(self.kinds[i] for i in idx),
            tuple(self.keys[i] for i in idx),
            self.n[idx],
            self.centres[idx] if idx else np.zeros((0, self.width)),
            self.sds[idx] if idx else np.zeros((0, self.width)),
        )

    def flat(self) -> np.ndarray:
        """Clusters with a zero spread in any dimension (never eligible)."""
        return (self.sds == 0.0).any(axis=1) if self.size else np.zeros(0, dtype=bool)


def _items(x: Column, d: int) -> list[Column]:
    # get() is null (not an error) past the end, so a filter reordered below this
    # projection cannot fail on a short array; such rows are never eligible.
    return [F.get(x, i) for i in range(d)]


def _lit(v: float) -> Column:
    return F.lit(float(v))


def distance_to(items: list[Column], centre: np.ndarray, sd: np.ndarray) -> Column:
    """d(x -> cluster) for one literal cluster; +inf when the cluster is flat."""
    if (sd == 0.0).any():
        return F.lit(INF)
    zs = [(v - _lit(c)) / _lit(s) for v, c, s in zip(items, centre, sd)]
    total = zs[0] * zs[0]
    for z in zs[1:]:
        total = total + z * z
    return F.sqrt(total)


def _nearest(cands: list[Column], thr: float) -> Column:
    if not cands:
        return F.lit(None).cast(NEAREST_TYPE)
    best = F.array_min(F.array(*cands)) if len(cands) > 1 else cands[0]
    return F.when(best["distance"] < F.lit(thr), best)


def nearest_cluster(x: Column | str, clusters: ClusterSet, thr: float) -> Column:
    """struct(distance, cluster_key) of the nearest eligible cluster, ties to the lower key; else null."""
    x = F.col(x) if isinstance(x, str) else x
    items = _items(x, clusters.width)
    cands = [
        F.struct(distance_to(items, clusters.centres[j], clusters.sds[j]).alias("distance"),
                 F.lit(clusters.keys[j]).alias("cluster_key"))
        for j in range(clusters.size)
    ]
    return _nearest(cands, thr)


def all_distances(x: Column | str, clusters: ClusterSet) -> Column:
    """array<struct(cluster_key, distance)> to every cluster of the set, in key order."""
    x = F.col(x) if isinstance(x, str) else x
    items = _items(x, clusters.width)
    return F.array(*[
        F.struct(F.lit(clusters.keys[j]).alias("cluster_key"),
                 distance_to(items, clusters.centres[j], clusters.sds[j]).alias("distance"))
        for j in range(clusters.size)
    ])


def candidates(clusters: ClusterSet) -> Column:
    """The cluster set as one literal array<struct(key, centre, sd, flat)> (for array-form scoring)."""
    flat = clusters.flat()
    return F.array(*[
        F.struct(
            F.lit(clusters.keys[j]).alias("key"),
            F.array(*[_lit(v) for v in clusters.centres[j]]).alias("centre"),
            F.array(*[_lit(v) for v in clusters.sds[j]]).alias("sd"),
            F.lit(bool(flat[j])).alias("flat"),
        )
        for j in range(clusters.size)
    ])


def _sum_sq(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t * t)


def distance_to_array(x: Column, cand: Column) -> Column:
    """d(x -> candidate) in array form; +inf for a flat candidate."""
    z = F.zip_with(F.zip_with(x, cand["centre"], lambda u, v: u - v), cand["sd"], lambda a, s: a / s)
    return F.when(cand["flat"], F.lit(INF)).otherwise(F.sqrt(_sum_sq(z)))


def distance_from_array(c: Column, sd: Column, cand: Column) -> Column:
    """d(candidate -> row cluster), scaled by the row's spread; +inf when the row's spread has a 0."""
    z = F.zip_with(F.zip_with(cand["centre"], c, lambda u, v: u - v), sd, lambda a, s: F.try_divide(a, s))
    return F.coalesce(F.sqrt(_sum_sq(z)), F.lit(INF))


def pair_distance_array(c: Column, sd: Column, cand: Column) -> Column:
    """Cluster-cluster distance: the smaller of both scaled directions (+inf never wins over finite)."""
    return F.least(distance_to_array(c, cand), distance_from_array(c, sd, cand))


def nearest_pair(centre: Column, sd: Column, key: Column, clusters: ClusterSet, thr: float,
                 exclude_self: bool) -> Column:
    """struct(distance, cluster_key) of the nearest cluster of the set by pair distance, below thr."""
    if clusters.size == 0:
        return F.lit(None).cast(NEAREST_TYPE)

    def score(cand: Column) -> Column:
        dist = pair_distance_array(centre, sd, cand)
        if exclude_self:
            dist = F.when(key == cand["key"], F.lit(INF)).otherwise(dist)
        return F.struct(dist.alias("distance"), cand["key"].alias("cluster_key"))

    best = F.array_min(F.transform(candidates(clusters), score))
    return F.when(best["distance"] < F.lit(thr), best)


def nearest_cluster_array(x: Column | str, clusters: ClusterSet, thr: float) -> Column:
    """Array-form twin of ``nearest_cluster``: one literal candidate array, size independent of K."""
    x = F.col(x) if isinstance(x, str) else x
    if clusters.size == 0:
        return F.lit(None).cast(NEAREST_TYPE)
    best = F.array_min(F.transform(
        candidates(clusters),
        lambda c: F.struct(distance_to_array(x, c).alias("distance"), c["key"].alias("cluster_key")),
    ))
    return F.when(best["distance"] < F.lit(thr), best)


# ---- numpy kernels (same arithmetic), for the Arrow path and driver-side checks ----

def scaled_distances(x: np.ndarray, centres: np.ndarray, sds: np.ndarray, chunk: int = 4096) -> np.ndarray:
    """n x K matrix of d(x -> cluster); +inf for flat clusters. Scored in row slices to bound memory."""
    n, k = x.shape[0], centres.shape[0]
    out = np.empty((n, k))
    if k == 0:
        return out
    flat = (sds == 0.0).any(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        for lo in range(0, n, chunk):
            z = (x[lo:lo + chunk, None, :] - centres[None, :, :]) / sds[None, :, :]
            out[lo:lo + chunk] = np.sqrt(np.sum(z * z, axis=2))
    out[:, flat] = INF
    return out


def nearest_numpy(x: np.ndarray, clusters: ClusterSet, thr: float) -> tuple[np.ndarray, np.ndarray]:
    """(key or -1, distance or nan) of the nearest eligible cluster; first (lowest key) wins ties."""
    n = x.shape[0]
    if clusters.size == 0:
        return np.full(n, -1), np.full(n, np.nan)
    dist = scaled_distances(x, clusters.centres, clusters.sds)
    idx = np.argmin(dist, axis=1)
    best = dist[np.arange(n), idx]
    ok = best < thr
    keys = np.asarray(clusters.keys)[idx]
    return np.where(ok, keys, -1), np.where(ok, best, np.nan)


def nearest_udf(clusters: ClusterSet, thr: float, chunk: int = 4096):
    """Arrow pandas_udf: array<double> -> struct(distance, cluster_key) of the nearest eligible cluster.

    The closure captures only numpy arrays of the (size-checked) cluster set and uses
    numpy and pandas alone, so executors need nothing of this package. Rows are
    scored in slices so the rows x K x d temporary stays bounded.
    """
    centres, sds = clusters.centres.copy(), clusters.sds.copy()
    keys = np.asarray(clusters.keys, dtype=np.int64)
    flat = (sds == 0.0).any(axis=1) if len(keys) else np.zeros(0, dtype=bool)
    width = clusters.width

    @F.pandas_udf(NEAREST_TYPE)
    def _score(xs: pd.Series) -> pd.DataFrame:
        n = len(xs)
        best_d = np.full(n, np.nan)
        best_k = np.zeros(n, dtype=np.int64)
        if n and len(keys):
            x = np.stack(xs.to_numpy()) if n else np.zeros((0, width))
            step = max(1, min(chunk, 400_000 // centres.size))
            for lo in range(0, n, step):
                with np.errstate(divide="ignore", invalid="ignore"):
                    z = (x[lo:lo + step, None, :] - centres[None, :, :]) / sds[None, :, :]
                    dist = np.sqrt(np.sum(z * z, axis=2))
                dist[:, flat] = np.inf
                dist[np.isnan(dist)] = np.inf
                idx = np.argmin(dist, axis=1)
                best_d[lo:lo + step] = dist[np.arange(len(idx)), idx]
                best_k[lo:lo + step] = keys[idx]
        has = best_d < thr
        return pd.DataFrame({
            "distance": np.where(has, best_d, np.nan),
            "cluster_key": pd.Series(best_k, dtype="Int32").mask(~has),
        })

    return _score


ROUTE_TYPE = T.StructType([
    T.StructField("set_kind", T.StringType()),
    T.StructField("cluster_key", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
])


def route_udf(clusters: ClusterSet, thr: float, chunk: int = 4096):
    """Arrow pandas_udf: array<double> -> struct(set_kind, cluster_key, distance) in one pass.

    'DS' with the nearest eligible main cluster, else 'CS' with the nearest eligible
    side cluster, else 'RS' with nulls; ties go to the lower key (keys are sorted).
    Self-contained like ``nearest_udf``.
    """
    main, side = clusters.subset("DS"), clusters.subset("CS")
    parts = []
    for sub in (main, side):
        sds = sub.sds.copy()
        parts.append((sub.centres.copy(), sds, np.asarray(sub.keys, dtype=np.int64),
                      (sds == 0.0).any(axis=1) if sub.size else np.zeros(0, dtype=bool)))
    width = clusters.width

    def nearest(x, centres, sds, keys, flat):
        n = x.shape[0]
        best_d = np.full(n, np.inf)
        best_k = np.zeros(n, dtype=np.int64)
        if n == 0 or len(keys) == 0:
            return best_d, best_k
        step = max(1, min(chunk, 400_000 // centres.size))
        for lo in range(0, n, step):
            with np.errstate(divide="ignore", invalid="ignore"):
                z = (x[lo:lo + step, None, :] - centres[None, :, :]) / sds[None, :, :]
                dist = np.sqrt(np.sum(z * z, axis=2))
            dist[:, flat] = np.inf
            dist[np.isnan(dist)] = np.inf
            idx = np.argmin(dist, axis=1)
            best_d[lo:lo + step] = dist[np.arange(len(idx)), idx]
            best_k[lo:lo + step] = keys[idx]
        return best_d, best_k

    @F.pandas_udf(ROUTE_TYPE)
    def _route(xs: pd.Series) -> pd.DataFrame:
        n = len(xs)
        x = np.stack(xs.to_numpy()) if n else np.zeros((0, width))
        md, mk = nearest(x, *parts[0])
        cd, ck = nearest(x, *parts[1])
        is_m = md < thr
        is_c = ~is_m & (cd < thr)
        kind = np.where(is_m, "DS", np.where(is_c, "CS", "RS"))
        key = np.where(is_m, mk, ck)
        dist = np.where(is_m, md, np.where(is_c, cd, np.nan))
        return pd.DataFrame({
            "set_kind": kind,
            "cluster_key": pd.Series(key, dtype="Int32").mask(~(is_m | is_c)),
            "distance": dist,
        })

    return _route


def _pair_kernel():
    """The cluster-cluster distance kernel, built inside a function so that it is
    pickled by value into the Arrow UDF: executors need nothing of this package."""

    def pair_distances(c: np.ndarray, sd: np.ndarray, centres: np.ndarray, sds: np.ndarray) -> np.ndarray:
        """m x K matrix of cluster-cluster distances: the smaller of both scaled directions.

        Row cluster (c, sd) -> target scaled by the target's spread, and target -> row
        scaled by the row's spread; a direction through a zero spread is +inf.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            fwd = np.sqrt(np.sum(((c[:, None, :] - centres[None, :, :]) / sds[None, :, :]) ** 2, axis=2))
            bwd = np.sqrt(np.sum(((centres[None, :, :] - c[:, None, :]) / sd[:, None, :]) ** 2, axis=2))
        fwd[:, (sds == 0.0).any(axis=1)] = np.inf
        bwd[(sd == 0.0).any(axis=1), :] = np.inf
        out = np.minimum(fwd, bwd)
        out[np.isnan(out)] = np.inf
        return out

    return pair_distances


pair_distances_numpy = _pair_kernel()


def nearest_pair_udf(targets: dict[int, ClusterSet], thr: float, exclude_self: bool, chunk: int = 1024):
    """Arrow pandas_udf: (model_id, cluster_key, centre, sd) -> struct(distance, cluster_key).

    For each row cluster, the nearest cluster of its own model's target set by pair
    distance, below ``thr`` (ties to the lower key), else null; with
    ``exclude_self`` a cluster never pairs with its own key. ``targets`` maps each
    model to a size-checked cluster set; the closure holds numpy arrays only.
    """
    sets = {
        int(m): (cs.centres.copy(), cs.sds.copy(), np.asarray(cs.keys, dtype=np.int64))
        for m, cs in targets.items()
    }

    @F.pandas_udf(NEAREST_TYPE)
    def _pair(model: pd.Series, key: pd.Series, c: pd.Series, sd: pd.Series) -> pd.DataFrame:
        n = len(key)
        best_d = np.full(n, np.inf)
        best_k = np.zeros(n, dtype=np.int64)
        models = model.to_numpy()
        keys = key.to_numpy().astype(np.int64)
        for m in np.unique(models):
            if int(m) not in sets:
                continue
            centres, sds, tkeys = sets[int(m)]
            if len(tkeys) == 0:
                continue
            rows = np.flatnonzero(models == m)
            for lo in range(0, len(rows), chunk):
                part = rows[lo:lo + chunk]
                dist = pair_distances_numpy(np.stack(c.iloc[part].to_numpy()), np.stack(sd.iloc[part].to_numpy()),
                                            centres, sds)
                if exclude_self:
                    dist[keys[part][:, None] == tkeys[None, :]] = np.inf
                idx = np.argmin(dist, axis=1)
                best_d[part] = dist[np.arange(len(part)), idx]
                best_k[part] = tkeys[idx]
        has = best_d < thr
        return pd.DataFrame({
            "distance": np.where(has, best_d, np.nan),
            "cluster_key": pd.Series(best_k, dtype="Int32").mask(~has),
        })

    return _pair
