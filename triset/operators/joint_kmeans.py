"""k-means for many data sets, and several starts of each, with one pass over the points per step.

All fits that haven't converged share a pass: each task assigns its points to the centres of every start
of their data set, and Spark adds up one small row for each data set, start and cluster. A start begins
from points drawn at random and points drawn by their squared distance to those, thinned out to k, and in
large data sets moved to where a part of the points settles.

Late steps move the centres so little that only points near the edge of their cluster change it. One task
takes steps with them alone until they settle, while the other points stay where they are. As long as they are
too many for a task, some are drawn from each cluster and count for all of its. A pass over all points follows each
time, and only such a pass ends a fit.
A cluster that would be empty takes over the point farthest from its own centre, so a fit ends with
exactly min(k, distinct points) clusters, and every point is nearest to the centre of its own.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from triset.functions.summary import sum_arrays_agg

#: centres that one call may hold on the driver and send to each task, over all data sets and starts
MAX_CENTRES = 200_000
#: distances that a task works out at least, as starting it costs as much
DISTANCES_PER_TASK = 8_000_000
#: values (points times features) of a data set and start that one task may hold
VALUES_PER_TASK = 4_000_000
#: how far centres may go before undecided points are looked for again, times their last movement: the first that one task has room for
STEPS_AHEAD = 64, 32, 16, 8, 4, 2, 1, 0.5, 0.25


@dataclass(frozen=True)
class Fit:
    """The clusters of one data set, in order of their smallest point_id."""

    centres: np.ndarray
    sizes: np.ndarray


def _kernels():
    """Helpers for tasks, built here so that they travel with the functions that use them."""

    def nearest(x: np.ndarray, centres: np.ndarray, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centre of each point (the first of equals), the squared distance to it, whether it can change while each
        centre stays within its ``reach`` (without one, always), and a distance that no other centre is within."""
        near, least, undecided, others = np.empty(len(x), np.int64), np.empty(len(x)), np.ones(len(x), bool), np.empty(len(x))
        middle = centres.mean(axis=0)
        c = centres - middle
        half, rounding = (c * c).sum(axis=1) / 2, 8 * (x.shape[1] + 4) * np.finfo(float).eps
        step = max(1, 200_000 // len(centres))
        for lo in range(0, len(x), step):
            part = x[lo : lo + step]
            p, rows = part - middle, np.arange(len(part))
            size = (p * p).sum(axis=1)
            scores = half - p @ c.T  # half the squared distance, less a constant of the point
            best = scores.argmin(axis=1)
            first = scores[rows, best]
            scores[rows, best] = np.inf
            error = rounding * (size + 2 * half.max())
            second = scores.min(axis=1)
            close = np.flatnonzero(~(second > first + error))
            others[lo : lo + step] = np.sqrt(np.maximum(2 * (second - 2 * error) + size, 0))
            if len(centres) > 1 and len(close):  # too close to tell by the product
                scores[close, best[close]] = first[close]
                squares = np.zeros((len(close), len(centres)))
                for values, column in zip(part[close].T, centres.T):
                    squares += (values[:, None] - column) ** 2
                best[close] = squares.argmin(axis=1)
                scores[close, best[close]] = np.inf
            own = np.zeros(len(part))
            for values, column in zip(part.T, centres[best].T):
                own += (values - column) ** 2
            near[lo : lo + step], least[lo : lo + step] = best, own
            if reach is not None:
                far = np.sqrt(own) + reach[best]
                scores -= far[:, None] * reach
                scores -= reach**2 / 2
                undecided[lo : lo + step] = ~(scores.min(axis=1) > (far**2 - size) / 2 + error + rounding * (far + reach.max()) ** 2)
        return near, least, undecided, others

    def by_set(batches, sets):
        """(data set, ids, features) of each block that belongs to one of ``sets``."""
        for batch in batches:
            for g, ids, x in zip(*(batch.column(name) for name in ("data_set", "ids", "x"))):
                if g.as_py() in sets:
                    ids = np.frombuffer(ids.as_buffer(), np.int64)
                    yield g.as_py(), ids, np.frombuffer(x.as_buffer()).reshape(len(ids), -1)

    def in_order(ids: list, x: list) -> np.ndarray:
        """The features of all points in these blocks, by point_id."""
        ids = np.frombuffer(b"".join(ids), np.int64)
        x = np.frombuffer(b"".join(x)).reshape(len(ids), -1)
        return x[np.lexsort((*x.T[::-1], ids))]

    def uniform(ids: np.ndarray, seed: int) -> np.ndarray:
        """A number from 0 to 1 for each point, which depends on its id and the seed alone, so a task that runs again draws the same."""
        h = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h / 2.0**64

    def settle(x: np.ndarray, centres: np.ndarray, n: np.ndarray | None, s: np.ndarray | None, tol: float, max_iter: int,
               stand_for: np.ndarray | None = None) -> np.ndarray:
        """Centres after k-means steps that move only the points ``x`` between clusters; without ``n`` and ``s`` they are all points.

        ``n`` and ``s`` are the sizes and sums of all clusters around ``centres``. The other points stay in
        their cluster, so that no step raises the sum of squared distances. Points drawn from more have the weight
        of all: those of each cluster stand for as many as ``stand_for`` says.
        """
        near, least, _, others = nearest(x, centres)
        own = np.sqrt(least)
        if n is None:
            n, s = np.bincount(near, minlength=len(centres)), np.stack([np.bincount(near, column, len(centres)) for column in x.T], axis=1)
        weight = np.ones(len(x)) if stand_for is None else (stand_for / np.maximum(np.bincount(near, minlength=len(centres)), 1))[near]
        size, total = n.astype(float), s.copy()
        of_own, sure = np.empty(len(x)), np.empty(len(x), bool)  # used again in each step, as fresh memory costs more than the sums
        for step in range(max_iter):
            moved = total / np.maximum(size, 1)[:, None]
            empty = np.flatnonzero(size < 0.5)
            if len(empty):
                least = ((x - centres[near]) ** 2).sum(axis=1)
                order = np.argsort(least, kind="stable")[::-1]
                far = order[np.sort(np.unique(near[order], return_index=True)[1])]  # the farthest point of each cluster
                far = far[least[far] > 0][: len(empty)]
                moved[empty] = centres[empty]
                moved[empty[: len(far)]] = x[far]
            shift = np.sqrt(((moved - centres) ** 2).sum(axis=1))
            centres = moved
            if shift.max() <= tol:
                break
            # a point needs a new look only once its own centre may be farther than another; how far a centre went counts for clusters
            # near it, while the others keep away by the distance between the centres
            own += np.take(shift, near, out=of_own, mode="clip")
            if step % 16 == 0:  # only tells which centres count as near
                usual = np.bincount(near, own, len(centres)) / np.maximum(np.bincount(near, minlength=len(centres)), 1)
            went, gap = np.zeros(len(centres)), np.full(len(centres), np.inf)
            for c, centre in enumerate(centres):
                apart = np.sqrt(((centres - centre) ** 2).sum(axis=1))
                apart[c] = np.inf
                remote = apart > 4 * usual[c]
                went[c], gap[c] = np.where(remote, 0, shift).max(), np.where(remote, apart, np.inf).min()
            others -= np.take(went, near, out=of_own, mode="clip")
            np.take(gap, near, out=of_own, mode="clip")
            of_own -= own
            np.minimum(others, of_own, out=others)
            unsure = np.flatnonzero(np.logical_not(np.less(own, others, out=sure), out=sure))
            own[unsure] = np.sqrt(((x[unsure] - centres[near[unsure]]) ** 2).sum(axis=1))
            unsure = unsure[~(own[unsure] < others[unsure])]
            before = near[unsure]
            near[unsure], least, _, others[unsure] = nearest(x[unsure], centres)
            own[unsure] = np.sqrt(least)
            changed = near[unsure] != before
            gone = unsure[changed]
            for clusters, sign in ((before[changed], -1), (near[gone], 1)):
                size += sign * np.bincount(clusters, weight[gone], len(centres))
                np.add.at(total, clusters, sign * weight[gone, None] * x[gone])
        return centres

    return nearest, by_set, in_order, uniform, settle


def _blocks(points: DataFrame) -> DataFrame:
    """data_set, ids and x: the points in blocks of raw numbers, which reach a task much faster than one row for each point."""
    def packed(batches):
        for batch in batches:
            if batch.num_rows:
                number, ids = batch.column("data_set").to_numpy(), batch.column("point_id").to_numpy()
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                for g in np.unique(number):
                    yield pa.RecordBatch.from_pydict({"data_set": [int(g)], "ids": [ids[number == g].tobytes()], "x": [x[number == g].tobytes()]})

    return points.select("data_set", F.col("point_id").cast("long"), F.col("x").cast("array<double>")).mapInArrow(packed, "data_set long, ids binary, x binary")


def _sums(points: DataFrame, sets: dict[int, dict[int, np.ndarray]], sizes: dict[int, int], reach: dict[tuple[int, int], np.ndarray] | None = None) -> dict[tuple[int, int], list]:
    """For each data set and start, its clusters that have points: rows with n, s, cost, first (point_id), far (distance, x) and
    undecided, the number of points that may change their cluster while each centre stays within its ``reach``."""
    nearest, by_set, *_ = _kernels()
    reach = reach or {}
    d = next(iter(next(iter(sets.values())).values())).shape[1]
    tasks = -(-sum(sizes[g] * sum(map(len, starts.values())) for g, starts in sets.items()) // DISTANCES_PER_TASK)

    def partial(batches):
        found = {}
        for g, ids, x in by_set(batches, sets):
            for start, centres in sets[g].items():
                k = len(centres)
                near, squares, undecided, _ = nearest(x, centres, reach.get((g, start)))
                order = np.argsort(squares, kind="stable")
                far, first = np.zeros(k, np.int64), np.full(k, np.iinfo(np.int64).max)
                far[near[order]] = order  # the last one written is the farthest
                np.minimum.at(first, near, ids)
                n = np.bincount(near, minlength=k)
                total = np.stack([np.bincount(near, column, k) for column in x.T], axis=1)
                new = n, total, np.bincount(near, squares, k), first, np.where(n > 0, squares[far], -1.0), x[far], np.bincount(near, undecided, k)
                if old := found.get((g, start)):
                    farther = new[4] > old[4]
                    new = (old[0] + n, old[1] + total, old[2] + new[2], np.minimum(old[3], first), np.where(farther, new[4], old[4]),
                           np.where(farther[:, None], new[5], old[5]), old[6] + new[6])
                found[g, start] = new
        rows = [(g, start, c, int(n[c]), s[c].tolist(), float(cost[c]), int(first[c]), float(away[c]), far[c].tolist(), int(close[c]))
                for (g, start), (n, s, cost, first, away, far, close) in found.items() for c in np.flatnonzero(n).tolist()]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("data_set", "start", "cluster", "n", "s", "cost", "first", "away", "far", "undecided"), map(list, zip(*rows)))))

    parts = points.coalesce(tasks).mapInArrow(
        partial, "data_set long, start long, cluster long, n long, s array<double>, cost double, first long, away double, far array<double>, undecided long")
    parts = parts.withColumn("far", F.struct("away", "far")).drop("away")
    whole = parts if tasks == 1 else parts.groupBy("data_set", "start", "cluster").agg(
        F.sum("n").alias("n"), sum_arrays_agg("s", d).alias("s"), F.sum("cost").alias("cost"), F.min("first").alias("first"), F.max("far").alias("far"),
        F.sum("undecided").alias("undecided"))
    out: dict[tuple[int, int], list] = {(g, s): [] for g in sets for s in sets[g]}
    for row in sorted(whole.collect()):
        out[row.data_set, row.start].append(row)
    return out


def _draw(points: DataFrame, sets: dict[int, dict[int, np.ndarray | None]], rates: dict[tuple[int, int], float], seed: int) -> DataFrame:
    """data_set, start, ids and x: blocks of the points of each data set and start, each drawn with the chance rate * squared distance to the centres there are (1 if there are none)."""
    nearest, by_set, _, uniform, _ = _kernels()

    def draw(batches):
        for g, ids, x in by_set(batches, sets):
            for start, centres in sets[g].items():
                squares = np.ones(len(x)) if centres is None else nearest(x, centres)[1]
                hit = np.flatnonzero(uniform(ids, seed * 1000003 + start) < rates[g, start] * squares)
                if len(hit):
                    yield pa.RecordBatch.from_pydict({"data_set": [g], "start": [start], "ids": [ids[hit].tobytes()], "x": [x[hit].tobytes()]})

    return points.mapInArrow(draw, "data_set long, start long, ids binary, x binary")


def _drawn(points: DataFrame, sets: dict[int, dict[int, np.ndarray | None]], rates: dict[tuple[int, int], float], seed: int) -> dict[tuple[int, int], np.ndarray]:
    """The points of ``_draw`` by data set and start."""
    drawn: dict[tuple[int, int], list] = {key: [] for key in rates}
    for row in _draw(points, sets, rates, seed).collect():
        drawn[row.data_set, row.start].append((row.ids, row.x))
    return {key: _kernels()[2](*zip(*blocks)) if blocks else np.empty(0) for key, blocks in drawn.items()}


def _chances(undecided: np.ndarray, most: int) -> np.ndarray:
    """The chance to draw an undecided point of each cluster, for ``most`` points in all: as many from each cluster, or all that it has."""
    ordered = np.sort(undecided)
    even = (most - np.cumsum(ordered) + ordered) / np.arange(len(ordered), 0, -1)
    cut = even[ordered > even]
    return np.minimum(1.0, cut[0] / np.maximum(undecided, 1)) if len(cut) else np.ones(len(undecided))


def _undecided(points: DataFrame, sets: dict[int, dict[int, np.ndarray]], reach: dict[tuple[int, int], np.ndarray | None],
               chances: dict[tuple[int, int], np.ndarray], seed: int) -> DataFrame:
    """data_set, start, ids and x: blocks of the points that may change their cluster while each centre stays within its ``reach``,
    drawn with the chance of their cluster."""
    nearest, by_set, _, uniform, _ = _kernels()

    def close(batches):
        for g, ids, x in by_set(batches, sets):
            for start, centres in sets[g].items():
                near, _, undecided, _ = nearest(x, centres, reach[g, start])
                hit = np.flatnonzero(undecided & (uniform(ids, seed * 1000003 + start) < chances[g, start][near]))
                if len(hit):
                    yield pa.RecordBatch.from_pydict({"data_set": [g], "start": [start], "ids": [ids[hit].tobytes()], "x": [x[hit].tobytes()]})

    return points.mapInArrow(close, "data_set long, start long, ids binary, x binary")


def _settled(points: DataFrame, fits: dict[tuple[int, int], tuple], tol: float, max_iter: int) -> dict[tuple[int, int], np.ndarray]:
    """The centres that the points of each data set and start lead to, each worked out in one task. ``fits`` has centres, n, s and
    how many points of each cluster they stand for."""
    _, _, in_order, _, settle = _kernels()

    def one(key, table):
        g, start = (k.as_py() for k in key)
        x = in_order(*([block.as_buffer() for block in table.column(name)] for name in ("ids", "x")))
        centres, n, s, stand_for = fits[g, start]
        return pa.table({"data_set": [g], "start": [start], "centres": [settle(x, centres, n, s, tol, max_iter, stand_for).tolist()]})

    rows = points.groupBy("data_set", "start").applyInArrow(one, "data_set long, start long, centres array<array<double>>").collect()
    return {(r.data_set, r.start): np.array(r.centres) for r in rows}


def _thinned(x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """At most k of the weighted points, each chosen by its weight and squared distance to those before, then moved by a few k-means steps."""
    chosen = [int(rng.choice(len(x), p=weights / weights.sum()))]
    squares = ((x - x[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k and (pull := squares * weights).sum() > 0:
        chosen.append(int(rng.choice(len(x), p=pull / pull.sum())))
        squares = np.minimum(squares, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    centres = x[chosen]
    for _ in range(10):
        near = _kernels()[0](x, centres)[0]
        total = np.bincount(near, weights, len(centres))
        moved = np.stack([np.bincount(near, column * weights, len(centres)) for column in x.T], axis=1) / np.where(total, total, 1)[:, None]
        centres = np.where(total[:, None] > 0, moved, centres)
    return centres


def _by_data_set(flat: dict[tuple[int, int], np.ndarray]) -> dict[int, dict[int, np.ndarray]]:
    found: dict[int, dict[int, np.ndarray]] = {}
    for (g, start), x in flat.items():
        found.setdefault(g, {})[start] = x
    return found


def fit_sets(points: DataFrame, wanted: dict[int, int], sizes: dict[int, int], seed: int, starts: int = 1, max_iter: int = 1000,
             tol: float = 1e-6) -> dict[int, Fit]:
    """The best of ``starts`` k-means fits of each data set: the one with the least sum of squared distances.

    ``points`` has data_set, point_id and x, all of one width. ``wanted`` gives the k of each data set, ``sizes`` its number of points. Data sets without points have no fit.
    """
    sizes = {g: n for g, n in sizes.items() if n and wanted.get(g, 0) > 0}
    if sum(2 * wanted[g] + 20 for g in sizes) * starts * 2 > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres; fit fewer data sets at a time")
    if not sizes:
        return {}
    blocks = _blocks(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_blocks(blocks, points, wanted, sizes, seed, starts, max_iter, tol)
    finally:
        blocks.unpersist()


def _fit_blocks(blocks: DataFrame, points: DataFrame, wanted: dict[int, int], sizes: dict[int, int], seed: int, starts: int, max_iter: int, tol: float) -> dict[int, Fit]:
    keys = [(g, start) for g in sizes for start in range(starts)]
    few = {g: 2 * wanted[g] + 20 for g in sizes}
    seeds = _drawn(blocks, {g: dict.fromkeys(range(starts)) for g in sizes}, {(g, s): few[g] / sizes[g] for g, s in keys}, seed)
    for key in keys:  # hardly ever: a draw that hit nothing starts where another did
        if not len(seeds[key]):
            seeds[key] = next((x for (g, _), x in seeds.items() if g == key[0] and len(x)), seeds[key])
    if missing := [g for g, s in keys if s == 0 and not len(seeds[g, 0])]:
        first = points.where(F.col("data_set").isin(missing)).groupBy("data_set").agg(F.min_by("x", "point_id").alias("x")).collect()
        seeds |= {(r.data_set, s): np.array([r.x]) for r in first for s in range(starts)}
    d = seeds[keys[0]].shape[1]

    costs = {key: sum(r.cost for r in rows) for key, rows in _sums(blocks, _by_data_set(seeds), sizes).items()}
    more = _drawn(blocks, _by_data_set(seeds), {(g, s): few[g] / costs[g, s] if costs[g, s] else 0.0 for g, s in keys}, seed + 1)
    seeds = {key: np.concatenate([x, more[key].reshape(-1, d)]) for key, x in seeds.items()}
    centres = {}
    for (g, s), rows in _sums(blocks, _by_data_set(seeds), sizes).items():
        x = seeds[g, s][[r.cluster for r in rows]]
        centres[g, s] = _thinned(x, np.array([r.n for r in rows], float), wanted[g], np.random.default_rng([abs(seed), g, s]))

    held = dict.fromkeys(sizes, max(1, VALUES_PER_TASK // d))
    if large := {key: x for key, x in centres.items() if sizes[key[0]] > held[key[0]]}:
        part = _draw(blocks, {g: dict.fromkeys(s) for g, s in _by_data_set(large).items()}, {(g, s): held[g] / 2 / sizes[g] for g, s in large}, seed + 2)
        centres |= _settled(part, {key: (x, None, None, None) for key, x in large.items()}, tol, max_iter)

    done: dict[tuple[int, int], tuple] = {}
    reach: dict[tuple[int, int], np.ndarray] = {}
    ahead = dict.fromkeys(centres, 1.0)
    for step in range(max_iter):
        unfinished = blocks.where(F.col("data_set").isin([*{g for g, _ in centres}]))
        ready = {}
        for key, rows in _sums(unfinished, _by_data_set(centres), sizes, reach).items():
            live, n, s = [r.cluster for r in rows], np.array([r.n for r in rows]), np.array([r.s for r in rows])
            used, moved = centres[key][live], s / n[:, None]
            shift = np.sqrt(((moved - used) ** 2).sum(axis=1))
            far = sorted((r.far for r in rows if r.far.away > 0), reverse=True)[: wanted[key[0]] - len(rows)]
            if far:
                centres[key] = np.concatenate([moved, [f.far for f in far]])
                reach.pop(key, None)
            elif shift.max() > tol and step < max_iter - 1:
                undecided = np.array([r.undecided for r in rows])
                ready[key] = (used, n, s, undecided), reach[key][live] if key in reach else None
                if key in reach:
                    ahead[key] *= 0.5 if undecided.sum() > held[key[0]] else 0
            else:
                if step == max_iter - 1:
                    warnings.warn(f"k-means with k={wanted[key[0]]} stopped at {max_iter} steps before it converged")
                del centres[key]
                order = np.argsort([r.first for r in rows])
                done[key] = sum(r.cost for r in rows), key[1], Fit(used[order], n[order])
        if not centres:
            break
        if ready:
            close = _undecided(unfinished, _by_data_set({key: fit[0] for key, (fit, _) in ready.items()}), {key: near for key, (_, near) in ready.items()},
                               {key: _chances(fit[3], held[key[0]]) for key, (fit, _) in ready.items()}, seed + 3 + step)
            for key, x in _settled(close, {key: fit for key, (fit, _) in ready.items()}, tol, max_iter).items():
                (used, n, _, undecided), before = ready[key]
                went = np.maximum(np.sqrt(((x - used) ** 2).sum(axis=1)), max(tol, 1e-12))
                if before is None:
                    reach[key] = went
                else:  # the number of undecided points grows with the reach; as long as centres go far, drawn ones will do
                    near = np.maximum(went, before / 8)
                    fitting = (a * near for a in STEPS_AHEAD if np.minimum(n, undecided * a * near / before).sum() < 0.8 * held[key[0]])
                    reach[key] = np.maximum(next(fitting, before / 2), ahead[key] * went)
                centres[key] = x
    return {g: min((done[g, s] for s in range(starts)), key=lambda found: found[:2])[2] for g in sizes}


def label_sets(points: DataFrame, fits: dict[int, Fit], names: dict[int, np.ndarray] | None = None) -> DataFrame:
    """``points`` (data_set, point_id, x and others) with label, the number of the nearest cluster of its data set.

    ``names`` gives other labels than 0, 1, ... for the clusters of each data set. Without a fit the label is -1.
    """
    nearest = _kernels()[0]
    centres = {g: (fit.centres, names[g] if names else np.arange(len(fit.centres))) for g, fit in fits.items()}
    columns = points.columns

    def labelled(batches):
        for batch in batches:
            if batch.num_rows:
                number = batch.column("data_set").to_numpy()
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                label = np.full(batch.num_rows, -1, np.int32)
                for g in np.unique(number).tolist():
                    if g in centres:
                        label[number == g] = centres[g][1][nearest(x[number == g], centres[g][0])[0]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(label)], [*columns, "label"])

    return points.mapInArrow(labelled, StructType([*points.schema.fields]).add("label", IntegerType()))
