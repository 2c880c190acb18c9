"""Exact-size random rounds, batch sizes, seeded samples and file prefixes.

Rounds: points are ranked by ``md5(salt || point_id)`` (lower-case hex), ties by
point_id, and ``round = least(rounds, floor((rank - 1) / size) + 1)`` with
``size = ceil(batch_frac * n)``. A global ``row_number`` would sort every point
in one task. Instead only the ``rounds - 1`` boundary keys are located, by
counting points per hash prefix and narrowing into the prefix bucket that holds
each boundary rank until it is small enough to rank exactly. Every point's
round is then a comparison with those few literal keys: the points themselves
are never shuffled or sorted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_BUCKET_ROWS = 2_000_000
PREFIX_STEP = 3


def round_key(salt: str, point_id: Column | str = "point_id") -> Column:
    """Lower-case hex md5 of the UTF-8 text salt followed by the decimal point_id."""
    pid = F.col(point_id) if isinstance(point_id, str) else point_id
    return F.md5(F.concat(F.lit(salt), pid.cast("string")))


def batch_size(n: int, batch_frac: float) -> int:
    """Points per round: ceil(batch_frac * n)."""
    return int(math.ceil(batch_frac * n))


def select_ranks(keyed: DataFrame, ranks: list[int], exact_rows: int = EXACT_BUCKET_ROWS,
                 step: int = PREFIX_STEP) -> dict[int, tuple[str, int]]:
    """The (h, point_id) at each 1-based rank of ``keyed`` ordered by (h, point_id).

    ``keyed`` has a 32-character hex column ``h`` and ``point_id``. Each pass
    counts rows per longer hash prefix, restricted to the buckets still holding a
    wanted rank (one small table back to the driver); once a bucket holds at most
    ``exact_rows`` rows it is ranked exactly with a window over that bucket only.
    """
    found: dict[int, tuple[str, int]] = {}
    pending = [(r, "", 0) for r in sorted(set(ranks))]
    level = 0
    while pending:
        nxt = min(32, level + step)
        prefixes = sorted({p for _, p, _ in pending})
        rows = keyed if level == 0 else keyed.where(F.substring("h", 1, level).isin(prefixes))
        counts = dict(
            rows.groupBy(F.substring("h", 1, nxt).alias("b")).count().select("b", "count").collect()
        )
        buckets = sorted(counts)
        still, exact = [], []
        for rank, prefix, before in pending:
            cum = before
            for b in buckets:
                if not b.startswith(prefix):
                    continue
                c = counts[b]
                if cum + c >= rank:
                    if c <= exact_rows or nxt == 32:
                        exact.append((rank, b, rank - cum))
                    else:
                        still.append((rank, b, cum))
                    break
                cum += c
            else:
                raise ValueError(f"rank {rank} is beyond the number of rows")
        if exact:
            wanted = sorted({b for _, b, _ in exact})
            w = Window.partitionBy("b").orderBy("h", "point_id")
            ranked = (
                keyed.select("h", "point_id", F.substring("h", 1, nxt).alias("b"))
                .where(F.col("b").isin(wanted))
                .withColumn("rn", F.row_number().over(w))
            )
            cond = None
            for _, b, local in exact:
                c = (F.col("b") == b) & (F.col("rn") == local)
                cond = c if cond is None else cond | c
            got = {(r["b"], r["rn"]): (r["h"], int(r["point_id"])) for r in ranked.where(cond).collect()}
            for rank, b, local in exact:
                found[rank] = got[(b, local)]
        pending = still
        level = nxt
    return found


@dataclass(frozen=True)
class RoundSplit:
    n: int
    size: int
    rounds: int
    salt: str
    boundaries: tuple[tuple[str, int], ...]

    def round_column(self, point_id: Column | str = "point_id", h: Column | str | None = None) -> Column:
        """round of each point: 1 + the number of boundary keys below its (h, point_id).

        ``h`` may name a column already holding ``round_key(salt, point_id)``, so the
        hash is computed once per row however many boundaries it is compared with.
        """
        pid = F.col(point_id) if isinstance(point_id, str) else point_id
        if h is None:
            h = round_key(self.salt, pid)
        elif isinstance(h, str):
            h = F.col(h)
        r = F.lit(1)
        for bh, bid in self.boundaries:
            above = (h > F.lit(bh)) | ((h == F.lit(bh)) & (pid > F.lit(bid)))
            r = r + above.cast("int")
        return r.cast("int")

    def round_counts(self) -> list[int]:
        """Points per round 1..rounds, from n and size alone."""
        out = []
        for j in range(1, self.rounds + 1):
            left = max(self.n - (j - 1) * self.size, 0)
            out.append(left if j == self.rounds else min(self.size, left))
        return out


def plan_rounds(points: DataFrame, rounds: int, batch_frac: float, salt: str,
                n: int | None = None) -> RoundSplit:
    """Locate the round boundaries of a split (a few small aggregations; no point is shuffled)."""
    return plan_splits(points, [(rounds, batch_frac, salt)], n)[0]


def plan_splits(points: DataFrame, specs: list[tuple[int, float, str]], n: int | None = None) -> list[RoundSplit]:
    """Boundaries of several splits (rounds, batch_frac, salt) of the same points at once.

    Splits that share a salt rank the points by the same key, so all of their
    boundary ranks are located by one search.
    """
    for rounds, batch_frac, salt in specs:
        if rounds < 1 or not (0.0 < batch_frac <= 1.0) or salt is None:
            raise ValueError("invalid round settings")
    wanted: dict[str, set[int]] = {}
    sizes = []
    found: dict[str, dict[int, tuple[str, int]]] = {}
    base = points.select("point_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if n is None:
            n = base.count()
        for rounds, batch_frac, salt in specs:
            size = batch_size(n, batch_frac)
            sizes.append(size)
            wanted.setdefault(salt, set()).update(j * size for j in range(1, rounds) if j * size < n)
        for salt, ranks in wanted.items():
            if not ranks:
                found[salt] = {}
                continue
            keyed = base.select("point_id", round_key(salt).alias("h")).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                found[salt] = select_ranks(keyed, sorted(ranks))
            finally:
                keyed.unpersist()
    finally:
        base.unpersist()
    out = []
    for (rounds, batch_frac, salt), size in zip(specs, sizes):
        ranks = [j * size for j in range(1, rounds) if j * size < n]
        out.append(RoundSplit(n, size, rounds, salt, tuple(found[salt][r] for r in ranks)))
    return out


def assign_rounds(points: DataFrame, rounds: int = 5, batch_frac: float = 0.2, salt: str = "",
                  n: int | None = None) -> DataFrame:
    """Add ``round`` to every point: a random partition into rounds of exact size."""
    split = plan_rounds(points, rounds, batch_frac, salt, n)
    return points.withColumn("round", split.round_column())


def sample_points(points: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each point independently with probability ``fraction``, by a seeded hash of its id.

    The draw depends only on (seed, point_id), so it is the same for any layout and on
    re-execution after a lost task.
    """
    h = F.xxhash64(F.col("point_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return points.where(h.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction))


def first_fraction_per_group(rows: DataFrame, group: str, order: str, fraction: float,
                             block_rows: int = 1 << 20) -> DataFrame:
    """Rows of each group with ``order`` among the first floor(fraction * m) of its m rows.

    ``order`` is a unique non-negative integer inside a group. Rows are counted per
    (group, order block) - one small row per block - to find the block that holds the
    cut, and only that block is ranked exactly; no group is sorted whole in one task.
    """
    blk = F.floor(F.col(order) / F.lit(block_rows))
    counts = rows.groupBy(group, blk.alias("_blk")).agg(F.count(F.lit(1)).alias("_c"))
    wf = Window.partitionBy(group)
    wc = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        counts.withColumn("_m", F.sum("_c").over(wf))
        .withColumn("_before", F.coalesce(F.sum("_c").over(wc), F.lit(0)))
        .withColumn("_t", F.floor(F.col("_m") * F.lit(fraction)))
        .where((F.col("_t") > F.col("_before")) & (F.col("_t") <= F.col("_before") + F.col("_c")))
        .select(group, "_blk", (F.col("_t") - F.col("_before")).alias("_local"))
    )
    wr = Window.partitionBy(group, "_blk").orderBy(order)
    last = (
        rows.select(group, order, blk.alias("_blk"))
        .join(cut, [group, "_blk"])
        .withColumn("_rn", F.row_number().over(wr))
        .where(F.col("_rn") == F.col("_local"))
        .select(group, F.col(order).alias("_last"))
    )
    return rows.join(last, group).where(F.col(order) <= F.col("_last")).drop("_last")
