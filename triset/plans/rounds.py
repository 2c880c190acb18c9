"""Round jobs: batch sizes, the exact-size random split of the points, and round sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.operators.rounds import plan_rounds, plan_splits, round_key
from triset.plans.common_sql import USABLE_POINTS_SQL
from triset.session import checkpoint_root
from triset.sources import table
from triset.sources.observations import usable_points
from triset.sources.runs import run_settings, valid_runs


def points(spark: SparkSession, tables: str) -> DataFrame:
    return usable_points(table(spark, tables, "observations"))


def batch_size(spark: SparkSession, tables: str) -> DataFrame:
    """n, batch_size and the size of the last round for every run with batch_frac in (0, 1]."""
    n = points(spark, tables).count()
    cfg = table(spark, tables, "run_config").where((F.col("batch_frac") > 0) & (F.col("batch_frac") <= 1))
    size = F.ceil(F.col("batch_frac") * F.lit(n)).cast("bigint")
    return cfg.select(
        "run_id", F.lit(n).cast("bigint").alias("n"), size.alias("batch_size"),
        F.greatest(F.lit(n) - (F.col("rounds") - 1) * size, F.lit(0)).cast("bigint").alias("last_round"),
    )


BATCH_SIZE_SQL = f"""WITH {USABLE_POINTS_SQL},
c AS (SELECT count(*) AS n FROM pts)
SELECT run_id, n, ceil(batch_frac * n)::BIGINT AS batch_size,
       greatest(n - (rounds - 1) * ceil(batch_frac * n), 0)::BIGINT AS last_round
FROM run_config, c WHERE batch_frac > 0 AND batch_frac <= 1"""


def assign_rounds(spark: SparkSession, tables: str, run_id: int = 1) -> DataFrame:
    """point_id, round of every usable point in the run's exact-size random split."""
    settings = run_settings(table(spark, tables, "run_config"), run_id)
    settings.check()
    checkpoint_root(spark)
    pts = points(spark, tables).select("point_id").checkpoint()
    split = plan_rounds(pts, settings.rounds, settings.batch_frac, settings.salt)
    return pts.select("point_id", split.round_column().alias("round"))


ASSIGN_ROUNDS_SQL = f"""WITH {USABLE_POINTS_SQL},
r AS (SELECT point_id, row_number() OVER (ORDER BY md5(salt || point_id::VARCHAR), point_id) AS rk,
             count(*) OVER () AS n, batch_frac, rounds
      FROM pts, run_config WHERE run_id = 1)
SELECT point_id, least(rounds, floor((rk - 1) / ceil(batch_frac * n)) + 1)::INT AS round FROM r"""


def round_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Points in each round 1..rounds of every valid run's split, empty rounds included.

    The boundaries of all runs are located together (one rank search per distinct
    salt), then one pass over the points counts every run's rounds at once.
    """
    runs = valid_runs(table(spark, tables, "run_config"), table(spark, tables, "model_clusters"))
    if not runs:
        return spark.createDataFrame([], "run_id int, round int, points bigint")
    checkpoint_root(spark)
    pts = points(spark, tables).select("point_id").checkpoint()
    n = pts.count()
    splits = plan_splits(pts, [(s.rounds, s.batch_frac, s.salt) for s in runs], n)
    # one hash column per distinct salt, shared by the runs that use it
    salts = {salt: f"_h{i}" for i, salt in enumerate(sorted({s.salt for s in runs}))}
    hashed = pts.select("point_id", *[round_key(salt).alias(col) for salt, col in salts.items()])
    per_run = F.array(*[
        F.struct(F.lit(s.run_id).alias("run_id"), split.round_column(h=salts[s.salt]).alias("round"))
        for s, split in zip(runs, splits)
    ])
    counts = (
        hashed.select(F.explode(per_run).alias("_r"))
        .groupBy(F.col("_r.run_id").alias("run_id"), F.col("_r.round").alias("round"))
        .agg(F.count(F.lit(1)).alias("points"))
    )
    # the grid has one row per (run, round): a few rows per run_config row
    grid = spark.createDataFrame([(s.run_id, r) for s in runs for r in range(1, s.rounds + 1)],
                                 "run_id int, round int")
    return grid.join(F.broadcast(counts), ["run_id", "round"], "left").select(
        "run_id", "round", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")
    )


ROUND_SIZES_SQL = f"""WITH {USABLE_POINTS_SQL},
ok AS (SELECT * FROM run_config WHERE k >= 1 AND rounds >= 1 AND batch_frac > 0 AND batch_frac <= 1
       AND salt IS NOT NULL AND mode IN ('batch', 'resume', 'stream')
       AND (mode = 'batch' OR model_id IN (SELECT model_id FROM model_clusters))),
r AS (SELECT ok.run_id, ok.rounds,
             least(ok.rounds, floor((row_number() OVER (PARTITION BY ok.run_id ORDER BY md5(ok.salt || p.point_id::VARCHAR), p.point_id) - 1)
                   / ceil(ok.batch_frac * count(*) OVER (PARTITION BY ok.run_id))) + 1)::INT AS round
      FROM pts p, ok),
g AS (SELECT run_id, t.round::INT AS round FROM ok, range(1, ok.rounds + 1) t(round))
SELECT g.run_id, g.round, count(r.round) AS points
FROM g LEFT JOIN r ON r.run_id = g.run_id AND r.round = g.round GROUP BY g.run_id, g.round"""
