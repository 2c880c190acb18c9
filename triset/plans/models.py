"""Saved-model jobs: current state, statistics, validation, side-cluster merges and the fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.operators import pairs
from triset.operators.summaries import add_summaries
from triset.plans.common_sql import CURRENT_MODEL_SQL
from triset.sources import table
from triset.sources.models import (
    cluster_stats as _stats,
    current_model_rows,
    current_model_state as _state,
    validate_model_state as _validate_model,
)
from triset.sources.runs import validate_run_config as _validate_config


def models(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "model_clusters")


def current_model_state(spark: SparkSession, tables: str) -> DataFrame:
    """Current summary per cluster of each saved model, with centre and spread."""
    return _state(models(spark, tables))


CURRENT_MODEL_STATE_SQL = f"WITH {CURRENT_MODEL_SQL}\nSELECT * FROM mc"


def cluster_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Centre, spread and flat-dimension count of every current cluster."""
    return _stats(models(spark, tables))


CLUSTER_STATS_SQL = f"""WITH {CURRENT_MODEL_SQL}
SELECT model_id, set_kind, cluster_key, n, centre, sd, len(list_filter(sd, lambda v: v = 0))::INT AS flat_dims FROM mc"""


def validate_model_state(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Current clusters that break a summary rule, with the first rule broken."""
    return _validate_model(models(spark, tables), d)


VALIDATE_MODEL_STATE_SQL = """
WITH mc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, set_kind, cluster_key
                                                       ORDER BY version DESC) AS rn FROM model_clusters) WHERE rn = 1),
v AS (SELECT *, list_transform(range(1, len(s) + 1), lambda i: q[i] / n - (s[i] / n) * (s[i] / n)) AS var FROM mc),
r AS (SELECT model_id, set_kind, cluster_key,
        CASE WHEN len(s) <> 10 OR len(q) <> 10 THEN 'width'
             WHEN n < 1 OR (set_kind = 'CS' AND n < 2) THEN 'count'
             WHEN len(list_filter(var, lambda u: u < -1e-6)) > 0 THEN 'negative_variance'
             WHEN len(list_filter(var, lambda u: u > 1e-12)) = 0 THEN 'flat' END AS rule
      FROM v)
SELECT * FROM r WHERE rule IS NOT NULL"""


def validate_run_config(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each run's settings may start, with the first failing rule."""
    return _validate_config(table(spark, tables, "run_config"), models(spark, tables))


VALIDATE_RUN_CONFIG_SQL = """
WITH r AS (
  SELECT run_id,
    CASE WHEN k < 1 THEN 'k' WHEN rounds < 1 THEN 'rounds'
         WHEN batch_frac <= 0 OR batch_frac > 1 THEN 'batch_frac'
         WHEN salt IS NULL THEN 'salt'
         WHEN mode IN ('resume', 'stream')
              AND (model_id IS NULL OR model_id NOT IN (SELECT model_id FROM model_clusters)) THEN 'model'
         WHEN mode IS NULL OR mode NOT IN ('batch', 'resume', 'stream') THEN 'mode' END AS reason
  FROM run_config)
SELECT run_id, reason IS NULL AS valid, reason FROM r"""


def current_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return current_model_rows(models(spark, tables))


def side_pair_distances(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Distance between every pair of current side clusters of each model."""
    return pairs.side_pair_distances(current_clusters(spark, tables), d)


# d(u -> v) and the pair distance between current clusters of one model.
PAIR_SQL = CURRENT_MODEL_SQL + """,
dir AS (
  SELECT a.model_id, a.set_kind AS kind_a, a.cluster_key AS key_a, b.set_kind AS kind_b, b.cluster_key AS key_b,
    CASE WHEN len(list_filter(b.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
         ELSE sqrt(list_sum(list_transform(range(1, 11),
              lambda i: ((a.centre[i] - b.centre[i]) / b.sd[i]) * ((a.centre[i] - b.centre[i]) / b.sd[i])))) END AS d
  FROM mc a JOIN mc b ON a.model_id = b.model_id),
pair AS (
  SELECT x.model_id, x.kind_a, x.key_a, x.kind_b, x.key_b, least(x.d, y.d) AS distance
  FROM dir x JOIN dir y ON y.model_id = x.model_id AND y.kind_a = x.kind_b AND y.key_a = x.key_b
                        AND y.kind_b = x.kind_a AND y.key_b = x.key_a)"""

SIDE_PAIR_DISTANCES_SQL = f"""WITH {PAIR_SQL}
SELECT model_id, key_a, key_b, distance FROM pair WHERE kind_a = 'CS' AND kind_b = 'CS' AND key_a < key_b"""


def close_side_pairs(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Each side cluster's nearest other side cluster closer than the threshold."""
    return pairs.close_side_pairs(current_clusters(spark, tables), d)


CLOSE_SIDE_PAIRS_SQL = f"""WITH {PAIR_SQL}
SELECT model_id, key_a AS key1, key_b AS key2, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, key_a ORDER BY distance, key_b) AS rn
  FROM pair WHERE kind_a = 'CS' AND kind_b = 'CS' AND key_a <> key_b AND distance < 2 * sqrt(10))
WHERE rn = 1"""


def side_to_main_nearest(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Each side cluster's nearest main cluster closer than the threshold."""
    return pairs.side_to_main_nearest(current_clusters(spark, tables), d)


SIDE_TO_MAIN_NEAREST_SQL = f"""WITH {PAIR_SQL}
SELECT model_id, key_a AS side_key, key_b AS main_key, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, key_a ORDER BY distance, key_b) AS rn
  FROM pair WHERE kind_a = 'CS' AND kind_b = 'DS' AND distance < 2 * sqrt(10))
WHERE rn = 1"""


def model_drift(spark: SparkSession, tables: str, old_model: int = 1, new_model: int = 2,
                d: int = FEATURES) -> DataFrame:
    """How far each main cluster of a newer saved model lies from the nearest main cluster of an older one.

    Used to decide whether a saved state is still fit to resume from: a cluster
    with no older cluster within the threshold is marked stale.
    """
    return pairs.model_drift(current_clusters(spark, tables), old_model, new_model, d)


MODEL_DRIFT_SQL = "WITH " + CURRENT_MODEL_SQL + """,
nw AS (SELECT * FROM mc WHERE model_id = 2 AND set_kind = 'DS'),
od AS (SELECT * FROM mc WHERE model_id = 1 AND set_kind = 'DS'),
dir AS (
  SELECT a.cluster_key AS key_new, b.cluster_key AS key_old, b.n AS old_n,
    least(
      CASE WHEN len(list_filter(b.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
           ELSE sqrt(list_sum(list_transform(range(1, 11),
                lambda i: ((a.centre[i] - b.centre[i]) / b.sd[i]) * ((a.centre[i] - b.centre[i]) / b.sd[i])))) END,
      CASE WHEN len(list_filter(a.sd, lambda v: v = 0)) > 0 THEN 'inf'::DOUBLE
           ELSE sqrt(list_sum(list_transform(range(1, 11),
                lambda i: ((b.centre[i] - a.centre[i]) / a.sd[i]) * ((b.centre[i] - a.centre[i]) / a.sd[i])))) END
    ) AS distance,
    sqrt(list_sum(list_transform(range(1, 11), lambda i: (a.centre[i] - b.centre[i]) * (a.centre[i] - b.centre[i]))))
      AS centre_shift
  FROM nw a, od b),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY key_new ORDER BY distance, key_old) AS rn
  FROM dir WHERE distance < 'inf'::DOUBLE) WHERE rn = 1)
SELECT nw.cluster_key, best.key_old AS old_key, best.distance, best.centre_shift, nw.n, best.old_n,
       best.key_old IS NULL OR best.distance >= 2 * sqrt(10) AS stale
FROM nw LEFT JOIN best ON best.key_new = nw.cluster_key"""


def resolve_side_merges(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Survivor of every current side cluster after greedy merges in key order."""
    return pairs.resolve_side_merges(current_clusters(spark, tables), d)


def merge_side_clusters(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Side-cluster summaries after the greedy merges: sums per surviving key."""
    cur = current_clusters(spark, tables).where(F.col("set_kind") == "CS")
    surv = pairs.resolve_side_merges(cur, d)
    mapped = cur.join(surv, ["model_id", "cluster_key"]).select(
        "model_id", F.col("survivor").alias("cluster_key"), "n", "s", "q"
    )
    return add_summaries(mapped, ["model_id", "cluster_key"], d)


def fold_side_into_main(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Last-round fold: side clusters near a main cluster are added into it."""
    cur = current_clusters(spark, tables)
    targets = pairs.fold_targets(cur, d)
    mapped = cur.join(targets, ["model_id", "set_kind", "cluster_key"]).select(
        "model_id", F.col("target_kind").alias("set_kind"), F.col("target_key").alias("cluster_key"), "n", "s", "q"
    )
    return add_summaries(mapped, ["model_id", "set_kind", "cluster_key"], d)


FOLD_SIDE_INTO_MAIN_SQL = f"""WITH {PAIR_SQL},
near AS (
  SELECT model_id, key_a AS side_key, key_b AS main_key FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, key_a ORDER BY distance, key_b) AS rn
    FROM pair WHERE kind_a = 'CS' AND kind_b = 'DS' AND distance < 2 * sqrt(10)) WHERE rn = 1),
tgt AS (
  SELECT c.model_id, CASE WHEN nr.main_key IS NOT NULL THEN 'DS' ELSE c.set_kind END AS set_kind,
         coalesce(nr.main_key, c.cluster_key) AS cluster_key, c.n, c.s, c.q
  FROM mc c LEFT JOIN near nr ON c.set_kind = 'CS' AND nr.model_id = c.model_id AND nr.side_key = c.cluster_key),
e AS (SELECT model_id, set_kind, cluster_key, n, i, s[i] AS sv, q[i] AS qv FROM tgt, range(1, 11) t(i))
SELECT model_id, set_kind, cluster_key, (sum(n) / 10)::BIGINT AS n,
       list(sv ORDER BY i) AS s, list(qv ORDER BY i) AS q
FROM (SELECT model_id, set_kind, cluster_key, i, sum(n) AS n, sum(sv) AS sv, sum(qv) AS qv FROM e GROUP BY ALL)
GROUP BY ALL"""
