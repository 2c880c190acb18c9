"""Report jobs over stored run assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.operators import reports as rp
from triset.session import checkpoint_root, new_work_dir
from triset.sources import table
from triset.sources.runs import distinct_assignments


def _assignments(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_assignments(table(spark, tables, "run_assignments"))


def final_labels(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Final label per point of each run: main cluster key or -1.

    Also written as text to ``out_dir`` (a new work folder unless given), one result for each run: a
    header, then 'point_id,cluster' lines by point_id.
    """
    checkpoint_root(spark)
    labels = rp.final_labels(_assignments(spark, tables)).checkpoint()
    header = labels.select("run_id").distinct().withColumn("value", F.lit(rp.HEADER_LABELS))
    lines = labels.select("run_id", "point_id", F.concat_ws(",", "point_id", "cluster").alias("value"))
    rp.write_runs(lines.unionByName(header, allowMissingColumns=True), "point_id", out_dir or new_work_dir(spark, "final-labels"))
    return labels


FINAL_LABELS_SQL = """
SELECT DISTINCT run_id, point_id, CASE WHEN set_kind = 'DS' THEN cluster_key ELSE -1 END AS cluster FROM run_assignments"""


def outlier_set(spark: SparkSession, tables: str) -> DataFrame:
    """Points each run reports as outliers: held back or in side clusters."""
    return rp.outlier_set(_assignments(spark, tables))


OUTLIER_SET_SQL = """
SELECT DISTINCT run_id, point_id, set_kind, CASE WHEN set_kind = 'CS' THEN cluster_key END AS cluster_key
FROM run_assignments WHERE set_kind IN ('RS', 'CS')"""


def predicted_main_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Points per predicted main cluster of each run."""
    return rp.predicted_main_sizes(_assignments(spark, tables))


PREDICTED_MAIN_SIZES_SQL = """
SELECT run_id, cluster_key, count(DISTINCT point_id) AS points FROM run_assignments WHERE set_kind = 'DS' GROUP BY ALL"""


def singleton_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Points that are alone in their side cluster."""
    return rp.singleton_clusters(_assignments(spark, tables))


SINGLETON_CLUSTERS_SQL = """
WITH a AS (SELECT DISTINCT run_id, point_id, cluster_key FROM run_assignments WHERE set_kind = 'CS')
SELECT run_id, min(point_id) AS point_id, cluster_key FROM a GROUP BY run_id, cluster_key HAVING count(*) = 1"""


def round_tally(spark: SparkSession, tables: str) -> DataFrame:
    """Main points, side clusters, side points and held-back points placed up to each round."""
    return rp.round_tally(_assignments(spark, tables))


ROUND_TALLY_SQL = """
WITH a AS (SELECT DISTINCT run_id, point_id, set_kind, cluster_key, round FROM run_assignments),
g AS (SELECT run_id, t.r::INT AS round FROM (SELECT run_id, max(round) AS m FROM a GROUP BY run_id), range(1, m + 1) t(r))
SELECT g.run_id, g.round,
       count(*) FILTER (WHERE a.set_kind = 'DS') AS ds_points,
       count(DISTINCT a.cluster_key) FILTER (WHERE a.set_kind = 'CS') AS cs_clusters,
       count(*) FILTER (WHERE a.set_kind = 'CS') AS cs_points,
       count(*) FILTER (WHERE a.set_kind = 'RS') AS rs_points
FROM g LEFT JOIN a ON a.run_id = g.run_id AND a.round <= g.round GROUP BY g.run_id, g.round"""


def format_round_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The round report as text lines per run: header, then 'Round r: ds,cs_clusters,cs_points,rs'.

    Also written as text to ``out_dir`` (a new work folder unless given), one report for each run.
    """
    checkpoint_root(spark)
    lines = rp.round_lines(round_tally(spark, tables), ["run_id"]).checkpoint()
    rp.write_runs(lines.withColumnRenamed("text", "value"), "line_no", out_dir or new_work_dir(spark, "round-lines"))
    return lines


FORMAT_ROUND_LINES_SQL = f"""
WITH t AS ({ROUND_TALLY_SQL})
SELECT run_id, 0 AS line_no, 'The intermediate results:' AS text FROM t GROUP BY run_id
UNION ALL
SELECT run_id, round AS line_no, printf('Round %d: %d,%d,%d,%d', round, ds_points, cs_clusters, cs_points, rs_points)
FROM t"""


def retained_cluster_count(spark: SparkSession, tables: str) -> DataFrame:
    """Held-back points placed by each round and how many groups re-cluster them."""
    return rp.retained_cluster_count(_assignments(spark, tables), table(spark, tables, "run_config"))


RETAINED_CLUSTER_COUNT_SQL = """
WITH a AS (SELECT DISTINCT run_id, point_id, set_kind, cluster_key, round FROM run_assignments),
g AS (SELECT run_id, t.r::INT AS round FROM (SELECT run_id, max(round) AS m FROM a GROUP BY run_id), range(1, m + 1) t(r)),
h AS (SELECT g.run_id, g.round, count(a.point_id) AS held
      FROM g LEFT JOIN a ON a.run_id = g.run_id AND a.round <= g.round AND a.set_kind = 'RS' GROUP BY ALL)
SELECT h.run_id, h.round, h.held,
       CASE WHEN h.held = 0 THEN 0 ELSE least(c.rs_factor * c.k, 1 + h.held // 2) END::BIGINT AS groups
FROM h JOIN run_config c USING (run_id)"""


def new_side_keys(spark: SparkSession, tables: str, run_id: int = 2, model_id: int = 3) -> DataFrame:
    """Fresh keys for a run's side clusters, never issued by the saved model, by smallest member id."""
    issued = (
        table(spark, tables, "model_clusters")
        .where((F.col("model_id") == model_id) & (F.col("set_kind") == "CS"))
        .agg(F.max("cluster_key").alias("m"))
        .first()["m"]
    )
    asg = _assignments(spark, tables).where(F.col("run_id") == run_id)
    return rp.new_side_keys(asg, issued).select("old_key", "min_point_id", "members", "new_key")


NEW_SIDE_KEYS_SQL = """
WITH g AS (SELECT cluster_key AS old_key, min(point_id) AS min_point_id, count(DISTINCT point_id) AS members
           FROM run_assignments WHERE run_id = 2 AND set_kind = 'CS' GROUP BY cluster_key),
m AS (SELECT max(cluster_key) AS mx FROM model_clusters WHERE model_id = 3 AND set_kind = 'CS')
SELECT old_key, min_point_id, members,
       (coalesce(mx, -1) + row_number() OVER (ORDER BY min_point_id, old_key))::INT AS new_key
FROM g, m"""
