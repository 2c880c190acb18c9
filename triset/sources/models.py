"""Saved clustering states (model_clusters): current rows, derived centre/spread, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import MAX_CLUSTERS, ClusterSet
from triset.functions.summary import centre, flat_dims, spread, variance

MODEL_KEY = ["model_id", "set_kind", "cluster_key"]


def current_model_rows(models: DataFrame) -> DataFrame:
    """Highest version per (model_id, set_kind, cluster_key): model_id, set_kind, cluster_key, version, n, s, q.

    A cluster whose highest version has null sums was retired: it has been merged into another and is left out.
    """
    w = Window.partitionBy(*MODEL_KEY).orderBy(F.col("version").desc())
    return (
        models.select(*MODEL_KEY, "version", "n", "s", "q")
        .withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & F.col("s").isNotNull())
        .drop("_rn")
    )


def next_version(models: DataFrame, model_id: int, summaries: DataFrame) -> DataFrame:
    """``summaries`` (set_kind, cluster_key, n, s, q) as the next version of a saved model, to be appended to ``models``.

    Current clusters that are not among them get a row with n = 0 and null sums, so that they don't come back.
    """
    mine = models.where(F.col("model_id") == model_id)
    version = (mine.agg(F.max("version")).first()[0] or 0) + 1
    keys = ["set_kind", "cluster_key"]
    retired = current_model_rows(mine).join(summaries.select(*keys), keys, "left_anti").select(*keys, F.lit(0).cast("bigint").alias("n"))
    rows = summaries.select(*keys, "n", "s", "q").unionByName(retired, allowMissingColumns=True)
    return rows.select(F.lit(model_id).alias("model_id"), F.lit(version).alias("version"), *keys, "n", "s", "q", F.current_timestamp().alias("written_at"))


def with_stats(clusters: DataFrame) -> DataFrame:
    """Add centre = s/n and sd = sqrt(max(q/n - centre^2, 0)) per dimension."""
    return clusters.withColumn("centre", centre("s", "n")).withColumn("sd", spread("s", "q", "n"))


def current_model_state(models: DataFrame) -> DataFrame:
    """Current summary per cluster of every saved model, with centre and spread."""
    cur = current_model_rows(models)
    return with_stats(cur).select(*MODEL_KEY, "version", "n", "s", "q", "centre", "sd")


def cluster_stats(models: DataFrame) -> DataFrame:
    """n, centre, sd and the number of flat dimensions of every current cluster."""
    st = with_stats(current_model_rows(models))
    return st.select(*MODEL_KEY, "n", "centre", "sd", flat_dims("sd").cast("int").alias("flat_dims"))


def validate_model_state(models: DataFrame, d: int = FEATURES) -> DataFrame:
    """Current clusters that break a summary rule, with the first rule broken.

    width: s or q not of width d; count: n < 1, or n < 2 for a side cluster;
    negative_variance: some q/n - (s/n)^2 < -1e-6; flat: every variance <= 1e-12.
    """
    cur = current_model_rows(models)
    var = variance("s", "q", F.col("n").cast("double"))
    rule = (
        F.when((F.size("s") != d) | (F.size("q") != d), F.lit("width"))
        .when((F.col("n") < 1) | ((F.col("set_kind") == "CS") & (F.col("n") < 2)), F.lit("count"))
        .when(F.exists(var, lambda v: v < F.lit(-1e-6)), F.lit("negative_variance"))
        .when(F.forall(var, lambda v: v <= F.lit(1e-12)), F.lit("flat"))
    )
    return cur.select(*MODEL_KEY, rule.alias("rule")).where(F.col("rule").isNotNull())


def model_clusters(models: DataFrame, model_id: int, d: int = FEATURES) -> ClusterSet:
    """The current clusters of one saved model, collected (one row per cluster, size checked)."""
    cur = current_model_rows(models.where(F.col("model_id") == model_id))
    return ClusterSet.collect(cur, d)


def collect_summaries(summaries: DataFrame, columns: tuple[str, ...] = ("set_kind", "cluster_key", "n", "s", "q"),
                      max_rows: int = MAX_CLUSTERS) -> list[dict]:
    """A cluster summary table (one row per cluster) as plain dicts, refused above ``max_rows`` rows.

    At most ``max_rows + 1`` rows ever reach the driver, however large the table is.
    """
    rows = summaries.select(*columns).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} cluster rows; refusing to collect them")
    return [r.asDict() for r in rows]


def model_summary_rows(models: DataFrame, model_id: int) -> list[dict]:
    """Current (set_kind, cluster_key, n, s, q) rows of one model as plain dicts."""
    return collect_summaries(current_model_rows(models.where(F.col("model_id") == model_id)))
