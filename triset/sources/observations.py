"""Observation deliveries: current row per point, usable points, quarantine.

A point may be delivered several times: exact re-deliveries repeat an obs_id,
corrections arrive later under a new obs_id. A point's *current* row is the
delivery with the latest ``ingested_at`` (ties: larger ``obs_id``). Only the
current row counts, even when it is unusable and an older one was not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.features import feed_name, unusable_reason, usable_x

POINT_COLUMNS = ["point_id", "true_cluster", "x", "source", "observed_at", "ingested_at"]


def current_rows(obs: DataFrame) -> DataFrame:
    """One row per point_id: its latest delivery (latest ingested_at, ties larger obs_id).

    ``row_number() = 1`` over a point_id window plans as a partial group limit
    before the shuffle, so a point delivered many times is cut down map-side
    and a hot point_id cannot overload one task.
    """
    w = Window.partitionBy("point_id").orderBy(F.col("ingested_at").desc(), F.col("obs_id").desc())
    return obs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_points(obs: DataFrame, d: int = FEATURES) -> DataFrame:
    """The points table every clustering job reads: current rows with usable features.

    Columns: point_id, true_cluster, x, source (canonical feed name), observed_at, ingested_at.
    """
    cur = current_rows(obs.select("obs_id", *POINT_COLUMNS))
    return cur.where(usable_x("x", d)).select(
        "point_id", "true_cluster", "x", feed_name("source").alias("source"), "observed_at", "ingested_at"
    )


def usable_points(obs: DataFrame, d: int = FEATURES) -> DataFrame:
    """point_id, true_cluster, x of the usable current rows (the narrow input of the clustering jobs)."""
    cur = current_rows(obs.select("obs_id", "point_id", "true_cluster", "x", "ingested_at"))
    return cur.where(usable_x("x", d)).select("point_id", "true_cluster", "x")


def current_labels(obs: DataFrame) -> DataFrame:
    """point_id, true_cluster of every point's current row (usable or not)."""
    cur = current_rows(obs.select("obs_id", "point_id", "true_cluster", "ingested_at"))
    return cur.select("point_id", "true_cluster")


def distinct_deliveries(obs: DataFrame) -> DataFrame:
    """One row per obs_id: exact re-deliveries carry equal columns, so any copy stands for all."""
    return obs.dropDuplicates(["obs_id"])


def quarantine_observations(obs: DataFrame, d: int = FEATURES) -> DataFrame:
    """obs_id, point_id, reason for each distinct delivery with unusable features."""
    # Filter before de-duplicating: copies of a delivery are equal, and only the few
    # unusable rows then reach the shuffle.
    return (
        obs.select("obs_id", "point_id", unusable_reason("x", d).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["obs_id"])
    )
