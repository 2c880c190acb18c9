"""Run settings (run_config) and stored run assignments (run_assignments)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("batch", "resume", "stream")


@dataclass(frozen=True)
class RunSettings:
    run_id: int
    k: int
    rounds: int
    batch_frac: float
    seed: int
    salt: str | None
    screen_factor: int
    rs_factor: int
    model_id: int | None
    mode: str

    def check(self) -> None:
        """Refuse settings a clustering run cannot start from."""
        if self.k < 1:
            raise ValueError(f"run {self.run_id}: k must be at least 1, got {self.k}")
        if self.rounds < 1:
            raise ValueError(f"run {self.run_id}: rounds must be at least 1, got {self.rounds}")
        if not (0.0 < self.batch_frac <= 1.0):
            raise ValueError(f"run {self.run_id}: batch_frac must be in (0, 1], got {self.batch_frac}")
        if self.salt is None:
            raise ValueError(f"run {self.run_id}: salt is null")
        if self.mode not in MODES:
            raise ValueError(f"run {self.run_id}: unknown mode {self.mode!r}")


def run_settings(config: DataFrame, run_id: int) -> RunSettings:
    rows = config.where(F.col("run_id") == run_id).collect()
    if len(rows) != 1:
        raise ValueError(f"run {run_id}: expected one run_config row, found {len(rows)}")
    r = rows[0]
    return RunSettings(
        int(r["run_id"]), int(r["k"]), int(r["rounds"]), float(r["batch_frac"]), int(r["seed"]),
        r["salt"], int(r["screen_factor"]), int(r["rs_factor"]),
        None if r["model_id"] is None else int(r["model_id"]), r["mode"],
    )


def validate_run_config(config: DataFrame, models: DataFrame) -> DataFrame:
    """run_id, valid, reason: the first broken rule (k, rounds, batch_frac, salt, model, mode)."""
    known = models.select(F.col("model_id").alias("_known")).distinct()
    c = config.join(F.broadcast(known), config["model_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("k") < 1, F.lit("k"))
        .when(F.col("rounds") < 1, F.lit("rounds"))
        .when((F.col("batch_frac") <= 0) | (F.col("batch_frac") > 1), F.lit("batch_frac"))
        .when(F.col("salt").isNull(), F.lit("salt"))
        .when(F.col("mode").isin("resume", "stream") & F.col("_known").isNull(), F.lit("model"))
        .when(~F.coalesce(F.col("mode").isin(*MODES), F.lit(False)), F.lit("mode"))
    )
    return c.select("run_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_runs(config: DataFrame, models: DataFrame) -> list[RunSettings]:
    """Settings of every run that passes validation, in run_id order (one row per run)."""
    ok = validate_run_config(config, models).where("valid").select("run_id")
    rows = config.join(ok, "run_id").orderBy("run_id").collect()
    return [
        RunSettings(int(r["run_id"]), int(r["k"]), int(r["rounds"]), float(r["batch_frac"]), int(r["seed"]),
                    r["salt"], int(r["screen_factor"]), int(r["rs_factor"]),
                    None if r["model_id"] is None else int(r["model_id"]), r["mode"])
        for r in rows
    ]


def distinct_assignments(assignments: DataFrame) -> DataFrame:
    """Stored assignments with exact repeats collapsed: one row per (run_id, point_id).

    Repeats are equal in every column, so a plain distinct (a hash aggregate with
    map-side partial de-duplication) collapses them.
    """
    return assignments.select("run_id", "point_id", "set_kind", "cluster_key", "round").distinct()
