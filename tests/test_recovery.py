"""Runs that are stopped and taken up again, and rows that used to stop a job or go missing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from triset.functions.summary import centre, spread
from triset.operators import batch_clustering as bc
from triset.operators import evaluation as ev
from triset.plans import evaluation
from triset.sources.point_files import classify_lines
from triset.sources.runs import RunSettings

SETTINGS = RunSettings(0, 3, 3, 0.34, 7, "s", 5, 3, None, "batch")


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 2)) + 30 * rng.integers(0, 3, 600)[:, None]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id long, x array<double>")


@pytest.mark.parametrize("stop", ["before the split record", "after round 2"])
def test_stopped_run_resumes_to_the_same_labels(spark, points, scratch, monkeypatch, stop):
    whole = bc.cluster_points(points, SETTINGS, f"{scratch}/whole", 2)
    name = "_write_small" if stop == "before the split record" else "_save_state"
    real, calls = getattr(bc, name), []

    def stopping(*args):
        calls.append(args)
        if name == "_write_small" or len(calls) == 3:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(bc, name, stopping)
    with pytest.raises(KeyboardInterrupt):
        bc.cluster_points(points, SETTINGS, f"{scratch}/stopped", 2)
    monkeypatch.setattr(bc, name, real)
    again = bc.cluster_points(points, SETTINGS, f"{scratch}/stopped", 2)
    assert sorted(again.labels.collect()) == sorted(whole.labels.collect())
    assert again.report.collect() == whole.report.collect()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_run_without_labelled_points_keeps_its_outlier_row(spark, scratch):
    spark.createDataFrame([(1, 10, "DS", 0, 1), (2, 11, "RS", None, 1)], "run_id int, point_id long, set_kind string, cluster_key int, round int").write.parquet(f"{scratch}/run_assignments.parquet")
    rows = [(1, 10, 4, [1.0] * 10), (2, 11, None, [1.0] * 10)]
    (spark.createDataFrame(rows, "obs_id long, point_id long, true_cluster int, x array<double>").withColumn("source", F.lit("feed-001"))
     .withColumn("observed_at", F.current_timestamp()).withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{scratch}/observations.parquet"))
    got = {r.run_id: r for r in evaluation.outlier_scores(spark, scratch).collect()}
    assert set(got) == {1, 2} and got[2].true_size == 0 and got[2].precision == 1.0
    assert [r.true_cluster for r in evaluation.evaluate_run(spark, scratch, 2).collect()] == [-1]
    assert evaluation.truth_predicted_overlap(spark, scratch).count() == 1
    assert ev.match_clusters(evaluation.overlap(spark, scratch)).count() == 1


def test_tabs_around_fields_and_indented_comments(spark):
    lines = [("f", 1, "5\t,\t1 , 2.5\t, 3"), ("f", 2, "  # note"), ("f", 3, "# note"), ("f", 4, " \t ")]
    got = {r.line_no: r for r in classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"), 2).collect()}
    assert (got[1].status, got[1].point_id, got[1].x) == ("valid", 5, [2.5, 3.0])
    assert [got[i].status for i in (2, 3, 4)] == ["reject", "skip", "skip"]


def test_cluster_without_points_has_no_centre(spark):
    row = spark.createDataFrame([(0, [0.0], [0.0]), (2, [4.0], [10.0])], "n long, s array<double>, q array<double>").select("n", centre().alias("c"), spread().alias("sd"))
    assert {r.n: (r.c, r.sd) for r in row.collect()} == {0: ([None], [None]), 2: ([2.0], [1.0])}
