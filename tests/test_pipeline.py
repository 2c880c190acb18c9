"""The batch clustering run on small, well-separated points built here (with outliers and odd rows)."""

import random

import pytest
from pyspark.sql import functions as F

from triset.operators.batch_clustering import cluster_points
from triset.operators.kmeans import KMeansOptions, kmeans_label
from triset.sources.runs import RunSettings


def make_points(spark, per_class=120, classes=4, outliers=6, seed=3):
    rnd = random.Random(seed)
    rows, pid = [], 1000
    for c in range(classes):
        centre = [0.0] * 10
        centre[c] = 40.0
        for _ in range(per_class):
            rows.append((pid, c, [v + rnd.uniform(-1, 1) for v in centre]))
            pid += 7
    for o in range(outliers):
        rows.append((pid, -1, [rnd.uniform(-400, 400) for _ in range(10)]))
        pid += 7
    # two identical points (odd rows)
    rows.append((pid, 0, rows[0][2]))
    return spark.createDataFrame(rows, "point_id bigint, true_cluster int, x array<double>")


SETTINGS = RunSettings(1, 4, 5, 0.2, 5, "", 10, 7, None, "batch")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    pts = make_points(spark)
    work = str(tmp_path_factory.mktemp("run"))
    return pts, cluster_points(pts.select("point_id", "x"), SETTINGS, work, main_options=KMeansOptions(starts=3)), work


def test_every_point_once_and_at_most_k_labels(run):
    pts, res, _ = run
    labels = res.labels
    assert labels.count() == pts.count() == labels.select("point_id").distinct().count()
    main = [r[0] for r in labels.where("cluster >= 0").select("cluster").distinct().collect()]
    assert len(main) <= SETTINGS.k


def test_report_laws(run):
    _, res, _ = run
    rows = sorted(res.report.collect())
    placed = 0
    counts = res.split.round_counts()
    prev_ds = -1
    for r in rows:
        placed += counts[r["round"] - 1]
        assert r["ds_points"] + r["cs_points"] + r["rs_points"] == placed
        assert r["ds_points"] >= prev_ds
        prev_ds = r["ds_points"]


def test_classes_recovered_and_outliers_left_over(run):
    pts, res, _ = run
    j = res.labels.join(pts, "point_id")
    per_class = j.where("true_cluster >= 0").groupBy("true_cluster").agg(F.countDistinct("cluster").alias("c"))
    assert all(r["c"] == 1 for r in per_class.collect())
    assert j.where("true_cluster = -1 AND cluster >= 0").count() == 0


def test_summaries_equal_members(run):
    pts, res, _ = run
    ds = {r["cluster_key"]: r["n"] for r in res.summaries.where("set_kind = 'DS'").collect()}
    counted = {r["cluster"]: r["count"] for r in res.labels.where("cluster >= 0").groupBy("cluster").count().collect()}
    assert ds == counted


def test_rerun_with_same_folder_resumes_and_agrees(spark, run):
    pts, res, work = run
    again = cluster_points(pts.select("point_id", "x"), SETTINGS, work)
    a = sorted(tuple(r) for r in res.labels.collect())
    b = sorted(tuple(r) for r in again.labels.collect())
    assert a == b


def test_resume_from_saved_state(spark, run, tmp_path):
    pts, res, _ = run
    start = [r.asDict() for r in res.summaries.collect()]
    out = cluster_points(pts.select("point_id", "x"), SETTINGS, str(tmp_path), start=start)
    n_later = sum(res.split.round_counts()[1:])
    assert out.labels.count() == n_later
    before = sum(r["n"] for r in start if r["set_kind"] == "DS")
    after = sum(r["n"] for r in out.summaries.where("set_kind = 'DS'").collect())
    assert after - before >= out.labels.where("cluster >= 0").count()


def test_invalid_settings_are_refused(spark, tmp_path):
    pts = make_points(spark, per_class=5)
    with pytest.raises(ValueError):
        cluster_points(pts, RunSettings(7, 0, 5, 0.2, 1, "", 10, 7, None, "batch"), str(tmp_path))
    with pytest.raises(ValueError):
        cluster_points(pts, RunSettings(8, 4, 5, 0.0, 1, None, 10, 7, None, "batch"), str(tmp_path))


def test_kmeans_guards(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "point_id bigint, x array<double>")
    assert {r["label"] for r in kmeans_label(same, 3, 1, KMeansOptions(starts=1)).collect()} == {0}
    three = spark.createDataFrame([(i, [float(i * 10), 0.0]) for i in range(3)], "point_id bigint, x array<double>")
    got = {r["point_id"]: r["label"] for r in kmeans_label(three, 10, 1, KMeansOptions(starts=1)).collect()}
    assert got == {0: 0, 1: 1, 2: 2}
    one = spark.createDataFrame([(9, [1.0, 1.0])], "point_id bigint, x array<double>")
    assert [tuple(r) for r in kmeans_label(one, 4, 1).collect()] == [(9, 0)]


def test_held_back_history_agrees_with_report(run):
    from triset.operators.batch_clustering import held_back_history
    _, res, _ = run
    hist = [r.asDict() for r in held_back_history(res).collect()]
    assert len({h["point_id"] for h in hist}) == len(hist)
    for h in hist:
        last = h["first_held"] + h["rounds_held"] - 1
        # held back in consecutive rounds until grouped into a side cluster, if ever
        assert h["grouped_round"] is None or h["grouped_round"] == last
        assert h["cluster"] is not None
    for r in res.report.collect():
        rnd = r["round"]
        entered = sum(1 for h in hist if h["first_held"] <= rnd < h["first_held"] + h["rounds_held"])
        grouped = sum(1 for h in hist if h["grouped_round"] == rnd)
        assert r["rs_points"] == entered - grouped
    # every outlier of the fixture was held back at some point
    outliers = {r["point_id"] for r in run[0].where("true_cluster = -1").collect()}
    assert outliers <= {h["point_id"] for h in hist}
