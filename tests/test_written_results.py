"""Files that jobs write beside the rows they return, and scores of fresh results."""

import os

from pyspark.sql import functions as F

from triset.plans import evaluation, ingest, reports, routing


def lines_of(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line.rstrip("\n") for p in parts for line in open(os.path.join(folder, p))]


def test_result_files_hold_a_header_and_labels_by_point(spark, data_root, scratch):
    rows = reports.final_labels(spark, f"{data_root}/sf0.001", f"{scratch}/labels").collect()
    for run in {r.run_id for r in rows}:
        header, *lines = lines_of(f"{scratch}/labels/run_id={run}")
        assert header == "The clustering results:"
        assert lines == [f"{p},{c}" for p, c in sorted((r.point_id, r.cluster) for r in rows if r.run_id == run)]


def test_round_reports_are_written_in_line_order(spark, data_root, scratch):
    rows = reports.format_round_lines(spark, f"{data_root}/sf0.001", f"{scratch}/rounds").collect()
    for run in {r.run_id for r in rows}:
        assert lines_of(f"{scratch}/rounds/run_id={run}") == [t for _, t in sorted((r.line_no, r.text) for r in rows if r.run_id == run)]


def test_quarantine_tables_are_written(spark, data_root, scratch):
    for job in (ingest.quarantine_observations, ingest.quarantine_point_lines):
        path = f"{scratch}/{job.__name__}"
        assert job(spark, f"{data_root}/sf0.01", path).count() == spark.read.parquet(path).count() > 0


def test_saved_model_scores_follow_from_its_routing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    labels = {r.point_id: r.true_cluster for r in ingest.clean_observations(spark, tables).where("true_cluster IS NOT NULL").collect()}
    for row in evaluation.score_saved_models(spark, tables).collect():
        routed = [(labels[r.point_id], r.cluster_key if r.set_kind == "DS" else None)
                  for r in routing.route_points(spark, tables, row.model_id).collect() if r.point_id in labels]
        recalls = []
        for label in sorted({t for t, c in routed if t >= 0 and c is not None}):
            shares = [sum(p == (label, c) for p in routed) for c in sorted({c for _, c in routed if c is not None})]
            recalls.append(max(shares) / sum(t == label for t, _ in routed))
        outliers = [c for t, c in routed if t == -1]
        recalls.append(sum(c is None for c in outliers) / len(outliers) if outliers else 1.0)
        assert (row.points, row.main_points, row.classes_matched) == (len(routed), sum(c is not None for _, c in routed), len(recalls) - 1)
        assert abs(row.recall - sum(recalls) / len(recalls)) < 1e-9


def test_fresh_run_is_scored_over_all_labelled_points(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = evaluation.cluster_and_score(spark, tables)
    known = ingest.clean_observations(spark, tables).where(F.col("true_cluster").isNotNull()).count()
    assert {r.n for r in rows.select((F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n")).collect()} == {known}
    scores = {r.true_cluster: r.f1 for r in rows.collect()}
    assert -1 in scores and sum(f > 0.95 for f in scores.values()) >= 5
