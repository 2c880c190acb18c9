"""Placing points that stored runs have not seen, on rows made for the test."""

from triset.operators.joint_kmeans import MAX_CENTRES
from triset.plans.catch_up import place_unseen

POINTS = {1: (0.0, 0.0), 2: (2.0, 2.0), 3: (1.0, 0.5), 4: (50.0, 50.0), 5: (52.0, 51.0), 6: (51.0, 50.5), 7: (900.0, 0.0), 8: (7.0, 7.0), 9: (7.0, 7.0)}


def tables(spark):
    points = spark.createDataFrame([(p, list(x)) for p, x in POINTS.items()], "point_id long, x array<double>")
    rows = [(1, 1, "DS", 4), (1, 2, "DS", 4), (1, 2, "DS", 4), (1, 4, "CS", 0), (1, 5, "CS", 0), (1, 7, "RS", None),  # point 2 twice
            (2, 8, "DS", 1), (2, 9, "DS", 1), (2, 1, "DS", None), (2, 99, "DS", 1), (3, 77, "RS", None)]
    return points, spark.createDataFrame(rows, "run_id int, point_id long, set_kind string, cluster_key int")


def test_each_run_places_what_it_has_not_seen(spark):
    points, assignments = tables(spark)
    for most in (MAX_CENTRES, 1):
        got = {(r.run_id, r.point_id): (r.set_kind, r.cluster_key, r.distance) for r in place_unseen(points, assignments, 2, most).collect()}
        seen = {(r.run_id, r.point_id) for r in assignments.collect()}
        assert set(got) == {(run, p) for run in (1, 2, 3) for p in POINTS} - seen
        assert got[1, 3] == ("DS", 4, 0.5) and got[1, 6] == ("CS", 0, 0.0) and got[1, 8] == ("RS", None, None)
        # members that agree give a cluster without spread, which takes no point
        assert {v for (run, _), v in got.items() if run > 1} == {("RS", None, None)}


def test_empty_tables(spark):
    points, assignments = tables(spark)
    assert place_unseen(points, assignments.limit(0), 2).collect() == []
    assert place_unseen(points.limit(0), assignments, 2).collect() == []
