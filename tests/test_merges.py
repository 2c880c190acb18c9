"""Greedy side-cluster merges against a plain model of the rule, on random candidate lists."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from triset.operators.batch_clustering import ClusterState, cluster_table
from triset.operators.pairs import close_side_pairs, resolve_merges, side_to_main_nearest


def model(keys, pairs):
    owner = {k: k for k in keys}
    gone = set()
    for a, b in sorted(pairs):
        if a != b and a not in gone and b not in gone:
            gone.add(b)
            for k in keys:
                if owner[k] == b:
                    owner[k] = a
    return owner


def test_chain_is_followed():
    # in key order: (0,1) merges 1 into 0; (1,2) is skipped (1 is gone); (2,0) merges 0 into 2
    assert resolve_merges([0, 1, 2], [(0, 1), (1, 2), (2, 0)]) == {0: 2, 1: 2, 2: 2}
    # B absorbed by A, then A absorbed by C: B's survivor is C
    assert resolve_merges([1, 2, 3], [(1, 2), (3, 1)]) == {1: 3, 2: 3, 3: 3}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=13), st.integers(0, 10**6))
def test_matches_model(pairs, seed):
    keys = list(range(13))
    random.Random(seed).shuffle(pairs)
    got = resolve_merges(keys, pairs)
    assert got == model(keys, pairs)
    assert all(got[got[k]] == got[k] for k in keys)


def test_cluster_table_needs_no_python_worker(spark):
    state = ClusterState()
    state.add("DS", 0, 3, [1.0, 2.0], [3.0, 4.0])
    state.add("CS", 5, 2, [0.1, 0.2], [0.3, 0.4])
    table = cluster_table(spark, {4: state})
    assert sorted(map(tuple, table.collect())) == [(4, "CS", 5, 2, [0.1, 0.2], [0.3, 0.4]), (4, "DS", 0, 3, [1.0, 2.0], [3.0, 4.0])]
    assert "PythonRDD" not in table._jdf.queryExecution().toRdd().toDebugString()
    rows = spark.createDataFrame(table.collect(), table.schema)
    assert "PythonRDD" in rows._jdf.queryExecution().toRdd().toDebugString()


def test_clusters_are_scored_once(spark):
    state = ClusterState()
    for kind, key, at in (("DS", 0, 0.0), ("CS", 0, 1.0), ("CS", 1, 1.5)):
        state.add(kind, key, 2, [2 * at, 2 * at], [2 * at**2 + 2, 2 * at**2 + 2])
    table, sets = cluster_table(spark, {0: state}), {0: state.cluster_set(2)}
    for search, found in ((close_side_pairs, [(0, 0, 1), (0, 1, 0)]), (side_to_main_nearest, [(0, 0, 0), (0, 1, 0)])):
        near = search(table, 2, sets=sets)
        assert sorted(tuple(r)[:3] for r in near.collect()) == found
        assert near._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
