"""Every job with reference SQL returns the same rows as that SQL run on DuckDB."""

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = [
    "triset.plans.ingest", "triset.plans.models", "triset.plans.rounds", "triset.plans.routing",
    "triset.plans.evaluation", "triset.plans.reports", "triset.streaming.jobs", "triset.plans.catch_up", "triset.plans.calibration",
]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                fn = getattr(mod, attr[:-4].lower())
                if callable(fn) and getattr(fn, "__module__", None) == name:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_job_module_has_pairs():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql(spark, data_root, fn, sql):
    tables = os.path.join(data_root, "sf0.01")
    assert_same(fn(spark, tables), duck(tables), sql)


ODD_SAFE = [p for p in PAIRS if p.id not in {"assign_rounds", "round_sizes", "absorb_batch",
                                                 "truth_seeded_summaries", "truth_seeded_route_counts"}]


@pytest.mark.parametrize("fn,sql", ODD_SAFE)
def test_matches_reference_sql_on_odd_rows(spark, data_root, fn, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd-row copy of the tables")
    assert_same(fn(spark, tables), duck(tables), sql)
