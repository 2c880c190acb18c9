"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables.

Rows are matched on their exact (non-float) values; floats, also inside arrays,
must agree to a relative 1e-9 or an absolute 1e-6.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "observations", "point_lines", "model_clusters", "run_config", "run_assignments",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or isinstance(v, (bool, int, str, float)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(u) for u in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(u)) for k, u in v.items()))
    return v


def _key(v):
    """The exact part of a value: floats (also in arrays) are replaced by a marker."""
    if isinstance(v, float):
        return "<f>"
    if isinstance(v, tuple):
        return tuple(_key(u) for u in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(u, w) for u, w in zip(a, b))
    return a == b


def _approx_sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 3) if math.isfinite(v) else repr(v))
        if isinstance(v, tuple):
            return ("t", tuple(k(u) for u in v))
        return ("v", repr(v))
    return tuple(k(v) for v in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def compare_rows(got, want):
    """None when equal as multisets (floats approximately), else a short description."""
    if len(got) != len(want):
        return f"{len(got)} rows vs {len(want)} expected"
    buckets: dict = {}
    for r in want:
        buckets.setdefault(repr(_key(r)), []).append(r)
    for r in got:
        cands = buckets.get(repr(_key(r)), [])
        for i, w in enumerate(cands):
            if _close(r, w):
                cands.pop(i)
                break
        else:
            near = cands[:1]
            return f"row {r} not expected; nearest candidates {near}"
    return None


def assert_same(df, con, sql: str, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    problem = compare_rows(got, want)
    if problem:
        raise AssertionError(problem)
