"""Python functions sent to executors carry everything they need: a worker without this
package installed can unpickle and run them."""

import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from triset.functions.distance import ClusterSet, nearest_pair_udf, nearest_udf, route_udf, threshold
from triset.streaming.jobs import contribution_changes, first_placements

RUN_ELSEWHERE = """
import sys, pickle
from pyspark import cloudpickle
fn, args = cloudpickle.loads(sys.stdin.buffer.read())
out = fn(*args)
print(type(out).__name__)
"""


def _clusters():
    rows = [
        {"set_kind": "DS", "cluster_key": 0, "n": 4, "s": [4.0, 4.0], "q": [8.0, 8.0]},
        {"set_kind": "CS", "cluster_key": 3, "n": 2, "s": [20.0, 22.0], "q": [200.0, 244.0]},
    ]
    return ClusterSet.from_rows(rows, d=2)


def _cases():
    cs = _clusters()
    xs = pd.Series([np.array([1.0, 1.0]), np.array([9.0, 9.0])])
    yield "nearest", nearest_udf(cs, threshold(2)).func, (xs,)
    yield "route", route_udf(cs, threshold(2)).func, (xs,)
    pair = nearest_pair_udf({0: cs}, threshold(2), True).func
    yield "pair", pair, (pd.Series([0, 0]), pd.Series([0, 3]), xs, pd.Series([np.array([1.0, 1.0])] * 2))
    yield "state", contribution_changes(), None
    yield "first", first_placements(), None


@pytest.mark.parametrize("name,fn,args", list(_cases()), ids=lambda v: v if isinstance(v, str) else "")
def test_runs_where_the_package_is_missing(tmp_path, name, fn, args):
    payload = cloudpickle.dumps((fn, args if args is not None else ()))
    # -I: isolated mode, so neither the working folder nor PYTHONPATH can supply the package
    code = RUN_ELSEWHERE if args is not None else RUN_ELSEWHERE.replace("out = fn(*args)", "out = fn")
    proc = subprocess.run([sys.executable, "-I", "-c", code], input=payload, cwd=tmp_path,
                          capture_output=True, timeout=120)
    assert proc.returncode == 0, proc.stderr.decode()[-800:]
