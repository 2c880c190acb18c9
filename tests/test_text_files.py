"""Text files in, text results out, each file clustered by itself."""

import os
import re
from collections import Counter

import numpy as np

from triset.plans import text_files
from triset.plans.text_files import cluster_text_files


def line(point, values, label=""):
    return ",".join(map(str, [point, label, *values]))


def classes(rng, n, k):
    """n points in k classes far apart, and one far from all."""
    at = rng.integers(0, k, n)
    centres = np.random.default_rng(9).standard_normal((k, 10)) * 30
    return at, np.concatenate([centres[at] + rng.standard_normal((n, 10)), [[900.0] * 10]])


def write_inputs(folder):
    rng = np.random.default_rng(1)
    os.makedirs(f"{folder}/drop 1+2/b")
    truth = {}
    for name, n, k in (("drop 1+2/large.txt", 3000, 4), ("drop 1+2/b/middle.txt", 800, 3)):
        at, x = classes(rng, n, k)
        truth[name] = {10 + 3 * i: int(c) for i, c in enumerate(at)} | {10 + 3 * n: -1}
        lines = [line(10 + 3 * i, v) for i, v in enumerate(x)]
        lines.insert(5, line(10, [0.5] * 10))  # a second line of the first id, and then a third that wins
        lines.append(lines[0])
        with open(f"{folder}/{name}", "w") as out:
            out.write("\n".join(["id,label", "# made up", *lines, "7,1,2"]) + "\n")
    few = [line(i, [float(i)] * 10) for i in (30, 4, 200)]
    for name, lines in (("few.txt", few), ("one.txt", few[:1]), ("nothing.txt", ["# no points", ""])):
        truth[name] = {int(x.split(",")[0]): None for x in lines if x and x[0] != "#"}
        with open(f"{folder}/{name}", "w") as out:
            out.write("\n".join(lines))
    return truth


def results(spark, folder):
    """The lines of each result, and its number of part files."""
    found = {}
    for r in spark.read.text(folder).select("file_name").distinct().collect():
        name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(r.file_name)
        parts = sorted(p for p in os.listdir(f"{folder}/file_name={name}") if p.startswith("part-"))
        found[r.file_name] = [text.rstrip("\n") for p in parts for text in open(f"{folder}/file_name={name}/{p}")], len(parts)
    return found


def check(truth, rows, written):
    assert sorted(written) == sorted(truth)
    for name, points in truth.items():
        mine = {r.point_id: r.cluster for r in rows if r.file_name == name}
        assert sorted(mine) == sorted(points)
        lines = written[name][0]
        assert lines[0] == "The intermediate results:" and lines[6:8] == ["", "The clustering results:"]
        assert lines[8:] == [f"{p},{c}" for p, c in sorted(mine.items())]
        rounds = [list(map(int, re.fullmatch(rf"Round {n}: (\d+),(\d+),(\d+),(\d+)", lines[n]).groups())) for n in range(1, 6)]
        assert rounds[-1][0] == sum(c >= 0 for c in mine.values()) and rounds[-1][0] + rounds[-1][2] + rounds[-1][3] == len(points)


def test_every_file_has_its_own_result(spark, scratch):
    truth = write_inputs(f"{scratch}/in")
    rows = cluster_text_files(spark, f"{scratch}/in", f"{scratch}/out", k=4).collect()
    assert len(rows) == sum(map(len, truth.values()))
    written = results(spark, f"{scratch}/out")
    check(truth, rows, written)
    assert {parts for _, parts in written.values()} == {1}
    large = Counter((truth[r.file_name][r.point_id], r.cluster) for r in rows if r.file_name == "drop 1+2/large.txt")
    own = {label: max((n, cluster) for (true, cluster), n in large.items() if true == label)[1] for label in range(4)}
    assert sorted(own.values()) == [0, 1, 2, 3]
    # two points alone in the first screen can form a side cluster that joins the class of one of them
    assert sum(large[label, cluster] for label, cluster in own.items()) >= 0.99 * 3000 and large[-1, -1] == 1


def test_waves_and_long_results(spark, scratch, monkeypatch):
    """With room for one data set at a time and short part files the results say the same."""
    monkeypatch.setattr("triset.operators.joint_clustering.MAX_CENTRES", 1)
    monkeypatch.setattr(text_files, "LINES_PER_FILE", 500)
    truth = write_inputs(f"{scratch}/in")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = cluster_text_files(spark, f"{scratch}/in/drop 1+2", f"{scratch}/out", k=3).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = results(spark, f"{scratch}/out")
    check({name.removeprefix("drop 1+2/"): points for name, points in truth.items() if name.startswith("drop")}, rows, written)
    assert written["large.txt"][1] > 1
