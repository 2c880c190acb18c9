"""Raw point text files: line numbers from a distributed scan, parsing rules, round trip."""

import os

from pyspark.sql import functions as F

from triset.sources.point_files import parse_point_lines, quarantine_point_lines, read_point_text, typed_points


def test_line_numbers_and_parse(spark, scratch):
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    good = ",".join(["1.5"] * 10)
    # made-up lines for the test: header, comment, blank, CRLF, padded fields, bad values, extra fields
    lines_a = ["id,true_cluster," + ",".join(f"f{i}" for i in range(1, 11)), "# comment", "",
               f"5,1,{good}\r", f" 6 , ,{good} ", f"7,2,{good.replace('1.5', 'nan', 1)}",
               f"8,x,{good}", f"9,1,{good},3", f"5,2,{good.replace('1.5', '2e1', 1)}",
               f"10,1,{good.replace('1.5', '−1', 1)}", f"11,1,{good.replace('1.5', '1.2.3', 1)}"]
    lines_b = [f"{100 + i},3,{good}" for i in range(2000)]
    with open(os.path.join(folder, "points_a.txt"), "w", newline="") as f:
        f.write("\n".join(lines_a) + "\n")
    with open(os.path.join(folder, "points_b.txt"), "w", newline="") as f:
        f.write("\n".join(lines_b) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_point_text(spark, folder)
        got = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"] for r in raw.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # the text reader ends a line at \n or \r\n, so a trailing carriage return is not kept
    want = {("points_a.txt", i + 1): ln.rstrip("\r") for i, ln in enumerate(lines_a)}
    want.update({("points_b.txt", i + 1): ln for i, ln in enumerate(lines_b)})
    assert got == want

    lines = spark.createDataFrame([(k[0], k[1], v) for k, v in want.items()], "file_name string, line_no bigint, line string")
    valid = {(r["file_name"], r["line_no"]) for r in parse_point_lines(lines).collect()}
    assert ("points_a.txt", 4) in valid and ("points_a.txt", 5) in valid and ("points_a.txt", 9) in valid
    reasons = {r["line_no"]: r["reason"] for r in quarantine_point_lines(lines).where(F.col("file_name") == "points_a.txt").collect()}
    assert reasons == {6: "bad_value", 7: "bad_label", 8: "field_count", 10: "bad_value", 11: "bad_value"}
    pts = {r["point_id"]: r for r in typed_points(lines.where(F.col("file_name") == "points_a.txt")).collect()}
    assert pts[5]["line_no"] == 9 and pts[5]["x"][0] == 20.0
    assert pts[6]["true_cluster"] is None
