"""Raw point text files: ``point_id,true_cluster,f1,...,fd``, comma separated, no quoting.

Per line: one trailing carriage return is dropped, the line is split on ','
and every field trimmed. Blank lines, '#' comment lines and a header line
(first field 'id') are skipped. A line is valid with exactly d + 2 fields, an
integer id, an empty or integer label, and d finite decimal numbers. Rejected
lines keep the first reason they fail: field_count, bad_id, bad_label, bad_value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triset import FEATURES
from triset.session import checkpoint_root

# Plain decimal integers and decimal numbers (ASCII sign, digits, optional point, optional exponent).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _fields(line: F.Column) -> F.Column:
    body = F.regexp_replace(line, "\r$", "")
    return F.transform(F.split(body, ",", -1), lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))


def classify_lines(lines: DataFrame, d: int = FEATURES) -> DataFrame:
    """Add ``status`` (skip / valid / reject), ``reason`` and the typed fields to raw lines.

    Input columns: file_name, line_no, line. Output adds point_id, true_cluster, x, status, reason.
    """
    body = F.regexp_replace(F.col("line"), "\r$", "")
    f = _fields(F.col("line"))
    nf = F.size(f)
    first = F.get(f, 0)
    skip = body.rlike(r"^\s*$") | body.startswith("#") | (first == F.lit("id"))
    values = F.slice(f, 3, d)
    xs = F.transform(values, lambda v: v.try_cast("double"))
    good_values = F.forall(
        F.zip_with(values, xs, lambda s, v: F.struct(s.alias("s"), v.alias("v"))),
        lambda p: p["s"].rlike(NUMBER_PATTERN) & p["v"].isNotNull() & (F.abs(p["v"]) != F.lit(_INF)),
    )
    pid = first.try_cast("bigint")
    second = F.get(f, 1)
    label = second.try_cast("int")
    good_id = first.rlike(INTEGER_PATTERN) & pid.isNotNull()
    good_label = (second == F.lit("")) | (second.rlike(INTEGER_PATTERN) & label.isNotNull())
    reason = (
        F.when(nf != F.lit(d + 2), F.lit("field_count"))
        .when(~good_id, F.lit("bad_id"))
        .when(~good_label, F.lit("bad_label"))
        .when(~good_values, F.lit("bad_value"))
    )
    out = lines.select(
        "file_name", "line_no", "line",
        F.when(skip, F.lit(None)).otherwise(reason).alias("reason"),
        skip.alias("_skip"),
        F.when(nf == F.lit(d + 2), pid).alias("point_id"),
        F.when(nf == F.lit(d + 2), label).alias("true_cluster"),
        F.when(nf == F.lit(d + 2), xs).alias("x"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("_skip"), F.lit("skip")).when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("reject")),
    ).drop("_skip")


def parse_point_lines(lines: DataFrame, d: int = FEATURES) -> DataFrame:
    """One typed row per valid line: file_name, line_no, point_id, true_cluster, x."""
    return (
        classify_lines(lines, d)
        .where(F.col("status") == "valid")
        .select("file_name", "line_no", "point_id", "true_cluster", "x")
    )


def quarantine_point_lines(lines: DataFrame, d: int = FEATURES) -> DataFrame:
    """One row per rejected line: file_name, line_no, line as stored, reason."""
    return (
        classify_lines(lines, d)
        .where(F.col("status") == "reject")
        .select("file_name", "line_no", "line", "reason")
    )


def typed_points(lines: DataFrame, d: int = FEATURES, keys: tuple[str, ...] = ("point_id",)) -> DataFrame:
    """One row per point_id with a valid line; the larger file_name, then line_no, wins.

    With ``keys`` of file_name and point_id each file is a data set of its own, where the last line wins.

    Columns: point_id, true_cluster, x, file_name, line_no. Independent of input order
    and partitioning: the winner is fixed by (file_name, line_no).
    """
    parsed = parse_point_lines(lines, d)
    w = Window.partitionBy(*keys).orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return (
        parsed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("point_id", "true_cluster", "x", "file_name", "line_no")
    )


def read_point_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw point text files, also those in subfolders, as (file_name, line_no, line) with 1-based line numbers.

    Files are split across tasks by byte range. Each split's lines are numbered
    inside the split (``monotonically_increasing_id`` counts rows of a task in
    read order); a small table with one row per split then gives every split the
    number of lines before it in its file. The scan is checkpointed so that the ids
    stay fixed while the offsets are computed. Lines end at '\n' or '\r\n'.
    """
    checkpoint_root(spark)
    raw = (
        spark.read.text(paths, recursiveFileLookup=True)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint()
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(w), F.lit(0)).alias("_before")
    )
    # one row per file split: small next to the lines
    return raw.join(F.broadcast(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        "line",
    )


def write_point_lines_table(points: DataFrame, path: str) -> None:
    """Write typed points back as comma text ``point_id,true_cluster,f1,...`` (label empty when null)."""
    text = points.select(
        F.concat_ws(
            ",",
            F.col("point_id").cast("string"),
            F.coalesce(F.col("true_cluster").cast("string"), F.lit("")),
            F.array_join(F.transform("x", lambda v: v.cast("string")), ","),
        ).alias("value")
    )
    text.write.mode("errorifexists").text(path)
