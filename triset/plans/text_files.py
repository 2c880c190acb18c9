"""From text files of points to text files of results: each input file is clustered as a data set of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.operators.joint_clustering import cluster_sets
from triset.operators.reports import HEADER_LABELS, HEADER_ROUNDS
from triset.session import checkpoint_root, new_work_dir
from triset.sources.point_files import read_point_text, typed_points
from triset.sources.runs import RunSettings

#: labels up to which a result is a single file
LINES_PER_FILE = 10_000_000


def relative_name(spark: SparkSession, folder: str) -> F.Column:
    """The path below ``folder`` of a file that a reader names in full, URL-encoded, in column file_name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    inside = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    full = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return F.substring(full, F.instr(full, f"{inside}/") + len(inside) + 1, F.length(full))


def write_results(files: DataFrame, labels: DataFrame, report: DataFrame, rounds: int, folder: str) -> None:
    """One text result for each of ``files`` (data_set, file_name), in ``folder``/file_name=...: the round report, then the labels by point_id.

    A result of up to LINES_PER_FILE labels is one part file; a longer one is split between point ids
    into part files that follow each other.
    """
    grid = files.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
    counts = grid.join(report, ["data_set", "round"], "left").na.fill(0)
    text = F.format_string("Round %d: %d,%d,%d,%d", "round", "ds_points", "cs_clusters", "cs_points", "rs_points")
    heads = files.select("data_set", F.explode(F.array(
        *[F.struct(F.lit(n).cast("long").alias("place"), F.lit(line).alias("value")) for n, line in ((0, HEADER_ROUNDS), (rounds + 1, ""), (rounds + 2, HEADER_LABELS))]
    )).alias("_h")).select("data_set", "_h.*")
    top = heads.unionByName(counts.select("data_set", F.col("round").cast("long").alias("place"), text.alias("value")))
    long = labels.groupBy("data_set").count().where(F.col("count") > LINES_PER_FILE).select("data_set", F.lit(True).alias("_long"))
    body = labels.join(long, "data_set", "left").select("data_set", F.when(F.col("_long"), F.col("point_id")).alias("_from"), "point_id", F.concat_ws(",", "point_id", "cluster").alias("value"))
    lines = top.unionByName(body, allowMissingColumns=True).join(files, "data_set")
    # rows with equal keys stay together, so only long results are split
    order = ["file_name", F.col("_from").asc_nulls_first()]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order, F.col("place").asc_nulls_last(), "point_id")
     .select("file_name", "value").write.partitionBy("file_name").text(folder))


def cluster_text_files(spark: SparkSession, input_dir: str, output_dir: str, k: int = 10, seed: int = 7, d: int = FEATURES) -> DataFrame:
    """Cluster every text file of points in ``input_dir`` by itself in five rounds, and write one result for each to ``output_dir``.

    Returns file_name (the path below ``input_dir``), point_id and cluster: a main cluster, or -1 for points in side
    clusters and held back. Lines are read as in ``parse_point_lines``, and the last valid line of a repeated
    id wins. A file that is too small for ``k`` main clusters gets fewer, and one without points gets a result without labels.
    """
    checkpoint_root(spark)
    settings = RunSettings(0, k, 5, 0.2, seed, str(seed), 10, 7, None, "batch")
    lines = read_point_text(spark, input_dir).withColumn("file_name", relative_name(spark, input_dir))
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]  # one row for each file
    files = spark.createDataFrame(list(enumerate(names)), "data_set int, file_name string")
    points = typed_points(lines, d, ("file_name", "point_id")).join(files, "file_name").select("data_set", "point_id", "x").checkpoint()
    result = cluster_sets(points, settings, new_work_dir(spark, "cluster-files"), d)
    labels = result.labels if result else spark.createDataFrame([], "data_set int, point_id long, cluster int")
    report = result.report if result else spark.createDataFrame([], "data_set int, round int, ds_points long, cs_clusters long, cs_points long, rs_points long")
    write_results(files, labels, report, settings.rounds, output_dir)
    return labels.join(files, "data_set").select("file_name", "point_id", "cluster")
