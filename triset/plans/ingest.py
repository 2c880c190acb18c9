"""Input jobs: clean points, quarantines, raw point files, profiles and data quality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset import FEATURES
from triset.functions.distance import threshold
from triset.functions.features import delay_hours, feed_name, usable_x, utc_day
from triset.functions.summary import centre, spread, summary_aggs
from triset.operators.rounds import first_fraction_per_group
from triset.operators.rounds import sample_points as _sample
from triset.plans.common_sql import USABLE_POINTS_SQL
from triset.session import new_work_dir
from triset.sources import table
from triset.sources.observations import clean_points, quarantine_observations as _quarantine_obs, usable_points
from triset.sources.point_files import (
    classify_lines,
    parse_point_lines as _parse,
    quarantine_point_lines as _quarantine_lines,
    typed_points,
)

DAY_MICROS = 86_400_000_000


def observations(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "observations")


def clean_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Each point's current observation when its features are usable."""
    return clean_points(observations(spark, tables))


CLEAN_OBSERVATIONS_SQL = f"""WITH {USABLE_POINTS_SQL}
SELECT point_id, true_cluster, x,
       replace(lower(trim(source)), '‑', '-') AS source, observed_at, ingested_at
FROM pts"""


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def quarantine_observations(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Distinct deliveries whose features cannot be used, with the first reason; written as a table to ``out_dir``."""
    return _stored(_quarantine_obs(observations(spark, tables)), out_dir or new_work_dir(spark, "quarantine-observations"))


QUARANTINE_OBSERVATIONS_SQL = """
SELECT DISTINCT obs_id, point_id,
  CASE WHEN x IS NULL THEN 'null'
       WHEN len(x) <> 10 THEN 'width'
       WHEN len(list_filter(x, lambda v: v IS NULL)) > 0 THEN 'null_element'
       ELSE 'not_finite' END AS reason
FROM observations
WHERE x IS NULL OR len(x) <> 10 OR len(list_filter(x, lambda v: v IS NULL OR NOT isfinite(v))) > 0"""


def point_lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "point_lines")


def parse_point_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per valid raw line."""
    return _parse(point_lines(spark, tables))


# Line classification shared by the point-line reference queries.
LINE_FIELDS_SQL = r"""
f AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda v: trim(v)) AS fs,
         trim(regexp_replace(line, '\r$', '')) AS body
  FROM point_lines),
c AS (
  SELECT *,
    body = '' OR starts_with(body, '#') OR fs[1] = 'id' AS skip,
    CASE WHEN len(fs) <> 12 THEN 'field_count'
         WHEN NOT regexp_full_match(fs[1], '[+-]?[0-9]+') OR TRY_CAST(fs[1] AS BIGINT) IS NULL THEN 'bad_id'
         WHEN NOT (fs[2] = '' OR (regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL))
              THEN 'bad_label'
         WHEN len(list_filter(fs[3:12], lambda v:
                NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR TRY_CAST(v AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(v AS DOUBLE)))) > 0 THEN 'bad_value'
    END AS reason
  FROM f),
valid AS (
  SELECT file_name, line_no, fs[1]::BIGINT AS point_id, TRY_CAST(fs[2] AS INTEGER) AS true_cluster,
         list_transform(fs[3:12], lambda v: v::DOUBLE) AS x
  FROM c WHERE NOT skip AND reason IS NULL)"""

PARSE_POINT_LINES_SQL = f"WITH {LINE_FIELDS_SQL}\nSELECT * FROM valid"


def quarantine_point_lines(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected raw line with the first reason it fails; written as a table to ``out_dir``."""
    return _stored(_quarantine_lines(point_lines(spark, tables)), out_dir or new_work_dir(spark, "quarantine-lines"))


QUARANTINE_POINT_LINES_SQL = f"WITH {LINE_FIELDS_SQL}\nSELECT file_name, line_no, line, reason FROM c WHERE NOT skip AND reason IS NOT NULL"


def ingest_point_files(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw point lines; write the typed points table and the quarantine of rejected lines.

    Fails when no line is valid. Returns the typed points (one row per point_id; the larger
    file_name, then line_no, wins) as read back from the written table.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest-point-files")
    classified = classify_lines(point_lines(spark, tables)).persist()
    try:
        if classified.where(F.col("status") == "valid").limit(1).count() == 0:
            raise ValueError("no valid point line in the input")
        classified.where(F.col("status") == "reject").select("file_name", "line_no", "line", "reason").write.parquet(
            f"{out_dir}/quarantine"
        )
        typed_points(classified.where(F.col("status") == "valid").select("file_name", "line_no", "line")).write.parquet(
            f"{out_dir}/points"
        )
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/points")


INGEST_POINT_FILES_SQL = f"""WITH {LINE_FIELDS_SQL}
SELECT point_id, true_cluster, x, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY file_name DESC, line_no DESC) AS rn FROM valid)
WHERE rn = 1"""


def development_prefix(spark: SparkSession, tables: str, fraction: float = 0.1) -> DataFrame:
    """The first floor(fraction * m) valid lines of each file, in line order."""
    parsed = _parse(point_lines(spark, tables))
    kept = first_fraction_per_group(parsed, "file_name", "line_no", fraction)
    return kept.select("file_name", "line_no", "point_id", "true_cluster", "x")


DEVELOPMENT_PREFIX_SQL = f"""WITH {LINE_FIELDS_SQL}
SELECT file_name, line_no, point_id, true_cluster, x FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY file_name) AS m FROM valid)
WHERE rn <= floor(0.1 * m)"""


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Points per known class of the usable current points (outliers as -1)."""
    pts = usable_points(observations(spark, tables)).where(F.col("true_cluster").isNotNull())
    return pts.groupBy("true_cluster").agg(F.count(F.lit(1)).alias("points"))


CLASS_DISTRIBUTION_SQL = f"""WITH {USABLE_POINTS_SQL}
SELECT true_cluster, count(*) AS points FROM pts WHERE true_cluster IS NOT NULL GROUP BY 1"""


def class_distribution_lines(distribution: DataFrame) -> DataFrame:
    """Text form 'label → count', one line per label in label order."""
    return distribution.orderBy("true_cluster").select(
        F.format_string("%d → %d", "true_cluster", "points").alias("text")
    )


def class_profiles(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Per known class: points, centre and population spread of its usable current points."""
    pts = usable_points(observations(spark, tables), d).where(F.col("true_cluster").isNotNull())
    agg = pts.groupBy("true_cluster").agg(*summary_aggs("x", d, "points"))
    return agg.select("true_cluster", "points", centre("s", "points").alias("centre"),
                      spread("s", "q", "points").alias("sd"))


CLASS_PROFILES_SQL = f"""WITH {USABLE_POINTS_SQL},
e AS (SELECT true_cluster, point_id, i, x[i] AS v FROM pts, range(1, 11) t(i) WHERE true_cluster IS NOT NULL),
a AS (SELECT true_cluster, i, count(*) AS points, sum(v) AS s, sum(v * v) AS q FROM e GROUP BY ALL)
SELECT true_cluster, any_value(points) AS points,
       list(s / points ORDER BY i) AS centre,
       list(sqrt(greatest(q / points - (s / points) * (s / points), 0)) ORDER BY i) AS sd
FROM a GROUP BY true_cluster"""


def profile_points(spark: SparkSession, tables: str, d: int = FEATURES, batch_frac: float = 0.2) -> DataFrame:
    """One row: n, d, threshold, batch_size, min_width, max_width of the usable points."""
    pts = usable_points(observations(spark, tables), d)
    row = pts.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("x")).alias("lo"), F.max(F.size("x")).alias("hi")).first()
    n, lo, hi = int(row["n"]), row["lo"], row["hi"]
    if n and lo != hi:
        raise ValueError(f"points have unequal widths {lo}..{hi}")
    width = int(hi) if n else d
    return pts.sparkSession.createDataFrame(
        [(n, width, threshold(width), int(math.ceil(batch_frac * n)), lo, hi)],
        "n bigint, d int, threshold double, batch_size bigint, min_width int, max_width int",
    )


PROFILE_POINTS_SQL = f"""WITH {USABLE_POINTS_SQL}
SELECT count(*) AS n, max(len(x))::INT AS d, 2 * sqrt(max(len(x))) AS threshold,
       ceil(0.2 * count(*))::BIGINT AS batch_size, min(len(x))::INT AS min_width, max(len(x))::INT AS max_width
FROM pts"""


def feature_profile(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Per dimension 1..d over distinct deliveries with non-null x: presence, nulls, non-finite, range, mean."""
    rows = observations(spark, tables).select("obs_id", "x").where(F.col("x").isNotNull()).dropDuplicates(["obs_id"])
    aggs = []
    for i in range(d):
        v = F.get(F.col("x"), i)
        ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        aggs += [
            F.count(F.when(F.size("x") > i, 1)).alias(f"p{i}"),
            F.count(F.when((F.size("x") > i) & v.isNull(), 1)).alias(f"u{i}"),
            F.count(F.when(v.isNotNull() & ~ok, 1)).alias(f"f{i}"),
            F.min(F.when(ok, v)).alias(f"lo{i}"),
            F.max(F.when(ok, v)).alias(f"hi{i}"),
            F.avg(F.when(ok, v)).alias(f"m{i}"),
        ]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(F.lit(i + 1).alias("dim"), F.col(f"p{i}").alias("present"), F.col(f"u{i}").alias("nulls"),
                 F.col(f"f{i}").alias("not_finite"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 F.col(f"m{i}").alias("mean"))
        for i in range(d)
    ]
    return wide.select(F.inline(F.array(*structs)))


FEATURE_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT ON (obs_id) obs_id, x FROM observations WHERE x IS NOT NULL),
e AS (SELECT obs_id, i, len(x) >= i AS present, CASE WHEN len(x) >= i THEN x[i] END AS v FROM o, range(1, 11) t(i))
SELECT i::INT AS dim, count(*) FILTER (WHERE present) AS present,
       count(*) FILTER (WHERE present AND v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isfinite(v)) AS not_finite,
       min(v) FILTER (WHERE isfinite(v)) AS min, max(v) FILTER (WHERE isfinite(v)) AS max,
       avg(v) FILTER (WHERE isfinite(v)) AS mean
FROM e GROUP BY i"""


def daily_class_centroids(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Per known class and UTC measurement day: points and mean features."""
    obs = observations(spark, tables)
    pts = clean_points(obs, d).where(F.col("true_cluster").isNotNull())
    agg = pts.groupBy("true_cluster", utc_day("observed_at").alias("day")).agg(*summary_aggs("x", d, "points"))
    return agg.select("true_cluster", "day", "points", centre("s", "points").alias("centre"))


DAILY_CLASS_CENTROIDS_SQL = f"""WITH {USABLE_POINTS_SQL},
e AS (SELECT true_cluster, (epoch_us(observed_at) // {DAY_MICROS})::INT AS dn, i, x[i] AS v
      FROM pts, range(1, 11) t(i) WHERE true_cluster IS NOT NULL),
a AS (SELECT true_cluster, dn, i, count(*) AS points, sum(v) AS s FROM e GROUP BY ALL)
SELECT true_cluster, DATE '1970-01-01' + any_value(dn) AS day, any_value(points) AS points,
       list(s / points ORDER BY i) AS centre
FROM a GROUP BY true_cluster, dn"""


def late_arrivals(spark: SparkSession, tables: str, hours: float = 24.0) -> DataFrame:
    """Distinct deliveries that arrived more than ``hours`` after they were measured."""
    obs = observations(spark, tables).select("obs_id", "point_id", "observed_at", "ingested_at")
    late = obs.withColumn("delay_hours", delay_hours("observed_at", "ingested_at")).where(
        F.col("delay_hours") > F.lit(hours)
    )
    return late.dropDuplicates(["obs_id"])


LATE_ARRIVALS_SQL = """
SELECT DISTINCT obs_id, point_id, observed_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS delay_hours
FROM observations WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000"""


def source_quality(spark: SparkSession, tables: str, d: int = FEATURES) -> DataFrame:
    """Per feed: deliveries, re-deliveries, corrections, unusable features, missing labels, late rows.

    One scan. The feature check, missing label and delay become flags on each row
    before any shuffle, so the feature arrays never move; copies of a delivery
    (rows equal in obs_id) collapse by obs_id with map-side partial counts, then one
    row per delivery is checked against its point's first arrival and summed per feed.
    """
    rows = observations(spark, tables).select(
        "obs_id", "point_id", "ingested_at", feed_name("source").alias("source"),
        (~usable_x("x", d)).alias("_unusable"),
        F.col("true_cluster").isNull().alias("_unlabelled"),
        (delay_hours("observed_at", "ingested_at") > 24.0).alias("_late"),
    )
    per_obs = rows.groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("point_id").alias("point_id"),
        F.min("ingested_at").alias("ingested_at"),
        F.min("source").alias("source"),
        F.max("_unusable").alias("_unusable"),
        F.max("_unlabelled").alias("_unlabelled"),
        F.max("_late").alias("_late"),
    )
    first_seen = per_obs.groupBy("point_id").agg(F.min("ingested_at").alias("_first"))
    per_feed = per_obs.join(first_seen, "point_id").groupBy("source").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("obs"),
        F.count(F.when(F.col("ingested_at") > F.col("_first"), 1)).alias("corrections"),
        F.count(F.when(F.col("_unusable"), 1)).alias("unusable"),
        F.count(F.when(F.col("_unlabelled"), 1)).alias("unlabelled"),
        F.count(F.when(F.col("_late"), 1)).alias("late"),
    )
    return per_feed.select(
        "source", F.col("deliveries").cast("bigint").alias("deliveries"), "obs",
        (F.col("deliveries") - F.col("obs")).cast("bigint").alias("redelivered"),
        "corrections", "unusable", "unlabelled", "late",
    )


SOURCE_QUALITY_SQL = """
WITH o AS (SELECT *, replace(lower(trim(source)), '‑', '-') AS feed FROM observations),
first_seen AS (SELECT point_id, min(ingested_at) AS first_at FROM o GROUP BY point_id),
dist AS (SELECT DISTINCT ON (obs_id) * FROM o),
flags AS (
  SELECT d.feed, count(*) AS obs,
         count(*) FILTER (WHERE d.ingested_at > f.first_at) AS corrections,
         count(*) FILTER (WHERE NOT coalesce(x IS NOT NULL AND len(x) = 10
                AND len(list_filter(x, lambda v: v IS NULL OR NOT isfinite(v))) = 0, false)) AS unusable,
         count(*) FILTER (WHERE true_cluster IS NULL) AS unlabelled,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS late
  FROM dist d JOIN first_seen f USING (point_id) GROUP BY d.feed),
deliv AS (SELECT feed, count(*) AS deliveries FROM o GROUP BY feed)
SELECT d.feed AS source, deliveries, obs, deliveries - obs AS redelivered, corrections, unusable, unlabelled, late
FROM deliv d JOIN flags f ON d.feed IS NOT DISTINCT FROM f.feed"""


def approx_distinct_points_by_source(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct point_id per feed (HyperLogLog++, relative error about ``rsd``)."""
    obs = observations(spark, tables)
    return obs.groupBy(feed_name("source").alias("source")).agg(
        F.approx_count_distinct("point_id", rsd).alias("points")
    )


def sample_points(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded random ``fraction`` of the usable points, each kept independently."""
    return _sample(usable_points(observations(spark, tables)), fraction, seed)


