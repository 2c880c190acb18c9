"""Running totals over groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_start(rows: DataFrame, group: str, order: list[str], value: str, parts: int | None = None) -> DataFrame:
    """``rows`` plus ``start``: the sum of ``value`` over the earlier rows of the same group.

    Each group is dealt over ``parts`` parts (by default as many as there are shuffle partitions) by
    a hash of the ``order`` columns. A running sum inside each part is raised by the total of the
    parts before it, so the order is fixed, but isn't that of the columns. ``group`` holds no nulls.
    ``rows`` is read twice: pass a stored table.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier(group).orderBy("_part")), F.lit(0))).drop("_sum"))
    inside = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(earlier(group, "_part").orderBy(*order)), F.lit(0)))
    return inside.join(before, [group, "_part"]).withColumn("start", F.col("_inside") + F.col("_before")).drop("_part", "_inside", "_before")
