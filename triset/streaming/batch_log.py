"""Append-only per-micro-batch tables that make ``foreachBatch`` sinks idempotent.

Each micro-batch writes its rows to a fresh folder ``batch=<id>/attempt=<uuid>``.
A replayed batch (after a failure between the write and the stream's commit)
writes an identical second attempt; readers take exactly one complete attempt
per batch, so nothing is counted twice and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def append(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        folder = f"{self.path}/batch={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)

    def attempts(self, before: int | None = None) -> list[tuple[int, str]]:
        """(batch_id, folder) of one complete attempt per batch, in batch order."""
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        out = []
        for b in fs.listStatus(root):
            name = b.getPath().getName()
            if not name.startswith("batch="):
                continue
            bid = int(name.split("=", 1)[1])
            if before is not None and bid >= before:
                continue
            done = sorted(
                a.getPath().toString() for a in fs.listStatus(b.getPath())
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
            )
            if done:
                out.append((bid, done[0]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every batch (one attempt each) with a ``batch`` column."""
        chosen = self.attempts(before)
        if not chosen:
            return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0).cast("int"))
        # one scan over the chosen folders; batch and attempt come back as partition columns
        return self.spark.read.option("basePath", self.path).parquet(*[f for _, f in chosen]).drop("attempt")

    def latest(self) -> DataFrame | None:
        """Rows of the highest batch only (for logs that store a whole state per batch)."""
        chosen = self.attempts()
        if not chosen:
            return None
        bid, folder = chosen[-1]
        return self.spark.read.option("basePath", self.path).parquet(folder).drop("attempt")
