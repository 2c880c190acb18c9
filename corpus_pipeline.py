"""Prepares the documents table for training: rated, deduplicated, mixed by source and packed.

Each stage takes (spark, docs, tables), where ``tables`` is the folder of input tables, and returns
a DataFrame. It is stored before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.mixing import mixed_documents
from triset.llm.near_duplicates import distinct_documents
from triset.llm.packing import default_tokenizer, pack
from triset.llm.passages import without_repeats
from triset.llm.quality import good_documents
from triset.session import new_work_dir


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents rated good by a model of the quality labels."""
    ratings = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return good_documents(docs, ratings).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return distinct_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages of 35 words or more that also occur elsewhere."""
    kept = without_repeats(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents taken from each source in proportion to its weight, some in part and some repeatedly."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every token of every document in sequences of 4096 tokens."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is kept as Parquet in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
