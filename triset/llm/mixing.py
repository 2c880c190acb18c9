"""Mixes sources to target weights, in fixed-length blocks of words.

The words of each source are laid end to end and cut into blocks. Every output shard draws how many
blocks it takes from each source. The n-th block taken from a source is the n-th of a pseudorandom
permutation of its blocks, and of a further permutation once all have been taken. A join by block
index then says which words of which documents fill each place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triset.llm.batches import mixed, slices, texts_of, unused
from triset.llm.positions import with_start
from triset.session import checkpoint_root

BLOCK_WORDS = 128
#: sources up to which their table is broadcast
BROADCAST_SOURCES = 100_000


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The place of each index in a pseudorandom permutation of 0..size-1 that ``key`` selects.

    A four-round Feistel network over the next even number of bits, applied again to results that
    lie outside the range.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x, h, m, k = out[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for turn in range(1, 5):
            left, right = right, left ^ (mixed(mixed(k + np.uint64(turn)) + right) & m)
        out[todo] = (left << h) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def source_table(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """number, source, source_size and target of each source in ``sizes`` (source, size), stored in the checkpoint folder.

    Targets are shares of the total size by weight, none above ``most`` times its source's size. What a
    source can't take is shared again by weight among those below their limit: all of these get the same
    amount for each unit of weight, and a pass over the sources corrects it until no further one is above.
    """
    checkpoint_root(sizes.sparkSession)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    table = found.select("number", "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit")).checkpoint()
    total, each, before = table.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while each != before:
        full = F.col("limit") <= F.col("weight") * each
        taken, open_ = table.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        each, before = (total - (taken or 0.0)) / open_ if open_ else float("inf"), each
    return table.select("number", "source", "source_size", F.least("limit", F.col("weight") * each).alias("target"))


def shard_counts(quota: int, shards: int, seed: int) -> np.ndarray:
    """How many of a source's blocks each output shard takes: a multinomial draw whose sum is the quota."""
    return np.random.default_rng(seed).multinomial(quota, np.full(shards, 1 / shards))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of each document, stored in the checkpoint folder.

    Rows that share a doc_id count as one document: the one with the most words.
    """
    checkpoint_root(docs.sparkSession)

    def counted(batches):
        for batch in slices(batches):
            sizes = [len(t.split()) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    rows = docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(counted, "doc_id long, source string, size long")
    largest = rows.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("row"))
    return largest.select("doc_id", "row.source", "row.size").checkpoint()


def mix_sources(sizes: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, block: int = BLOCK_WORDS,
                shards: int | None = None, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix, and the table of its sources.

    ``sizes`` comes from ``measured``. The mix has a row for each part of a document in each place:
    shard, place (in the source's sequence), repeat (0 the first time the words are taken), doc_id,
    first (word), words. Sources, ordered by code point with null last, get ``weights`` in turn. Tasks draw
    how many blocks each shard takes from a source, by a multinomial that is held to the source's total, so
    the totals meet the targets to within a block.
    """
    spark = sizes.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = source_table(sizes, weights, most)
    known = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    blocks = F.ceil(F.col("source_size") / block)
    quota = F.least(F.round(F.col("target") * blocks / F.col("source_size")), F.floor(blocks * float(most))).cast("long")

    def drawn(batches):
        for batch in batches:
            for number, quota, size in zip(*(batch.column(c).to_pylist() for c in ("number", "quota", "size"))):
                counts = shard_counts(quota, shards, seed * 1_000_003 + number)
                ends = np.cumsum(counts)
                taken = np.flatnonzero(counts)
                same = lambda value, kind: pa.array(np.full(len(taken), value), kind)
                yield pa.RecordBatch.from_arrays([pa.array(taken, pa.int32()), same(number, pa.int32()), pa.array((ends - counts)[taken]), pa.array(ends[taken] - 1),
                                                  same(size, pa.int64())], ["shard", "number", "first", "last", "size"])

    @F.pandas_udf("long")
    def block_of(number: pd.Series, place: pd.Series, size: pd.Series) -> pd.Series:
        turn = place // size
        key = mixed(np.uint64(seed) + number.to_numpy().astype(np.uint64) * np.uint64(1 << 32) + turn.to_numpy().astype(np.uint64))
        return pd.Series(permuted((place % size).to_numpy(), size.to_numpy(), key))

    draws = sources.where("source_size > 0").select("number", quota.alias("quota"), blocks.alias("size"))
    places = (draws.mapInArrow(drawn, "shard int, number int, first long, last long, size long").repartition(shards, "shard")
              .select("shard", "number", F.explode(F.sequence("first", "last")).alias("place"), "size")
              .select("shard", "number", "place", F.expr("place div size").alias("repeat"), block_of("number", "place", "size").alias("block")))
    numbered = sizes.join(known, sizes.source.eqNullSafe(sources.source)).where("size > 0").select("doc_id", "number", "size")
    spans = with_start(numbered, "number", ["doc_id"], "size")
    first, last = F.greatest("start", F.col("block") * block), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    parts = (spans.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))))
             .select("number", "block", "doc_id", (first - F.col("start")).alias("first"), (last - first).alias("words")))
    # Spark expects few places, as it doesn't foresee what explode adds, and would broadcast them
    return places.hint("merge").join(parts, ["number", "block"]).select("shard", "number", "place", "repeat", "doc_id", "first", "words"), sources


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row for each time a document is taken.

    A document that is taken in part keeps the words taken, joined by single spaces; one taken whole
    keeps its text as it is. n_chars, if there, is set anew. Documents without words are left out. Rows
    equal in id, source and text count once.
    """
    key, own = unused("key", docs.columns), unused("parts", docs.columns)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    mix, _ = mix_sources(measured(keyed.select(F.col(key).alias("doc_id"), "source", "text")), **options)
    taken = mix.groupBy(F.col("doc_id").alias(key), "repeat").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias(own)).drop("repeat")
    nth = unused("nth", keyed.columns)
    once = keyed.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(nth) == 1)
    joined = once.join(taken, key).select(*[F.col(f"`{c}`") for c in docs.columns], own)
    names, at = docs.columns, docs.columns.index("text")

    def cut(batches):
        for batch in slices(batches):
            texts = []
            for text, parts in zip(texts_of(batch), batch.column(own).to_pylist()):
                words = text.split()
                whole = sum(p["words"] for p in parts) >= len(words)
                texts.append((text if whole else b" ".join(w for p in parts for w in words[p["first"] : p["first"] + p["words"]])).decode())
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            if "n_chars" in names:
                columns[names.index("n_chars")] = pa.array(map(len, texts), pa.int64()).cast(batch.column("n_chars").type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)


def document_shares(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target and taken, in words."""
    sizes = measured(spark.read.parquet(f"{tables}/documents.parquet"))
    mix, sources = mix_sources(sizes)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    known = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select("doc_id", "size", "source_size", "target")
    return (known.join(taken, known.doc_id.eqNullSafe(taken.doc_id), "left")
            .select(known.doc_id, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
