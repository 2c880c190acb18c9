"""How text filters overlap: what each removes, alone and after the others, in every order.

Each document gets a mask of the filters it fails. All figures are sums over masks, so documents are
counted once for each part and mask, whatever the number of orders.

The costly filter is the one for repeated texts. A counting Bloom filter comes first: tasks count how
often each cell is touched, and the merged counts prove most texts to be unique. Only texts that may
be repeated are shuffled, to find the smallest id of each by its full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import slices, texts_of
from triset.session import checkpoint_root

#: cells of the Bloom filter that a text touches, and cells for each text
TOUCHED, CELLS_PER_TEXT = 4, 12
#: cells that one row of the merged filter holds, and the most pages there are. With the most, 32 MB
#: are broadcast; in tables of over 20 million texts the filter then clears fewer of them.
PAGE_CELLS, MOST_PAGES = 1 << 20, 1 << 8
#: texts whose cells a task holds before it sends them
HELD_TEXTS = 1 << 18
FILTERS = "ABCDE"
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))


def touched_cells(texts: list[bytes], cells: int) -> np.ndarray:
    """The cells of each text (rows), from two halves of one 128-bit hash."""
    halves = np.frombuffer(b"".join(xxhash.xxh3_128_digest(t) for t in texts), np.uint64).reshape(-1, 2)
    return (halves[:, :1] + np.arange(TOUCHED, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))) % np.uint64(cells)


def shared_cells(docs: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell of the filter: whether it was touched more than once. Tasks send no cell more than twice."""
    def touches(batches):
        held, texts = [], 0
        def sent():
            cell, times = np.unique(np.concatenate(held), return_counts=True)
            cell = np.repeat(cell, np.minimum(times, 2))
            edges = np.searchsorted(cell, np.arange(0, cells + 1, PAGE_CELLS, dtype=np.uint64))
            rows = [(page, (cell[a:b] % PAGE_CELLS).astype(np.uint32).tobytes()) for page, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            return pa.RecordBatch.from_pylist([{"page": p, "cells": c} for p, c in rows], pa.schema([("page", pa.int32()), ("cells", pa.binary())]))
        for batch in slices(batches):
            held.append(touched_cells(texts_of(batch), cells).ravel())
            texts += batch.num_rows
            if texts >= HELD_TEXTS:
                yield sent()
                held, texts = [], 0
        if held:
            yield sent()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PAGE_CELLS, np.uint8)
        for batch in batches:
            page = batch.column("page")[:1]
            for part in batch.column("cells").to_pylist():
                cell, times = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, 2)
        yield pa.RecordBatch.from_arrays([page, pa.array([np.packbits(counts > 1).tobytes()])], ["page", "bits"])

    bits = np.zeros(cells // 8, np.uint8)
    for row in docs.select("text").mapInArrow(touches, "page int, cells binary").groupBy("page").applyInArrow(merged, "page int, bits binary").collect():
        bits[row.page * PAGE_CELLS // 8 : (row.page + 1) * PAGE_CELLS // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def failures(texts: list[bytes], characters: np.ndarray) -> np.ndarray:
    """The mask of each text for the filters that look at one text: bit 0 for A, and so on.

    A: fewer than 50 words; B: fewer than 65% of the words are distinct; C: over 5% of the characters are
    upper-case A to Z; D: holds one of #$%&*|.
    """
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    upper = np.array([len(t) - len(t.translate(None, UPPER_CASE)) for t in texts])
    symbols = np.array([len(t.translate(None, b"#$%&*|")) < len(t) for t in texts])
    return (counts < 50) | (100 * distinct < 65 * counts) << 1 | (100 * upper > 5 * characters) << 2 | symbols.astype(int) << 3


def filter_masks(docs: DataFrame, part: str = "source") -> DataFrame:
    """doc_id, part (a null ``part`` column counts as empty) and mask, the filters that the document fails, for every row.

    The last filter, E, removes texts that are identical to that of a smaller doc_id. A null text counts
    as empty. A document without an id is never a repeat, nor makes others one; rows that share an id
    don't repeat each other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    pages = min(max(-(-docs.count() * CELLS_PER_TEXT // PAGE_CELLS), 1), MOST_PAGES)
    cells = pages * PAGE_CELLS
    shared = spark.sparkContext.broadcast(shared_cells(docs, cells))

    def masked(batches):
        for batch in slices(batches):
            texts = texts_of(batch)
            cell = touched_cells(texts, cells)
            again = (shared.value[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7))).astype(np.uint8) & 1).all(axis=1)
            mask = failures(texts, pc.utf8_length(batch.column("text")).to_numpy())
            repeated = pa.array([t if a else None for t, a in zip(texts, again)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(mask, pa.int32()), repeated], ["doc_id", "part", "mask", "repeated"])

    rows = docs.mapInArrow(masked, "doc_id long, part string, mask int, repeated string")
    rows = rows.withColumn("hash", F.when(F.col("repeated").isNotNull() & F.col("doc_id").isNotNull(), F.xxhash64("repeated"))).checkpoint()
    # counted before the shuffle, so that thousands of copies leave a task as one row
    first = rows.where("hash is not null").groupBy("repeated", "hash").agg(F.min("doc_id").alias("doc_id"))
    found = rows.drop("repeated").join(first.select("doc_id", "hash", F.lit(0).alias("again")), ["doc_id", "hash"], "left")
    again = F.when(F.col("hash").isNull(), 0).otherwise(F.coalesce("again", F.lit(1)))
    return found.select("doc_id", "part", (F.col("mask") + 16 * again).alias("mask"))


def effects() -> list[tuple]:
    """What a document with each mask adds to each step of each order of the filters."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            for mask in range(1 << len(FILTERS)):
                fails, gone = mask >> bit & 1, int(mask & before > 0)
                # of all orders, it is first among the filters that the document fails in this share
                first = fails * 120 // mask.bit_count() if mask else 0
                rows.append((mask, "".join(FILTERS[b] for b in order), step, int(not fails and not gone), fails * (1 - gone), fails * gone,
                             int(mask == 1 << bit), first))
            before |= 1 << bit
    return rows


def interactions(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: the documents kept, removed, and so on.

    ``labels`` has doc_id, quality and toxic; a document with several labels has each of them that is 1
    in any. The filter of a step is the letter there in filter_order. shapley is what that filter removes,
    summed over all orders.
    """
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    count = lambda condition: F.count(F.when(condition, 1))
    counts = masks.join(labelled, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), count(F.col("quality") == 1).alias("good"), count(F.col("toxic") == 1).alias("toxic"))
    table = masks.sparkSession.createDataFrame(effects(), "mask int, filter_order string, step int, kept long, removed long, redundant long, "
                                               "unique_fails long, shapley long")
    total = lambda times, by="n": F.sum(F.col(times) * F.col(by))
    # one row for each mask and step, whatever the input
    return counts.join(F.broadcast(table), "mask").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"), total("unique_fails").alias("unique_fails"),
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"), total("shapley").alias("shapley"))


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from the documents of each source, in all 120 orders."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return interactions(filter_masks(docs), spark.read.parquet(f"{tables}/labels.parquet"))
