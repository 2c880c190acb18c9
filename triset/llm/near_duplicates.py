"""Joins documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Documents with equal shingle sets form a class, and one of each class is compared. Bands of MinHash
values bring candidates into neighbourhoods. There, MinHash values are compared a few at a time, and
a pair is dropped once the posterior probability that it reaches the threshold is too low. The
remaining pairs are verified on their shingles.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import binary, coded_words, hashes, mixed, ragged, run_hashes, slices, texts_of
from triset.llm.components import components
from triset.session import checkpoint_root

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: a pair at 0.8 shares one of 40 bands of 7 values with a probability of 0.9999
BANDS, BAND_VALUES = 40, 7
#: MinHash values compared by the end of each step, and the probability at which a pair is dropped
STEPS, TOLERANCE = (16, 32, 64, 128), 1e-5
#: classes of a neighbourhood that one task compares with as many others
BLOCK = 512


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashed distinct shingles of all texts, sorted within each, and how many each text has.

    A text of fewer words has a single shingle of all of them; one without words has none.
    """
    codes, counts, words = coded_words(texts)
    words = hashes(words)[codes]
    starts = np.cumsum(counts) - counts
    usable = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(texts)), usable)
    runs = run_hashes(words, width)[ragged(starts, usable)] if usable.any() else np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    runs = np.concatenate([runs, np.array([run_hashes(words[starts[i] : starts[i] + counts[i]], counts[i])[0] for i in short], np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])
    return runs[new], np.bincount(text[new], minlength=len(texts))


def minhashes(shingles: np.ndarray, counts: np.ndarray, number: int) -> np.ndarray:
    """``number`` MinHash values for each set; all sets hold something."""
    starts = np.cumsum(counts) - counts
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    factors = (mixed(np.arange(1, number + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    out = np.empty((len(counts), number), np.uint32)
    for i, factor in enumerate(factors):
        value = (low ^ factor) * (factor | np.uint32(1)) + high
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        out[:, i] = np.minimum.reduceat(value, starts)
    return out


def needed_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` that leave a posterior probability of ``tolerance``.

    With a uniform prior, P(J >= t | m of n equal) is the chance of at most m successes in n + 1 trials of probability t.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if total >= tolerance:
            return matches
    return compared


def similar_pairs(shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (left[i], right[i]) of sets that reach ``similarity``."""
    values, equal, done = minhashes(shingles, counts, STEPS[-1]), np.zeros(len(left), np.int64), 0
    smaller, larger = np.minimum(counts[left], counts[right]), np.maximum(counts[left], counts[right])
    alive = smaller >= similarity * larger - 1e-9
    left, right, equal = left[alive], right[alive], equal[alive]
    for step in STEPS:
        equal = equal + (values[left, done:step] == values[right, done:step]).sum(axis=1)
        alive = equal >= needed_matches(step, similarity)
        left, right, equal, done = left[alive], right[alive], equal[alive], step
    if not len(left):
        return left, right
    # exact intersections, from the incidence matrix of the sets still compared and their shared shingles
    sets, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    at = ragged((np.cumsum(counts) - counts)[sets], counts[sets])
    _, column, times = np.unique(shingles[at], return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    row, shared = np.repeat(np.arange(len(sets)), counts[sets]), times[column] > 1
    row, column = row[shared], number[column[shared]]
    a, b = place[: len(left)], place[len(left) :]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1, 4096):
        part = (column >= start) & (column < start + 4096)
        incidence = np.zeros((len(sets), min(4096, int(number[-1]) + 1 - start)), np.float32)
        incidence[row[part], column[part] - start] = 1
        total += incidence @ incidence.T
    common = total[a, b]
    alive = common >= similarity * (counts[left] + counts[right] - common) - 1e-6
    return left[alive], right[alive]


def _set_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set; null (0 elements) sets get 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles ^ np.uint64(0x5555555555555555)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), 0).view(np.int64)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and n_links for every row of ``docs`` (doc_id, text).

    Documents tied by a chain of links share a class_id, the smallest doc_id among them. n_links is
    the number of other documents at ``similarity`` or more, copies included. Texts without words, null
    ones too, are linked to nothing. A link is lost with a probability of about 0.0001 at most, which
    falls quickly above the threshold.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def signed(batches):
        for batch in slices(batches):
            shingles, counts = shingle_sets(texts_of(batch))
            some = counts > 0
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            if some.any():
                values = minhashes(shingles, counts[some], BANDS * BAND_VALUES).astype(np.uint64).reshape(-1, BANDS, BAND_VALUES)
                key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(values), 1), np.uint64)
                for i in range(BAND_VALUES):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
                bands[some] = key
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_set_keys(shingles, counts)), binary(bands.ravel(), np.full(len(bands), BANDS))],
                                             ["doc_id", "set", "bands"])

    rows = docs.mapInArrow(signed, "doc_id long, set long, bands binary").checkpoint()
    classes = rows.where("set != 0 and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("bands", i * 8 + 1, F.lit(8))))
    banded = classes.select("node", band.alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader != last").drop("last")
    hoods = components(banded.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("component", "hood")

    members = hoods.join(hoods.groupBy("hood").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "hood").join(classes.drop("bands"), "node")
    texts = docs.join(members, docs.doc_id == members.node).select("node", "set", "copies", "hood", "blocks", "text")

    def cut(batches):
        for batch in slices(batches):
            shingles, counts = shingle_sets(texts_of(batch))
            same = pa.array(_set_keys(shingles, counts) == batch.column("set").to_numpy())  # not another text under the same id
            columns = [batch.column(c) for c in ("node", "copies", "hood", "blocks")] + [binary(shingles, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "hood", "blocks", "shingles"]).filter(same)

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (texts.mapInArrow(cut, "node long, copies long, hood long, blocks int, shingles binary").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))

    def compared(table: pa.Table) -> pa.Table:
        node, once = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
        cells = [np.frombuffer(c, np.uint64) for c in table.column("shingles").to_pylist()]
        left, right = np.triu_indices(len(node), 1)
        if table.column("i")[0] != table.column("j")[0]:  # pairs inside a block are compared where it meets itself
            left, right = (x[block[left] != block[right]] for x in (left, right))
        left, right = similar_pairs(np.concatenate(cells), np.array([len(c) for c in cells]), left, right, similarity)
        links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
        root, before = np.arange(len(node)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, right, root[left])
            np.minimum.at(root, left, root[right])
        return pa.table({"node": node, "links": links.astype(np.int64), "root": node[root]})

    linked = dealt.groupBy("hood", "i", "j").applyInArrow(compared, "node long, links long, root long").where("links > 0").checkpoint()
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.drop("bands").join(groups, "node", "left").join(links, "node", "left").select("set", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    return (rows.select("doc_id", "set").join(known, "set", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links")))


def distinct_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Rows equal in id and text count as one document. Different texts under one id stay if any of them does.
    Documents without an id can't be told apart by one, and all stay.
    """
    kept = near_duplicates(docs, similarity).where("doc_id = class_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
