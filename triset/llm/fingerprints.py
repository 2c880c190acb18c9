"""Document fingerprints by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing on its symbols says so, which depends
only on a few neighbouring symbols. Phrases are named by their content and parsed again, level by
level. Equal passages therefore get the same names inside, wherever they stand. The fingerprint
keeps the smallest hashed names of the upper levels in a fixed number of bins.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import mixed, slices, texts_of

#: phrases count from this level on (about 3 symbols more to a phrase with each level)
FIRST_LEVEL, LEVELS = 3, 6
BINS = 64


def _joined(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each run of values between two starts, from the values and their order."""
    lengths = np.diff(np.append(starts, len(values)))
    place = (np.arange(len(values)) - np.repeat(starts, lengths)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(values + place * np.uint64(0x9E3779B97F4A7C15)), starts) + lengths.astype(np.uint64))


def parse_level(names: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and text starts of the next level. ``heads`` are the indices where texts start."""
    first = np.zeros(len(names), bool)
    first[heads] = True
    # repeated symbols become one, so that neighbours differ
    keep = np.flatnonzero(first | np.concatenate([[True], names[1:] != names[:-1]]))
    runs = np.diff(np.append(keep, len(names))).astype(np.uint64)
    symbols = np.where(runs > 1, mixed(names[keep] + runs), names[keep])
    first = first[keep]
    # coin tossing: a symbol's label is the lowest bit in which it differs from the one before it, and that bit
    label = symbols
    for _ in range(4):
        differs = label ^ np.concatenate([label[:1], label[:-1]])
        differs[first] = label[first] | label.dtype.type(1 << (8 * label.itemsize - 1))
        low = np.bitwise_count((differs & (~differs + label.dtype.type(1))) - label.dtype.type(1))
        label = (2 * low + ((label >> low.astype(label.dtype)) & label.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    # a phrase starts at each local maximum of the labels, but not at a text's second or last symbol
    cut = first.copy()
    cut[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:]) & ~first[:-2] & ~first[2:]
    starts = np.flatnonzero(cut)
    return _joined(symbols, starts), np.searchsorted(starts, np.flatnonzero(first))


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of BINS 16-bit values for each text; 0 marks an empty bin."""
    out = np.full((len(texts), BINS), np.iinfo(np.uint64).max, np.uint64)
    rows = np.flatnonzero([len(t) > 0 for t in texts])
    if len(rows):
        names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.array([len(texts[r]) for r in rows])
        heads = np.cumsum(lengths) - lengths
        for level in range(1, LEVELS + 1):
            names, heads = parse_level(names, heads)
            if level >= FIRST_LEVEL:
                of = np.repeat(rows, np.diff(np.append(heads, len(names))))
                hashed = mixed(names + np.uint64(level))
                np.minimum.at(out, (of, (hashed % np.uint64(BINS)).astype(np.int64)), hashed >> np.uint64(8))
    return np.where(out == np.iinfo(np.uint64).max, 0, out % np.uint64(65535) + np.uint64(1)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either has filled: 1 for equal fingerprints, 0 for none in common."""
    filled = ((a != 0) | (b != 0)).sum(axis=1)
    return np.where(filled, ((a == b) & (a != 0)).sum(axis=1) / np.maximum(filled, 1), 1.0)


def with_next_text(docs: DataFrame, finish, schema: str) -> DataFrame:
    """``finish(batch of (doc_id, text), next texts)`` over all documents by descending doc_id.

    The document after the last is the first. Documents are dealt by ranges of doc_id; the first row
    of each range also goes, as a guest, to the range whose last row it follows. Ranges hold about the
    same number of rows, as many as there are shuffle partitions. Null ids come last, and rows that
    share an id are ordered by their text.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    limits = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    limits = sorted(set(limits))
    # number of limits at or below the id, so ranges are numbered upwards
    part = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x <= F.coalesce("doc_id", F.lit(-(1 << 63))))) if limits else F.lit(0)
    tops = {r.part: r.top for r in docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).collect()}  # one row for each range
    order = sorted(tops, reverse=True)
    before = {tops[p]: order[i - 1] for i, p in enumerate(order)}  # first row of a range -> the range it is a guest of
    guests = spark.createDataFrame([(t, p) for t, p in before.items()], "top long, host int")
    own = docs.select(part.alias("part"), F.lit(0).alias("guest"), "doc_id", "text")
    visiting = docs.join(F.broadcast(guests), docs.doc_id.eqNullSafe(guests.top)).select(F.col("host").alias("part"), F.lit(1).alias("guest"), "doc_id", "text")

    def rows(batches):
        held, part, done = None, None, False  # the last row waits for the one after it
        for batch in slices(batches):
            kept, following = [], []
            for i, (number, guest) in enumerate(zip(batch.column("part").to_pylist(), batch.column("guest").to_pylist())):
                row = batch.slice(i, 1)
                if number != part:
                    held, part, done = None, number, False
                if held is not None and not done:
                    kept.append(held)
                    following.append(row.column("text")[0].as_py())
                done = done or bool(guest)
                held = None if done else row
            if kept:
                yield from finish(pa.Table.from_batches(kept), following)

    return (own.union(visiting).repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(rows, schema))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited version, and how near they are to each other.

    The edited text has its last half (rounded down, in code points) replaced by as many code points
    from the start of the next document, or all it has. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next (likeness to the next document). Null texts are empty.
    """
    def finish(table: pa.Table, following: list[str]):
        texts = table.column("text").to_pylist()
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
        own, changed, after = fingerprints(texts), fingerprints(edited), fingerprints(following)
        text = lambda marks: pa.array([m.tobytes().hex() for m in marks])
        yield pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks(), pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
             text(own), text(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs, finish, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts: see ``fingerprint_edits``."""
    return fingerprint_edits(spark.read.parquet(f"{tables}/documents.parquet"))
