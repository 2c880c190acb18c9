"""Finds and removes passages that occur more than once, by counting windows of words.

Every window of a fixed number of words that starts in more than one place is repeated. Windows are
grouped by anchors: of the short word runs inside a window, the one with the smallest hash. Equal
windows have equal anchors, so all copies of a window meet in one group, where they are counted by
the 64-bit hashes of their words. Repeated windows that overlap or touch make up a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import binary, coded_words, hashes, mixed, ragged, run_hashes, slices, texts_of, unused

#: words in a window, and in the runs among which its anchor is chosen
WINDOW_WORDS, ANCHOR_WORDS = 35, 8
#: windows that one row of the index covers: one bit each in an integer
RUN = 31
#: windows that a task compares at a time
COMPARED = 1 << 20
#: share of the documents from which crowded anchors are told, and the rows that one has there at least
SAMPLE, CROWDED = 1 / 64, 1000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _bits(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The flags from each start to the next as bits of an integer, the first one lowest."""
    place = np.arange(len(flags)) - np.repeat(starts, np.diff(np.append(starts, len(flags))))
    return np.add.reduceat(flags.astype(np.int64) << place, starts) if len(starts) else np.empty(0, np.int64)


def window_index(texts: list[bytes], window: int, crowded: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: (text, first word, anchor, windows, bits of those repeated here, window hashes).

    Windows seen before among these texts aren't sent again: a run of only such windows has no
    hashes, and a number of its own in place of the anchor, so that common passages stay spread out.
    Windows with a ``crowded`` anchor (sorted) have their own hash in its place, which parts all but equal ones.
    """
    codes, counts, words = coded_words(texts)
    words = hashes(words)[codes]
    starts = np.cumsum(counts) - counts
    usable = np.maximum(counts - window + 1, 0)
    at = ragged(starts, usable)
    if not len(at):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    text = np.repeat(np.arange(len(texts)), usable)
    short = min(ANCHOR_WORDS, window)
    whole, anchor = run_hashes(words, window)[at], _smallest(run_hashes(words, short), window - short + 1)[at]
    if len(crowded):
        anchor = np.where(crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor, whole, anchor)
    first = at - starts[text]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    begun = np.flatnonzero(new)
    within = np.arange(len(at)) - np.repeat(begun, np.diff(np.append(begun, len(at))))
    run = np.flatnonzero(within % RUN == 0)

    _, earliest, inverse, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    fresh = np.zeros(len(at), bool)
    fresh[earliest] = True
    repeated, sent = _bits(times[inverse] > 1, run), np.logical_or.reduceat(fresh, run)
    length = np.diff(np.append(run, len(at)))
    key = np.where(sent, anchor[run], mixed(anchor[run] + text[run].astype(np.uint64) * np.uint64(1 << 20) + first[run].astype(np.uint64)))
    return text[run], first[run], key, np.where(sent, length, 0), repeated, whole[np.repeat(sent, length)]


def found_elsewhere(sizes: np.ndarray, repeated: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For rows of the index that hold all copies of their anchors: bits of the windows that occur more than once."""
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return repeated
    starts = np.cumsum(sizes[filled]) - sizes[filled]
    row = np.repeat(filled, sizes[filled])
    known = (repeated[row] >> (np.arange(len(windows)) - np.repeat(starts, sizes[filled]))) & 1
    _, inverse, times = np.unique(windows, return_inverse=True, return_counts=True)
    out = repeated.copy()
    out[filled] = _bits((times + np.bincount(inverse, known))[inverse] > 1, starts)
    return out


def crowded_anchors(docs: DataFrame, window: int, share: float = SAMPLE, least: int = CROWDED) -> np.ndarray:
    """Anchors with so many rows in the index that a task shouldn't hold them all, by a sample of ``docs``; sorted."""
    def counted(batches):
        for batch in slices(batches):
            _, _, anchor, sizes, _, _ = window_index(texts_of(batch), window)
            anchor, rows = np.unique(anchor[sizes > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(rows)], ["anchor", "rows"])

    sample = docs.select("text").sample(share, seed=1) if share < 1 else docs.select("text")
    rows = sample.mapInArrow(counted, "anchor long, rows long").groupBy("anchor").agg(F.sum("rows").alias("rows"))
    return np.sort(rows.where(F.col("rows") >= least).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """key (of a document), first, bits: windows of ``window`` words that start in more than one place.

    ``docs`` has key and text. Bit i stands for the window that starts at word first + i.
    """
    crowded = crowded_anchors(docs, window)

    def indexed(batches):
        for batch in slices(batches):
            text, first, anchor, sizes, repeated, windows = window_index(texts_of(batch), window, crowded)
            if len(text):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), batch.column("key").take(pa.array(text)), pa.array(first, pa.int32()), pa.array(repeated, pa.int32()), binary(windows, sizes)],
                    ["anchor", "key", "first", "bits", "windows"])

    def groups(batches) -> Iterator[pa.Table]:
        """Tables of about COMPARED windows that don't part the rows of an anchor."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows * 12
            if size >= COMPARED and batch.num_rows:
                table = pa.Table.from_batches(waiting)
                anchor = table.column("anchor").to_numpy()
                end = int(np.searchsorted(anchor, anchor[-1]))
                if end:
                    yield table.slice(0, end)
                waiting = table.slice(end).to_batches()
                size = (table.num_rows - end) * 12
        if waiting:
            yield pa.Table.from_batches(waiting)

    def matched(batches):
        for table in groups(batches):
            cells = table.column("windows").combine_chunks().to_pylist()
            bits = found_elsewhere(np.array([len(c) // 8 for c in cells], np.int64), table.column("bits").to_numpy().astype(np.int64),
                                   np.frombuffer(b"".join(cells), np.uint64))
            rows = np.flatnonzero(bits)
            out = table.select(["key", "first"]).take(pa.array(rows)).append_column("bits", pa.array(bits[rows], pa.int32()))
            yield from out.combine_chunks().to_batches()

    index = docs.select("key", "text").mapInArrow(indexed, "anchor long, key long, first int, bits int, windows binary")
    return index.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(matched, "key long, first int, bits int")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of repeated windows, and n_words and n_removed for each row.

    Every occurrence of a repeated passage goes, the first one too. Texts that lose nothing stay as they
    are; others keep their remaining words, joined by single spaces. Null texts have no words. Rows that
    repeat a document count as further occurrences. Columns of ``docs`` named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    key, found = unused("key", names), unused("spans", names)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    windows = repeated_windows(keyed.select(F.col(key).alias("key"), "text"), window)
    spans = windows.groupBy(F.col("key").alias(key)).agg(F.collect_list(F.struct("first", "bits")).alias(found))
    joined = keyed.join(spans, key, "left").select(*[F.col(f"`{c}`") for c in names], found)

    def cut(batches):
        for batch in slices(batches):
            texts, n_words, n_removed = batch.column("text").to_pylist(), [], []
            for i, (text, spans) in enumerate(zip(texts_of(batch), batch.column(found))):
                words, gone = text.split(), 0
                if spans.is_valid:
                    first, bits = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                    row, place = np.nonzero((bits[:, None] >> np.arange(RUN)) & 1)
                    begun = np.unique(first[row] + place)
                    edge = np.bincount(begun, minlength=len(words) + 1) - np.bincount(begun + window, minlength=len(words) + 1)
                    kept = np.flatnonzero(np.cumsum(edge)[: len(words)] == 0)
                    gone = len(words) - len(kept)
                    texts[i] = b" ".join([words[k] for k in kept]).decode()
                n_words.append(len(words))
                n_removed.append(gone)
            columns = batch.columns[:-1]
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*names, "n_words", "n_removed"])

    return joined.mapInArrow(cut, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_removed long")


def removed_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document loses to repeated passages, and the digest of what it keeps."""
    kept = without_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))

    def digested(batches):
        for batch in slices(batches):
            digest = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(digest)],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return kept.mapInArrow(digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")
