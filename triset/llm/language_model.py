"""Scores texts with an n-gram language model smoothed by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates given the word before, on its own,
and by size of the vocabulary. The mixture weights depend on how often the word before occurs. They
are learnt by expectation-maximisation, with each training bigram deleted from the counts in turn.

Texts are read in slices. Each slice sends its distinct words and word pairs, as hashes with their
counts, to the tasks that add up these counts, and gets the totals back in the same order. So every
word and pair has its own count, and one that fills the texts is still sent once for each slice.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import coded_words, hashes, mixed, run_hashes, slices, texts_of
from triset.session import new_work_dir

#: bytes of text in a slice; in larger ones fewer words and pairs are sent again
COUNTED_SLICE = 12 << 20
#: bytes of text whose words and pairs a task adds up at a time
COUNTED_BYTES = 32 << 20
#: tokens, in whole texts, whose counts are stored and scored at a time
PART_TOKENS = 1 << 18
#: cells for each mixture weight's estimates, on a logarithmic scale
_CELLS = 64


def squeezed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; the n-th bytes of all values stand together, as they are alike."""
    planes = b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unsqueezed(cell: bytes, *types: str) -> list[np.ndarray]:
    """The arrays given to ``squeezed``, all of the same length."""
    planes, kinds, at, out = np.frombuffer(zstandard.ZstdDecompressor().decompress(cell), np.uint8), [np.dtype(t) for t in types], 0, []
    n = len(planes) // sum(k.itemsize for k in kinds)
    for kind in kinds:
        out.append(np.ascontiguousarray(planes[at : at + n * kind.itemsize].reshape(kind.itemsize, n).T).view(kind).ravel())
        at += n * kind.itemsize
    return out


def held_out(doc_ids: list) -> np.ndarray:
    """Documents that the model doesn't learn from: a fifth, by the CRC-32 of the id as text."""
    return np.array([zlib.crc32(("" if d is None else str(d)).encode()) % 5 == 1 for d in doc_ids], bool)


def distinct_grams(codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct words and pairs of a slice, the place of each word number there, and of each token's pair.

    ``codes`` numbers the tokens, ``words`` holds the hashes by number. Number 0 ends each text, so it also stands before each.
    """
    keys, at = np.unique(np.concatenate([words, run_hashes(words[np.insert(codes, 0, 0)], 2)]), return_inverse=True)
    return keys, at[: len(words)], at[len(words) :]


def count_grams(docs: DataFrame, folder: str, counted_bytes: int = COUNTED_BYTES) -> DataFrame:
    """Parts of ``docs`` with the training counts of their words and pairs, stored under ``folder``.

    Rows: texts (id, null id, training, tokens of each text) and grams (count of each token's pair and word), packed;
    trained, the training tokens of the part. One further row has distinct, the number of different training words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(size // counted_bytes + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cells(name: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, counts, words = coded_words([t.lower() for t in texts_of(batch)])
        codes, counts, words = np.insert(codes + 1, np.cumsum(counts), 0), counts + 1, np.concatenate([hashes([b""]), hashes(words)])
        training = ~held_out(batch.column("doc_id").to_pylist())
        learnt = np.repeat(training, counts)
        keys, word, pair = distinct_grams(codes, words)
        times = np.bincount(pair, learnt, len(keys))
        times[word] += np.bincount(codes, learnt, len(words))
        single = np.zeros(len(keys), bool)
        single[word] = True
        home = int(mixed(np.array([name], np.uint64))[0] % buckets)
        rows = [(home, "texts", squeezed(batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_null().to_numpy(zero_copy_only=False), training, counts)),
                (home, "tokens", squeezed(codes.astype(np.int32))), (home, "words", squeezed(words))]
        bucket = ((keys >> np.uint64(32)) * buckets >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            rows.append((int(bucket[start]), "grams", squeezed(np.diff(keys[start:end], prepend=np.uint64(0)), times[start:end].astype(np.int32), single[start:end])))
        key, kind, cell = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array([name] * len(rows), pa.int64()), pa.array(kind), pa.array(cell, pa.binary())], ["bucket", "slice", "kind", "cell"])

    def packed(batches):
        for number, batch in enumerate(slices(batches, limit=COUNTED_SLICE)):
            yield cells((TaskContext.get().partitionId() << 32) + number, batch)

    def added(bucket: int, rows: list) -> pa.RecordBatch:
        """The cells of a bucket with total counts in place of hashes, and a row for its number of training words."""
        cells = [unsqueezed(cell, "u8", "i4", "u1") for _, cell in rows]
        known, at = np.unique(np.concatenate([np.cumsum(keys, dtype=np.uint64) for keys, _, _ in cells]), return_inverse=True)
        total = np.bincount(at, np.concatenate([times for _, times, _ in cells])).astype(np.int64)
        single = np.zeros(len(known), bool)
        single[at[np.concatenate([single for _, _, single in cells]).view(bool)]] = True
        out = [squeezed(part) for part in np.split(total[at], np.cumsum([len(keys) for keys, _, _ in cells])[:-1])]
        out.append(squeezed(np.array([np.count_nonzero(total[single])])))
        return pa.RecordBatch.from_arrays([pa.array([bucket] * len(out), pa.int64()), pa.array([*(name for name, _ in rows), -1], pa.int64()),
                                           pa.array(["grams"] * len(rows) + ["distinct"]), pa.array(out, pa.binary())], ["bucket", "slice", "kind", "cell"])

    def counted(batches):
        current, waiting = -1, []
        for batch in batches:
            for bucket, name, kind, cell in zip(*(c.to_pylist() for c in batch.columns)):
                if kind != "grams":
                    yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int64()), pa.array([name], pa.int64()), pa.array([kind]), pa.array([cell], pa.binary())], ["bucket", "slice", "kind", "cell"])
                    continue
                if bucket != current and waiting:
                    yield added(current, waiting)
                    waiting = []
                current = bucket
                waiting.append((name, cell))
        if waiting:
            yield added(current, waiting)

    def joined(table: pa.Table) -> pa.Table:
        cells: dict[str, list] = {}
        rows: list[tuple] = []
        for _, kind, cell in sorted(zip(*(table.column(c).to_pylist() for c in ("bucket", "kind", "cell")))):
            cells.setdefault(kind, []).append(cell)
        if "distinct" in cells:
            rows.append((None, None, 0, sum(int(unsqueezed(c, "i8")[0][0]) for c in cells["distinct"])))
        else:
            codes, words = unsqueezed(cells["tokens"][0], "i4")[0], unsqueezed(cells["words"][0], "u8")[0]
            total = np.concatenate([unsqueezed(c, "i8")[0] for c in cells["grams"]])
            _, word, pair = distinct_grams(codes, words)
            texts, pairs, singles = unsqueezed(cells["texts"][0], "i8", "u1", "u1", "i8"), total[pair], total[word][codes]
            _, _, training, counts = texts
            begun = np.cumsum(counts) - counts
            starts = np.flatnonzero(np.diff(begun // PART_TOKENS, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(counts)]):
                first, last = begun[start], begun[end - 1] + counts[end - 1]
                rows.append((squeezed(*(x[start:end] for x in texts)), squeezed(pairs[first:last], singles[first:last]), int(counts[start:end][training[start:end].view(bool)].sum()), 0))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.int64(), pa.int64()))], ["texts", "grams", "trained", "distinct"])

    sent = docs.mapInArrow(packed, "bucket long, slice long, kind string, cell binary").repartition(int(buckets), "bucket").sortWithinPartitions("bucket")
    totals = sent.mapInArrow(counted, "bucket long, slice long, kind string, cell binary")
    totals.groupBy("slice").applyInArrow(joined, "texts binary, grams binary, trained long, distinct long").write.parquet(f"{folder}/slices")
    return docs.sparkSession.read.parquet(f"{folder}/slices")


def _estimates(pair: np.ndarray, word: np.ndarray, total: int, less: int) -> tuple[np.ndarray, ...]:
    """Context bucket and the two estimates (pair, word) of each token of a part, from the counts without ``less`` of it."""
    context = np.roll(word, 1) - less  # a part ends as its first text begins: with an end token
    return np.log2(np.maximum(context, 0) + 1).astype(np.int64), np.maximum(pair - less, 0) / np.maximum(context, 1), np.maximum(word - less, 0) / max(total - less, 1)


def learn_weights(stored: DataFrame, total: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, even) for each bucket of context frequency.

    The estimates of all training pairs are first summed up in cells of nearly equal values, whose
    number doesn't grow with the texts; expectation-maximisation then runs over the cells.
    """
    level = lambda p: np.where(p > 0, np.clip(_CELLS - 1 + 1.5 * np.log2(np.maximum(p, 1e-300)), 1, _CELLS - 1), 0).astype(np.int64)

    def summed(batches):
        sums = np.zeros((3, 64 * _CELLS**2))  # of one task; only cells in use are sent
        for batch in batches:
            for texts, grams in zip(*(c.to_pylist() for c in batch.columns)):
                _, _, training, counts = unsqueezed(texts, "i8", "u1", "u1", "i8")
                learnt = np.repeat(training.view(bool), counts)
                bucket, pair, word = (x[learnt] for x in _estimates(*unsqueezed(grams, "i8", "i8"), total, 1))
                known, at = np.unique((bucket * _CELLS + level(pair)) * _CELLS + level(word), return_inverse=True)
                for sums_of, values in zip(sums, (None, pair, word)):
                    sums_of[known] += np.bincount(at, values, len(known))
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in sums)], ["at", "n", "pair", "word"])

    cells = stored.where("texts IS NOT NULL").select("texts", "grams").mapInArrow(summed, "at long, n double, pair double, word double").groupBy("at").agg(*(F.sum(c).alias(c) for c in ("n", "pair", "word"))).toArrow()
    at, n, pair, word = (cells[c].to_numpy() for c in ("at", "n", "pair", "word"))
    bucket, weights = at // _CELLS**2, np.full((64, 3), 1 / 3)
    estimates = np.stack([pair / np.maximum(n, 1), word / np.maximum(n, 1), np.full(len(n), 1 / (distinct + 1))], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        # one more even observation in each bucket keeps every weight above zero
        weights = np.stack([np.bincount(bucket, s, 64) for s in share.T], axis=1) + 1 / 3
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, counted_bytes: int = COUNTED_BYTES) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    Tokens are the words, A-Z lower-cased, and one end token. ``score`` is the model's log10
    probability of the text; ``base_score`` that of single words with 0.5 added to each count; ``n_known``
    counts tokens seen in training. Null texts are empty. With nothing to learn from, both scores treat all words alike.
    """
    spark = docs.sparkSession
    stored = count_grams(docs.select(F.col("doc_id").cast("long"), "text"), new_work_dir(spark, "language-model"), counted_bytes)
    total, distinct = (n or 0 for n in stored.agg(F.sum("trained"), F.sum("distinct")).first())
    weights = learn_weights(stored, total, distinct)

    def scored(batches):
        for batch in batches:
            for texts, grams in zip(*(c.to_pylist() for c in batch.columns)):
                ids, null, training, counts = unsqueezed(texts, "i8", "u1", "u1", "i8")
                pairs, words = unsqueezed(grams, "i8", "i8")
                bucket, pair, word = _estimates(pairs, words, total, 0)
                chance = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] / (distinct + 1)
                base = np.log10((words + 0.5) / (total + 0.5 * (distinct + 1)))
                starts = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=null.view(bool)), pa.array(~training.view(bool)), pa.array(counts), pa.array(np.add.reduceat((words > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(ids), total, np.int64)), pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return stored.where("texts IS NOT NULL").select("texts", "grams").mapInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents: see ``score_texts``."""
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"))
