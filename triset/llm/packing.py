"""Packs tokenised documents into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so packing is planned on the histogram of lengths: a
linear program over configurations (how many pieces of each length share a sequence). Multiplicative
weights raise the value of lengths that lag behind, a knapsack over these values finds the next
configuration, and the fractional uses are rounded down. Pieces left over go best-fit into the rest.
The plan's size depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triset.llm.batches import ragged, slices, texts_of
from triset.llm.positions import with_start
from triset.session import checkpoint_root

SEQUENCE_TOKENS = 4096
#: added after the last token of each document
END_ID = 1
#: a worker forgets the words it has met once there are more than this
REMEMBERED_WORDS = 400_000
#: letters and digits before other ASCII symbols; the tokenizer always parts them there
_HEAD = re.compile(r"[^\W_]+(?=[!-/:-@\[-`{-~])")


class WordTokens(dict):
    """Numbers words, and holds the token ids of each numbered word. Words met before are not encoded again.

    ``encode`` takes a list of words and returns their encodings.
    """

    def __init__(self, encode):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[bytes] = []  # numbered, but not encoded yet
        self.ids = np.empty(0, np.uint32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def learn(self) -> None:
        """Encode the fresh words. A word that the tokenizer parts in any case takes its ids from its two parts."""
        words, parted, parts = [], [], []
        for number, word in enumerate(self.fresh, len(self.starts)):  # parts may add to the list
            text = word.decode()
            if head := _HEAD.match(text):
                parted.append(number)
                parts += [self[head.group().encode()], self[text[head.end() :].encode()]]
            else:
                words.append((not text.isalpha(), number, text))
        words.sort()  # letters alone first
        numbers, plain = [n for _, n, _ in words], [t for _, _, t in words]
        more = np.zeros(len(self) - len(self.starts), np.int64)
        self.starts, self.lengths = np.concatenate([self.starts, more]), np.concatenate([self.lengths, more])
        for at in range(0, len(plain), 20_000):
            self._store(numbers[at : at + 20_000], *self._encoded(plain[at : at + 20_000]))
        if parts:
            lengths = self.lengths[parts]
            self._store(parted, lengths.reshape(-1, 2).sum(1), [self.ids[ragged(self.starts[parts], lengths)]])
        self.fresh = []

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The number of ids of each word, and all ids.

        Words of letters alone go to the tokenizer some dozens at a time, which takes half as long as one by one.
        """
        groups = [words[at : at + 50] for at in range(0, len(words), 50)]
        counts, ids = [], []
        for group, found in zip(groups, self.encode([" ".join(g) for g in groups])):
            lengths = np.bincount(found.word_ids) if found.ids else []
            if len(lengths) == len(group) and all(map(str.isalpha, group)):
                ids.append(np.array(found.ids, np.uint32))
            else:
                single = [np.array(e.ids, np.uint32) for e in self.encode(group)]
                lengths = [len(s) for s in single]
                ids += single
            counts += list(lengths)
        return np.array(counts, np.int64), ids

    def _store(self, numbers: list[int], lengths: np.ndarray, ids: list[np.ndarray]) -> None:
        self.starts[numbers] = len(self.ids) + np.cumsum(lengths) - lengths
        self.lengths[numbers] = lengths
        self.ids = np.concatenate([self.ids, *ids])


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """One for each Python worker, which keeps what it has remembered for its next task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    model = Tokenizer.from_file(tokenizer)
    return WordTokens(lambda words: model.encode_batch(words, add_special_tokens=False))


def token_ids(texts: list[bytes], known: WordTokens) -> list[np.ndarray]:
    """The token ids of each text and then END_ID.

    The tokenizer drops white space and never joins what it separates, so each distinct word is encoded by itself.
    """
    if len(known) > REMEMBERED_WORDS:
        known.forget()
    number = known.__getitem__
    codes = [np.fromiter(map(number, words), np.int64, len(words)) for words in map(bytes.split, texts)]
    known.learn()
    end = np.array([END_ID], np.uint32)
    return [np.concatenate([known.ids[ragged(known.starts[c], known.lengths[c])], end]) for c in codes]


def token_pieces(docs: DataFrame, tokenizer: str, longest: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces of ``longest`` tokens at most.

    A null text counts as empty. Rows that share a doc_id are packed one by one.
    """
    def cut(batches):
        known = word_tokens(tokenizer)
        for batch in slices(batches):
            rows = [(doc, n, start, len(part), zlib.crc32(part.astype("<u4").tobytes()))
                    for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(texts_of(batch), known))
                    for n, start in enumerate(range(0, len(ids), longest)) for part in [ids[start : start + longest]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of sizes that fits into ``capacity`` with the greatest total value, by dynamic programming."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        total = best[room - sizes[: upto[room]]] + values[: upto[room]]
        pick = total.argmax()
        if total[pick] > best[room - 1]:
            best[room], last[room] = total[pick], pick
        else:
            best[room] = best[room - 1]
    used: dict[int, int] = defaultdict(int)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            used[int(last[room])] += 1
            room -= int(sizes[last[room]])
    return used


def plan_sequences(histogram: dict[int, int], capacity: int, configurations: int = 120, eagerness: float = 0.003) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, pieces in a sequence, first sequence, offset).

    The pieces of a length, ranked from 0, take the places of their length in order. At most
    ``configurations`` are priced; what they don't cover is placed best-fit.
    """
    sizes = np.array(sorted(histogram), np.int64)
    count = np.array([histogram[s] for s in sizes], np.int64)
    left, uses = count.astype(float), []
    for _ in range(configurations):
        live = np.flatnonzero(left >= 1)
        if not len(live):
            break
        lag = left[live] / count[live]
        found = best_configuration(sizes[live] / capacity * np.exp(eagerness * (lag - lag.mean())), sizes[live], capacity)
        pattern = {int(live[i]): n for i, n in found.items()}
        times = min(left[i] / n for i, n in pattern.items())
        for i, n in pattern.items():
            left[i] -= times * n
        uses.append((pattern, times))

    places, rank, sequence = [], np.zeros(len(sizes), np.int64), 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, number of sequences)
    for pattern, times in uses:
        times = int(times + 1e-9)
        if times:
            offset = 0
            for i, n in pattern.items():
                places.append((sizes[i], rank[i], n, sequence, offset))
                rank[i] += times * n
                offset += n * sizes[i]
            free[int(capacity - offset)].append((sequence, times))
            sequence += times
    rooms = sorted(r for r in free if r)
    for i in range(len(sizes) - 1, -1, -1):
        size = int(sizes[i])
        while rank[i] < count[i]:
            todo, at = int(count[i] - rank[i]), bisect.bisect_left(rooms, size)
            if at == len(rooms):  # open new sequences, as many as full ones are needed, or one
                start, number, room = sequence, max(1, todo // (capacity // size)), capacity
                sequence += number
            else:
                room = rooms[at]
                start, number = free[room].pop()
                if not free[room]:
                    del rooms[at]
            each = min(room // size, max(1, todo // number))
            used = min(number, todo)
            if used < number:
                free[room] or bisect.insort(rooms, room)
                free[room].append((start + used, number - used))
            places.append((size, rank[i], each, start, capacity - room))
            rank[i] += each * used
            if rest := room - each * size:
                free[rest] or bisect.insort(rooms, rest)
                free[rest].append((start, used))
    return np.array(places, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file that all executors can read. Only documents of over
    ``capacity`` tokens are cut.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity).checkpoint()
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length at most
    places = plan_sequences(histogram, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = places[:, 0] << 48 | places[:, 1]

    def placed(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("start_rank").to_numpy()
            place = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - place[:, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(place[:, 3] + nth // place[:, 2]), pa.array(place[:, 4] + nth % place[:, 2] * length)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_start(pieces.withColumnRenamed("start", "piece_start").withColumn("_one", F.lit(1)), "length", ["doc_id", "piece", "ids_crc32"], "_one")
    return ranked.select("doc_id", "piece", F.col("piece_start").alias("start"), "length", "ids_crc32", F.col("start").alias("start_rank")).mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
