"""Byte-pair encoding and decoding as streaming transducers that need little memory for texts of any length.

A text is split into pieces that merges never cross. Inside a piece, what follows can change a token
only from a bounded distance, which ``sufficient_lookahead`` derives from the list of merges. So a
long piece is read in windows: a token goes out once that many bytes follow its start, and only the
rest is read again. Decoding turns bytes into text while they arrive, keeping at most the first bytes
of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType
from tokenizers import Tokenizer

from triset.llm.batches import Vocabulary, ragged, slices

#: characters and tokens that are worked on at a time
BLOCK = 1 << 18
#: a worker forgets the words it has met once there are more than this
REMEMBERED_WORDS = 400_000
#: the pieces of byte-level BPE: contractions, letters, digits, other symbols, white space
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: white space and what it leads to. A piece never runs from there into the next white space.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_NEVER = np.iinfo(np.int64).max


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many symbols from the start of a token settle which token it is, whatever comes after them.

    ``beyond[t]`` is how far past the end of t one must see to know that t stays as it is. A merge of a
    and b makes a depend on whether b follows, and so on all that b depends on at that time.
    """
    beyond: dict[str, int] = {}
    longest = 1
    for a, b in merges:
        after_a, after_b = beyond.get(a, 0), beyond.get(b, 0)
        beyond[a + b] = max(beyond.get(a + b, 0), after_a - len(b), after_b)
        beyond[a] = max(beyond.get(a, 0), len(b) + after_b)
        longest = max(longest, len(a) + beyond[a], len(a + b) + beyond[a + b])
    return longest


class BytePairs:
    """The tokens and merges of a byte-level BPE file, and the words encoded so far."""

    def __init__(self, tokenizer: str):
        with open(tokenizer, encoding="utf-8") as file:
            content = json.load(file)
        split, model, added = content["pre_tokenizer"], content["model"], content["added_tokens"]
        plain = split and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not content["normalizer"]
        if not plain or model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges)

        # printable bytes stand for themselves in the file, the others for the characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        symbols = {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.first_ids = np.array([ids[symbols[b]] for b in range(256)], np.int64)
        self.size = max([*ids.values(), *(t["id"] for t in added)]) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)

        byte_of = {s: b for b, s in symbols.items()}
        texts = {i: bytes(byte_of[s] for s in t) for t, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
        self.token_lengths = np.array([len(texts.get(i, b"")) for i in range(self.size)])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)

        self.special = {t["content"]: t["id"] for t in added}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else r"(?!)")
        self.newer = _newer_letters(Tokenizer.from_file(tokenizer))
        self.forget()

    def forget(self) -> None:
        """Start anew, with the special tokens alone."""
        self.numbers = Vocabulary(zip(self.special.values(), range(len(self.special))))
        self.ids = np.array([*self.special.values()], np.int64)
        self.starts, self.lengths = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens, or _NEVER."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, one piece after another, and the number of tokens of each.

        All pieces take a step together: each merges its pair of lowest rank wherever it occurs.
        """
        lengths = np.array([len(p) for p in pieces], np.int64)
        ids = self.first_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), lengths)
        rank = np.full(len(ids), _NEVER)  # of each token with the next one
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inside] = self.rank(ids[inside], ids[inside + 1])
        done_ids, done_pieces = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            counts = np.diff(starts, append=len(ids))
            least = np.minimum.reduceat(rank, starts)
            if (least == _NEVER).any():
                ready = np.repeat(least == _NEVER, counts)
                done_ids.append(ids[ready])
                done_pieces.append(piece[ready])
                ids, piece, rank = ids[~ready], piece[~ready], rank[~ready]
                least, counts = least[least < _NEVER], counts[least < _NEVER]
            at = np.flatnonzero(rank == np.repeat(least, counts))
            # in a run such as x x x the first two merge, so every other hit of a run counts
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, piece, rank = ids[kept], piece[kept], rank[kept]
            at -= np.arange(len(at))
            before = at[(at > 0) & (piece[at - 1] == piece[at])] - 1
            after = at[at + 1 < len(ids)]
            for changed in (before, after[piece[after] == piece[after + 1]]):
                rank[changed] = self.rank(ids[changed], ids[changed + 1])
        if not done_ids:
            return np.empty(0, np.int64), lengths
        piece = np.concatenate(done_pieces)
        return np.concatenate(done_ids)[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def split(self, word: str) -> Iterable[bytes]:
        """The pieces of a word that merges never cross."""
        if word.removeprefix(" ").isalpha():
            return (word.encode(),)
        shape = word if word.isascii() else self.newer.sub("\ue000", word)
        return (word[m.start() : m.end()].encode() for m in _PIECE.finditer(shape))

    def cut(self, piece: bytes) -> Iterator[bytes]:
        """Parts of a piece that no merge joins, each as soon as nothing that follows can change its tokens."""
        start, window = 0, 8 * self.lookahead
        while start + window < len(piece):
            ends = np.cumsum(self.token_lengths[self.merge([piece[start : start + window]])[0]])
            settled = int(ends[np.searchsorted(ends, window - self.lookahead)])
            yield piece[start : start + settled]
            start += settled
        yield piece[start:]

    def units(self, text: str) -> Iterable[str | bytes | int]:
        """A text as words, ids of special tokens that it names, and instead of words longer than any merge can see, their parts."""
        if len(text) <= BLOCK and not self.apart.search(text):
            words = _WORD.findall(text)
            if max(map(len, words), default=0) <= self.lookahead:
                return words
        return self._long_units(text)

    def _long_units(self, text: str) -> Iterator[str | bytes | int]:
        for part in self.apart.split(text):
            if part in self.special:
                yield self.special[part]
                continue
            for word in (m.group() for m in _WORD.finditer(part)):
                yield from [word] if len(word) <= self.lookahead else (p for piece in self.split(word) for p in self.cut(piece))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """The token ids of the texts in order, a block at a time, each with the number of its text."""
        waiting = []
        for number, text in enumerate(texts):
            units = iter(self.units(text))
            while len(codes := np.fromiter(map(self.numbers.__getitem__, islice(units, BLOCK)), np.int64)):
                waiting.append((number, codes))
                if len(self.numbers) - len(self.starts) > BLOCK:
                    yield from self.settle(waiting)
        yield from self.settle(waiting)

    def settle(self, waiting: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        """Learn the words met since the last time, and turn the numbers of words into token ids."""
        fresh = list(islice(self.numbers, len(self.starts), None))
        pieces = [(unit,) if isinstance(unit, bytes) else tuple(self.split(unit)) for unit in fresh]
        ids, counts = self.merge(list(chain.from_iterable(pieces)))
        ends = np.cumsum([0, *counts])[np.cumsum([0, *map(len, pieces)])]
        self.starts = np.concatenate([self.starts, len(self.ids) + ends[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(ends)])
        self.ids = np.concatenate([self.ids, ids])
        for number, codes in waiting:
            yield number, self.ids[ragged(self.starts[codes], self.lengths[codes])]
        waiting.clear()
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of token ids, a block at a time; bytes that are no UTF-8 become U+FFFD. Unknown ids are skipped."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK):
            block = ids[at : at + BLOCK].astype(np.int64)
            block = block[block < len(self.token_lengths)]
            yield state.decode(self.token_bytes[ragged(self.token_starts[block], self.token_lengths[block])].tobytes())
        yield state.decode(b"", final=True)


def _newer_letters(tokenizer: Tokenizer) -> re.Pattern:
    """Letters and digits that this Python knows, but not the tokenizer, whose Unicode tables may be older."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    recent = (c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")
    unknown = [ord(c) for c in recent if len(split("a" + c)) > 1 and len(split("1" + c)) > 1]
    firsts = [c for c, before in zip(unknown, [-1, *unknown]) if c != before + 1]
    lasts = [c for c, after in zip(unknown, [*unknown[1:], -1]) if c != after - 1]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts)) + "]" if unknown else r"(?!)")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer: str) -> BytePairs:
    """One for each Python worker, which keeps the words it has met for its next task."""
    return BytePairs(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row and token_ids: the ids of its whole text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file that all executors can read. Special tokens are not
    added, but found where the text names them. A null text counts as empty; repeated rows stay.
    """
    rows = docs.select(*keep, "text")

    def encoded(batches):
        pairs = byte_pairs(tokenizer)
        for batch in slices(batches):
            ids = [bytearray() for _ in range(batch.num_rows)]
            for number, block in pairs.encode([text or "" for text in batch.column("text").to_pylist()]):
                ids[number] += block.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(bytes, ids), pa.binary())], [*keep, "token_ids"])

    return rows.mapInArrow(encoded, StructType(rows.schema.fields[:-1]).add("token_ids", BinaryType()))


def decode_tokens(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with a column text in place of any such: the text of the ids in token_ids, as ``encode_texts`` stores them."""
    rows = rows.drop("text")
    names = rows.columns

    def decoded(batches):
        pairs = byte_pairs(tokenizer)
        for batch in slices(batches, "token_ids"):
            texts = ["".join(pairs.decode(np.frombuffer(ids or b"", "<u4"))) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    return rows.mapInArrow(decoded, StructType([*rows.schema.fields]).add("text", StringType()))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Of every document, the number and digest of its token ids, and the digest of the text decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), default_tokenizer())
    return decode_tokens(encoded, default_tokenizer()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
