"""Helpers for tasks that work on Arrow batches: bounded slices, words, hashes and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each slice (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker waits for its next task without it


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, or a longer one if a column has it already."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


class Vocabulary(dict):
    """Numbers words in the order they are first seen: ``vocabulary[word]`` never fails."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def coded_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """All words of the texts as numbers, the word count of each text, and the distinct words.

    Words are runs of anything but ASCII white space, which is what ``bytes.split`` yields.
    """
    vocabulary = Vocabulary()
    number = vocabulary.__getitem__
    parts = [np.fromiter(map(number, words), np.int64, len(words)) for words in map(bytes.split, texts)]
    counts = np.array([len(p) for p in parts], np.int64)
    return np.concatenate(parts) if parts else np.empty(0, np.int64), counts, list(vocabulary)


def hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values; empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[i : i + n]
    return mixed(total)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every (start, length) range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose cells hold ``counts`` consecutive values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
