"""Packing: an exact round trip of all token ids, and close to the least number of sequences."""

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from triset.llm.packing import best_configuration, default_tokenizer, pack, plan_sequences


def check_places(places, histogram, capacity):
    filled, given = Counter(), Counter()
    intervals = {}
    for size, rank, each, first, offset in places.tolist():
        intervals.setdefault(size, []).append((rank, each, first, offset))
    for size, parts in intervals.items():
        parts.sort()
        for n in range(histogram[size]):
            rank, each, first, offset = [p for p in parts if p[0] <= n][-1]
            start = offset + (n - rank) % each * size
            filled[first + (n - rank) // each] += size
            given[first + (n - rank) // each, start] += 1
            assert start + size <= capacity
    assert set(given.values()) <= {1} and sum(filled.values()) == sum(s * n for s, n in histogram.items())
    return len(filled)


def test_knapsack():
    sizes = np.array([3, 5, 7])
    used = best_configuration(np.array([3.0, 5.0, 7.1]), sizes, 14)
    assert used == {2: 2}


def test_plans_are_close_to_the_bound():
    rng = random.Random(2)
    for capacity, n in ((100, 3000), (64, 50), (10, 1)):
        histogram = Counter(min(capacity, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(n))
        used = check_places(plan_sequences(histogram, capacity), histogram, capacity)
        assert used <= -(-sum(s * c for s, c in histogram.items()) // capacity) * 1.02 + 2
    assert len(plan_sequences({}, 10)) == 0


def test_round_trip(documents, odd_texts):
    model = Tokenizer.from_file(default_tokenizer())
    got = {}
    for r in pack(documents, default_tokenizer(), 256).collect():
        got.setdefault(r.doc_id, []).append(r)
    places = sorted((r.sequence_id, r.offset, r.length) for rows in got.values() for r in rows)
    for (s, o, n), (t, p, _) in zip(places, places[1:]):
        assert p == (o + n if s == t else 0)
    for i, text in enumerate(odd_texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        rows = sorted(got[7 * i + 3], key=lambda r: r.piece)
        assert [r.start for r in rows] == list(range(0, len(ids), 256))
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[s : s + 256].tobytes()) for s in range(0, len(ids), 256)]


def test_no_documents(no_documents):
    assert pack(no_documents, default_tokenizer()).collect() == []
