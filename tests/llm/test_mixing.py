"""Source mixing: shares, permutations, and that every word taken is a word of its document."""

import numpy as np
import pytest

from triset.llm.mixing import measured, mix_sources, mixed_documents, permuted, shard_counts, source_table


def test_permutation():
    for size in (1, 2, 3, 64, 1000):
        index = np.arange(size)
        out = permuted(index, np.full(size, size), np.full(size, 77, np.uint64))
        assert sorted(out) == list(range(size))
    assert (out != permuted(index, np.full(size, size), np.full(size, 78, np.uint64))).any()


@pytest.mark.parametrize("sizes, weights, wanted", [([100, 100, 100], (5, 2, 1), [187.5, 75, 37.5]), ([10, 100, 100], (5, 2, 1), [30, 120, 60]),
                                                    ([0, 0], (5, 2), [0, 0]), ([1, 4, 50, 3000], (9, 8, 7, 1), [3, 12, 150, 2890])])
def test_targets_share_what_a_source_cannot_take(spark, sizes, weights, wanted):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size long")
    assert [r.target for r in source_table(rows, weights, 3).orderBy("number").collect()] == pytest.approx(wanted)


def test_many_blocks_are_drawn():
    """More than a trillion words."""
    counts = shard_counts(10**10, 1000, 3)
    assert counts.sum() == 10**10 and abs(counts - 10**7).max() < 10**5


def test_ids_that_are_missing_or_shared(spark):
    """Every text is taken by itself, beside a column whose name clashes."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(None, texts[0], "x", 1), (None, texts[1], "x", 2), (7, texts[2], "x", 3), (7, texts[3], "x", 4), (7, texts[3], "x", 4)]
    got = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, _parts int"), block=8).collect()
    assert sorted(r.text for r in got) == texts and sorted(r._parts for r in got) == [1, 2, 3, 4]


def test_words_taken(spark, documents, odd_texts):
    sizes = {7 * i + 3: len((t or "").encode().split()) for i, t in enumerate(odd_texts)}
    mix, sources = mix_sources(measured(documents), block=16)
    rows, again = mix.collect(), mix_sources(measured(documents.repartition(2)), block=16)[0].collect()
    assert sorted(rows) == sorted(again)
    taken, seen = {}, {}
    for r in rows:
        assert 0 <= r.first and r.words > 0 and r.first + r.words <= sizes[r.doc_id]
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.words
        for w in range(r.first, r.first + r.words):
            seen[r.doc_id, w, r.repeat] = seen.get((r.doc_id, w, r.repeat), 0) + 1
    assert set(seen.values()) == {1}
    assert all(n <= 3 * sizes[d] for d, n in taken.items())
    source = {r.doc_id: r.source for r in documents.collect()}
    for s in sources.collect():
        assert abs(sum(n for d, n in taken.items() if source[d] == s.source) - s.target) <= 32


def test_mixed_documents_hold_the_words_taken(documents, odd_texts):
    texts = {7 * i + 3: (t or "") for i, t in enumerate(odd_texts)}
    got = mixed_documents(documents, block=16)
    assert got.columns == documents.columns
    total = 0
    for r in got.collect():
        have = iter(texts[r.doc_id].encode().split())
        words = r.text.encode().split()
        assert words and all(w in have for w in words)  # in order
        total += len(words)
    assert abs(total - sum(len(t.encode().split()) for t in texts.values())) < 200


def test_nothing_to_mix(spark, no_documents):
    assert mixed_documents(no_documents).collect() == []
    assert mixed_documents(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).collect() == []
