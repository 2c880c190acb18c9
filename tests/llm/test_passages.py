"""Passage removal against a direct count of all windows."""

from collections import Counter

import numpy as np
import pytest

from triset.llm.passages import crowded_anchors, window_index, without_repeats


def expected(texts, width):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("width", [35, 12, 5])
def test_removes_exactly_the_repeated_windows(documents, odd_texts, width):
    got = {r.doc_id: r for r in without_repeats(documents, width).collect()}
    for i, (n, gone, kept) in enumerate(expected(odd_texts, width)):
        row = got[7 * i + 3]
        assert (row.n_words, row.n_removed) == (n, gone)
        assert " ".join(x.decode() for x in (row.text or "").encode().split()) == kept
        if not gone:
            assert row.text == odd_texts[i]


def test_repeated_rows_are_further_occurrences(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short"), (2, text[:-2] + "x")], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeats(docs).collect()) == [0, 39, 40, 40]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_columns_named_like_our_own_stay(spark, kind):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text, 5), (2, text, 6)], "doc_id long, text string, key long").selectExpr("doc_id", "text", f"cast(key as {kind}) AS key", "7 AS spans")
    assert sorted((r.doc_id, str(r.key), r.spans, r.n_removed) for r in without_repeats(docs).collect()) == [(1, "5", 7, 40), (2, "6", 7, 40)]


def test_different_windows_around_a_common_phrase_stay(spark):
    docs = spark.range(400_000).selectExpr("id AS doc_id", "concat('of these texts start with a small phrase ', id) AS text")
    assert without_repeats(docs, 9).where("n_removed > 0").count() == 0


def test_windows_around_a_common_phrase_are_spread(spark):
    docs = spark.range(128_000).selectExpr("id AS doc_id", "concat('of these texts start with a small phrase ', id div 2) AS text")
    crowded = crowded_anchors(docs, 9)
    assert len(crowded) == 1
    _, _, anchor, sizes, _, _ = window_index([r.text.encode() for r in docs.limit(5000).collect()], 9, crowded)
    assert np.unique(anchor[sizes > 0], return_counts=True)[1].max() == 1
    assert without_repeats(docs, 9).where("n_removed = 9").count() == 128_000


def test_no_documents(no_documents):
    assert without_repeats(no_documents).collect() == []
