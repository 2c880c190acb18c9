"""Language-model scores: exact counts and base scores, a proper distribution, and held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from triset.llm.batches import hashes
from triset.llm.language_model import distinct_grams, score_texts


@pytest.mark.parametrize("counted_bytes", [1 << 25, 500])
def test_counts_and_base_scores(documents, odd_texts, counted_bytes):
    texts = {7 * i + 3: [w.lower() for w in (t or "").encode().split()] + [b""] for i, t in enumerate(odd_texts)}
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in texts}
    seen = Counter(w for d, words in texts.items() if not held[d] for w in words)
    total = sum(seen.values())
    got = {r.doc_id: r for r in score_texts(documents, counted_bytes).collect()}
    assert set(got) == set(texts)
    for d, words in texts.items():
        r = got[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d], len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words))
        assert r.score < 0


def test_learns_word_order(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):  # each word mostly decides the next
        words = [rng.randrange(40)]
        for _ in range(50):
            words.append((words[-1] * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40))
        rows.append((i, " ".join(f"w{w}" for w in words)))
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score for r in got) > 0.7 * sum(r.base_score for r in got)


def test_rare_words_of_many_keep_their_pairs(spark):
    docs = spark.range(900_000).selectExpr("id AS doc_id", "concat('a', id div 3, ' b', id div 3) AS text")
    score, base = score_texts(docs).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert score > 0.7 * base


def test_a_pair_that_fills_the_texts_is_sent_once():
    codes = np.array([1] * 100_000 + [0])
    keys, word, pair = distinct_grams(codes, hashes([b"", b"of"]))
    assert len(keys) == 5  # two words; "of" at the start, after "of", and the end after "of"
    assert np.bincount(pair).max() == 99_999


def test_chances_sum_to_one(spark):
    # after texts of one word each, an end is all but certain to follow a word
    rows = [(i, f"w{i * i % 37}") for i in range(2000)]
    ids = [i for i in range(5000, 9000) if zlib.crc32(str(i).encode()) % 5 == 1]
    single = list(zip(ids, ["", "unknown", *sorted({text for _, text in rows})]))
    scores = score_texts(spark.createDataFrame(rows + single, "doc_id long, text string")).where("doc_id >= 5000").collect()
    assert 0.95 < sum(10**r.score for r in scores) <= 1.0


def test_repeated_rows_null_ids_and_no_documents(spark, no_documents):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (4, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in score_texts(docs).collect()) == [1, 3, 3, 3]
    assert score_texts(no_documents).collect() == []
