"""Fingerprints: the edited texts, equal passages at any offset, and odd inputs."""

import hashlib
import random

import numpy as np

from triset.llm.fingerprints import fingerprint_edits, fingerprints, likeness, parse_level


def test_edited_texts_and_likeness(documents, odd_texts):
    ids = [7 * i + 3 for i in range(len(odd_texts))]
    texts = dict(zip(ids, (t or "" for t in odd_texts)))
    got = fingerprint_edits(documents).collect()
    assert sorted(r.doc_id for r in got) == ids
    seen = {}
    for r in got:
        text, after = texts[r.doc_id], texts[r.doc_id - 7 if r.doc_id > 3 else ids[-1]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert seen.setdefault(text, r.fingerprint) == r.fingerprint
        assert r.near_edited == 1 if edited == text else 0 <= r.near_edited <= 1
        assert r.near_next == 1 if after == text else 0 <= r.near_next <= 1


def test_shared_passages_show_at_any_offset():
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    common = text(6000)
    marks = fingerprints([common, text(17) + common, text(3001) + common, text(6000)])
    near = likeness(marks[[0, 0, 0]], marks[1:])
    assert near[0] > 0.9 and 0.4 < near[1] < 0.9 and near[2] < 0.1


def test_parsing_is_local():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 50, 2000).astype(np.uint64)
    whole, _ = parse_level(symbols, np.array([0]))
    cut, _ = parse_level(symbols[700:], np.array([0]))
    assert set(cut[10:].tolist()) <= set(whole.tolist())
    assert 4 * len(whole) < 3 * len(symbols)


def test_few_documents(spark, no_documents):
    assert fingerprint_edits(no_documents).collect() == []
    one = fingerprint_edits(spark.createDataFrame([(None, "abcd")], "doc_id long, text string")).collect()
    assert one[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
