"""Byte-pair encoding against the tokenizer library, and back."""

import base64
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from triset.llm.byte_pairs import BytePairs, decode_tokens, default_tokenizer, encode_texts, sufficient_lookahead


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def check(pairs, library, texts):
    got = [[] for _ in texts]
    for number, ids in pairs.encode(texts):
        got[number] += ids.tolist()
    for text, ids in zip(texts, got):
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert "".join(pairs.decode(np.array(ids, np.uint32))) == text


def test_short_texts(pairs, library):
    rng = random.Random(1)
    parts = ["ab", " ", "  ", "\n", " \n", "'s", "'", "'re", "!!", "日本", "é", "1", "\x1c", "\x85", "\xa0", "　", "<|endoftext|>", "<|", "😀",
             "꟎", "\U000323b0", "=" * 70]
    check(pairs, library, ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)])


def test_long_runs_without_a_break(pairs, library):
    rng = random.Random(2)
    runs = ["".join(rng.choices("abcdefghij"[: rng.randrange(1, 10)], k=5000)) for _ in range(5)]
    check(pairs, library, [*runs, base64.b64encode(rng.randbytes(6000)).decode(), "x" * 7001 + " y", " " * 4999 + "y", "\n" * 3000 + "  a", "ÃÂ" * 3000,
                           "日本語の文字列、" * 1000, "'" * 3000 + "s", "ab 12 " * 100_000])


def test_words_are_forgotten(pairs, library, monkeypatch):
    monkeypatch.setattr("triset.llm.byte_pairs.REMEMBERED_WORDS", 20)
    monkeypatch.setattr("triset.llm.byte_pairs.BLOCK", 8)
    check(pairs, library, [" ".join(f"w{i}" for i in range(300)), "", "again w1 w2"])


def test_lookahead():
    assert sufficient_lookahead([]) == 1
    # whether a b stays apart depends on c, and that on d
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4


def test_bytes_that_are_no_text(pairs, library):
    """Ids in an order that no text gives."""
    ids = np.random.default_rng(3).integers(0, 50_257, 5000).astype(np.uint32)
    assert "".join(pairs.decode(ids)) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_tables(spark, documents, no_documents, odd_texts, library):
    encoded = encode_texts(documents.withColumnRenamed("n_words", "token_ids"), default_tokenizer())
    rows = {r.doc_id: r for r in decode_tokens(encoded, default_tokenizer()).collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        row = rows[7 * i + 3]
        assert row.text == (text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert encode_texts(no_documents, default_tokenizer()).collect() == []
