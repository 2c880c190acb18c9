"""The near-duplicate join against all pairs, and groups larger than a block."""

import random

from triset.llm import near_duplicates as nd
from triset.llm.components import components


def shingles(text):
    w = (text or "").encode().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(texts, similarity=0.8):
    sets = [shingles(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and common >= similarity * (len(a) + len(sets[j]) - common):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return links, root


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = sorted(nd.near_duplicates(docs).collect())
    links, root = expected(texts)
    assert [r.doc_id for r in got] == list(range(len(texts)))
    assert [r.n_links for r in got] == links
    assert [r.class_id for r in got] == root


def test_equals_all_pairs(spark, odd_texts):
    check(spark, odd_texts)


def test_large_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(90):
        text = list(base)
        for _ in range(2):
            text[rng.randrange(120)] = f"x{rng.randrange(1000)}"
        texts.append(" ".join(text))
    check(spark, texts + texts[:5] + ["another text of seven words in all"])


def test_pruning_keeps_likely_pairs():
    assert nd.needed_matches(16) < 0.8 * 16
    assert nd.needed_matches(128) > nd.needed_matches(16)


def test_one_document_of_each_group_stays(documents, odd_texts):
    _, root = expected(odd_texts)
    kept = nd.distinct_documents(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [7 * i + 3 for i, r in enumerate(root) if i == r]


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (1, "quite another text")], "doc_id long, text string")
    assert {r.class_id for r in nd.near_duplicates(docs).where("doc_id = 2").collect()} == {1}
    kept = [(1, "a b c d e f"), (1, "quite another text"), (None, "a b c d e f")]
    assert sorted(map(tuple, nd.distinct_documents(docs).collect()), key=str) == kept


def test_no_documents(no_documents):
    assert nd.near_duplicates(no_documents).collect() == []


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 101), (None, 3), (102, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_documents_with_missing_or_shared_ids_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[0]), (4, texts[2]), (4, texts[2]), (5, texts[2])]
    got = nd.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in got) == [(0, "a"), (0, "b"), (4, "a"), (4, "c")]
