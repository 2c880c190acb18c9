"""The filter audit against applying the filters one by one, in every order."""

import re
from itertools import permutations

import pytest

from triset.llm import filter_audit
from triset.llm.filter_audit import filter_masks, interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(rows):
    """The filters that each (doc_id, text, source) fails, by their definitions."""
    smallest = {}
    for doc, text, _ in rows:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    found = []
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        found.append({f for f, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc is not None and smallest[text] < doc}.items() if fails})
    return found


def by_hand(rows, labels):
    fails, out = failed(rows), {}
    for part in {source or "" for _, _, source in rows}:
        inside = [(doc, f) for (doc, _, source), f in zip(rows, fails) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, steps = inside, []
            for step, name in enumerate(order, 1):
                gone = [(doc, f) for doc, f in left if name in f]
                left = [(doc, f) for doc, f in left if name not in f]
                total[name] += len(gone)
                steps.append((len(left), len(gone), sum(name in f for _, f in inside) - len(gone), sum(f == {name} for _, f in inside),
                              sum(labels.get(doc, (0, 0))[0] == 1 for doc, _ in gone), sum(labels.get(doc, (0, 0))[1] == 1 for doc, _ in gone)))
            out |= {(part, "".join(order), step): row for step, row in enumerate(steps, 1)}
        out |= {key: (*row, total[key[1][key[2] - 1]]) for key, row in out.items() if key[0] == part}
    return out


@pytest.fixture()
def rows(odd_texts):
    # made up for the test
    more = ["ABC def " * 40, "UPPER CASE " * 3, "cost $5 " + " ".join(f"v{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))]
    texts = odd_texts + more + more[2:] + odd_texts[5:9]
    rows = [(9 * i % 1000, t, None if i % 11 == 0 else "" if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return rows + [(None, more[3], "s1"), (None, "", "s1"), rows[0], rows[40]]


def test_every_order(spark, rows):
    labels = {r[0]: (i % 2, i % 3 == 0) for i, r in enumerate(rows) if i % 4 and r[0] is not None}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, mask int").repartition(6)
    labelled = spark.createDataFrame([(d, q, int(t)) for d, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = interactions(filter_masks(docs), labelled).collect()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): tuple(r[n] for n in names) for r in got} == by_hand(rows, labels)
    assert len(got) == 600 * 4


def test_a_crowded_sketch_changes_nothing(spark, rows, monkeypatch):
    """With few cells most texts look repeated, and are told apart by their full text."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = sorted(map(tuple, filter_masks(docs).collect()), key=str)
    monkeypatch.setattr(filter_audit, "PAGE_CELLS", 64)
    monkeypatch.setattr(filter_audit, "MOST_PAGES", 2)
    monkeypatch.setattr(filter_audit, "HELD_TEXTS", 3)
    assert sorted(map(tuple, filter_masks(docs).collect()), key=str) == wanted


def test_no_documents(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions(filter_masks(no_documents), labels).collect() == []
