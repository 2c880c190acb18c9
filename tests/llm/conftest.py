import random

import pytest


def words(rng: random.Random, n: int, kinds: int = 400) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: copies, shared passages, one-word runs, odd white space and symbols."""
    rng = random.Random(3)
    base = [" ".join(words(rng, rng.choice([3, 20, 60, 300]))) for _ in range(60)]
    shared = " ".join(words(rng, 50))
    texts = base + base[:8] + [b + " " + shared + " tail" for b in base[10:20]] + [shared]
    for text in base[20:30]:  # near copies
        changed = text.split()
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    return texts + [None, "", " \t\n", "one", "of " * 90, "of " * 200, "a\x0bb\x0cc d e\n" * 12, "ßü 日本語 " * 40, "\U0001f600" * 30, "x" * 5000]


@pytest.fixture()
def documents(spark, odd_texts):
    """The odd texts as documents, with a further column whose name clashes with names the operators use."""
    rows = [(7 * i + 3, t, None if i % 11 == 0 else f"s{min(i % 7, 3)}", 0) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(5)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, n_words int")
