"""Quality classifier: expected grade of each document and the chance that it is good enough.

Ordinal regression on graded ratings. A text is described by hashed terms: its words, the shapes of
its words (which symbols they carry) and words said twice in a row, each by its share of the text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import coded_words, hashes
from triset.llm.ordinal import among, graded, train

BUCKETS = 1 << 22
_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def _shape(word: bytes) -> bytes:
    """Letters become a, digits 0; symbols stay: b"Hello,%%" has the shape b"a,%%"."""
    return _DIGITS.sub("0", _LETTERS.sub("a", word.decode()))[:24].encode()


def quality_features(texts: list[bytes], known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed terms of each text, each valued by the root of its share of the text's words."""
    codes, counts, words = coded_words(texts)
    rows = np.repeat(np.arange(len(texts)), counts)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    span = np.uint64(2 * BUCKETS)
    keys = [rows[again].astype(np.uint64) * span + np.uint64(BUCKETS)]
    for terms in (hashes([w.lower() for w in words], 1), hashes([_shape(w) for w in words], 2)):
        terms %= np.uint64(BUCKETS)
        wanted = among(terms, known)[codes]
        keys.append(rows[wanted].astype(np.uint64) * span + terms[codes[wanted]])
    keys, times = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys // span).astype(np.int64)
    return rows, keys % span, np.sqrt(times / counts[rows])


def rate_quality(docs: DataFrame, ratings: DataFrame, *, max_rows: int = 10_000, penalty: float = 2e-4) -> DataFrame:
    """``docs`` with expected_grade and tail_probabilities, learnt from ``ratings`` (doc_id, grade).

    At most ``max_rows`` rated documents are used for fitting; every document is rated.
    With no ratings at all the grade is 0 and there are no tail probabilities.
    """
    return graded(docs, train(docs, ratings, quality_features, penalty=penalty, max_rows=max_rows), quality_features)


def good_documents(docs: DataFrame, ratings: DataFrame, *, grade: int = 1, least: float = 0.5, **options) -> DataFrame:
    """The documents whose chance of reaching ``grade`` is ``least`` or more, with their ratings.

    If no rating reaches ``grade``, nothing can be told and all documents stay.
    """
    chance = F.try_element_at("tail_probabilities", F.lit(grade))
    return rate_quality(docs, ratings, **options).where(F.coalesce(chance, F.lit(1.0)) >= least)


def select_good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents worth training on: doc_id, expected_grade and the probability of being good."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ratings = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("grade"))
    return good_documents(docs, ratings).select("doc_id", "expected_grade", F.try_element_at("tail_probabilities", F.lit(1)).alias("good_probability"))
