"""Toxicity: severity grades from the words of a text, by ordinal regression.

The features are the distinct words of a text and their beginnings, lower-cased and without
surrounding symbols. A word can only raise the grade, and what it adds doesn't depend on the length of the text, so a few insults show in a long document too.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triset.llm.batches import coded_words, hashes
from triset.llm.ordinal import among, graded, train

#: lengths of the word beginnings that are features, so that inflected forms count together
BEGINNINGS = (3, 5, 7)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def word_features(texts: list[bytes], known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text as 64-bit hashes, each with the value 1."""
    codes, counts, words = coded_words(texts)
    pairs = np.unique(np.repeat(np.arange(len(texts)), counts) * max(1, len(words)) + codes)
    rows, codes = pairs // max(1, len(words)), pairs % max(1, len(words))
    bare = [_EDGES.sub("", w.decode().lower()) for w in words]
    keys = []
    for length in (None, *BEGINNINGS):
        ids = hashes([w[:length].encode() for w in bare], length or 0)
        has = np.fromiter((len(w) > (length or 0) for w in bare), bool, len(bare)) & among(ids, known)
        keys.append(np.unique(np.rec.fromarrays([rows[has[codes]], ids[codes[has[codes]]]], names="row,id")))
    keys = np.concatenate(keys)
    return keys["row"], keys["id"], np.ones(len(keys))


def rate_toxicity(docs: DataFrame, ratings: DataFrame, *, max_rows: int = 8_000, penalty: float = 5e-4) -> DataFrame:
    """``docs`` with expected_grade (severity) and tail_probabilities, learnt from ``ratings`` (doc_id, grade).

    At most ``max_rows`` rated documents are used for fitting; every document is rated.
    """
    return graded(docs, train(docs, ratings, word_features, penalty=penalty, max_rows=max_rows, only_raise=True), word_features)


def find_toxic_documents(spark: SparkSession, tables: str, least: float = 0.4) -> DataFrame:
    """The documents rated toxic: doc_id, severity (expected grade) and the probability of any toxicity."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ratings = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    chance = F.try_element_at("tail_probabilities", F.lit(1))
    return (rate_toxicity(docs, ratings).where(chance >= least)
            .select("doc_id", F.col("expected_grade").alias("severity"), chance.alias("toxic_probability")))
