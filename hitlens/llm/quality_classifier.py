"""A text-quality score: logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates (FTRL-Proximal,
McMahan et al., 2013), one labelled document at a time; L1 regularisation leaves
most of them zero. A score is a sparse dot product over the whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
TRAINING_ROWS = 6_000
"""Labelled documents that a model learns from at most: those with the lowest hash of their id."""

EPOCHS = 2
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class TokenBuckets(dict):
    """Buckets of tokens, worked out once for each; starts afresh when it grows large."""

    def __missing__(self, token: str) -> int:
        bucket = self[token] = zlib.crc32(token.encode()) % BUCKETS
        return bucket


_buckets = TokenBuckets()


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words and marks, and of each pair in a row.

    All pairs of one word with itself share a bucket, so that repetition is
    learned whatever word is repeated.
    """
    if len(_buckets) > 500_000:
        _buckets.clear()
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter(map(_buckets.__getitem__, tokens), np.int64, len(tokens))
    first, second = single[:-1], single[1:]
    pairs = np.where(first == second, 0, (first * 31 + second * 17 + 1) % BUCKETS)
    return np.concatenate((single, pairs))


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur in a text, and how often each does. However long the text, there are ``BUCKETS`` at most."""
    return np.unique(ngram_buckets(text), return_counts=True)


def score_text(text: str | None, weights: np.ndarray, bias: float) -> float:
    """The probability of good quality, between 0 and 1."""
    at = ngram_buckets(text)
    total = bias + (weights[at].sum() / np.sqrt(len(at)) if len(at) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(
    counts: list[np.ndarray], labels: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.1
) -> tuple[np.ndarray, float]:
    """Weights and bias after ``EPOCHS`` passes over the n-gram counts of labelled texts."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = []
    for at, count in counts:
        # The last place is the bias; a document's other values have the length of its n-gram counts' root.
        rows.append((np.append(at, BUCKETS), np.append(count / np.sqrt(max(1, count.sum())), 1.0)))

    def current(at: np.ndarray) -> np.ndarray:
        pull = np.where(np.abs(z[at]) <= l1, 0.0, z[at] - np.sign(z[at]) * l1)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(EPOCHS):
        for (at, value), label in zip(rows, labels, strict=True):
            w = current(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    weights = current(np.arange(BUCKETS + 1))
    return weights[:-1], float(weights[-1])


def held_out(fold_of: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(fold_of).cast("string")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    Learns from ``labels`` (doc_id, quality 0 or 1) of documents that are not
    held out, ``training_rows`` of them at most; the text is all that a score
    depends on. ``predicted`` is 1 from ``threshold`` on. Null and empty texts
    get the score of no evidence. Rows without an id are scored, never learned
    from; null labels are not used. Without any label every score is 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    sample = (
        usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(ngram_counts(t), np.int32).tobytes() for t in texts], dtype=object)

    order = [F.crc32(F.col("doc_id").cast("string")).alias("place"), "doc_id", F.xxhash64("text").alias("copy")]
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = labelled.select(*order, "quality", counted("text").alias("counts")).toPandas().sort_values(["place", "doc_id", "copy"])
    counts = [np.frombuffer(c, np.int32).reshape(2, -1) for c in rows["counts"]]
    weights, bias = train(counts, rows["quality"].tolist())
    at = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((at, weights[at], bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values, bias = model.value
        weights = np.zeros(BUCKETS)
        weights[at] = values
        for texts in batches:
            yield pd.Series([score_text(t, weights, bias) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
