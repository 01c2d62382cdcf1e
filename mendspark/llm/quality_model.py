"""Learned text quality: averaged subword embeddings with a softmax, trained by stochastic gradient descent.

Following Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), a text is the mean of the vectors
of its words plus that of its character trigrams, hashed into one table.  Two linear outputs and a softmax give the
probability of the good class.  A word that repeats the one before it counts as a mark of its own, since averaging
would hide it.

Training runs in numpy on a bounded sample of labelled texts.  Scoring runs in the tasks: for a trained model the
outputs' difference is a mean of one number per hashed feature, so a text costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.llm.text import or_empty

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS  # of words; as many follow for trigrams
DIMENSIONS = 16
SAMPLE = 4000
BUDGET = 40_000_000  # features of eight bytes that training may take
EPOCHS = 5
RATE = 0.5
SPREAD = 20.0  # steps of embeddings over those of outputs; a feature's share of a text is small
WORDS_AT_ONCE = 1 << 16
REPEATED = 0

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, _ODD))  # of positions in a word, modulo 2^64


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _ODD >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def text_features(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and of the character trigrams of ``text``, in blocks of bounded size."""
    words = text.encode().split()
    for k in range(0, len(words), WORDS_AT_ONCE):
        letters = np.frombuffer(b" " + b" ".join(words[k:k + WORDS_AT_ONCE]) + b" ", np.uint8).astype(np.uint64)
        trigrams = letters[:-2] | letters[1:-1] << np.uint64(8) | letters[2:] << np.uint64(16)
        start = np.flatnonzero(letters[:-1] == 32)
        place = np.arange(len(letters) - 1) - np.repeat(start, np.diff(np.r_[start, len(letters) - 1]))
        hashes = np.add.reduceat(letters[:-1] * _POWERS[place % 64], start)
        own = _buckets(hashes)
        own[1:][hashes[1:] == hashes[:-1]] = REPEATED
        yield own, BUCKETS + _buckets(trigrams)


def feature_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text with their share among its words or trigrams."""
    blocks = list(text_features(text))
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0)
    found = [np.unique(np.concatenate(part), return_counts=True) for part in zip(*blocks)]
    return np.concatenate([ids for ids, _ in found]), np.concatenate([n / n.sum() for _, n in found])


class QualityModel:
    """``weights`` per bucket and a ``bias``; the score is the logistic function of their mean over a text."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def train(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 0) -> QualityModel:
        """Fit embeddings and softmax outputs to ``text_features`` and labels 0 or 1."""
        random = np.random.default_rng(seed)
        table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
        outputs, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
        data = [(ids, share, y) for (ids, share), y in zip(texts, labels) if len(ids)]
        steps, done = EPOCHS * len(data), 0
        for _ in range(EPOCHS):
            for k in random.permutation(len(data)):
                ids, share, label = data[k]
                rate = RATE * (1 - done / steps)
                mean = share @ table[ids]
                logits = outputs @ mean + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[label] -= 1
                table[ids] -= np.outer(share, rate * (error @ outputs)) * SPREAD
                outputs -= rate * np.outer(error, mean)
                bias -= rate * error
                done += 1
        return cls(table @ (outputs[1] - outputs[0]), float(bias[1] - bias[0]))

    def score(self, text: str) -> float:
        """Probability of label 1; for a text without words it follows from the bias alone."""
        sums, counts = np.zeros(2), np.zeros(2)
        for block in text_features(text):
            sums += [self.weights[part].sum(dtype=float) for part in block]
            counts += [len(part) for part in block]
        logit = self.bias + (sums / np.maximum(counts, 1)).sum()
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _within_budget(documents: DataFrame, drawn: DataFrame, budget: int) -> DataFrame:
    """The first of the ``drawn`` labels whose texts have at most ``budget`` features together, by an upper bound.

    A text has no more features of either kind than characters, nor than there are buckets.
    """
    size = 2 * F.least(F.octet_length("text"), F.lit(BUCKETS))
    sizes = (documents.join(F.broadcast(drawn), "doc_id").groupBy("doc_id")
             .agg(F.sum(size).alias("size"), F.xxhash64("doc_id").alias("order")).orderBy("order", "doc_id").collect())
    kept = int(np.searchsorted(np.cumsum([row["size"] or 0 for row in sizes]), budget, "right")) if sizes else 0
    return drawn if kept == len(sizes) else drawn.where(F.col("doc_id").isin([row["doc_id"] for row in sizes[:max(kept, 1)]]))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, budget: int = BUDGET) -> QualityModel:
    """Train on up to ``sample`` labelled documents that are not held out, drawn by a hash of their doc_id.

    Whole texts are reduced to features in the tasks.  Very long texts make the sample smaller, so that the driver holds at
    most ``budget`` features.  Rows without doc_id, text or quality label are left out.
    """
    drawn = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    drawn = _within_budget(documents.select("doc_id", "text"), drawn, budget)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [feature_shares(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "ids": [ids.astype(np.int32).tobytes() for ids, _ in found],
                                "share": [share.astype(np.float32).tobytes() for _, share in found]})

    rows = (documents.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(drawn.select(F.col("doc_id").cast("long").alias("doc_id"), "quality")), "doc_id")
            .select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInPandas(features, "doc_id long, quality int, ids binary, share binary").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["ids"]))
    texts = [(np.frombuffer(row["ids"], np.int32), np.frombuffer(row["share"], np.float32)) for row in rows]
    return QualityModel.train(texts, [row["quality"] for row in rows])


def probability(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability of good quality from ``text`` alone; NULL counts as empty."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([QualityModel(*shared.value).score(text) for text in texts], dtype=float)

    return scores(or_empty(text))
