"""Toxicity by logistic regression over hashed word n-grams.

The features of a text are its words, its pairs of neighbours and its pairs with one word
left out between them, each hashed to ``FEATURE_BITS`` bits and counted once.  The weights
are learned one text after another by follow-the-regularised-leader: every feature has a
learning rate of its own, which falls with the gradients it has seen, and an L1 term keeps
the weight of most features at exactly zero.  What is left is small enough to send to every
task, which then scores whole texts without a shuffle.

Labels are learned from at most ``TRAINING_ROWS`` labelled texts, the first by hash of the
id.  One text in five, by CRC32 of the id, is held out and never learned from.

Odd rows: a null text counts as empty, and empty texts get the score of a text without any
known feature; null labels are ignored, and of several labels of one text the largest
counts; rows with a null id are scored and not held out.  Without labelled texts every
score is 0.  Texts of any length are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
MOST_WEIGHTS = 1_000_000
HELD_OUT = 5
FEATURE_BITS = 30
EPOCHS = 8
RATE, RATE_DELAY, L1, L2 = 1.0, 1.0, 12.0, 0.1
BIAS = 1 << FEATURE_BITS  # one feature that every text has, outside the hashed ones
WORD = re.compile(r"\w+")


def _hashed(first: np.ndarray, last: np.ndarray | int, kind: int) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + last + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(64 - FEATURE_BITS)


def text_features(text: str | None) -> np.ndarray:
    """Hashed words, pairs and skip pairs of a text; one that occurs again is listed again."""
    words = WORD.findall((text or "").lower())
    ids = np.fromiter((crc32(w.encode()) for w in words), np.uint64, len(words))
    return np.concatenate([_hashed(ids, np.uint64(0), 1), _hashed(ids[:-1], ids[1:], 2), _hashed(ids[:-2], ids[2:], 3)])


class Learner:
    """Follow-the-regularised-leader over ``size`` features."""

    def __init__(self, size: int):
        self.pull, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -beyond / ((RATE_DELAY + np.sqrt(self.squares[at])) / RATE + L2)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights, squares = self.weights(features), self.squares[features]
        gradient = probability(weights.sum()) - label
        slower = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / RATE
        self.pull[features] += gradient - slower * weights
        self.squares[features] = squares + gradient**2


def probability(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def learned_weights(texts: DataFrame) -> DataFrame:
    """``feature`` and ``weight`` of every feature that counts, from the columns ``text`` and ``label``.

    The features are made in parallel; one task then learns from them, so ``texts`` has to be bounded.
    """
    @F.arrow_udf("binary")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(text_features(t.as_py())).astype("<u4").tobytes() for t in column], pa.binary())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(f, "<u4"), label) for batch in batches
                for f, label in zip(batch["features"].to_pylist(), batch["label"].to_pylist(), strict=True)]
        if not rows:
            return
        known, texts_with = np.unique(np.concatenate([f for f, _ in rows]), return_counts=True)
        # No text pulls a feature by more than 1 in an epoch, so rarer ones never get past the L1 term.
        known = np.append(known[texts_with * EPOCHS > L1], np.uint32(BIAS))
        for i, (found, label) in enumerate(rows):
            at = np.searchsorted(known, found)
            rows[i] = np.append(at[known[at] == found], len(known) - 1).astype(np.int32), label
        learner = Learner(len(known))
        for _ in range(EPOCHS):
            for found, label in rows:
                learner.learn(found, label)
        weights = learner.weights()
        used = (weights != 0) | (known == BIAS)
        yield pa.RecordBatch.from_pydict({"feature": known[used].astype(np.int64), "weight": weights[used]})

    prepared = texts.select(F.xxhash64("text", "label").alias("place"), features("text").alias("features"), "label")
    in_order = prepared.repartition(1).sortWithinPartitions("place", "features", "label").drop("place")
    return in_order.mapInArrow(learn, "feature bigint, weight double")


def toxicity_scores(text: Column | str, weights: DataFrame) -> Column:
    """The probability that each text is toxic; at most ``MOST_WEIGHTS`` of the weights count, the largest."""
    kept = weights.orderBy((F.col("feature") == BIAS).desc(), F.abs("weight").desc(), "feature").limit(MOST_WEIGHTS).toArrow()
    order = np.argsort(kept["feature"].to_numpy())
    known, weight = (kept[c].to_numpy()[order] for c in ("feature", "weight"))

    def score(one: str | None) -> float:
        if not len(known):
            return 0.0
        found = text_features(one).astype(np.int64)
        at = np.searchsorted(known[:-1], found)
        at = np.unique(at[known[at] == found])
        return float(probability(weight[at].sum() + weight[-1]))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(t.as_py()) for t in texts], pa.float64())

    return scores(text)


def toxic_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` 0 or 1."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    sample = (known.where(~held_out).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    one_each = texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    scored = texts.select("doc_id", held_out.alias("held_out"), toxicity_scores("text", learned_weights(one_each)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
