"""Toxicity: logistic regression over hashed word n-grams and skip-grams, learnt by FTRL-proximal.

A text is the set of its words, word pairs, and pairs with one word between,
each hashed to one of ``2 ** BITS`` places.  FTRL-proximal gives each place a
learning rate of its own, and its L1 term leaves most weights at zero, so the
model is a short list that travels with the tasks.

Learning uses at most about ``max_documents`` labelled texts.  They are dealt into
shards of about ``SHARD_DOCUMENTS``, each is learnt in a task of its own in the
order of a hash, and the weights are averaged.

Edge cases: a null or empty text has no features and gets the score that the
bias alone gives; a model that saw one class only predicts that class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.contamination import split_words
from countylake.llm.texts import WordHashes, mixed, per_text

BITS = 20
BIAS = 1 << BITS  # the place behind the hashed ones
MAX_DOCUMENTS = 20_000
#: Examples that one shard learns from.
SHARD_DOCUMENTS = 10_000
EPOCHS = 4


def features(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """The distinct places of a text's words, word pairs and one-word skip pairs."""
    words = hashes.of(split_words(text))
    pair, skip = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
    every = np.concatenate([words, mixed(words[:-1] * pair + words[1:]), mixed(words[:-2] * skip + words[2:])])
    return np.unique(every >> np.uint64(64 - BITS)).astype(np.int32)


class Ftrl:
    """FTRL-proximal for logistic loss (McMahan et al., 2013)."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(BIAS + 1)
        self.n = np.zeros(BIAS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -kept / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error


@dataclass
class ToxicityModel:
    places: np.ndarray = field(repr=False)
    values: np.ndarray = field(repr=False)

    def table(self) -> np.ndarray:
        table = np.zeros(BIAS + 1)
        table[self.places] = self.values
        return table


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_documents: int = MAX_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the texts that ``labels`` (doc_id, label 0 or 1) mark; null labels teach nothing."""
    marks = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    total = marks.count()
    share = min(1.0, max_documents / max(total, 1))
    shards = max(1, round(min(total, max_documents) / SHARD_DOCUMENTS))
    # the bound on labelled rows makes this side small enough to send to every task
    chosen = F.broadcast(marks.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else marks)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).join(chosen, "id")

    def start():
        hashes = WordHashes()
        return lambda value: (features(value, hashes).tolist(),)

    examples = texts.select(
        "label", F.xxhash64("text").alias("order"), per_text({"at": "array<int>"}, start)("text")["at"].alias("at")
    ).withColumn("shard", F.pmod(F.col("order"), F.lit(shards)))

    def fit(shard: pa.Table) -> pa.Table:
        column = shard["at"].combine_chunks()
        values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        marked, order = shard["label"].to_numpy(), np.argsort(shard["order"].to_numpy(), kind="stable")
        model = Ftrl()
        for _ in range(EPOCHS):
            for k in order:
                model.learn(np.append(values[offsets[k] : offsets[k + 1]], BIAS), marked[k])
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        return pa.table({"place": kept.astype(np.int32), "weight": weights[kept]})

    fitted = examples.groupBy("shard").applyInArrow(fit, "place int, weight double").toPandas()
    weights = fitted.groupby("place")["weight"].sum() / shards
    return ToxicityModel(weights.index.to_numpy(), weights.to_numpy())


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    def start():
        hashes, table = WordHashes(), model.table()

        def of(value: bytes | None):
            total = table[features(value, hashes)].sum() + table[BIAS]
            return (float(1 / (1 + np.exp(-np.clip(total, -35, 35)))),)

        return of

    column = F.col(text).cast("binary") if isinstance(text, str) else text
    return per_text({"score": "double"}, start)(column)["score"]
