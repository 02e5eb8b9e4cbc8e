"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is logistic regression fitted by FTRL-proximal: each coordinate has
its own learning rate, and the L1 term keeps the weight of uninformative
features at exactly zero, so what is sent to the scoring tasks is a short list
of (feature, weight) pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrowtext import LOWER, NON_WORDS, joined_hashes, mix, sorted_unique, span_hashes, text_bytes, text_slices, words

FEATURE_BITS = 20
TRAINING_ROWS = 12_000


def features(texts: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Document number and feature of every word, word pair and pair with one word between, with repeats."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    start, end, first = words(data, offsets, NON_WORDS)
    word = span_hashes(data, start, end)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = joined_hashes(word, 2)
    skips = mix(word[:-2] * np.uint64(3) + word[2:]) if len(word) > 2 else word[:0]
    near, far = doc[:-1] == doc[1:], doc[:-2] == doc[2:]
    hashed = np.concatenate((word, pairs[near[:len(pairs)]], skips[far[:len(skips)]]))
    return np.concatenate((doc, doc[1:][near], doc[2:][far])), (hashed >> np.uint64(64 - bits)).astype(np.int64)


def distinct(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's features once, by document."""
    both = sorted_unique((doc.astype(np.int64) << 32) | feature)
    return both >> 32, both & 0xFFFFFFFF


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression on rows of present features."""

    size: int
    rate: float = 0.5
    smooth: float = 1.0
    l1: float = 15.0
    l2: float = 1.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = (self.smooth + np.sqrt(n)) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / pull)

    def learn(self, row: np.ndarray, label: int, importance: float = 1.0) -> None:
        """One step on one row; ``row`` has no feature twice."""
        w = self.weights(row)
        error = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * importance
        n = self.n[row]
        self.z[row] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.rate * w
        self.n[row] = n + error * error


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights and the bias."""

    index: np.ndarray
    weight: np.ndarray
    bias: float
    bits: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class for each text."""
        dense = np.zeros(1 << self.bits)
        dense[self.index] = self.weight
        doc, feature = features(texts, self.bits)
        used = dense[feature] != 0
        doc, feature = distinct(doc[used], feature[used])
        total = self.bias + np.bincount(doc, dense[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit_toxicity(labelled: DataFrame, epochs: int = 2, bits: int = FEATURE_BITS) -> ToxicityModel:
    """Fit on ``labelled`` (text, label), a sample of bounded size that one task learns from.

    The rarer class weighs as much in total as the other.  Rows are learnt in an
    order that depends on their text alone, so the same rows give the same model.
    Without rows every score is 0.5.
    """
    def extract(batches):
        for batch in text_slices(batches):
            doc, feature = distinct(*features(batch.column("text"), bits))
            rows = np.split(feature.astype(np.int32), np.searchsorted(doc, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "place": batch.column("place"),
                                              "features": [r.tobytes() for r in rows]})

    def train(batches):
        rows, labels = [], []
        for batch in batches:
            rows += [np.append(np.frombuffer(r, np.int32), 1 << bits) for r in batch.column("features").to_pylist()]
            labels += batch.column("label").to_pylist()
        toxic = max(1, sum(labels))
        importance = (1.0, (len(labels) - sum(labels)) / toxic or 1.0)
        model = Ftrl((1 << bits) + 1)
        for _ in range(epochs):
            for row, label in zip(rows, labels, strict=True):
                model.learn(row, label, importance[label])
        weight = model.weights()
        index = np.flatnonzero(weight)
        yield pa.RecordBatch.from_pydict({"feature": index, "weight": weight[index]})

    rows = labelled.select("text", F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("place")) \
        .mapInArrow(extract, "label int, place long, features binary")
    found = rows.repartition(1).sortWithinPartitions("place", "label", "features") \
        .mapInArrow(train, "feature long, weight double").toPandas()
    bias = found.loc[found.feature == 1 << bits, "weight"].sum()
    found = found[found.feature < 1 << bits]
    return ToxicityModel(found.feature.to_numpy(), found.weight.to_numpy(), float(bias), bits)


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and label; null labels are left out and a document
    labelled twice counts with its higher label.  The picked ids are few enough
    to broadcast, so the texts are filtered where they are read.
    """
    picked = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a null or empty text scores as the bias alone."""
    def score(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": model.score(batch.column("text"))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
