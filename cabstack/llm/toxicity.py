"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is trained online with follow-the-regularised-leader steps: every hashed feature
has its own learning rate, and an L1 penalty keeps the weights of uninformative features at
exactly zero, so that the model is a short list of (feature, weight) and travels to every
task. Features are the words of a text, its word pairs and its pairs with one word between,
each counted once a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstack.llm.common import Words, as_bytes, id_bucket, map_slices

FEATURE_BITS = 20
#: Documents that score at least this much count as toxic.
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature numbers with their weights, at most 2**FEATURE_BITS of them."""
    bias: float
    features: np.ndarray
    weights: np.ndarray


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each distinct feature of each text, in text order."""
    words = Words(texts, letters_only=True)
    near, skip = words.pairs(1), words.pairs(2)
    text = np.concatenate([words.text, near[0], skip[0]]).astype(np.uint64)
    feature = np.concatenate([words.hash, near[1], skip[1]]) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique((text << np.uint64(FEATURE_BITS)) | feature)
    return (both >> np.uint64(FEATURE_BITS)).astype(np.int64), (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 2.0, beta: float = 1.0,
         l1: float = 8.0, l2: float = 0.1) -> ToxicityModel:
    """Fit weights by FTRL-proximal steps over ``examples`` (distinct feature numbers, 0 or 1)."""
    size = (1 << FEATURE_BITS) + 1  # the last coordinate is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    for _ in range(epochs):
        for features, label in examples:
            i = np.append(features, size - 1)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(size))
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(float(w[-1]), used, w[used])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Train on at most ``max_labelled`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left out, and a
    document with several labels counts as toxic if any says so. The sample goes to one task,
    which its bound keeps small; without any labelled text every score is one half.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def features():
        def handle(batch):
            text, feature = text_features(as_bytes(batch.column("text")))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature, pa.int32()))
            return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label"), lists],
                                              ["doc_id", "label", "features"])
        return handle

    def train(batches):
        rows = sorted((i, y, x) for b in batches for i, y, x in zip(
            b.column("doc_id").to_pylist(), b.column("label").to_pylist(),
            [np.array(v.values) for v in b.column("features")]))
        order = np.random.default_rng(7).permutation(len(rows))
        model = ftrl([(rows[k][2], rows[k][1]) for k in order])
        yield pa.RecordBatch.from_arrays([pa.array([-1, *model.features], pa.int64()),
                                          pa.array([model.bias, *model.weights], pa.float64())], ["feature", "weight"])

    hashed = map_slices(sample, features, "doc_id string, label int, features array<int>")
    rows = hashed.repartition(1).mapInArrow(train, "feature long, weight double").toPandas().sort_values("feature")
    return ToxicityModel(float(rows.weight.iloc[0]) if len(rows) else 0.0, rows.feature.to_numpy()[1:],
                         rows.weight.to_numpy()[1:])


def _scorer(model: ToxicityModel):
    table = np.zeros(1 << FEATURE_BITS)
    table[model.features] = model.weights

    def score(batch: pa.RecordBatch) -> np.ndarray:
        text, feature = text_features(as_bytes(batch.column("text")))
        total = model.bias + np.bincount(text, table[feature], batch.num_rows)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` of each document with its ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Only the text is read. Null and empty texts get the model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = _scorer(shared.value)

        def handle(batch):
            scores = score(batch)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])
        return handle
    return map_slices(docs.select("doc_id", "text"), make,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = _scorer(shared.value)
        return lambda batch: batch.filter(pa.array(score(batch) < threshold))
    return map_slices(docs, make, ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the ids is held out of training, to measure the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.where(id_bucket("doc_id", 3) != 1))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(id_bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", "predicted")
