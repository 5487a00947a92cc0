"""Quality scores of texts by logistic regression on hashed word n-grams.

A text's features are the distinct single tokens and pairs of neighbouring tokens,
hashed into a fixed number of places; tokens are words as written and runs of
punctuation.  Pairs of equal tokens are one feature, by their share.  Weights are learnt from labelled texts, one after another, by
follow-the-regularised-leader updates, which leave most weights at zero.  A score
is the sum of the weights at a text's places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.text_hash import token_hashes, window_hashes

# The model is fitted on at most so many labelled documents, those with the
# smallest hashes of their ids; it is learnt in one task, which holds their features.
SAMPLE_DOCS = 20_000
PLACES = 1 << 18
LESSONS = 60_000  # texts to learn from in all, few ones several times over


@dataclass(frozen=True)
class QualityModel:
    """One weight for each place; ``weights`` has one more, the intercept."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        total = self.weights[features(text)].sum(dtype=np.float64) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def features(text: str | None) -> np.ndarray:
    """Sorted places of the tokens and token pairs that a text has."""
    tokens = token_hashes((text or "").encode("utf-8", "replace"))
    pairs = window_hashes(tokens, 2)
    equal = tokens[1:] == tokens[:-1]
    if equal.any():
        pairs[equal] = int(np.log2(len(equal) / equal.sum()))  # 0: over half, 1: over a quarter, ...
    return np.unique(np.concatenate([tokens, pairs]) % np.uint64(PLACES)).astype(np.int32)


class FollowTheLeader:
    """Per-place FTRL-proximal updates for logistic loss.

    ``rate`` and ``smoothing`` set how fast steps shrink, ``lasso`` how much
    evidence a place needs before it gets a weight, ``ridge`` how small weights stay.
    """

    def __init__(self, places: int, rate=1.0, smoothing=1.0, lasso=1.0, ridge=1.0):
        self.rate, self.smoothing, self.lasso, self.ridge = rate, smoothing, lasso, ridge
        self.lean, self.seen = np.zeros(places), np.zeros(places)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        lean, seen = self.lean[at], self.seen[at]
        excess = np.sign(lean) * np.maximum(np.abs(lean) - self.lasso, 0)
        return -excess / ((self.smoothing + np.sqrt(seen)) / self.rate + self.ridge)

    def learn(self, at: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        seen = self.seen[at]
        grown = seen + slope**2
        self.lean[at] += slope - (np.sqrt(grown) - np.sqrt(seen)) / self.rate * weights
        self.seen[at] = grown


def fit(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights learnt from (places, label) in the order given, 3 to 20 times over."""
    learner = FollowTheLeader(PLACES + 1)
    for _ in range(min(20, max(3, LESSONS // max(1, len(examples))))):
        for places, label in examples:
            learner.learn(np.append(places, PLACES), label)
    return learner.weights().astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 is good); null labels are left out.

    An id with several labels is good only if all say so.  Without any label, every
    text scores one half.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)  # so it fits a broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array([features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), places, batch.column("quality")], ["doc_id", "places", "quality"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            examples += zip((p.values.to_numpy() for p in batch.column("places")), batch.column("quality").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([fit(examples).tobytes()], pa.binary())], ["weights"])

    kinds = [sample.schema["doc_id"], T.StructField("places", T.ArrayType(T.IntegerType())), sample.schema["quality"]]
    examples = sample.mapInArrow(hashed, T.StructType(kinds)).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "places")
    learnt = examples.select("places", "quality").mapInArrow(learn, "weights binary").first()
    return QualityModel(np.frombuffer(learnt.weights, np.float32) if learnt else np.zeros(PLACES + 1, np.float32))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """Add ``score``, 0 to 1, of each whole ``text``; higher is better.

    Null and empty texts get the score of a text without features.  Every row is
    kept; a column already called ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != score]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), scores], [*(f.name for f in kept), score])

    return docs.mapInArrow(rate, T.StructType([*kept, T.StructField(score, T.DoubleType())]))
