"""Toxicity scores by weak supervision.

Word beginnings that go with toxic labels become voters, next to fixed lexicon
and pattern voters.  A generative model of the votes estimates each voter's
accuracy and how voters correlate, and gives every training document a posterior
label.  A linear classifier learnt on those labels scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.tables import stored

# The classifier is fitted on at most so many labelled documents, those with the
# smallest hashes of their ids; word counts, votes and model stay that small.
SAMPLE_DOCS = 20_000
LEARNT_VOTERS = 400
LEAST_DOCS = 5  # toxic ones in which a learnt voter's beginning stands
BEGINNINGS = range(3, 9)
ROUNDS = 20

_WORD = re.compile(r"[^\W\d_]+")
# Insults that count before anything is learnt, and where there are no labels.
LEXICON = frozenset(
    "asshole bastard clown cretin disgusting dumb idiot imbecile loser moron pathetic scum stupid trash worthless"
    " arschloch dummkopf trottel connard salaud abruti gilipollas imbécil estúpido".split()
)
PATTERNS = {
    "masked word": re.compile(r"\b[a-z][*#@$]{2,}[a-z]", re.I),
    "you are a": re.compile(r"\byou(?:'re| are) (?:a|an|such a) (?:%s)" % "|".join(sorted(LEXICON)), re.I),
}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the voters (word beginnings, then lexicon, then patterns)."""

    beginnings: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(self.weights[v] for v in votes(text, self._index()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def _index(self) -> dict[str, int]:
        found = self.__dict__.get("index")
        if found is None:
            found = {b: k for k, b in enumerate(self.beginnings)}
            object.__setattr__(self, "index", found)
        return found


def votes(text: str | None, beginnings: dict[str, int]) -> list[int]:
    """Numbers of the voters that find ``text`` toxic."""
    text = text or ""
    words = set(_WORD.findall(text.lower()))
    found = {beginnings[w[:n]] for w in words for n in BEGINNINGS if w[:n] in beginnings}
    first = len(beginnings)
    if not words.isdisjoint(LEXICON):
        found.add(first)
    found.update(k for k, pattern in enumerate(PATTERNS.values(), first + 1) if pattern.search(text))
    return sorted(found)


def _learn_beginnings(sample: DataFrame) -> tuple[str, ...]:
    """The word beginnings that go most surely with toxic labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                (toxic if label.as_py() else clean).update({w[:n] for w in words for n in BEGINNINGS if len(w) >= n})
        yield pa.RecordBatch.from_arrays(
            [pa.array(toxic.keys(), pa.string()), pa.array(toxic.values(), pa.int64()), pa.array(map(clean.__getitem__, toxic), pa.int64())],
            ["beginning", "toxic", "clean"],
        )
        clean_only = [b for b in clean if b not in toxic]
        yield pa.RecordBatch.from_arrays(
            [pa.array(clean_only, pa.string()), pa.array([0] * len(clean_only), pa.int64()), pa.array(map(clean.__getitem__, clean_only), pa.int64())],
            ["beginning", "toxic", "clean"],
        )

    totals = sample.groupBy().agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    lift = F.log((F.col("toxic") + 0.5) / ((totals.t or 0) + 1)) - F.log((F.col("clean") + 0.5) / ((totals.c or 0) + 1))
    best = (
        sample.select("text", "toxic")
        .mapInArrow(count, "beginning string, toxic bigint, clean bigint")
        .groupBy("beginning")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCS)
        .withColumn("lift", lift)
        .where("lift > 2")
        .orderBy(F.desc(F.col("lift") * F.sqrt("toxic")), "beginning")
        .limit(LEARNT_VOTERS)
    )
    return tuple(r.beginning for r in best.collect())


def label_posteriors(matrix: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Posterior toxic labels of a generative model of the votes.

    Given the label, each voter speaks up at a rate of its own.  Voters that
    still agree given the label (correlation over a half) are not independent
    evidence: each counts by one over how many it goes with.  ``start`` has the
    first guess of every label; rates, correlations and labels are then estimated
    in turn.
    """
    posterior = start.astype(float)
    for _ in range(ROUNDS):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        rates, rest = [], np.zeros_like(matrix, dtype=float)
        for weight in (1 - posterior, posterior):
            rate = (weight @ matrix + 0.01) / (weight.sum() + 0.02)
            rates.append(rate)
            rest += weight[:, None] * (matrix - rate)
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        correlation = (rest / spread).T @ (rest / spread) / len(matrix)
        weights = 1 / np.maximum((correlation > 0.5).sum(0), 1)
        clean, toxic = rates
        yes, no = np.log(toxic / clean) * weights, np.log((1 - toxic) / (1 - clean)) * weights
        odds = np.log(share / (1 - share)) + matrix @ yes + (1 - matrix) @ no
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def fit_linear(matrix: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; voters only add."""
    x = np.column_stack([matrix, np.ones(len(matrix))]).astype(float)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic); null labels are left out.

    An id with several labels is toxic if one says so.  Without labels of both
    kinds, the lexicon and the patterns decide alone.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)  # so it fits a broadcast
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    beginnings = _learn_beginnings(sample)
    index, width = {b: k for k, b in enumerate(beginnings)}, len(beginnings) + 1 + len(PATTERNS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(t.as_py(), index) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["votes", "toxic"])

    rows = sample.mapInArrow(vote, T.StructType([T.StructField("votes", T.ArrayType(T.IntegerType())), sample.schema["toxic"]]))
    # Equal votes weigh by their number, in an order of their own.
    counted = sorted((tuple(r.votes), r.toxic, r.n) for r in rows.groupBy("votes", "toxic").agg(F.count("*").alias("n")).collect())
    start = np.repeat([t for _, t, _ in counted], [n for *_, n in counted]) if counted else np.zeros(0)
    if len(set(start.tolist())) < 2:
        return ToxicityModel(beginnings, (0.0,) * len(beginnings) + (4.0,) * (1 + len(PATTERNS)), -2.0)
    distinct = np.zeros((len(counted), width), np.float32)
    for k, (own, *_) in enumerate(counted):
        distinct[k, list(own)] = 1
    matrix = np.repeat(distinct, [n for *_, n in counted], axis=0)
    weights, intercept = fit_linear(matrix, label_posteriors(matrix, start))
    return ToxicityModel(beginnings, tuple(weights.tolist()), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add ``score``, 0 to 1, of each whole ``text``.

    Null and empty texts get the score of a text without any vote.  Every row is
    kept; a column already called ``score`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != score]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), scores], [*(f.name for f in kept), score])

    return docs.mapInArrow(rate, T.StructType([*kept, T.StructField(score, T.DoubleType())]))
