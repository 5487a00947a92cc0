"""Hard negatives for contrastive training: vectors of another label that score
nearly as high against an anchor as its best ones of the same label.

Vectors are cut into segments, and each segment's mean and deviation are stored.
For two vectors, the products of their means plus or minus the products of their
deviations bound the score.  Bounds of long segments rule out most pairs, those of
short ones more, and only what is left is scored exactly.

Anchors are searched in groups of bounded size, each against all vectors: a group is
sent to every task, and tasks return their best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import stored
from chargeflow.llm.vectors import common_length, matrix, usable

SEGMENTS = (8, 2)  # lengths, coarse to fine
GROUP_ANCHORS = 1 << 15  # sent to all tasks at once
TILE = 2048  # anchors, and vectors, compared at a time
LOWEST, HIGHEST = -(2**63), 2**63 - 1
EXACT_DOUBLE = 2**53

_SUMMARIES = [f"summary_{length}" for length in SEGMENTS]


def summary(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means, then deviations, of each vector's segments.

    They are scaled so that products can be summed.  A last deviation, a small part
    of the vector's norm, covers rounding in single precision.
    """
    vectors = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length)))
    cut = vectors.reshape(len(vectors), -1, length)
    means = cut.mean(2)
    deviations = np.sqrt(((cut - means[:, :, None]) ** 2).sum(2))
    slack = 0.004 * np.sqrt((vectors**2).sum(1, keepdims=True))
    return np.hstack([means * np.sqrt(length), deviations, slack]).astype(np.float32)


def bounds(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each pair, by their summaries."""
    half = left.shape[1] // 2
    middle, spread = left[:, :half] @ right[:, :half].T, left[:, half:] @ right[:, half:].T
    return middle - spread, middle + spread


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors."""
    largest = np.abs(left).max(initial=0).item() * np.abs(right).max(initial=0).item() * left.shape[1]
    if largest < EXACT_DOUBLE:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


class Best:
    """The best ``size`` vectors of each anchor with a score from ``least`` to ``most``."""

    def __init__(self, least: np.ndarray, most: np.ndarray, size: int):
        self.least, self.most, self.size = least, most, size
        self.floor = least.copy()  # what a score must reach to matter yet
        self.anchors = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the pairs of (anchor, id) with these scores; higher ones and smaller ids come first."""
        fits = (scores >= self.floor[anchors]) & (scores <= self.most[anchors])
        if not fits.any():
            return
        anchors, ids, scores = (
            np.concatenate(both)
            for both in ((self.anchors, anchors[fits]), (self.ids, ids[fits]), (self.scores, scores[fits]))
        )
        order = np.lexsort((ids, ~scores, anchors))
        anchors = anchors[order]
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        rank = np.arange(len(anchors)) - np.repeat(starts, np.diff(starts, append=len(anchors)))
        kept = order[rank < self.size]
        self.anchors, self.ids, self.scores = anchors[rank < self.size], ids[kept], scores[kept]
        full = rank == self.size - 1
        self.floor[anchors[full]] = scores[order[full]]


def compare(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], pairs: np.ndarray, wanted: list[Best], first: int) -> None:
    """Score the marked ``pairs`` of anchors and rows as far as their bounds allow a place in ``wanted``.

    ``first`` is the number of the first of these anchors in ``wanted``.
    """
    own = slice(first, first + len(pairs))
    least = np.min([best.floor[own] for best in wanted], axis=0)[:, None]
    most = np.max([best.most[own] for best in wanted], axis=0)[:, None]
    left, right = np.arange(pairs.shape[0]), np.arange(pairs.shape[1])
    for name in _SUMMARIES:
        low, high = bounds(anchors[name][left], rows[name][right])
        pairs = pairs & (high >= least[left]) & (low <= most[left])
        some = pairs.any(1), pairs.any(0)
        left, right, pairs = left[some[0]], right[some[1]], pairs[some[0]][:, some[1]]
        if not pairs.size:
            return
    scores = exact_scores(anchors["vector"][left], rows["vector"][right])
    for best in wanted:
        fits = pairs & (scores >= best.floor[own][left][:, None]) & (scores <= best.most[own][left][:, None])
        if fits.shape[1] > best.size:  # a row's lowest place is enough, with what ties for it
            ranked = np.where(fits, scores, LOWEST)
            fits &= ranked >= np.partition(ranked, -best.size, axis=1)[:, -best.size, None]
        a, r = np.nonzero(fits)
        best.add(left[a] + first, rows["id"][right[r]], scores[a, r])


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """A batch of prepared vectors, ordered by label."""
    columns = {name: matrix(batch.column(name)) for name in ("vector", *_SUMMARIES)}
    columns |= {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label")}
    order = np.argsort(columns["label"], kind="stable")
    return {name: values[order] for name, values in columns.items()}


def _tiles(values: dict[str, np.ndarray], start: int, end: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    for k in range(start, end, TILE):
        yield k, {name: column[k : min(end, k + TILE)] for name, column in values.items()}


def prepared(vectors: DataFrame, anchors: Column, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable labelled vectors as integers with their summaries: (id, label, anchor, vector, summary_*)."""
    rows = vectors.where(usable(vectors, vector) & F.col(label).isNotNull())
    rows = rows.where(F.size(vector) == common_length(rows, vector)).select(
        F.coalesce(F.col(id).cast("bigint"), F.lit(HIGHEST)).alias("id"),
        F.col(label).cast("bigint").alias("label"),
        F.coalesce(anchors & F.col(id).isNotNull(), F.lit(False)).alias("anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch.column(0)):
                own = matrix(batch.column("vector"))
                parts = [summary(own, length) for length in SEGMENTS]
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(p.ravel()), p.shape[1]).cast(pa.list_(pa.float32())) for p in parts]
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *_SUMMARIES])

    extra = ", ".join(f"{name} array<float>" for name in _SUMMARIES)
    return rows.mapInArrow(summarise, f"id bigint, label bigint, anchor boolean, vector array<int>, {extra}")


def _found(best: Best, columns: list[np.ndarray]) -> pa.RecordBatch:
    """What a task found, with the anchors' own ``columns``."""
    values = [*(column[best.anchors] for column in columns), best.ids, best.scores]
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], [f"c{k}" for k in range(len(values))])


def _best(found: DataFrame, keys: list[str], id: str, score: str, size: int) -> DataFrame:
    """The first ``size`` rows of each key, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _group_negatives(rows: DataFrame, group: DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of one group of anchors."""
    context = rows.sparkSession.sparkContext
    own = _columns(group.toArrow().combine_chunks().to_batches()[0])  # at most GROUP_ANCHORS, about
    anchors = context.broadcast(own)
    count = len(own["id"])

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = anchors.value
        best = Best(np.full(count, LOWEST), np.full(count, HIGHEST), positives)
        for batch in batches:
            batch = _columns(batch) if len(batch.column(0)) else {"label": np.zeros(0)}
            for label in np.unique(batch["label"]):
                span, theirs = (np.searchsorted(x["label"], [label, label + 1]) for x in (batch, own))
                for first, some in _tiles(own, *theirs):
                    for _, others in _tiles(batch, *span):
                        compare(some, others, some["id"][:, None] != others["id"], [best], first)
        yield _found(best, [np.arange(count)])

    found = rows.select("id", "label", "vector", *_SUMMARIES).mapInArrow(same_label, "number bigint, id bigint, score bigint")
    near = _best(found, ["number"], "id", "score", positives).toPandas()  # a few for each anchor of the group
    ids, scores = np.full((positives, count), HIGHEST), np.full((positives, count), LOWEST)
    ids[near["rank"] - 1, near["number"]], scores[near["rank"] - 1, near["number"]] = near["id"], near["score"]
    targets = context.broadcast((ids, scores))

    def other_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (ids, scores) = anchors.value, targets.value
        # Negative scores, and places without a positive, have an empty range.
        ranges = [(np.where(s < 0, HIGHEST, -(-s * least // 100)), np.where(s < 0, LOWEST, s * most // 100)) for s in np.maximum(scores, -1)]
        wanted = [Best(low, high, negatives) for low, high in ranges]
        for batch in batches:
            if len(batch.column(0)):
                batch = _columns(batch)
                for first, some in _tiles(own, 0, count):
                    for _, others in _tiles(batch, 0, len(batch["id"])):
                        compare(some, others, some["label"][:, None] != others["label"], wanted, first)
        for place, best in enumerate(wanted):
            yield _found(best, [np.arange(count), np.full(count, place), own["id"], ids[place], scores[place]])

    names = ("number", "place", "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    found = rows.select("id", "label", "vector", *_SUMMARIES).mapInArrow(other_label, ", ".join(f"{n} bigint" for n in names))
    return _best(found, ["number", "place"], "negative_id", "negative_score", negatives)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of vectors whose entries are multiplied by ``scale``
    and rounded down.  Rows marked by ``anchors`` are compared with all rows: the
    ``positives`` best ones of the same label are an anchor's positives, and for each
    of them the ``negatives`` best ones of other labels with a score of ``least`` to
    ``most`` percent of the positive's are returned.  Of equal scores, smaller ids
    come first.

    Rows without a label or with an unusable vector take no part, nor do vectors of
    another length than most.  Rows without an id are no anchors, and come last.  Repeated rows
    count each, but a row with the anchor's own id is no positive of it.
    """
    rows = stored(prepared(vectors, anchors, id, vector, label, scale), "vector-summaries")
    chosen = rows.where("anchor")
    groups = max(1, -(-chosen.count() // GROUP_ANCHORS))
    chosen = stored(chosen.repartition(groups).withColumn("group", F.spark_partition_id()), "anchors")
    mined = []
    for number in range(groups):
        group = chosen.where(F.col("group") == number)
        if not group.isEmpty():
            found = _group_negatives(rows, group, positives, negatives, least, most)
            mined.append(stored(found, "hard-negatives") if groups > 1 else found)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not mined:
        kinds = ", ".join(f"{c} {'int' if c == 'rank' else 'bigint'}" for c in columns)
        return vectors.sparkSession.createDataFrame([], kinds)
    found = reduce(DataFrame.unionByName, mined)
    for name in ("positive_id", "negative_id"):
        found = found.withColumn(name, F.nullif(F.col(name), F.lit(HIGHEST)))
    return found.select(columns)
