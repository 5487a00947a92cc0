"""Whitening and hard-negative mining, against plain versions on small vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow.llm import hard_negatives, whitening

COLUMNS = "vec_id bigint, embedding array<float>, label int, white string, number int"


def made_up(n: int, size: int = 10, seed: int = 5) -> list[tuple]:
    """Labelled vectors in a few tight groups, with odd rows among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    values = centres[rng.integers(0, 4, n)] + rng.normal(scale=0.3, size=(n, size))
    values = (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)
    rows = [(k, v, int(rng.integers(0, 3)), "x", 1) for k, v in enumerate(values.tolist())]
    odd = [None, [], [None] + [0.0] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.5]]
    rows += [(n + k, v, 1, "x", 1) for k, v in enumerate(odd)]
    return [*rows, (n + len(odd), rows[0][1], None, "x", 1)]


def usable(rows: list[tuple], size: int = 10) -> list[tuple]:
    return [r for r in rows if r[1] is not None and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]


@pytest.mark.parametrize(
    "values", [[5, 5, 5, 3, 1, 1 + 1e-9, 1e-3, 0], [1] * 8, [0] * 8, [1, 1 + 1e-12, 1 + 2e-7, 0.5, 0.5, 0.2, 0.1, 0.1]]
)
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-14


def test_whitening(spark):
    rows = made_up(300)
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(5)
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).collect()
    kept = usable(rows)
    assert sorted(r.vec_id for r in found) == [r[0] for r in kept] and all(r.number == 1 for r in found)

    values = np.array([r[1] for r in kept], np.float32).astype(float)
    spread = values - values.mean(0)
    variances, turned = np.linalg.eigh(spread.T @ spread / len(values))
    white = spread @ turned[:, ::-1] / np.sqrt(variances[::-1])
    own = np.array([r.white for r in sorted(found, key=lambda r: r.vec_id)])
    assert np.allclose(np.abs(own), np.abs(white), atol=1e-8)
    assert np.allclose(model.explained, variances[::-1] / variances.sum())
    assert whitening.identity_error(vectors, model) < 1e-10


def test_whitening_of_integers_far_from_the_origin(spark):
    rows = [(k, [10**6 + x for x in (k % 7, k % 5, 2 * (k % 7))]) for k in range(70)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).withColumn("far", whitening.squared_deviation(model)).collect()
    sums = np.array([r[1] for r in rows]).sum(0)
    assert {r.vec_id: int(r.far) for r in found} == {k: int(((70 * np.array(v) - sums) ** 2).sum()) for k, v in rows}
    assert model.varied == 2 and all(r.white[2] is None and r.white[1] is not None for r in found)  # one entry is twice another
    assert whitening.identity_error(vectors, model) < 1e-10


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    model = whitening.fit(same)
    assert [r.white for r in whitening.whiten(same, model).collect()] == [[None, None]] * 2
    assert whitening.identity_error(same, model) is None
    none = same.where("vec_id > 2")
    assert whitening.whiten(none, whitening.fit(none)).count() == 0


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    rows = [r for r in usable(rows) if r[2] is not None]
    values = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    scores, found = (values @ values.T).tolist(), []
    for k, anchor in enumerate(rows):
        if anchor[0] % every:
            continue
        order = sorted(range(len(rows)), key=lambda j: (-scores[k][j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == anchor[2] and rows[j][0] != anchor[0]][:5]:
            near = [j for j in order if rows[j][2] != anchor[2] and 50 * scores[k][p] <= 100 * scores[k][j] <= 95 * scores[k][p]]
            found += [(anchor[0], rows[p][0], n, rows[j][0], scores[k][p], scores[k][j]) for n, j in enumerate(near[:3], 1)]
    return sorted(found)


def test_hard_negatives(spark, monkeypatch):
    rows = made_up(400)
    rows += [(1000 + k, rows[k][1], rows[k][2], "copy", 2) for k in range(40)]  # ties
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(4)
    want = plain_negatives(rows, 10)
    every_tenth = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, hard_negatives.mine(vectors, every_tenth).collect())) == want
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    assert sorted(map(tuple, hard_negatives.mine(vectors, every_tenth).collect())) == want
    assert hard_negatives.mine(vectors, F.col("vec_id") < 0).collect() == []
    assert hard_negatives.mine(vectors.limit(0), every_tenth).collect() == []


def test_bounds_hold_for_every_pair():
    values = np.random.default_rng(2).integers(-200, 200, (60, 13))
    scores = hard_negatives.exact_scores(values, values)
    for length in hard_negatives.SEGMENTS:
        own = hard_negatives.summary(values, length)
        low, high = hard_negatives.bounds(own, own)
        assert (low <= scores).all() and (scores <= high).all()
