"""Whitening of embeddings: independent components of unit variance.

The covariance is summed over all vectors by Spark.  Its eigenvectors are found in
single precision and then corrected in double precision by Ogita and Aishima's
iteration, which needs matrix products only.  Eigenvalues too close to each other
for it are told apart by solving the small problem of their common subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.vectors import centred, column_sums, covariance, matrix, usable

CORRECTIONS = 20  # at most; each about doubles the number of right digits
NO_VARIANCE = 1e-12  # of the largest eigenvalue


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; components are columns of ``vectors``, by falling ``variances``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance; 0 where nothing varies."""
        return self.variances / self.total_variance if self.total_variance > 0 else np.zeros(len(self.variances))

    @property
    def varied(self) -> int:
        """How many components, the first ones, have any variance to speak of."""
        return int((self.variances > NO_VARIANCE * max(self.variances, default=0.0)).sum())

    def project(self, values: np.ndarray) -> np.ndarray:
        """White components of the vectors, those without variance left out."""
        scaled = self.vectors[:, : self.varied] / np.sqrt(self.variances[: self.varied])
        return centred(values, self.n, self.sums) @ scaled


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, in double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    found = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    values, last = np.zeros(len(matrix)), np.inf
    for _ in range(CORRECTIONS):
        values, close, step = _correction(matrix, found)
        clusters = list(_clusters(values, close))
        for group in clusters:
            found[:, group] = _told_apart(matrix, found[:, group])
        if clusters:
            values, close, step = _correction(matrix, found)
        found = found + found @ step
        size = np.abs(step).max(initial=0)
        if size < 1e-15 or size >= last:
            break
        last = size
    for _ in range(2):  # rounding can have tilted neighbours towards each other
        found = found + found @ (np.eye(len(matrix)) - found.T @ found) / 2
    order = np.argsort(-values, kind="stable")
    found = found[:, order]
    return values[order] * scale, found / np.sqrt((found**2).sum(0))


def _correction(matrix: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """(eigenvalues, least distance of those that can be told apart, step towards the eigenvectors)."""
    lack = np.eye(len(matrix)) - found.T @ found
    image = found.T @ matrix @ found
    values = np.diag(image) / (1 - np.diag(lack))
    norm = np.linalg.norm
    close = 2 * (norm(image - np.diag(values)) + norm(matrix) * norm(lack))
    distance = values[None, :] - values[:, None]
    apart = np.abs(distance) > close
    return values, close, np.where(apart, (image + lack * values) / np.where(apart, distance, 1), lack / 2)


def _clusters(values: np.ndarray, close: float) -> Iterator[np.ndarray]:
    """Places of eigenvalues that lie closer to a neighbour than ``close``."""
    order = np.argsort(-values, kind="stable")
    for group in np.split(order, np.flatnonzero(-np.diff(values[order]) > close) + 1):
        if len(group) > 1:
            yield group


def _told_apart(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Eigenvectors within the span of ``basis``.

    With their common value subtracted, what tells the eigenvalues apart keeps all digits.
    """
    basis = np.linalg.qr(basis)[0]
    image = matrix @ basis
    common = np.trace(basis.T @ image) / basis.shape[1]
    return basis @ np.linalg.eigh(basis.T @ (image - common * basis))[1][:, ::-1]


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening:
    """Fit to all usable vectors (see ``vectors.usable``) of the most frequent length."""
    rows = vectors.where(usable(vectors, vector)).select(vector)
    n, sums = column_sums(rows, vector)
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    own = covariance(rows.where(F.size(vector) == len(sums)), vector, n, sums)
    values, found = eigenvectors(own)
    return Whitening(n, sums, values, found, float(np.trace(own)))


def whiten(
    vectors: DataFrame, model: Whitening, vector: str = "embedding", white: str = "white", components: int | None = None
) -> DataFrame:
    """Add ``white``, the first ``components`` white components of each vector.

    Rows whose vector is unusable or of another length are left out; repeated rows
    stay.  Components without variance are null.  A column already called ``white``
    is replaced.
    """
    kept = [f for f in vectors.schema.fields if f.name != white]
    width = min(components or len(model.sums), len(model.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch.column(0)):
                continue
            own = model.project(matrix(batch.column(vector)))[:, :width]
            found = np.full((len(own), width), np.nan)
            found[:, : own.shape[1]] = own
            values = pa.array(found.ravel(), from_pandas=True)  # NaN is null
            offsets = pa.array(np.arange(0, found.size + 1, width, np.int32))
            lists = pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), lists], [*(f.name for f in kept), white])

    schema = T.StructType([*kept, T.StructField(white, T.ArrayType(T.DoubleType()))])
    rows = vectors.where(usable(vectors, vector)).where(F.size(vector) == len(model.sums))
    return rows.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding", components: int | None = None) -> float | None:
    """Largest entry by which the covariance of the white vectors misses the identity.

    It is measured on all of them; None if no component varies.
    """
    width = min(components or model.varied, model.varied)
    if not width:
        return None
    white = whiten(vectors.select(vector), model, vector, "white", width).select("white")
    n, sums = column_sums(white, "white")
    return float(np.abs(covariance(white, "white", n, sums) - np.eye(width)).max())


def squared_deviation(model: Whitening, vector: str = "embedding") -> Column:
    """Exact squared distance of an integer vector from the mean, times the square of ``n``."""
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")

    def squared(x: Column, total: Column) -> Column:
        apart = (x.cast("bigint") * model.n - total).cast("decimal(19,0)")
        return apart * apart

    return F.aggregate(F.zip_with(vector, sums, squared), F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
