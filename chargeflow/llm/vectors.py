"""Vector columns as matrices, and their sums over all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usable(df: DataFrame, vector: str) -> Column:
    """Whether a vector is there, is not empty and has neither null nor non-finite entries."""
    kind = df.schema[vector].dataType.elementType

    def fine(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) if isinstance(kind, T.FractionalType) else x.isNotNull()

    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def common_length(df: DataFrame, vector: str) -> int:
    """The most frequent length of a vector (of equally frequent ones, the shortest); 0 without rows."""
    lengths = df.groupBy(F.size(vector).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), "length").first()
    return row.length if row else 0


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, one per row; ``column`` has no nulls."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def column_sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the sum of each entry; exact for integers.

    Of vectors of several lengths only those of the most frequent one count (of
    equally frequent ones, the shortest).
    """
    whole = isinstance(vectors.schema[vector].dataType.elementType, T.IntegralType)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = column.value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                own = matrix(column.filter(pa.array(lengths == length)))
                n, total = found.get(length, (0, 0))
                found[length] = [n + len(own), total + own.sum(0, np.int64 if whole else np.float64)]
        rows = [(length, k, n, x) for length, (n, total) in found.items() for k, x in enumerate(total.tolist())]
        columns = zip(*rows) if rows else ((), (), (), ())
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64() if whole else pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["length", "place", "n", "total"])

    sums = vectors.select(vector).mapInArrow(add, f"length int, place int, n bigint, total {'bigint' if whole else 'double'}")
    sums = sums.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    lengths = sums.where("place = 0").orderBy(F.desc("n"), "length").select("length", "n").first()
    if lengths is None:
        return 0, np.zeros(0, np.int64 if whole else np.float64)
    rows = sums.where(F.col("length") == lengths.length).orderBy("place").collect()  # one for each entry of a vector
    return lengths.n, np.array([r.total for r in rows])


def centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less the mean, which is subtracted before integers are rounded."""
    if np.issubdtype(values.dtype, np.integer):
        return (values.astype(np.int64) * n - sums) / n
    return values - sums / n


def covariance(vectors: DataFrame, vector: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the vectors (divisor ``n``), centred before multiplying.

    Each task sends one row per pair of entries, whatever its number of vectors.
    """
    size = len(sums)
    rows, columns = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            own = centred(matrix(batch.column(0)), n, sums) if len(batch.column(0)) else np.zeros((0, size))
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(total[rows, columns])], ["pair", "total"])

    products = vectors.select(vector).mapInArrow(multiply, "pair bigint, total double")
    found = products.groupBy("pair").agg(F.sum("total").alias("total")).toPandas().sort_values("pair")["total"].to_numpy()
    result = np.zeros((size, size))
    if len(found):
        result[rows, columns] = result[columns, rows] = found / n
    return result
