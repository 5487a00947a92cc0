"""Context-triggered piecewise hashes of texts, and their likeness.

A rolling hash over the last few bytes decides where a piece ends, so equal
passages are cut alike wherever they stand.  A signature has one mark per piece.
The mean piece length follows from the text's length, so that most texts have 32
to 64 pieces; texts that repeat themselves may need longer or shorter pieces.  A
second signature with pieces twice as long lets texts of unlike length be
compared.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.llm.text_hash import hashes_between, mix, range_hashes, running_sums

ROLLING_BYTES = 7
USUAL_PIECES = 64
MOST_PIECES = 1024
LEAST_PIECES = 4
SEGMENT_BYTES = 1 << 22

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first end, hashes of the last bytes before each end), segment by segment.

    Ends without a full window behind them are left out.
    """
    for start in range(0, max(len(data) - ROLLING_BYTES + 1, 0), SEGMENT_BYTES):
        sums = running_sums(data[start : start + SEGMENT_BYTES + ROLLING_BYTES - 1])
        yield start + ROLLING_BYTES, hashes_between(sums, slice(None, -ROLLING_BYTES), slice(ROLLING_BYTES, None))


def _piece_ends(rolled: list[tuple[int, np.ndarray]], level: int) -> np.ndarray:
    """One end in 2**level ends a piece."""
    mask = np.uint64((1 << level) - 1)
    ends = [np.flatnonzero((hashes & mask) == 0) + first for first, hashes in rolled]
    return np.concatenate(ends) if ends else np.zeros(0, np.int64)


def _signature(data: np.ndarray, ends: np.ndarray) -> str:
    """Two letters, 12 bits, per piece."""
    ends = np.unique(np.append(ends, len(data)))
    starts = np.concatenate([[0], ends[:-1]])
    if len(data) <= SEGMENT_BYTES:
        hashes = range_hashes(data, starts, ends)
    else:
        hashes = np.array([_long_piece(data[a:b]) for a, b in zip(starts, ends)], np.uint64)
    marks = np.column_stack([_ALPHABET[(hashes >> np.uint64(s)) & np.uint64(63)] for s in (50, 56)])
    return marks.tobytes().decode()


def _long_piece(piece: np.ndarray) -> int:
    total = np.zeros(1, np.uint64)
    for start in range(0, len(piece), SEGMENT_BYTES):
        part = piece[start : start + SEGMENT_BYTES]
        total = mix(total + range_hashes(part, np.array([0]), np.array([len(part)])))
    return int(total[0])


def fingerprint(text: str | None) -> str:
    """``level:signature:signature of the next level``; an empty text has "0::"."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return "0::"
    rolled = list(_rolling(data))
    level = max(0, (len(text) // (USUAL_PIECES // 2)).bit_length() - 1)
    ends = _piece_ends(rolled, level)
    while len(ends) >= MOST_PIECES and level < 63:
        level += 1
        ends = _piece_ends(rolled, level)
    while len(ends) < LEAST_PIECES and level:
        level -= 1
        ends = _piece_ends(rolled, level)
    return f"{level}:{_signature(data, ends)}:{_signature(data, _piece_ends(rolled, level + 1))}"


def _common(left: str, right: str) -> float:
    """2 * longest common subsequence / total pieces.

    That is 1 less the edit distance by insertions and deletions over its
    largest value; the row of the distance table is one integer of bits.
    """
    a = [left[k : k + 2] for k in range(0, len(left), 2)]
    b = [right[k : k + 2] for k in range(0, len(right), 2)]
    if not a or not b:
        return float(a == b)
    places: dict[str, int] = {}
    for k, mark in enumerate(a):
        places[mark] = places.get(mark, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for mark in b:
        hit = row & places.get(mark, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(left: str, right: str) -> float:
    """0 to 1 for two fingerprints; 0 if their piece lengths don't meet."""
    level_a, *a = left.split(":")
    level_b, *b = right.split(":")
    apart = int(level_a) - int(level_b)
    if left == right:
        return 1.0
    if apart == 0:
        return max(_common(a[0], b[0]), _common(a[1], b[1]) if a[1] and b[1] and len(a[1]) > 16 else 0.0)
    if apart == 1:
        return _common(a[0], b[1])
    return _common(a[1], b[0]) if apart == -1 else 0.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{text: fingerprint}``.

    Null and empty texts have the fingerprint "0::".  Every row is kept; columns
    already called like a new one are replaced.
    """
    new = list(columns.values())
    kept = [f for f in docs.schema.fields if f.name not in new]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([fingerprint(v.as_py()) for v in batch.column(c)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *prints], [*(f.name for f in kept), *new])

    return docs.mapInArrow(add, T.StructType([*kept, *(T.StructField(n, T.StringType()) for n in new)]))


@F.pandas_udf(T.DoubleType())
def likeness_of(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns; null where one is null."""
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right)], dtype="float64")
