"""Small column expressions used across operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_bucket(seconds: Column, width: int) -> Column:
    """Index of the ``width``-second bucket holding a Unix time."""
    return F.floor(seconds / F.lit(width)).cast("long")


def relative_change(previous: Column, current: Column) -> Column:
    """``abs(1 - previous / current)`` in double arithmetic.

    Division by zero yields NULL (as ``try_divide`` does, whatever the session's
    ANSI setting), so a fall to zero never counts as a change and a rise from
    zero always does.
    """
    return F.abs(F.lit(1.0) - F.try_divide(previous.cast("double"), current.cast("double")))


def series_pair(time_col: str, value_col: str) -> Column:
    """One ``[timestamp, value]`` point of a profile series."""
    return F.array(F.col(time_col).cast("long"), F.col(value_col).cast("long"))


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols) -> Column:
    """Null-safe equality of ``cols`` between two frames (NULL matches NULL)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
