"""Small helpers for rows and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.plans.storage import write_once
from chargeflow.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and go on from the stored rows.

    Later steps then neither repeat the work nor depend on executors that did it.
    """
    return write_once(df, fresh_work_path(df.sparkSession, name))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart where ids may be null or repeated.

    Rows that repeat both id and text share it.
    """
    return F.xxhash64(F.lit(0), F.col(doc_id), F.col(text))


def unused(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as tell it from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
