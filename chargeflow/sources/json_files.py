"""Reading session and status records from JSON Lines files.

Files are read as text, one row per line, and each line is parsed with the
fixed declared schema exactly as feed lines are (see :mod:`json_lines`), so a
faulty field is NULL for that field only and a faulty line is kept with its
reason instead of failing the read.  The file a line came from is kept as
``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.schemas import SESSION_SCHEMA, STATUS_SCHEMA
from chargeflow.sources import json_lines

SESSION_COLUMNS = tuple(f.name for f in SESSION_SCHEMA.fields)
STATUS_COLUMNS = tuple(f.name for f in STATUS_SCHEMA.fields)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` with the file they came from."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def parse_session_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the session files, parsed, with ``reason`` for faulty lines."""
    return json_lines.parse_session_feed(read_lines(spark, path))


def parse_status_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the status files, parsed, with ``reason`` for faulty lines."""
    return json_lines.parse_status_feed(read_lines(spark, path))


def read_sessions_json(spark: SparkSession, path: str) -> DataFrame:
    """Session records from JSON Lines files, one row per line, fixed schema.

    A line that is not a JSON object gives a row of NULLs, as Spark's
    permissive JSON reader does; use :func:`parse_session_files` to see why.
    """
    return parse_session_files(spark, path).select(*SESSION_COLUMNS)


def read_status_json(spark: SparkSession, path: str) -> DataFrame:
    """Status reports from JSON Lines files, one row per line, fixed nested schema."""
    return parse_status_files(spark, path).select(*STATUS_COLUMNS)
