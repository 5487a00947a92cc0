"""Parquet readers for the landed tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.schemas import FEED_SCHEMA, SESSION_SCHEMA, STATUS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Session records; the fixed schema is applied, nothing is inferred."""
    return spark.read.schema(SESSION_SCHEMA).parquet(path)


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """Status reports with their nested phase readings, fixed schema."""
    return spark.read.schema(STATUS_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines: ``source_file``, ``line_no``, ``line``."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)
