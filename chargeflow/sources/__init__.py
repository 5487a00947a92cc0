"""Readers: parquet tables with declared schemas and raw JSON Lines feeds."""

from chargeflow.sources.tables import (
    read_feed,
    read_sessions,
    read_status,
    table_path,
)
from chargeflow.sources.json_files import read_sessions_json, read_status_json

__all__ = [
    "read_feed",
    "read_sessions_json",
    "read_status_json",
    "read_sessions",
    "read_status",
    "table_path",
]
