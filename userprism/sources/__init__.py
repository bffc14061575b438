"""Declared schemas and readers for the raw exports (Parquet, CSV, catalog)."""

from userprism.sources.exports import (
    ACTIVITY_TABLES,
    EXPORT_SCHEMAS,
    RAW_TABLES,
    read_export,
    read_export_stream,
)

__all__ = [
    "ACTIVITY_TABLES",
    "EXPORT_SCHEMAS",
    "RAW_TABLES",
    "read_export",
    "read_export_stream",
]
