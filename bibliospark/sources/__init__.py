"""Scans of the landed tables and delimited files, and the table sinks."""

from bibliospark.sources.tables import SCHEMAS, read_table
from bibliospark.sources.delimited import read_delimited, read_after_preamble
from bibliospark.sources.sinks import (
    write_parquet, write_delimited, write_version, latest_version, new_version_path,
    read_latest_version,
)

__all__ = [
    "SCHEMAS", "read_table", "read_delimited", "read_after_preamble",
    "write_parquet", "write_delimited", "write_version", "latest_version", "new_version_path",
    "read_latest_version",
]
