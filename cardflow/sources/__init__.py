"""Readers and writers: Parquet tables with declared schemas, text lines, appends and
partition replacement."""

from cardflow.sources.compaction import merge_small_files
from cardflow.sources.tables import parquet_scan, read_table, table_path
from cardflow.sources.text import text_sink

__all__ = [
    "merge_small_files",
    "parquet_scan",
    "read_table",
    "table_path",
    "text_sink",
]
