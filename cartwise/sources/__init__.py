"""Readers and writers: source tables, CSV exports, stored tables and views."""

from cartwise.sources.tables import (
    BATCH_TABLES,
    REPORT_NAMES,
    SCHEMAS,
    Sources,
    load_sources,
    read_feed,
    read_table,
    table_path,
)

__all__ = [
    "BATCH_TABLES", "REPORT_NAMES", "SCHEMAS", "Sources", "load_sources", "read_feed",
    "read_table", "table_path",
]
