"""Readers of the stored tables and the versioned report store."""

from usagelens.sources.buckets import BucketedTables
from usagelens.sources.store import ReportStore, store_root
from usagelens.sources.tables import (
    SchemaError,
    Tables,
    newest_event_time,
    read_activity_raw,
    read_table,
    scan_activity,
    table_path,
)

__all__ = [
    "BucketedTables",
    "ReportStore",
    "SchemaError",
    "Tables",
    "newest_event_time",
    "read_activity_raw",
    "read_table",
    "scan_activity",
    "store_root",
    "table_path",
]
