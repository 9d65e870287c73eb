"""Keeping the report store small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usagelens.sources.store import ReportStore


def expire_report_versions(store: ReportStore, job: str, table: str, keep: int = 1) -> DataFrame:
    """Retire a job's old and unfinished versions (:meth:`ReportStore.expire`).

    Returns each complete version there was, with the rows it held of ``table`` and whether it
    still takes up storage.
    """
    rows = store.version_rows(job, table)
    store.expire(job, keep)
    stored = store.stored_versions(job)
    return store.spark.createDataFrame(
        [(version[0], count, version in stored) for version, count in sorted(rows.items())], "run string, rows long, kept boolean"
    )
