"""Orderings for reading reports.

Reports are unordered DataFrames. For display, :func:`sort_activity`,
:func:`sort_weeks` and :func:`sort_counts` give the orders people expect (a
global sort, so only for final, small outputs). For storage the same keys are
applied within each output partition (:func:`cluster_for_storage`), which costs
no shuffle and narrows Parquet min/max statistics, so a reader asking for one
company skips most row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_activity(rows: DataFrame, descending: bool = False) -> DataFrame:
    """Events by time, oldest first (or newest first)."""
    ts = F.col("timestamp")
    return rows.orderBy(ts.desc() if descending else ts.asc())


def sort_weeks(rows: DataFrame) -> DataFrame:
    """By company and numeric week, so week 10 follows week 9."""
    return rows.orderBy("company", "week")


def sort_counts(rows: DataFrame, name: str = "event_name") -> DataFrame:
    """Each company's counts from high to low, ties by name."""
    return rows.orderBy(F.col("company"), F.col("total").desc(), F.col(name))


STORAGE_KEYS = {
    "user_weeks": ("company", "week", "username"),
    "tier_weeks": ("company", "week"),
    "champion_weeks": ("company", "week"),
    "top_event": ("company", "event_name"),
    "p_values": ("company", "p_value"),
    "daily": ("group", "timestamp"),
    "non_click_event": ("company", "non_click_event"),
    "modules": ("event_name",),
}


def cluster_for_storage(table: str, df: DataFrame) -> DataFrame:
    """Sort within partitions by the table's natural keys before it is written."""
    keys = STORAGE_KEYS.get(table)
    return df.sortWithinPartitions(*keys) if keys else df
