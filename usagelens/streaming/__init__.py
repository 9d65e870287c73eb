"""Streaming versions of the activity jobs (Structured Streaming)."""

from usagelens.streaming.activity import (
    company_event_counts,
    daily_top_events,
    dedupe_deliveries,
    event_catalog,
    first_deliveries,
    latest_counts,
    read_deliveries,
    read_activity_stream,
)
from usagelens.streaming.weekly import keep_trailing_week

__all__ = [
    "company_event_counts",
    "daily_top_events",
    "dedupe_deliveries",
    "event_catalog",
    "first_deliveries",
    "keep_trailing_week",
    "latest_counts",
    "read_deliveries",
    "read_activity_stream",
]
