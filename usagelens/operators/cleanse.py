"""The shared cleansing of all three reports, and the time slices they report on.

Cleansing is one narrow stage: a filter and a projection with built-in
expressions, fused by whole-stage code generation right behind the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import company_key
from usagelens.settings import ReportSettings


# Where the raw log names the report columns differently (one export says
# ``userID``), map its names onto these.
STANDARD_COLUMNS = ("userId", "originalTimestamp", "event", "properties_value")


def normalize_columns(
    activity: DataFrame, mapping: dict[str, str] | None = None, columns: tuple[str, ...] = STANDARD_COLUMNS
) -> DataFrame:
    """Only the report columns, renamed from what the source calls them.

    ``mapping`` maps a source name to a standard one, e.g. ``{"userID": "userId"}``.
    """
    names = source_names(mapping, columns)
    missing = [name for name in names.values() if name not in activity.columns]
    if missing:
        raise ValueError(f"activity lacks the report columns {missing}")
    return activity.select(*[F.col(f"`{name}`").alias(column) for column, name in names.items()])


def source_names(mapping: dict[str, str] | None, columns: tuple[str, ...] = STANDARD_COLUMNS) -> dict[str, str]:
    """For each report column, what the source calls it."""
    own = {column: name for name, column in (mapping or {}).items()}
    unknown = sorted(own.keys() - set(columns))
    if unknown:
        raise ValueError(f"{unknown} are no report columns; columns can be mapped to {list(columns)}")
    return {column: own.get(column, column) for column in columns}


def add_date_parts(rows: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``day``-of-month, ``month`` and ``year`` of a timestamp column as numbers."""
    ts = F.col(column)
    return rows.withColumn("day_of_month", F.dayofmonth(ts)).withColumn("month", F.month(ts)).withColumn(
        "year", F.year(ts)
    )


def is_test_or_anonymous(user: Column, settings: ReportSettings) -> Column:
    """True for rows the user rules remove: anonymous, an exact test name or a deny match."""
    return user.isNull() | (user == F.lit(settings.deny_exact)) | user.rlike(settings.deny_pattern)


def kept_by_cleansing(activity: DataFrame, settings: ReportSettings) -> Column:
    """The row predicate of :func:`cleanse`, for use on raw activity columns."""
    user = F.col("userId")
    return F.col("originalTimestamp").isNotNull() & ~is_test_or_anonymous(user, settings)


def cleanse(activity: DataFrame, settings: ReportSettings, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop anonymous and test users and rows without time; default events; label; company.

    Input columns: ``userId``, ``originalTimestamp`` (UTC wall clock), ``event``,
    ``properties_value`` and any ``keep`` columns, which pass through.
    Output: ``username, timestamp, day, events, properties_value, label, company``.
    """
    user = F.col("userId")
    return activity.filter(kept_by_cleansing(activity, settings)).select(
        user.alias("username"),
        F.col("originalTimestamp").alias("timestamp"),
        F.date_format("originalTimestamp", "yyyy-MM-dd").alias("day"),
        F.coalesce(F.col("event"), F.lit(settings.event_default)).alias("events"),
        F.col("properties_value"),
        user.rlike(settings.champion_pattern).cast("long").alias("label"),
        company_key(user).alias("company"),
        *keep,
    )


def with_company(cleansed: DataFrame) -> DataFrame:
    return cleansed.filter(F.col("company").isNotNull())


def latest_day(cleansed: DataFrame) -> str | None:
    """The greatest cleansed day, over all companies (null company included)."""
    return cleansed.agg(F.max("day")).first()[0]


def day_bounds(day: str) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.fromisoformat(day)
    return start, start + dt.timedelta(days=1)


def show_missing_properties(rows: DataFrame, settings: ReportSettings) -> DataFrame:
    """A null property value becomes the default text, as the daily report shows it."""
    return rows.withColumn(
        "properties_value", F.coalesce(F.col("properties_value"), F.lit(settings.property_default))
    )


def trailing_start(window_end: dt.datetime, days: int) -> dt.datetime:
    """Start of the trailing window: ``days`` times 24 hours before its end, inclusive."""
    return window_end - dt.timedelta(days=days)


def filter_champions(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("label") == 1)
