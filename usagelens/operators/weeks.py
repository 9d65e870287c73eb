"""Company-relative weeks and the user-week activity series.

A company's week 1 starts at midnight (UTC) of its first event; weeks are
7-day buckets counted from there. The number of buckets comes from the exact
time elapsed between the company's first and last event, so when the last
event falls on the eighth day of a bucket but less than a whole week after
the first event, that bucket stays open and holds the eighth day.

Raw rows are first reduced to one row per (company, user, day); the week of
a row depends only on its day, so weeks are assigned to those rows and not to
raw events. The per-company bounds join then touches the reduced data only,
and a company with a third of all events costs no more than its active days.
The rows of a company are dealt over several salts for that join, each with a
copy of the company's bounds, so that no task receives a whole large company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import contains_text
from usagelens.schemas import METRICS
from usagelens.settings import ReportSettings

#: A company's rows meet its bounds in so many groups.
SALTS = 16


def _counts(settings: ReportSettings) -> list[Column]:
    events = F.col("events")
    return [
        F.count_if(contains_text(events, settings.signin_keyword)).alias("amount_of_signin"),
        F.count_if(contains_text(events, settings.submitted_keyword)).alias("amount_of_submitted"),
        F.count(F.lit(1)).alias("all_events"),
    ]


def user_days(rows: DataFrame, settings: ReportSettings) -> DataFrame:
    """Per company, user and UTC date: first and last timestamp and the three counts."""
    return rows.groupBy("company", "username", F.to_date("timestamp").alias("date")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), *_counts(settings)
    )


def week_bounds(days: DataFrame) -> DataFrame:
    """Per company: the date week 1 starts on and the number of its last week."""
    bounds = days.groupBy("company").agg(F.min("first_ts").alias("lo"), F.max("last_ts").alias("hi"))
    elapsed_days = F.extract(F.lit("DAY"), F.col("hi") - F.col("lo"))  # whole 24 hours in any session time zone
    return bounds.select(
        "company",
        F.to_date("lo").alias("anchor"),
        (F.floor(elapsed_days / 7) + 1).cast("long").alias("last_week"),
    )


def with_bounds(rows: DataFrame, bounds: DataFrame, *spread: str, on: tuple[str, ...] = ("company",)) -> DataFrame:
    """Rows with the values of their group and a ``salt``, which depends on the ``spread`` columns.

    ``bounds`` has one row per group, that is, per value of the ``on`` columns. Grouping
    by them, ``salt`` and the ``spread`` columns needs no further shuffle.
    """
    salts = F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*spread), F.lit(SALTS).cast("long"))).join(
        bounds.withColumn("salt", F.explode(salts)), [*on, "salt"]
    )


def relative_week(date: Column, anchor: Column, last_week: Column) -> Column:
    """Bucket of a date counted in whole weeks from the anchor, capped at the last bucket."""
    natural = (F.floor(F.datediff(date, anchor) / 7) + 1).cast("long")
    return F.least(natural, last_week)


def assign_relative_week(rows: DataFrame) -> DataFrame:
    """Every row with its company-relative week (rows need a non-null company)."""
    bounds = week_bounds(
        rows.groupBy("company").agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )
    joined = with_bounds(rows, bounds, "username", "timestamp")
    return joined.select(
        "company",
        "username",
        "timestamp",
        "events",
        "label",
        relative_week(F.to_date("timestamp"), F.col("anchor"), F.col("last_week")).alias("week"),
    )


def user_moments(rows: DataFrame, settings: ReportSettings) -> DataFrame:
    """Per company, user and timestamp: the three counts."""
    return rows.groupBy("company", "username", "timestamp").agg(*_counts(settings))


def days_of_moments(moments: DataFrame) -> DataFrame:
    """The :func:`user_days` of rows that :func:`user_moments` has counted."""
    return moments.groupBy("company", "username", F.to_date("timestamp").alias("date")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), *[F.sum(m).alias(m) for m in METRICS]
    )


def user_week_metrics(rows: DataFrame, settings: ReportSettings) -> DataFrame:
    """Per company, week and user: sign-in, confirm and all event counts."""
    return user_weeks(user_days(rows, settings))


def user_weeks(days: DataFrame) -> DataFrame:
    """Per company, week and user: the counts of these :func:`user_days`."""
    dated = with_bounds(days, week_bounds(days), "username")
    week = relative_week(F.col("date"), F.col("anchor"), F.col("last_week")).alias("week")
    return dated.groupBy("company", "salt", week, "username").agg(*[F.sum(m).alias(m) for m in METRICS]).drop("salt")


def fill_missing_weeks(user_weeks: DataFrame) -> DataFrame:
    """Add one zero row with username '0' for every empty week up to a company's last.

    One aggregate per company collects its active weeks (at most one entry per
    week of the log, however many users it has); the missing ones are the
    difference from ``1..last week``, so no join is needed.
    """
    weeks = user_weeks.groupBy("company").agg(F.collect_set("week").alias("weeks"), F.max("week").alias("last_week"))
    missing = weeks.select(
        "company",
        F.explode(F.array_except(F.sequence(F.lit(1).cast("long"), F.col("last_week")), F.col("weeks"))).alias("week"),
    )
    fillers = missing.select(
        "company", "week", F.lit("0").alias("username"), *[F.lit(0).cast("long").alias(m) for m in METRICS]
    )
    columns = ["company", "week", "username", *METRICS]
    return user_weeks.select(*columns).unionByName(fillers)


def company_week_totals(user_weeks: DataFrame) -> DataFrame:
    """The three metrics summed per company and week."""
    return user_weeks.groupBy("company", "week").agg(*[F.sum(m).alias(m) for m in METRICS])


def approx_active_users(days: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct users per company and week, merged from HyperLogLog sketches."""
    dated = with_bounds(days, week_bounds(days), "username")
    week = relative_week(F.col("date"), F.col("anchor"), F.col("last_week")).alias("week")
    return dated.groupBy("company", week).agg(
        F.approx_count_distinct("username", relative_error).alias("active_users")
    )


def approx_quartiles(user_weeks: DataFrame, metric: str = "all_events", prefix: str = "events") -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of a metric per company and week."""
    q = F.percentile_approx(F.col(metric), [0.25, 0.5, 0.75], 10000)
    agg = user_weeks.groupBy("company", "week").agg(q.alias("q"))
    return agg.select(
        "company", "week", *[F.col("q")[i].cast("double").alias(f"{prefix}_q{i + 1}") for i in range(3)]
    )
