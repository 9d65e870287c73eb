"""Data-quality, adoption and retention views over the same tables.

These answer questions the three reports raise: which accounts the cleansing
drops, how much activity each day brings and how much arrives too late for
its daily report, how companies adopt and retain, and fast approximate
versions of the weekly statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions import company_key
from usagelens.operators import cleanse as C
from usagelens.operators import usage as U
from usagelens.operators import weeks as W
from usagelens.plans.context import ReportContext
from usagelens.settings import setting_validity
from usagelens.sources.tables import Tables


def load_report_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting with a validity flag; fails if a required setting is missing or invalid."""
    return setting_validity(spark, Tables(spark, tables_dir).report_settings())


def test_account_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids the cleansing removes as anonymous or test accounts, with their raw row counts."""
    ctx = ReportContext(spark, tables_dir)
    s = ctx.settings
    user = F.col("userId")
    removed = ctx.activity().filter(C.is_test_or_anonymous(user, s))
    counts = removed.groupBy("userId").agg(F.count(F.lit(1)).alias("rows"))
    reason = (
        F.when(user.isNull(), F.lit("anonymous"))
        .when(user == F.lit(s.deny_exact), F.lit("exact"))
        .otherwise(F.lit("pattern"))
    )
    return counts.select("userId", reason.alias("reason"), "rows")


def daily_activity_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: raw rows, rows kept by cleansing, distinct users and active companies.

    Rows are first reduced per (day, user id); the cleansing rules and the
    company key then run once per user and day instead of once per row.
    """
    ctx = ReportContext(spark, tables_dir)
    raw = ctx.activity().filter(F.col("originalTimestamp").isNotNull())
    per_user = raw.groupBy(F.to_date("originalTimestamp").alias("date"), "userId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    kept = ~C.is_test_or_anonymous(F.col("userId"), ctx.settings)
    flagged = per_user.select(
        "date", "rows", kept.alias("kept"), F.when(kept, company_key(F.col("userId"))).alias("company")
    )
    daily = flagged.groupBy("date").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(F.col("kept"), F.col("rows")).otherwise(F.lit(0))).alias("kept_rows"),
        F.count_if(F.col("kept")).alias("users"),
        F.count_distinct("company").alias("companies"),
    )
    return daily.select(
        F.date_format("date", "yyyy-MM-dd").alias("day"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("kept_rows").cast("long").alias("kept_rows"),
        "users",
        "companies",
    )


def late_rows_missed_by_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and day, rows received after their day had ended, and the worst delay."""
    ctx = ReportContext(spark, tables_dir)
    rows = C.with_company(ctx.cleansed(keep=("receivedAt",)))
    late = F.to_date("receivedAt") > F.to_date("timestamp")
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("receivedAt")) / F.lit(3_600_000_000.0)
    grouped = rows.groupBy("company", "day").agg(
        F.count_if(late).alias("late_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
    )
    return grouped.filter(F.col("late_rows") > 0).select(
        "company", "day", "late_rows", "all_rows", F.col("max_delay_hours").cast("double")
    )


def company_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per company: rows, users, activity span, events used and unused, size tier.

    Every fired event is in the catalogue, so a company's unused events number
    the catalogue size minus its used events; no company x event pairs are built.
    """
    ctx = ReportContext(spark, tables_dir)
    rows = C.with_company(ctx.cleansed())
    per_user = rows.groupBy("company", "username").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    per_company = per_user.groupBy("company").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("users"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    counts = U.event_counts(ctx.cleansed())
    used = counts.filter(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("events_used")
    )
    catalog_size = U.update_event_catalog(counts, ctx.stored_catalog).count()
    summary = per_company.join(used, "company", "left").join(
        ctx.sizes.select("company", "group_size"), "company", "left"
    )
    events_used = F.coalesce(F.col("events_used"), F.lit(0)).cast("long")
    return summary.select(
        "company", "rows", "users", "first_seen", "last_seen",
        events_used.alias("events_used"),
        (F.lit(catalog_size) - events_used).cast("long").alias("events_unused"),
        "group_size",
    )


def unused_events_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size tier and catalogued event, how many companies of that tier never used it."""
    ctx = ReportContext(spark, tables_dir)
    unused = U.unused_events(ctx.company_event_counts, ctx.catalog)
    tiered = unused.join(ctx.sizes.select("company", "group_size"), "company", "left")
    return tiered.groupBy("group_size", "non_click_event").agg(F.count_distinct("company").alias("companies"))


def event_adoption_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and relative week, how many distinct events were used."""
    ctx = ReportContext(spark, tables_dir)
    weeks = W.assign_relative_week(C.with_company(ctx.cleansed()))
    return weeks.groupBy("company", "week").agg(F.count_distinct("events").alias("events_used"))


def company_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and relative week: active users, those also active the week before, and new ones.

    The window is partitioned by (company, user), so each partition is one
    user's few weeks however large the company is.
    """
    ctx = ReportContext(spark, tables_dir)
    weeks = W.user_week_metrics(C.with_company(ctx.cleansed()), ctx.settings)
    order = Window.partitionBy("company", "username").orderBy("week")
    previous = F.lag("week").over(order)
    flagged = weeks.select(
        "company", "week",
        (previous == F.col("week") - 1).alias("retained"),
        previous.isNull().alias("new"),
    )
    return flagged.groupBy("company", "week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.coalesce(F.col("retained"), F.lit(False))).alias("retained_users"),
        F.count_if(F.col("new")).alias("new_users"),
    )


def approx_company_week_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per company and relative week (HyperLogLog sketches)."""
    ctx = ReportContext(spark, tables_dir)
    days = W.user_days(C.with_company(ctx.cleansed()), ctx.settings)
    return W.approx_active_users(days)


def approx_group_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of all events per user, per company and relative week."""
    ctx = ReportContext(spark, tables_dir)
    weeks = W.user_week_metrics(C.with_company(ctx.cleansed()), ctx.settings)
    return W.approx_quartiles(weeks)
