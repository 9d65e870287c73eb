"""The weekly company report on a history in company buckets.

The report changes the stored weeks of this week's companies only. Here a run reads
and writes just the buckets that they are in, so its cost follows the week's activity
and not the length of the history, and it can say which companies changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.plans.context import ReportContext
from usagelens.schemas import TIER_WEEKS, USER_WEEKS
from usagelens.sources.buckets import BucketedTables, Version
from usagelens.sources.store import SEED_RUN, store_root


def inherit_history(ctx: ReportContext, history: BucketedTables) -> Version:
    """Deal the stored tables into buckets, as the version dated before every run.

    Rows that are stored twice are kept once, as later runs look at their own buckets only.
    """
    return history.write(
        SEED_RUN,
        {
            "user_weeks": ctx.user_history.select(*USER_WEEKS.fieldNames()).distinct(),
            "tier_weeks": ctx.tier_history.select(*TIER_WEEKS.fieldNames()).distinct(),
        },
    )


def publish_week(ctx: ReportContext, history: BucketedTables, base: Version) -> Version:
    """Continue ``base`` with the week of ``ctx``: its user-weeks and its tier tables, committed together."""
    active = {row.bucket for row in ctx.active_companies.select(base.bucket().alias("bucket")).distinct().collect()}
    ctx.use_history(
        user=history.read("user_weeks", USER_WEEKS, base, active), tier=history.read("tier_weeks", TIER_WEEKS, base, active)
    )
    return history.write(ctx.run_date, {"user_weeks": ctx.new_user_history, "tier_weeks": ctx.tier_tables}, base, active)


def run_publishing_job(spark: SparkSession, tables_dir: str, history: BucketedTables) -> tuple[Version, Version]:
    """Bring the history up to date; returns the version before the run and the new one.

    A rerun for the same date starts from the version before that date, so weeks never
    advance twice. Without activity the version stays the same.
    """
    ctx = ReportContext(spark, tables_dir, cache=True)
    base = history.latest(before=ctx.run_date) or inherit_history(ctx, history)
    if ctx.run_date is None:
        return base, base
    try:
        return base, publish_week(ctx, history, base)
    finally:
        ctx.release()


def history_changes(history: BucketedTables, old: Version, new: Version) -> DataFrame:
    """Companies whose user-weeks differ between two versions, read from the buckets that these don't share."""
    buckets = new.changed_buckets(old, "user_weeks")
    states = [
        history.read("user_weeks", USER_WEEKS, version, buckets).withColumns({"was": F.lit(version is old), "is": F.lit(version is new)})
        for version in (old, new)
    ]
    rows = states[0].unionByName(states[1]).groupBy(*USER_WEEKS.fieldNames()).agg(F.max("was").alias("was"), F.max("is").alias("is"))
    counts = rows.groupBy("company").agg(
        F.count_if(F.expr("is AND NOT was")).alias("added_rows"),
        F.count_if(F.expr("was AND NOT is")).alias("removed_rows"),
        F.count_if("is").alias("rows"),
    )
    return counts.filter("added_rows > 0 OR removed_rows > 0")


def publish_history_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update a new bucketed copy of the user-week history; return the companies that changed."""
    history = BucketedTables(spark, store_root(spark, "history-buckets"))
    return history_changes(history, *run_publishing_job(spark, tables_dir, history))
