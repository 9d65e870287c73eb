"""Continuing stored report history from run to run.

Each run's rows are placed after the company's last stored week with a keyed
join (``last_week + batch week``), never by row position; merging is a union
by column name that removes only whole-row duplicates, not an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.schemas import CHAMPION_WEEKS, METRICS, TIER_WEEKS


def last_weeks(history: DataFrame) -> DataFrame:
    """Greatest stored week per company."""
    return history.groupBy("company").agg(F.max("week").alias("last_week"))


def last_week_per_company(history: DataFrame) -> DataFrame:
    """The last stored week of each company with that week's rows summarised.

    Two hash aggregates and no join: rows are first reduced per (company, week),
    then the row of the greatest week is picked per company.
    """
    per_week = history.groupBy("company", "week").agg(
        F.count(F.lit(1)).alias("rows_in_week"),
        F.sum("all_events").alias("all_events_in_week"),
        F.max("number_of_user").alias("number_of_user"),
        F.max("group_size").alias("group_size"),
    )
    last = per_week.groupBy("company").agg(
        F.max_by(F.struct("week", "rows_in_week", "all_events_in_week", "number_of_user", "group_size"), "week").alias("w")
    )
    return last.select(
        "company",
        F.col("w.week").alias("last_week"),
        F.col("w.rows_in_week").alias("rows_in_week"),
        F.col("w.all_events_in_week").alias("all_events_in_week"),
        F.col("w.number_of_user").alias("number_of_user"),
        F.col("w.group_size").alias("group_size"),
    )


def continue_weeks(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch rows moved after their company's last stored week; new companies keep theirs."""
    joined = batch.join(last_weeks(history), "company", "left")
    week = (F.coalesce(F.col("last_week"), F.lit(0)) + F.col("week")).cast("long")
    return joined.select(*[week.alias("week") if c == "week" else F.col(c) for c in batch.columns])


def merge_history(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by column name, removing whole-row duplicates only (null equals null)."""
    return stored.unionByName(batch.select(*stored.columns)).distinct()


def company_week_batch(sized_user_weeks: DataFrame) -> DataFrame:
    """Per company and week: the summed metrics with the company's head count and tier."""
    grouped = sized_user_weeks.groupBy("company", "week", "number_of_user", "group_size").agg(
        *[F.sum(m).alias(m) for m in METRICS]
    )
    return grouped.select(*TIER_WEEKS.fieldNames())


def continue_user_weeks(sized_batch: DataFrame, history: DataFrame, refreshed_history: DataFrame) -> DataFrame:
    """New user-week history: refreshed stored rows plus the continued batch."""
    moved = continue_weeks(sized_batch, history)
    return merge_history(refreshed_history, moved)


def carry_forward_inactive(champion_history: DataFrame, active: DataFrame) -> DataFrame:
    """A zero row at the next week for every stored company without activity now.

    Tier and head count come from the row at the greatest week; if that week is
    stored twice, from the copy with more events.
    """
    last = champion_history.groupBy("company").agg(
        F.max_by(F.struct("week", "group_size", "number_of_user"), F.struct("week", "all_events")).alias("w")
    )
    silent = last.join(active.select("company").distinct(), "company", "left_anti")
    zero = F.lit(0).cast("long")
    return silent.select(
        "company",
        (F.col("w.week") + 1).cast("long").alias("week"),
        *[zero.alias(m) for m in METRICS],
        F.col("w.group_size").alias("group_size"),
        F.col("w.number_of_user").alias("number_of_user"),
    ).select(*CHAMPION_WEEKS.fieldNames())


def silent_companies(history: DataFrame, active: DataFrame) -> DataFrame:
    """Stored companies without activity now, with their last week and its events."""
    last = last_week_per_company(history)
    silent = last.join(active.select("company").distinct(), "company", "left_anti")
    return silent.select("company", "last_week", F.col("all_events_in_week").alias("last_all_events"))


def tier_changes(history: DataFrame, sizes: DataFrame, active: DataFrame) -> DataFrame:
    """Active, stored companies whose tier now differs from the one stored at their last week."""
    last = last_week_per_company(history).select(
        "company", F.col("group_size").alias("old_group_size"), F.col("number_of_user").alias("old_users")
    )
    now = sizes.select("company", F.col("group_size").alias("new_group_size"), F.col("number_of_user").alias("new_users"))
    both = last.join(now, "company").join(active.select("company").distinct(), "company", "left_semi")
    changed = both.filter(~F.col("old_group_size").eqNullSafe(F.col("new_group_size")))
    return changed.select("company", "old_group_size", "new_group_size", "old_users", "new_users")


def history_conflicts(history: DataFrame) -> DataFrame:
    """User-weeks stored more than once, with the range of their event counts."""
    grouped = history.groupBy("company", "week", "username").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("all_events").alias("min_all_events"),
        F.max("all_events").alias("max_all_events"),
    )
    return grouped.filter(F.col("copies") >= 2)


def company_week_trend(tier_history: DataFrame) -> DataFrame:
    """Week-over-week change of each company's stored total events."""
    weekly = tier_history.groupBy("company", "week").agg(F.max("all_events").alias("all_events"))
    previous = weekly.select(
        "company", (F.col("week") + 1).alias("week"), F.col("all_events").alias("previous_events")
    )
    joined = weekly.join(previous, ["company", "week"], "left")
    return joined.select(
        "company", "week", "all_events", "previous_events",
        (F.col("all_events") - F.col("previous_events")).alias("change"),
    )


def falling_companies(tier_weeks: DataFrame) -> DataFrame:
    """Companies whose events fell in each of their last three weeks, and by how much.

    The window holds one row per week of a company. A missing week is no fall.
    """
    weekly = tier_weeks.groupBy("company", "week").agg(F.max("all_events").alias("all_events"))
    order = Window.partitionBy("company").orderBy("week")
    earlier = [F.lag("all_events", back).over(order) for back in (1, 2, 3)]
    last = weekly.filter("company IS NOT NULL AND week IS NOT NULL").select(
        "company", "week", "all_events",
        *[events.alias(f"before_{back}") for back, events in enumerate(earlier, 1)],
        F.lag("week", 3).over(order).alias("since"),
        F.lead("week").over(order).isNull().alias("latest"),
    ).filter("latest AND since = week - 3 AND before_3 > before_2 AND before_2 > before_1 AND before_1 > all_events")
    return last.select(
        "company", "week", F.col("before_3").alias("previous_events"), "all_events",
        (F.col("before_3") - F.col("all_events")).alias("decline"),
    )


def route(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Each row with its report table, ``target``, which is null for companies without a route."""
    routed = rows.join(routes.select("company", "target"), "company", "left")
    return routed.select("target", *CHAMPION_WEEKS.fieldNames())
