"""Company rosters, head counts, size tiers and override rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import size_tier
from usagelens.schemas import USER_WEEKS



def merge_roster(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Every (company, username) pair ever seen: stored history plus this batch."""
    return history.select("company", "username").unionByName(batch.select("company", "username")).distinct()


def company_sizes(roster: DataFrame, bounds: tuple[int, int, int]) -> DataFrame:
    """Head count (users other than the filler '0') and 1-4 size tier per company."""
    counts = roster.groupBy("company").agg(F.count_if(F.col("username") != F.lit("0")).alias("number_of_user"))
    return counts.select("company", "number_of_user", size_tier(F.col("number_of_user"), bounds).alias("group_size"))


def attach_company_size(batch: DataFrame, sizes: DataFrame) -> DataFrame:
    """User-week rows with their company's head count and tier, in history column order."""
    joined = batch.join(sizes, "company", "left")
    return joined.select(*USER_WEEKS.fieldNames())


def refresh_company_size(history: DataFrame, sizes: DataFrame, active: DataFrame) -> DataFrame:
    """Stored rows of companies active now take their new head count and tier."""
    fresh = sizes.join(active.select("company").distinct(), "company", "left_semi").select(
        "company", F.col("number_of_user").alias("new_users"), F.col("group_size").alias("new_size")
    )
    joined = history.join(fresh, "company", "left")
    replaced = {
        "number_of_user": F.coalesce(F.col("new_users"), F.col("number_of_user")),
        "group_size": F.coalesce(F.col("new_size"), F.col("group_size")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in history.columns])


def active_user_counts(champion_rows: DataFrame) -> DataFrame:
    """Distinct users per company, exact comparison."""
    return champion_rows.groupBy("company").agg(F.count_distinct("username").alias("active_users"))


def user_event_counts(champion_rows: DataFrame) -> DataFrame:
    """Rows per user and company."""
    return champion_rows.groupBy("username", "company").agg(F.count(F.lit(1)).alias("number_of_event"))


def apply_company_overrides(active_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Tier and head count from the last matching override rule, else the active-user count.

    A rule matches when its pattern regex-searches the company key. Of several
    matching rules the one with the highest order holds.
    """
    r = rules.select(
        F.col("rule_order"), F.col("pattern"), F.col("group_size").alias("rule_size"),
        F.col("number_of_user").alias("rule_users"),
    )
    matched = active_counts.select("company").join(r, F.expr("company rlike pattern"))
    rule = matched.groupBy("company").agg(F.max_by(F.struct("rule_size", "rule_users"), "rule_order").alias("rule"))
    last = active_counts.join(rule, "company", "left")
    has_rule = F.col("rule").isNotNull()
    return last.select(
        "company",
        F.when(has_rule, F.col("rule.rule_size")).otherwise(F.col("active_users")).cast("long").alias("group_size"),
        F.when(has_rule, F.col("rule.rule_users")).cast("long").alias("number_of_user"),
    )
