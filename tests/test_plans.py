"""Physical plans: no Python in the hot path, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from locations import data_dir

from usagelens.plans import behaviour, champion, daily, insights, weekly
from usagelens.plans.context import ReportContext

QUERIES = [
    daily.top_events,
    daily.unused_events,
    daily.company_event_counts,
    weekly.user_week_metrics,
    weekly.fill_missing_weeks,
    weekly.continue_user_weeks,
    weekly.tier_tables,
    champion.select_engaged_users,
    champion.route_champion_tables,
    insights.company_user_retention,
    insights.company_activity_summary,
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_trailing_window_bound_reaches_the_scan(spark):
    ctx = ReportContext(spark, data_dir("sf0.001"))
    text = plan_text(ctx.trailing)
    assert "PushedFilters: [IsNotNull(originalTimestamp), GreaterThanOrEqual(originalTimestamp" in text


def test_scan_reads_only_needed_columns(spark):
    ctx = ReportContext(spark, data_dir("sf0.001"))
    text = plan_text(ctx.cleansed())
    read = [line for line in text.splitlines() if line.startswith("ReadSchema:")][0]
    assert "context_locale" not in read and "message_id" not in read and "receivedAt" not in read


def test_latest_day_is_read_by_its_bounds(spark):
    ctx = ReportContext(spark, data_dir("sf0.001"))
    text = plan_text(ctx.latest_rows)
    assert "LessThan(originalTimestamp" in text and "GreaterThanOrEqual(originalTimestamp" in text


def drilldown(spark, folder):
    return daily.company_usage_drilldown(spark, folder, "acme")


ALL_QUERIES = QUERIES + [
    daily.latest_day_activity,
    daily.property_value_counts,
    daily.ranked_top_events,
    daily.event_first_use,
    drilldown,
    behaviour.user_sessions,
    behaviour.signin_to_confirm,
    behaviour.stitch_anonymous_activity,
    weekly.company_churn_risk,
    weekly.assign_relative_week,
    weekly.company_week_totals,
    weekly.tier_changes,
    weekly.silent_companies,
    weekly.company_week_trend,
    champion.rfm_scores,
    champion.apply_company_overrides,
    champion.carry_forward_inactive,
    champion.champion_users,
    insights.test_account_audit,
    insights.daily_activity_volume,
    insights.late_rows_missed_by_daily,
    insights.approx_company_week_active_users,
    insights.approx_group_quartiles,
    insights.unused_events_by_tier,
]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda q: q.__name__)
def test_no_single_partition_funnel(spark, query):
    """No query moves all of its rows into one partition (windows and sorts are keyed)."""
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in text
