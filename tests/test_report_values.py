"""Report operators on small invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from usagelens import schemas
from usagelens.operators import companies, engagement, history, usage
from usagelens.plans import champion
from usagelens.sources.store import ReportStore


def found(df, *columns) -> list[tuple]:
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=str)


def test_the_last_matching_override_rule_holds(spark):
    active = spark.createDataFrame([("acme", 7), ("tidewell", 3), ("Other", 2)], "company string, active_users long")
    rules = spark.createDataFrame([(1, "me$", 1, 10), (3, "^ac", 4, None), (2, "e", 2, 20), (4, "OTHER", 3, 30)], schemas.OVERRIDE_RULES)
    assert found(companies.apply_company_overrides(active, rules), "company", "group_size", "number_of_user") == [
        ("Other", 2, 20), ("acme", 4, None), ("tidewell", 2, 20),
    ]


def test_champion_users_and_their_events(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("A", "x"), ("b", "y")], "username string, company string")
    assert found(companies.user_event_counts(rows), "username", "number_of_event") == [("A", 1), ("a", 2), ("b", 1)]
    assert found(companies.active_user_counts(rows), "company", "active_users") == [("x", 2), ("y", 1)]


def test_event_counts_ranks_and_first_use(spark):
    day = lambda d, h: dt.datetime(2026, 3, d, h)
    log = spark.createDataFrame(
        [("x", "Open", day(1, 9)), ("x", "Open", day(1, 8)), ("x", "Open", day(3, 7)), ("x", "Save", day(2, 9)),
         ("x", "Edit", day(2, 9)), (None, "Open", day(1, 1)), ("y", "open", day(1, 1))],
        "company string, events string, timestamp timestamp_ntz",
    ).selectExpr("*", "date_format(timestamp, 'yyyy-MM-dd') AS day")
    counts = usage.event_counts(log)
    assert found(usage.event_totals(counts), "event_name", "total") == [("Edit", 1), ("Open", 4), ("Save", 1), ("open", 1)]
    assert found(usage.ranked_top_events(usage.company_event_counts(log)), "company", "event_name", "total", "rank") == [
        ("x", "Edit", 1, 2), ("x", "Open", 3, 1), ("x", "Save", 1, 3), ("y", "open", 1, 1),
    ]
    assert found(usage.event_first_use(log))[1] == ("x", "Open", day(1, 8), day(3, 7), 2)


@pytest.fixture
def stored(spark):
    """User-weeks of three companies; one user-week of ``gone`` is stored twice."""
    rows = [
        ("grew", "a", 0, 0, 5, 4, 1, 1), ("grew", "a", 0, 0, 6, 5, 1, 2),
        ("gone", "b", 0, 0, 9, 8, 2, 1), ("gone", "b", 0, 0, 3, 8, 2, 1), ("gone", "c", 0, 0, 2, 8, 2, 1),
        ("same", "d", 0, 0, 1, 2, 1, 1),
    ]
    return spark.createDataFrame(rows, schemas.USER_WEEKS.fieldNames()).select(*schemas.USER_WEEKS.fieldNames())


def test_silent_companies_tier_changes_and_conflicts(spark, stored):
    active = spark.createDataFrame([("grew",), ("same",), ("new",)], "company string")
    sizes = spark.createDataFrame([("grew", 30, 3), ("same", 3, 1), ("new", 1, 1)], "company string, number_of_user long, group_size long")
    assert found(history.silent_companies(stored, active), "company", "last_week", "last_all_events") == [("gone", 1, 14)]
    changed = history.tier_changes(stored, sizes, active)
    assert found(changed, "company", "old_group_size", "new_group_size", "old_users", "new_users") == [("grew", 1, 3, 5, 30)]
    conflicts = history.history_conflicts(stored)
    assert found(conflicts, "company", "username", "copies", "min_all_events", "max_all_events") == [("gone", "b", 2, 3, 9)]


def test_company_week_trend_skips_missing_weeks(spark):
    weeks = spark.createDataFrame([("x", 1, 10), ("x", 2, 4), ("x", 2, 7), ("x", 4, 8)], "company string, week long, all_events long")
    assert found(history.company_week_trend(weeks), "week", "all_events", "previous_events", "change") == [
        (1, 10, None, None), (2, 7, 10, -3), (4, 8, None, None),
    ]


def test_champion_weeks_without_a_route_are_stored_but_not_reported(spark, tmp_path):
    weeks = spark.createDataFrame(
        [("routed", 3), ("later", 5)], "company string, week long"
    ).selectExpr("company", "week", *[f"1L AS {c}" for c in schemas.CHAMPION_WEEKS.fieldNames() if c not in ("company", "week")])
    routes = spark.createDataFrame([("routed", "metric_g1")], schemas.CHAMPION_ROUTES)
    store = ReportStore(spark, str(tmp_path))
    store.write_run(champion.CHAMPION_JOB, "2026-03-01", {"champion_weeks": history.route(weeks, routes)}, partition_by={"champion_weeks": "target"})
    assert found(champion.stored_champion_tables(store), "target", "company") == [("metric_g1", "routed")]
    kept = champion.stored_champion_history(store, store.latest_run(champion.CHAMPION_JOB))
    assert found(kept, "company", "week") == [("later", 5), ("routed", 3)]


def test_a_large_company_week_is_scored_in_quarters(spark):
    users = spark.range(800).selectExpr(
        "'big' AS company", "1L AS week", "concat('u', id) AS username", "id AS amount_of_signin", "id AS amount_of_submitted", "id AS all_events"
    )
    scored = engagement.rfm_scores(users, engagement.group_quartiles(users), keep_metrics=True)
    assert "salt" not in scored.columns
    assert scored.groupBy("RFMScore").count().orderBy("RFMScore").collect() == [(3, 200), (6, 200), (9, 200), (12, 200)]
