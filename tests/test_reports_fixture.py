"""The daily and weekly steps on a small invented log with hand-derived results."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import SETTINGS, catalog_table, raw_frame, raw_table, settings_table
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import cleanse as C
from usagelens.operators import companies as CO
from usagelens.operators import usage as U
from usagelens.operators import weeks as W
from usagelens.plans.context import ReportContext


@pytest.fixture
def small_log_dir(spark, tables_dir):
    empty = spark.createDataFrame
    return tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": empty([], schemas.USER_WEEKS),
            "tier_week_history": empty([], schemas.TIER_WEEKS),
            "champion_week_history": empty([], schemas.CHAMPION_WEEKS),
            "override_rules": empty([], schemas.OVERRIDE_RULES),
            "champion_routes": empty([], schemas.CHAMPION_ROUTES),
        },
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleanse_keeps_real_users(spark):
    out = C.cleanse(raw_frame(spark), SETTINGS)
    assert out.columns == schemas.CLEANSED.fieldNames()
    got = rows(out, "username", "label", "company")
    assert len(got) == 9
    assert {c for _, _, c in got} == {"acme", "cove", "my", None}
    assert {u for u, label, _ in got if label == 1} == {"ann@acme.example", "bob@acme.example"}
    assert ("Loading_page",) in rows(out.filter(F.col("username") == "bob@acme.example"), "events")


def test_latest_day_and_its_counts(spark, small_log_dir):
    ctx = ReportContext(spark, small_log_dir)
    assert ctx.latest_day == "2021-06-22"
    latest = ctx.latest_rows
    assert latest.count() == 5
    assert rows(U.top_events(latest), "company", "event_name", "total") == [
        ("acme", "Loading_page", 1),
        ("acme", "Signin", 2),
        ("my", "Report", 1),
    ]
    assert rows(U.property_value_counts(latest), "company", "p_value", "total") == [
        ("acme", "", 1),
        ("acme", "None", 1),
        ("acme", "บันทึก", 1),
        ("my", "Form", 1),
    ]


def test_catalog_and_unused_events(spark, small_log_dir):
    ctx = ReportContext(spark, small_log_dir)
    catalog = {r["event_name"] for r in ctx.catalog.collect()}
    assert catalog == {"Signin", "signin", "ยืนยัน_form", "Loading_page", "Report", "Help", "Legacy"}
    unused = U.unused_events(ctx.company_event_counts, ctx.catalog)
    by_company = {}
    for r in unused.collect():
        by_company.setdefault(r["company"], set()).add(r["non_click_event"])
    assert by_company["acme"] == {"Report", "signin", "Help", "Legacy"}
    assert len(by_company["cove"]) == 5 and len(by_company["my"]) == 6
    # Used and unused events split the catalogue for every company.
    used = ctx.company_event_counts
    for company, missing in by_company.items():
        fired = {r["event_name"] for r in used.filter(F.col("company") == company).collect()}
        assert fired | missing == catalog and not fired & missing


def test_drilldown_of_unknown_company_is_all_zero(spark, small_log_dir):
    ctx = ReportContext(spark, small_log_dir)
    out = U.company_usage(ctx.company_event_counts, ctx.catalog, "nobody")
    assert out.count() == 7 and out.filter(F.col("total") != 0).count() == 0


def test_trailing_window_uses_newest_raw_event(spark, small_log_dir):
    ctx = ReportContext(spark, small_log_dir)
    # The newest raw row is a test account at 23 June 08:00; the window starts six days earlier.
    assert str(ctx.window_end) == "2021-06-23 08:00:00"
    assert rows(ctx.trailing, "username", "events") == [
        ("ann@acme.example", "Signin"),
        ("bob@acme.example", "Loading_page"),
        ("bob@acme.example", "Signin"),
        ("u10@my-co.example", "Report"),
    ]


def test_trailing_window_bound_is_inclusive(spark, tables_dir):
    raw = [
        ("p@acme.example", dt.datetime(2021, 6, 14, 12, 0, 0), "Signin", None),
        ("p@acme.example", dt.datetime(2021, 6, 8, 12, 0, 0), "Signin", None),
        ("p@acme.example", dt.datetime(2021, 6, 8, 11, 59, 59), "Signin", None),
    ]
    folder = tables_dir(spark, {"activity_raw": raw_table(spark, raw), "report_settings": settings_table(spark)})
    got = rows(ReportContext(spark, folder).trailing, "timestamp")
    assert [str(t) for (t,) in got] == ["2021-06-08 12:00:00", "2021-06-14 12:00:00"]


def test_weeks_metrics_and_fillers_without_window(spark):
    cleansed = C.with_company(C.cleanse(raw_frame(spark), SETTINGS))
    filled = W.fill_missing_weeks(W.user_week_metrics(cleansed, SETTINGS))
    assert rows(filled, "company", "week", "username", "amount_of_signin", "amount_of_submitted", "all_events") == [
        ("acme", 1, "ann@acme.example", 1, 0, 1),
        ("acme", 2, "ann@acme.example", 0, 1, 1),
        ("acme", 3, "0", 0, 0, 0),
        ("acme", 4, "ann@acme.example", 1, 0, 1),
        ("acme", 4, "bob@acme.example", 1, 0, 2),
        ("cove", 1, "cy@Cove.example", 0, 0, 2),
        ("my", 1, "u10@my-co.example", 0, 0, 1),
    ]
    # Every row keeps its week: the open last bucket of 'cove' holds its eighth day.
    per_row = W.assign_relative_week(cleansed)
    assert rows(per_row.filter(F.col("company") == "cove"), "week") == [(1,), (1,)]
    # Gap filling adds no events.
    assert filled.agg(F.sum("all_events")).first()[0] == cleansed.count()


def test_company_sizes_ignore_only_the_filler(spark):
    cleansed = C.with_company(C.cleanse(raw_frame(spark), SETTINGS))
    filled = W.fill_missing_weeks(W.user_week_metrics(cleansed, SETTINGS))
    sizes = CO.company_sizes(filled.select("company", "username").distinct(), SETTINGS.tier_bounds)
    assert rows(sizes, "company", "number_of_user", "group_size") == [("acme", 2, 1), ("cove", 1, 1), ("my", 1, 1)]
