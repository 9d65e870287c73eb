"""Invariants on generated logs (all users, domains and events are invented)."""

from __future__ import annotations

import datetime as dt

from fixtures import SETTINGS
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagelens.operators import cleanse as C
from usagelens.operators import engagement as E
from usagelens.operators import usage as U
from usagelens.operators import weeks as W

START = dt.datetime(2024, 1, 1)
USERS = ["ann@acme.example", "bob@acme.example", "cy@cove.example", "di@Cove.example", "ed@my-co.example", "guest"]
EVENTS = ["Signin", "signin", "ยืนยัน_form", "Report", None, "Signin ยืนยัน"]

row = st.tuples(
    st.sampled_from(USERS),
    st.integers(min_value=0, max_value=40 * 24 * 60),
    st.sampled_from(EVENTS),
)
logs = st.lists(row, min_size=1, max_size=60)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def cleansed(spark, log):
    rows = [(u, START + dt.timedelta(minutes=m), e, None) for u, m, e in log]
    raw = spark.createDataFrame(
        rows, "userId string, originalTimestamp timestamp_ntz, event string, properties_value string"
    )
    return C.with_company(C.cleanse(raw, SETTINGS))


def collected(df):
    return sorted(map(tuple, df.collect()))


@SLOW
@given(log=logs, parts=st.integers(min_value=1, max_value=7))
def test_user_weeks_do_not_depend_on_partitioning(spark, log, parts):
    rows = cleansed(spark, log)
    assert collected(W.user_week_metrics(rows, SETTINGS)) == collected(
        W.user_week_metrics(rows.repartition(parts), SETTINGS)
    )


@SLOW
@given(log=logs)
def test_filled_weeks_are_contiguous_and_keep_totals(spark, log):
    rows = cleansed(spark, log)
    filled = W.fill_missing_weeks(W.user_week_metrics(rows, SETTINGS)).collect()
    weeks = {}
    for r in filled:
        weeks.setdefault(r["company"], set()).add(r["week"])
    assert all(ws == set(range(1, max(ws) + 1)) for ws in weeks.values())
    assert sum(r["all_events"] for r in filled) == rows.count()


@SLOW
@given(log=logs, threshold=st.integers(min_value=3, max_value=12))
def test_every_company_week_keeps_a_user(spark, log, threshold):
    weeks = W.fill_missing_weeks(W.user_week_metrics(cleansed(spark, log), SETTINGS))
    kept = E.engaged_users(weeks, threshold)
    assert collected(weeks.select("company", "week").distinct()) == collected(kept.select("company", "week").distinct())


@SLOW
@given(log=logs)
def test_used_and_unused_events_split_the_catalogue(spark, log):
    rows = cleansed(spark, log)
    counts = U.company_event_counts(rows)
    catalog = U.update_event_catalog(
        U.event_counts(rows), spark.createDataFrame([("Legacy",)], "event_name string")
    )
    names = {r["event_name"] for r in catalog.collect()}
    unused = U.unused_events(counts, catalog)
    for company in {r["company"] for r in counts.collect()}:
        used = {r["event_name"] for r in counts.filter(F.col("company") == company).collect()}
        missing = {r["non_click_event"] for r in unused.filter(F.col("company") == company).collect()}
        assert used | missing == names and not used & missing
