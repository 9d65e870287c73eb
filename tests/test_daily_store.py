"""The daily tables over several runs: stored counts, replays, late rows, failed writes. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import catalog_table, settings_table
from pyspark.sql import functions as F
from reads import counted
from test_streaming import deliveries

from usagelens import schemas
from usagelens import streaming as S
from usagelens.operators import usage as U
from usagelens.plans import daily, ingest, weekly
from usagelens.sources.store import ReportStore


def on(day, hour=9):
    return dt.datetime(2024, 1, day, hour)


ANN, BOB, CY = "ann@acme.example", "bob@bolt.example", "cy@cove.example"
EARLY = [("m1", ANN, on(1), on(1), "Signin"), ("m2", ANN, on(1), on(1), "Report"), ("m3", BOB, on(2), on(2), "Signin")]
#: m4 happened on the first day but arrived on the third.
LATER = [("m4", ANN, on(1, 20), on(3), "Signin"), ("m5", CY, on(3), on(3), "Report"), ("m6", "qa@staff.example", on(4), on(4), "Admin")]


@pytest.fixture
def log(spark, tmp_path):
    """Writes a folder of stored tables around some deliveries."""

    def write(name, rows):
        folder = tmp_path / name
        empty = spark.createDataFrame
        tables = {
            "activity_raw": deliveries(spark, rows),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": empty([], schemas.USER_WEEKS),
            "tier_week_history": empty([], schemas.TIER_WEEKS),
            "champion_week_history": empty([], schemas.CHAMPION_WEEKS),
            "override_rules": empty([(1, "acme", 1, 2)], schemas.OVERRIDE_RULES),
            "champion_routes": empty([("acme", "01")], schemas.CHAMPION_ROUTES),
        }
        for table, df in tables.items():
            df.coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
        return str(folder)

    return write


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "store"))


def stored(store, table, schema):
    version = store.latest_run(daily.DAILY_JOB)
    return sorted(map(tuple, store.read_version(daily.DAILY_JOB, table, version, schema).collect()))


def top(store):
    return sorted((str(r.report_date), r.company, r.event_name, r.total) for r in store.read_dated("top_event", schemas.TOP_EVENTS).collect())


def test_a_run_adds_only_what_was_received_since_the_last_one(spark, log, store):
    assert daily.run_daily_job(spark, log("first", EARLY), store) == "2024-01-02"
    # The second log lacks the calls of the first day of receipt: their counts come from the store.
    assert daily.run_daily_job(spark, log("second", [EARLY[2], *LATER]), store) == "2024-01-03"
    assert stored(store, "non_click_event", schemas.UNUSED_EVENTS) == sorted(
        [("Legacy", "acme"), ("Legacy", "bolt"), ("Report", "bolt"), ("Legacy", "cove"), ("Signin", "cove")]
    )
    counts = stored(store, "event_counts", schemas.EVENT_COUNTS)
    assert counts == [
        ("acme", "Report", 1, "2024-01-01"), ("acme", "Signin", 2, "2024-01-01"), ("bolt", "Signin", 1, "2024-01-02"), ("cove", "Report", 1, "2024-01-03")
    ]
    assert top(store)[-1] == ("2024-01-03", "cove", "Report", 1)


def test_other_rules_count_the_whole_log_again(spark, log, store, monkeypatch):
    folder = log("all", [*EARLY, *LATER])
    daily.run_daily_job(spark, folder, store)
    before = stored(store, "event_counts", schemas.EVENT_COUNTS)
    monkeypatch.setattr(daily, "counting_rules", lambda settings, clean: "other rules")
    daily.run_daily_job(spark, folder, store)
    assert stored(store, "event_counts", schemas.EVENT_COUNTS) == before


def test_a_replay_makes_every_day_once(spark, log, store):
    folder = log("all", [*EARLY, *LATER])
    wanted = [("2024-01-01", "acme", "None", 3), ("2024-01-02", "bolt", "None", 1), ("2024-01-03", "cove", "None", 1)]
    for _ in range(2):
        found = daily.backfill_daily_reports(spark, folder, store).collect()
        assert sorted((str(r.report_date), r.company, r.p_value, r.total) for r in found) == wanted
    assert top(store) == [
        ("2024-01-01", "acme", "Report", 1), ("2024-01-01", "acme", "Signin", 2), ("2024-01-02", "bolt", "Signin", 1), ("2024-01-03", "cove", "Report", 1)
    ]
    assert store.read_dated("daily", schemas.DAILY).count() == 5
    assert stored(store, "modules", schemas.EVENT_CATALOG) == [("Legacy",), ("Report",), ("Signin",)]


def test_late_rows_change_their_own_day_only(spark, log, store):
    folder = log("all", [*EARLY, *LATER])
    changed = daily.restate_late_days(spark, folder).collect()
    assert [(str(r.report_date), r.company, r.event_name, r.reported_total, r.total) for r in changed] == [("2024-01-01", "acme", "Signin", 1, 2)]
    for name, date in (("first", "2024-01-01"), ("other", "2024-01-02")):
        store.write_dated("top_event", spark.createDataFrame([(name, 7, "acme")], schemas.TOP_EVENTS), date)
    daily.restate_late_days(spark, folder, store, received_from=on(3, 0))
    assert top(store) == [("2024-01-01", "acme", "Report", 1), ("2024-01-01", "acme", "Signin", 2), ("2024-01-02", "acme", "other", 7)]


def test_a_failed_rewrite_leaves_the_old_rows(spark, store, monkeypatch):
    rows = spark.createDataFrame([("Signin", 1, "acme")], schemas.TOP_EVENTS)
    store.write_dated("top_event", rows, "2024-01-01")
    broken = rows.withColumn("total", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store.write_dated("top_event", broken, "2024-01-01")
    assert top(store) == [("2024-01-01", "acme", "Signin", 1)]


def test_reports_on_clean_activity_count_a_call_once(spark, log, store):
    again = ("m1", ANN, on(1), on(2), "Signin")
    ingest.ingest_and_report(spark, log("all", [*EARLY, again, *LATER, ("m7", ANN, None, on(4), "Signin")]), store)
    once = sorted(map(tuple, weekly.stored_user_weeks(store).collect()))
    assert once == sorted(map(tuple, weekly.weekly_company_report(spark, log("clean", [*EARLY, *LATER])).collect()))
    assert ("acme", ANN, 2, 0, 3, 1, 1, 1) in once
    counts = {r.company: r.total for r in store.read_dated("top_event", schemas.TOP_EVENTS).collect()}
    assert counts == {"cove": 1}
    quarantine = store.read_as_of(ingest.INGEST_JOB, "quarantine", schemas.ACTIVITY_RAW_CLEAN)
    assert [r.message_id for r in quarantine.collect()] == ["m7"]
    # A table's name comes back as it was given, also when it looks like a number.
    from usagelens.plans import champion

    assert {r.target for r in champion.stored_champion_tables(store).collect()} == {"01"}


def test_suggestions_follow_companies_with_the_same_habits(spark):
    used = {"a": "xy", "b": "xyz", "c": "xz", "d": "w"}
    counts = spark.createDataFrame([(c, e, 5) for c, own in used.items() for e in own], "company string, event_name string, total long")
    catalog = spark.createDataFrame([(e,) for e in "wxyzq"], schemas.EVENT_CATALOG)
    found = {(r.company, r.non_click_event): r.score for r in U.suggested_events(counts, catalog).collect()}
    users = {e: {c for c, own in used.items() if e in own} for e in "wxyzq"}
    wanted = {
        (c, e): sum(len(users[f] & users[e]) / len(users[f]) for f in own) / len(own) for c, own in used.items() for e in "wxyzq" if e not in own
    }
    assert found == pytest.approx(wanted)
    # Of the companies using x, two of three use z; of those using y, one of two.
    assert found["a", "z"] == pytest.approx((2 / 3 + 1 / 2) / 2) and found["a", "q"] == 0


def test_a_clock_that_is_ahead_closes_no_day(spark, tmp_path):
    from fixtures import SETTINGS

    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    batches = [
        [("m1", ANN, on(1), on(1), "Signin"), ("m2", ANN, dt.datetime(2030, 1, 1), on(1), "Signin")],
        [("m3", ANN, on(2), on(2), "Signin")],
        [("m4", ANN, on(1), on(3), "Signin")],
    ]
    for rows in batches:
        deliveries(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        S.daily_top_events(S.read_activity_stream(spark, landing), SETTINGS, sink, checkpoint).awaitTermination()
    found = S.latest_counts(spark, sink, ["day", "company", "event_name"], ("counted_on",)).collect()
    assert sorted((r.day, r.total) for r in found) == [("2024-01-01", 2), ("2024-01-02", 1), ("2030-01-01", 1)]


def test_past_days_are_stored_from_one_pass_over_the_rows(spark, tmp_path):
    row = (dt.date(2026, 3, 1), "ann@x.example", dt.datetime(2026, 3, 1, 9), "2026-03-01", "Open", "Form-1", 0, "x")
    names = "report_date date, username string, timestamp timestamp_ntz, day string, events string, properties_value string, label long, company string"
    rows, reads = counted(spark.createDataFrame([row, row], names), "events")
    store = ReportStore(spark, str(tmp_path / "days"))
    daily.store_days(store, rows, ["2026-03-01"])
    assert [(r.event_name, r.total, r.company) for r in store.read_dated("top_event", schemas.TOP_EVENTS).collect()] == [("Open", 2, "x")]
    assert [(r.p_value, r.total) for r in store.read_dated("p_values", schemas.PROPERTY_VALUES).collect()] == [("Form", 2)]
    assert reads.value == 2
