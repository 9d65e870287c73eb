"""Multi-run behaviour of the jobs: replays, silent companies and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import catalog_table, raw_table, settings_table
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.plans import champion, daily, weekly
from usagelens.plans.context import ReportContext
from usagelens.sources.store import ReportStore


def day(d, hour=9):
    return dt.datetime(2024, 1, d, hour)


# An invented four-week log (1 January 2024 is a Monday). zeta is active every
# week and sets each run's newest event on Sunday noon; acme skips week 3,
# cove is active in weeks 2 and 3 only.
LOG = [
    ("zed@zeta.example", day(7, 12), "Signin", None),
    ("zed@zeta.example", day(14, 12), "Signin", None),
    ("zed@zeta.example", day(21, 12), "Signin", None),
    ("zed@zeta.example", day(28, 12), "Signin", None),
    ("ann@acme.example", day(3), "Signin", None),
    ("ann@acme.example", day(10), "ยืนยัน_form", "Form-1"),
    ("bob@acme.example", day(10), "Report", None),
    ("ann@acme.example", day(24), "Signin", None),
    ("cy@cove.example", day(10), "Report", None),
    ("cy@cove.example", day(17), "Signin", None),
]


@pytest.fixture
def log_dir(spark, tables_dir):
    empty = spark.createDataFrame
    return tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark, LOG),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": empty([], schemas.USER_WEEKS),
            "tier_week_history": empty([], schemas.TIER_WEEKS),
            "champion_week_history": empty([], schemas.CHAMPION_WEEKS),
            "override_rules": empty([(1, "acme", 1, 2)], schemas.OVERRIDE_RULES),
            "champion_routes": empty([("acme", "metric_g1")], schemas.CHAMPION_ROUTES),
        },
    )


def weeks_by_company(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["company"], set()).add(r["week"])
    return {k: sorted(v) for k, v in out.items()}


def test_replay_numbers_each_company_by_its_active_runs(spark, log_dir, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    history = weekly.backfill_weekly_history(spark, log_dir, store)
    assert weeks_by_company(history) == {"acme": [1, 2, 3], "cove": [1, 2], "zeta": [1, 2, 3, 4]}
    # One committed version per replayed week.
    assert store.runs(weekly.WEEKLY_JOB).count() == 4
    # Every stored acme row carries the head count of its last active run (ann and bob).
    sizes = {(r["number_of_user"], r["group_size"]) for r in history.filter(F.col("company") == "acme").collect()}
    assert sizes == {(2, 1)}


def test_replayed_champion_gets_zero_row_when_silent(spark, log_dir, tmp_path):
    routed = champion.backfill_champion_history(spark, log_dir, ReportStore(spark, str(tmp_path / "store")))
    rows = sorted((r["target"], r["week"], r["all_events"]) for r in routed.collect())
    assert [w for _, w, _ in rows] == [1, 2, 3, 4]
    assert {t for t, _, _ in rows} == {"metric_g1"}
    assert rows[2][2] == 0


def test_weekly_rerun_does_not_advance_weeks(spark, log_dir, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    weekly.run_weekly_company_job(spark, log_dir, store)
    once = sorted(map(tuple, weekly.stored_user_weeks(store).collect()))
    weekly.run_weekly_company_job(spark, log_dir, store)
    twice = sorted(map(tuple, weekly.stored_user_weeks(store).collect()))
    assert once == twice


def test_daily_rerun_keeps_one_copy(spark, log_dir, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    date = daily.run_daily_job(spark, log_dir, store, only=("daily", "top_event"))
    assert daily.run_daily_job(spark, log_dir, store) == date == "2024-01-28"
    top = store.read_dated("top_event", schemas.TOP_EVENTS).collect()
    assert sorted((r["company"], r["event_name"], r["total"]) for r in top) == [("zeta", "Signin", 1)]
    assert store.read_dated("daily", schemas.DAILY).count() == 1
    version = store.latest_run(daily.DAILY_JOB)
    modules = {r["event_name"] for r in store.read_version(daily.DAILY_JOB, "modules", version, schemas.EVENT_CATALOG).collect()}
    assert modules == {"Signin", "Legacy", "ยืนยัน_form", "Report"}


def test_command_line_runs_a_job(spark, log_dir, tmp_path):
    from usagelens.__main__ import main

    store_dir = str(tmp_path / "store")
    main(["weekly", "--tables", log_dir, "--store", store_dir])
    history = weekly.stored_user_weeks(ReportStore(spark, store_dir))
    assert weeks_by_company(history) == {"acme": [1], "zeta": [1]}


def test_shared_frames_are_stored_in_few_partitions_and_removed_afterwards(spark, tmp_path):
    ctx = ReportContext(spark, str(tmp_path), cache=True)
    kept = ctx.keep(spark.range(100).groupBy((F.col("id") % 10).alias("k")).count())
    assert kept.count() == 10 and kept.rdd.getNumPartitions() == 1
    folder = kept.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    ctx.release()
    assert not os.path.exists(folder)
