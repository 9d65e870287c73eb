"""The history in company buckets, and the weekly report kept current by a stream.

All companies, people and events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import catalog_table, raw_table, settings_table

from usagelens import schemas
from usagelens.plans import changes, streams, weekly
from usagelens.sources.buckets import BucketedTables


def day(number, hour=9):
    return dt.datetime(2024, 1, number, hour)


LOG = [
    ("ann@acme.example", day(1), "Signin", None),
    ("ann@acme.example", day(9), "Report", None),
    ("bob@acme.example", day(9, 10), "Signin", None),
    ("cy@cove.example", day(3), "Signin", None),
    ("cy@cove.example", day(8), "Report", None),
    ("cy@cove.example", day(8), "Report", None),
    (None, day(14), "Help", None),  # the newest event is anonymous: the week starts on the 8th at 9:00
]
# company, user, sign-ins, confirmations, events, head count, tier, week
STORED = [
    ("acme", "ann", 1, 0, 4, 1, 1, 1), ("acme", "dan", 0, 0, 2, 2, 1, 2),
    ("idle", "eve", 1, 1, 3, 1, 1, 1), ("rest", "fay", 0, 0, 1, 1, 1, 5),
]


@pytest.fixture
def usage(spark, tables_dir):
    return tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark, LOG),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": spark.createDataFrame(STORED, schemas.USER_WEEKS),
            "tier_week_history": spark.createDataFrame([("idle", 1, 1, 1, 3, 1, 1)], schemas.TIER_WEEKS),
        },
    )


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_only_the_buckets_of_active_companies_are_written(spark, usage, tmp_path):
    history = BucketedTables(spark, str(tmp_path / "history"))
    old, new = changes.run_publishing_job(spark, usage, history)
    buckets = {row.company: row.bucket for row in spark.createDataFrame(STORED, schemas.USER_WEEKS).select("company", new.bucket().alias("bucket")).collect()}
    before, after = old.parts["user_weeks"], new.parts["user_weeks"]
    assert before[buckets["idle"]] == after[buckets["idle"]] and before[buckets["rest"]] == after[buckets["rest"]]
    assert before[buckets["acme"]] != after[buckets["acme"]]
    # acme: ann@... and bob@... join ann and dan, so both stored rows change their head count.
    assert found(changes.history_changes(history, old, new)) == [("acme", 4, 2, 4), ("cove", 1, 0, 1)]
    assert found(history.read("user_weeks", schemas.USER_WEEKS, old)) == sorted(STORED)
    assert found(history.read("user_weeks", schemas.USER_WEEKS, new)) == found(weekly.continue_user_weeks(spark, usage))
    assert found(history.read("tier_weeks", schemas.TIER_WEEKS, new)) == found(weekly.tier_tables(spark, usage))


def test_publishing_again_changes_nothing(spark, usage, tmp_path):
    history = BucketedTables(spark, str(tmp_path / "history"), buckets=2)
    old, new = changes.run_publishing_job(spark, usage, history)
    same_old, again = changes.run_publishing_job(spark, usage, history)
    assert same_old == old and history.latest() == again
    assert found(changes.history_changes(history, new, again)) == []


def test_streamed_report_equals_the_weekly_one_after_a_restart(spark, usage, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")

    def receive(name, rows):
        raw_table(spark, rows).coalesce(1).write.parquet(f"{landing}/{name}")
        streams.run_live_weekly_report(spark, usage, f"{landing}/*", root, max_files_per_trigger=1).awaitTermination()
        report = BucketedTables(spark, f"{root}/report")
        return [found(report.read(*table, report.latest())) for table in (("user_weeks", schemas.USER_WEEKS), ("tier_weeks", schemas.TIER_WEEKS))]

    weeks, _ = receive("first", [LOG[0], LOG[3]])
    assert ("acme", "ann@acme.example", 1, 0, 1, 3, 2, 3) in weeks  # after the stored weeks 1 and 2
    receive("second", [LOG[1], LOG[6]])
    # Late rows of the week still count; the first ones have left it.
    live = receive("third", [LOG[2], *LOG[4:6]])
    assert live == [found(weekly.continue_user_weeks(spark, usage)), found(weekly.tier_tables(spark, usage))]


def test_no_activity_leaves_the_history_as_it_was(spark, usage, tables_dir, tmp_path):
    from usagelens.plans.context import ReportContext

    history = BucketedTables(spark, str(tmp_path / "history"))
    ctx = ReportContext(spark, usage, window_end=day(30))
    base = changes.inherit_history(ctx, history)
    assert found(history.read("user_weeks", schemas.USER_WEEKS, changes.publish_week(ctx, history, base))) == sorted(STORED)
