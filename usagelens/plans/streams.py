"""Streaming queries over the stored activity log, run to completion.

Each function streams the log (``trigger(availableNow=True)``) into a new
folder of the shared checkpoint location and returns the sink's final state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usagelens import schemas
from usagelens import streaming as S
from usagelens.operators import weeks as W
from usagelens.plans.changes import inherit_history, publish_week
from usagelens.plans.context import ReportContext
from usagelens.sources.buckets import BucketedTables
from usagelens.sources.store import store_root

# Inherited tables are dated before every run.
FIRST_RUN = "0001-01-02"


def activity_source(tables_dir: str) -> str:
    """A stream source path matching exactly the stored activity table.

    File streams list a folder or a glob; the braces make the table's own path
    a glob, so a single-file table can be streamed from a shared folder.
    """
    return os.path.join(tables_dir, "{activity_raw.parquet}")


def _run(query) -> None:
    query.awaitTermination()


def streaming_dedupe_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracking call once, from the log read as a stream of deliveries."""
    root = store_root(spark, "stream-dedupe")
    stream = S.read_activity_stream(spark, activity_source(tables_dir))
    _run(S.dedupe_deliveries(stream, f"{root}/activity", f"{root}/checkpoint"))
    return S.read_deliveries(spark, f"{root}/activity")


def streaming_company_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-company event counts kept current from the stream; the final counts."""
    ctx = ReportContext(spark, tables_dir)
    root = store_root(spark, "stream-counts")
    stream = S.read_activity_stream(spark, activity_source(tables_dir))
    _run(S.company_event_counts(stream, ctx.settings, f"{root}/counts", f"{root}/checkpoint"))
    return S.latest_counts(spark, f"{root}/counts", ["company", "event_name"])


def streaming_daily_top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, company and event counts kept current from the stream; the final counts."""
    ctx = ReportContext(spark, tables_dir)
    root = store_root(spark, "stream-daily")
    stream = S.read_activity_stream(spark, activity_source(tables_dir))
    _run(S.daily_top_events(stream, ctx.settings, f"{root}/counts", f"{root}/checkpoint"))
    return S.latest_counts(spark, f"{root}/counts", ["day", "company", "event_name"], ("counted_on",))


def streaming_event_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event catalogue kept current from the stream; the final catalogue."""
    ctx = ReportContext(spark, tables_dir)
    root = store_root(spark, "stream-catalog")
    stored = ctx.stored_catalog
    stream = S.read_activity_stream(spark, activity_source(tables_dir))
    _run(S.event_catalog(stream, ctx.settings, stored, f"{root}/catalog", f"{root}/checkpoint"))
    added = spark.read.schema(schemas.EVENT_CATALOG).parquet(f"{root}/catalog")
    return stored.unionByName(added).distinct()


def run_live_weekly_report(
    spark: SparkSession, tables_dir: str, source: str, root: str, *, max_files_per_trigger: int | None = None, trigger=None
) -> StreamingQuery:
    """Keep the weekly company report current from a stream of landed activity files.

    The report lies in the :class:`BucketedTables` under ``root``/report and is updated after every
    batch. Each update continues the history as it stood before the stream began, so a company
    moves on by this week only once. Starting it again with the same ``root`` goes on
    where it stopped; after the next weekly run, start with a new one.
    """
    ctx = ReportContext(spark, tables_dir)
    report = f"{root}/report"
    before = BucketedTables(spark, report).latest(before=FIRST_RUN) or inherit_history(ctx, BucketedTables(spark, report))

    def update(session: SparkSession, user_days: DataFrame, newest: dt.datetime) -> None:
        week = ReportContext(session, tables_dir, settings=ctx.settings, window_end=newest, cache=True)
        week.use_user_weeks(W.fill_missing_weeks(W.user_weeks(user_days)))
        try:
            publish_week(week, BucketedTables(session, report), before)
        finally:
            week.release()

    stream = S.read_activity_stream(spark, source, max_files_per_trigger)
    return S.keep_trailing_week(stream, ctx.settings, f"{root}/week", f"{root}/checkpoint", update, trigger)


def streaming_weekly_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-week history kept current from the stream, with its tier tables; the final history."""
    root = store_root(spark, "stream-weekly")
    _run(run_live_weekly_report(spark, tables_dir, activity_source(tables_dir), root))
    report = BucketedTables(spark, f"{root}/report")
    return report.read("user_weeks", schemas.USER_WEEKS, report.latest())
