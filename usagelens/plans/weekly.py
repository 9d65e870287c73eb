"""The weekly company report and its parts.

How active was each user and company in the trailing week, by company size?
The job takes the trailing week of the cleansed log (the bound is pushed into
the Parquet scan), builds gap-free user-week rows, sizes every company from
the roster of users ever seen, continues each company's weeks after its last
stored week, refreshes stored head counts, and writes the new user-week
history and the company-week tier tables as one committed version.

A replay (:func:`backfill_weekly_history`) runs the job once per calendar week
of the log, each run reading the version the previous one committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import cleanse as C
from usagelens.operators import history as H
from usagelens.operators import weeks as W
from usagelens.plans.context import ReportContext
from usagelens.settings import ReportSettings
from usagelens.sources.store import SEED_RUN, ReportStore, store_root
from usagelens.sources.tables import Tables

WEEKLY_JOB = "weekly_company"


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows of the trailing week, companies only."""
    return ReportContext(spark, tables_dir).trailing


def _whole_log(spark: SparkSession, tables_dir: str) -> ReportContext:
    return ReportContext(spark, tables_dir)


def assign_relative_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleansed row with a company, numbered by its company-relative week."""
    ctx = _whole_log(spark, tables_dir)
    return W.assign_relative_week(C.with_company(ctx.cleansed()))


def user_week_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log sign-in, confirm and all event counts per company, week and user."""
    ctx = _whole_log(spark, tables_dir)
    return W.user_week_metrics(C.with_company(ctx.cleansed()), ctx.settings)


def fill_missing_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log user-week counts with a zero filler row for every empty week."""
    return W.fill_missing_weeks(user_week_metrics(spark, tables_dir))


def company_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log company-week totals, filler weeks giving zeros."""
    return W.company_week_totals(fill_missing_weeks(spark, tables_dir))


def merge_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (company, user) pair of stored history and of this week."""
    return ReportContext(spark, tables_dir).roster


def company_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and size tier per company of the roster."""
    return ReportContext(spark, tables_dir).sizes


def attach_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This week's user-week rows with their company's head count and tier."""
    return ReportContext(spark, tables_dir).sized_batch


def last_week_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's last stored week with that week's row summary."""
    return H.last_week_per_company(Tables(spark, tables_dir).user_week_history())


def continue_user_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user-week history with this week's rows appended at each company's next week."""
    return ReportContext(spark, tables_dir).new_user_history


def continue_company_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This week's company totals placed after each company's last stored week."""
    return ReportContext(spark, tables_dir).continued_company_weeks


def refresh_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user-week rows with refreshed head count and tier for active companies."""
    return ReportContext(spark, tables_dir).refreshed_history


def tier_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored company-week totals plus this week's; ``group_size`` names the tier table."""
    return ReportContext(spark, tables_dir).tier_tables


def company_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose weekly events in the tier tables fell for three weeks running."""
    return H.falling_companies(ReportContext(spark, tables_dir).tier_tables)


def silent_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored companies without activity this week, whose weeks do not advance."""
    ctx = ReportContext(spark, tables_dir)
    return H.silent_companies(ctx.user_history, ctx.trailing)


def tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active companies whose size tier differs from the one stored at their last week."""
    ctx = ReportContext(spark, tables_dir)
    return H.tier_changes(ctx.user_history, ctx.sizes, ctx.trailing)


def history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-weeks stored more than once in the user-week history."""
    return H.history_conflicts(Tables(spark, tables_dir).user_week_history())


def company_week_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each company's stored total events."""
    return H.company_week_trend(Tables(spark, tables_dir).tier_week_history())


# ---- the job ------------------------------------------------------------------


def run_weekly_company_job(
    spark: SparkSession,
    tables_dir: str,
    store: ReportStore,
    *,
    end: dt.datetime | None = None,
    window_end: dt.datetime | None = None,
    settings: ReportSettings | None = None,
    inherit: bool = True,
    commit: bool = True,
    activity: str | None = None,
) -> str | None:
    """Build and store one run of the weekly company report; returns its run date.

    History comes from the latest version committed before the run date, else
    from the inherited tables (``inherit``), else it is empty. ``window_end``
    (the newest event time before ``end``) may be given when already known.
    """
    latest = store.latest_run(WEEKLY_JOB)
    ctx = ReportContext(
        spark, tables_dir, end=end, settings=settings, window_end=window_end,
        newest_hint=run_start(latest), activity=activity, cache=True,
    )
    if ctx.run_date is None:
        return None
    version = latest if latest is not None and latest[0] < ctx.run_date else store.latest_run(
        WEEKLY_JOB, before=ctx.run_date
    )
    return _store_weekly_run(ctx, store, version, inherit=inherit, commit=commit)[0]


def run_start(version) -> dt.datetime | None:
    """Midnight of a committed run's date: no newer run can have an earlier window end."""
    if version is None or version[0] == SEED_RUN:
        return None
    return dt.datetime.fromisoformat(version[0])


def _store_weekly_run(ctx: ReportContext, store: ReportStore, version, *, inherit: bool, commit: bool = True):
    """Continue from ``version`` (or the inherited tables), write and commit; returns the new version."""
    if version is not None:
        ctx.use_history(
            user=store.read_version(WEEKLY_JOB, "user_weeks", version, schemas.USER_WEEKS),
            tier=store.read_version(WEEKLY_JOB, "tier_weeks", version, schemas.TIER_WEEKS),
        )
    elif not inherit:
        ctx.use_history(user=store.empty(schemas.USER_WEEKS), tier=store.empty(schemas.TIER_WEEKS))
    try:
        return store.write_run(
            WEEKLY_JOB,
            ctx.run_date,
            {"user_weeks": ctx.new_user_history, "tier_weeks": ctx.tier_tables},
            partition_by={"tier_weeks": "group_size"},
            commit=commit,
        )
    finally:
        ctx.release()


def stored_user_weeks(store: ReportStore) -> DataFrame:
    return store.read_as_of(WEEKLY_JOB, "user_weeks", schemas.USER_WEEKS)


def stored_tier_weeks(store: ReportStore) -> DataFrame:
    return store.read_as_of(WEEKLY_JOB, "tier_weeks", schemas.TIER_WEEKS)


def weekly_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekly company job into a new store; return the stored user-week history."""
    store = ReportStore(spark, store_root(spark, "weekly"))
    run_weekly_company_job(spark, tables_dir, store)
    return stored_user_weeks(store)


def read_history_as_of(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """The user-week history as it stood after the run dated ``as_of`` (default: the newest event's date).

    The stored table becomes the version dated before every run; a version whose
    writes did not finish is never read.
    """
    ctx = ReportContext(spark, tables_dir)
    store = ReportStore(spark, store_root(spark, "history"))
    store.seed(WEEKLY_JOB, {"user_weeks": ctx.tables.user_week_history()})
    day = as_of or ctx.run_date or dt.date.today().isoformat()
    return store.read_as_of(WEEKLY_JOB, "user_weeks", schemas.USER_WEEKS, on_or_before=day)


# ---- replays --------------------------------------------------------------------


def replay_schedule(tables: Tables) -> list[tuple[dt.datetime, dt.datetime | None]]:
    """``(cutoff, newest event before it)`` for each replayed calendar week.

    Cutoffs are Monday 00:00 after each Sunday from the first Sunday on or after
    the log's earliest event to the first Sunday on or after its latest. The
    newest event before every cutoff comes from one pass that keeps the latest
    event of each day (one row per day reaches the driver).
    """
    per_day = (
        tables.activity()
        .filter(F.col("originalTimestamp").isNotNull())
        .groupBy(F.to_date("originalTimestamp").alias("date"))
        .agg(F.max("originalTimestamp").alias("newest"))
        .collect()
    )
    if not per_day:
        return []
    newest_by_day = sorted((r["date"], r["newest"]) for r in per_day)
    lo, hi = newest_by_day[0][0], newest_by_day[-1][0]
    sunday = lo + dt.timedelta(days=(6 - lo.weekday()) % 7)
    last = hi + dt.timedelta(days=(6 - hi.weekday()) % 7)
    schedule = []
    while sunday <= last:
        cutoff = dt.datetime.combine(sunday + dt.timedelta(days=1), dt.time())
        before = [newest for day, newest in newest_by_day if day <= sunday]
        schedule.append((cutoff, max(before) if before else None))
        sunday += dt.timedelta(days=7)
    return schedule


def backfill_weekly_history(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Replay the weekly company job once per calendar week, from empty history.

    Each run sees the activity before the Monday after its Sunday and reads the
    version the previous run committed; the result is the final history.
    """
    store = store or ReportStore(spark, store_root(spark, "weekly-replay"))
    base = ReportContext(spark, tables_dir)
    version = store.latest_run(WEEKLY_JOB)
    for cutoff, newest in replay_schedule(base.tables):
        if newest is None:
            continue
        ctx = ReportContext(spark, tables_dir, end=cutoff, settings=base.settings, window_end=newest, cache=True)
        if version is not None and version[0] >= ctx.run_date:
            # No newer activity than the last run: a rerun of that date, from the state before it.
            version = store.latest_run(WEEKLY_JOB, before=ctx.run_date)
        version = _store_weekly_run(ctx, store, version, inherit=False)
    return stored_user_weeks(store)
