"""The weekly champion report and its parts.

How active were the most engaged users of the benchmark ("champion")
companies? The job takes the champions' trailing-week rows, builds gap-free
user-weeks, scores each user 1-4 per metric against the company-week
quartiles, keeps the engaged users, totals them per company-week with the
override tier and head count, continues each company after its last stored
champion week (or gives a silent company a zero row), and stores the merged
history partitioned by its report table (``metric_g1`` to ``metric_g4``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import cleanse as C
from usagelens.operators import companies as CO
from usagelens.operators import engagement as E
from usagelens.operators import weeks as W
from usagelens.plans.context import ReportContext
from usagelens.plans.weekly import replay_schedule, run_start
from usagelens.settings import ReportSettings
from usagelens.sources.store import SEED_RUN, ReportStore, store_root

CHAMPION_JOB = "weekly_champion"


def filter_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-week rows of the benchmark companies' users."""
    return ReportContext(spark, tables_dir).champions


def champion_user_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion user-weeks of the trailing window, filler weeks included."""
    return ReportContext(spark, tables_dir).champion_user_weeks


def group_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of each metric per champion company-week."""
    return E.group_quartiles(champion_user_weeks(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile scores of every champion user-week."""
    weeks = champion_user_weeks(spark, tables_dir)
    return E.rfm_scores(weeks, E.group_quartiles(weeks))


def flag_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion user-weeks flagged when their score reaches the interest threshold."""
    ctx = ReportContext(spark, tables_dir)
    weeks = ctx.champion_user_weeks
    return E.flag_interest(E.rfm_scores(weeks, E.group_quartiles(weeks)), ctx.settings.interest_threshold)


def select_engaged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The engaged users of each champion company-week."""
    ctx = ReportContext(spark, tables_dir)
    return E.engaged_users(ctx.champion_user_weeks, ctx.settings.interest_threshold)


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-week events per champion user."""
    return CO.user_event_counts(ReportContext(spark, tables_dir).champions)


def active_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trailing-week champion users per benchmark company."""
    return CO.active_user_counts(ReportContext(spark, tables_dir).champions)


def apply_company_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier and head count of each champion company from the override rules."""
    return ReportContext(spark, tables_dir).champion_overrides


def champion_company_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per champion company and batch week, the totals of its engaged users."""
    return ReportContext(spark, tables_dir).champion_batch


def continue_champion_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This week's champion totals placed after each company's last stored champion week."""
    return ReportContext(spark, tables_dir).continued_champion_weeks


def carry_forward_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A zero row at the next week for every stored champion company silent this week."""
    return ReportContext(spark, tables_dir).silent_champions


def route_champion_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the merged champion history as one table per report table; return the stored rows."""
    ctx = ReportContext(spark, tables_dir)
    store = ReportStore(spark, store_root(spark, "champion-tables"))
    _store_champion_tables(ctx, store, ctx.run_date or SEED_RUN)
    return stored_champion_tables(store)


def champion_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark-company user of the whole log with activity span and row count."""
    rows = C.filter_champions(ReportContext(spark, tables_dir).cleansed())
    return rows.groupBy("username").agg(
        F.max("company").alias("company"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def engaged_users_whole_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engaged users of every champion company-week over the whole log."""
    ctx = ReportContext(spark, tables_dir)
    rows = C.with_company(C.filter_champions(ctx.cleansed()))
    weeks = W.fill_missing_weeks(W.user_week_metrics(rows, ctx.settings))
    return E.engaged_users(weeks, ctx.settings.interest_threshold)


def champion_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark-company user and relative week over the whole log: score and week-over-week change."""
    ctx = ReportContext(spark, tables_dir)
    rows = C.with_company(C.filter_champions(ctx.cleansed()))
    weeks = W.fill_missing_weeks(W.user_week_metrics(rows, ctx.settings))
    return E.score_trend(E.rfm_scores(weeks, E.group_quartiles(weeks)))


# ---- the job ------------------------------------------------------------------


def stored_champion_history(store: ReportStore, version) -> DataFrame:
    """The champion weeks of all report tables of one version, without the table name."""
    routed = store.read_version(CHAMPION_JOB, "champion_weeks", version, schemas.ROUTED_CHAMPION_WEEKS)
    return routed.select(*schemas.CHAMPION_WEEKS.fieldNames())


def _store_champion_tables(ctx: ReportContext, store: ReportStore, run: str, *, commit: bool = True) -> None:
    """One folder per report table, and one for companies without a route, so that a later route finds their weeks."""
    store.write_run(
        CHAMPION_JOB, run, {"champion_weeks": ctx.champion_tables}, partition_by={"champion_weeks": "target"}, commit=commit
    )


def run_champion_job(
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
    """Build and store one run of the champion report; returns its run date."""
    latest = store.latest_run(CHAMPION_JOB)
    ctx = ReportContext(
        spark, tables_dir, end=end, settings=settings, window_end=window_end,
        newest_hint=run_start(latest), activity=activity, cache=True,
    )
    run = ctx.run_date
    if run is None:
        return None
    version = latest if latest is not None and latest[0] < run else store.latest_run(CHAMPION_JOB, before=run)
    if version is not None:
        ctx.use_history(champion=stored_champion_history(store, version))
    elif not inherit:
        ctx.use_history(champion=store.empty(schemas.CHAMPION_WEEKS))
    try:
        _store_champion_tables(ctx, store, run, commit=commit)
    finally:
        ctx.release()
    return run


def stored_champion_tables(store: ReportStore) -> DataFrame:
    """The latest weeks of the companies that have a report table."""
    return store.read_as_of(CHAMPION_JOB, "champion_weeks", schemas.ROUTED_CHAMPION_WEEKS).filter("target IS NOT NULL")


def weekly_champion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the champion job into a new store; return the stored, routed champion rows."""
    store = ReportStore(spark, store_root(spark, "champion"))
    run_champion_job(spark, tables_dir, store)
    return stored_champion_tables(store)


def backfill_champion_history(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Replay the champion job once per calendar week, from empty champion tables."""
    store = store or ReportStore(spark, store_root(spark, "champion-replay"))
    ctx = ReportContext(spark, tables_dir)
    for cutoff, newest in replay_schedule(ctx.tables):
        if newest is None:
            continue
        run_champion_job(
            spark, tables_dir, store, end=cutoff, window_end=newest, settings=ctx.settings, inherit=False
        )
    return stored_champion_tables(store)
