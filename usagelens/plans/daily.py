"""The daily usage report and its parts.

What did each company use on the latest day, and which catalogued events has
it never used? The job keeps the counts of all events per company, and adds only the
rows received since its last run. It reads the latest day's rows from the scan
(the day bound is pushed into Parquet), and writes five tables:

* ``daily``, ``top_event`` and ``p_values`` are appended under the report date;
  a rerun for that date replaces them;
* ``modules`` (the event catalogue) and ``non_click_event`` are replaced as one
  committed version dated by the run, and the catalogue is read from the
  version before that date, so a rerun never feeds on its own output.

Every query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the stored tables as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.functions import company_key
from usagelens.operators import cleanse as C
from usagelens.operators import usage as U
from usagelens.plans.context import ReportContext
from usagelens.settings import ReportSettings
from usagelens.sources.store import ReportStore, store_root
from usagelens.sources.tables import Tables

DAILY_JOB = "daily"
DAILY_TABLES = ("daily", "top_event", "p_values", "modules", "non_click_event")


def scan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report columns of the raw log, checked against the declared schema."""
    return Tables(spark, tables_dir).activity()


def cleanse_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared cleansing of all three reports over the whole log."""
    return ReportContext(spark, tables_dir).cleansed()


def extract_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company key of every distinct user id of the raw log."""
    users = Tables(spark, tables_dir).activity().select("userId").filter(F.col("userId").isNotNull()).distinct()
    return users.select("userId", company_key(F.col("userId")).alias("company"))


def latest_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows of the most recent day; a missing property shows as the default text."""
    return ReportContext(spark, tables_dir).latest_rows


def top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day event counts per company, every pair (no limit)."""
    return U.top_events(ReportContext(spark, tables_dir).latest_rows)


def ranked_top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day event counts ranked within each company, most frequent first."""
    return U.ranked_top_events(top_events(spark, tables_dir))


def company_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log event counts per company."""
    return U.company_event_counts(ReportContext(spark, tables_dir).cleansed())


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log counts per event name, rows without a company included."""
    ctx = ReportContext(spark, tables_dir)
    return U.event_totals(U.event_counts(ctx.cleansed()))


def property_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day counts of cleaned property values per company."""
    return U.property_value_counts(ReportContext(spark, tables_dir).latest_rows)


def clean_property_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned form of every distinct property value of the raw log."""
    return U.clean_property_values(Tables(spark, tables_dir).activity())


def update_event_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalogue extended with every observed event name."""
    ctx = ReportContext(spark, tables_dir)
    return U.update_event_catalog(U.event_counts(ctx.cleansed()), ctx.stored_catalog)


def unused_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, every catalogued event it has never fired."""
    ctx = ReportContext(spark, tables_dir)
    return U.unused_events(ctx.company_event_counts, ctx.catalog)


def company_usage_drilldown(spark: SparkSession, tables_dir: str, company: str) -> DataFrame:
    """One company's count of every catalogued event, zero for never used."""
    ctx = ReportContext(spark, tables_dir)
    return U.company_usage(ctx.company_event_counts, ctx.catalog, company)


def event_first_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each company first and last fired each event, and on how many days."""
    return U.event_first_use(ReportContext(spark, tables_dir).cleansed())


# ---- the job ------------------------------------------------------------------


def daily_outputs(ctx: ReportContext) -> dict[str, DataFrame]:
    """The five daily tables, as lazy frames."""
    latest = ctx.latest_rows
    daily = latest.select(
        "username",
        "timestamp",
        F.col("day").alias("originalTimestamp"),
        "events",
        "properties_value",
        "label",
        F.col("company").alias("group"),
    )
    return {
        "daily": daily,
        "top_event": U.top_events(latest),
        "p_values": U.property_value_counts(latest),
        "modules": ctx.catalog,
        "non_click_event": U.unused_events(ctx.company_event_counts, ctx.catalog),
    }


def prior_catalog(store: ReportStore, tables: Tables, report_date: str) -> DataFrame:
    """The catalogue as the last run before ``report_date`` left it, else the stored table."""
    version = store.latest_run(DAILY_JOB, before=report_date)
    if version is None:
        return tables.module_catalog()
    return store.read_version(DAILY_JOB, "modules", version, schemas.EVENT_CATALOG)


def counting_rules(settings: ReportSettings, clean: bool) -> str:
    """What decides how rows are counted: some settings, and whether the log is free of redeliveries.

    Counts made by other rules can't be extended.
    """
    return repr((settings.deny_exact, settings.deny_pattern, settings.event_default, clean))


def extend_event_counts(ctx: ReportContext, store: ReportStore) -> dict[str, DataFrame]:
    """Bring the stored event counts up to date, and let ``ctx`` use them; returns what to store for the next run.

    Stored are the counts of all rows received before the newest day of receipt, which is
    still filling. A run reads the rows received since then and adds them. Without stored
    counts, or after a change of the rules, it counts the whole log.
    """
    rules, version = counting_rules(ctx.settings, ctx.tables.has_other_activity), store.latest_run(DAILY_JOB)
    counted = store.read_version(DAILY_JOB, "counted", version, schemas.COUNTED).first() if version else None
    since = counted.received_before if counted and counted.rules == rules else None
    known = store.read_version(DAILY_JOB, "event_counts", version, schemas.EVENT_COUNTS) if since else store.empty(schemas.EVENT_COUNTS)

    raw = ctx.tables.activity(received_from=since, extra=("receivedAt",))
    newest = raw.agg(F.max("receivedAt")).first()[0]
    before = dt.datetime.combine(newest.date(), dt.time()) if newest else since or dt.datetime.min
    closed = F.col("receivedAt") < F.lit(before)
    added = ctx.keep(
        C.cleanse(raw, ctx.settings, keep=("receivedAt",))
        .groupBy("company", "events", closed.alias("closed"))
        .agg(F.count(F.lit(1)).alias("total"), U.last_day())
    )
    known = ctx.keep(U.summed_counts(known.unionByName(added.filter("closed").drop("closed"))))
    ctx.use_event_counts(U.summed_counts(known.unionByName(added.filter("NOT closed").drop("closed"))))
    return {"event_counts": known, "counted": ctx.spark.createDataFrame([(before, rules)], schemas.COUNTED)}


def run_daily_job(
    spark: SparkSession, tables_dir: str, store: ReportStore, *, only=None, activity: str | None = None
) -> str | None:
    """Build and store the daily tables; returns the report date.

    ``only`` names a subset of the five tables to write (the replaced ones are
    committed only when both are written), for resuming a partial run.
    ``activity`` is the path of another activity log to read.
    """
    ctx = ReportContext(spark, tables_dir, activity=activity, cache=True)
    counts = extend_event_counts(ctx, store)
    report_date = ctx.latest_day
    if report_date is None:
        ctx.release()
        return None
    ctx.use_catalog(prior_catalog(store, ctx.tables, report_date))
    outputs = daily_outputs(ctx)
    wanted = set(DAILY_TABLES if only is None else only)
    try:
        for name in ("daily", "top_event", "p_values"):
            if name in wanted:
                store.write_dated(name, outputs[name], report_date)
        replaced = {n: outputs[n] for n in ("modules", "non_click_event") if n in wanted}
        if replaced:
            store.write_run(DAILY_JOB, report_date, replaced | counts, commit=len(replaced) == 2)
    finally:
        ctx.release()
    return report_date


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job into a new store; return the stored daily rows of the report date."""
    store = ReportStore(spark, store_root(spark, "daily"))
    report_date = run_daily_job(spark, tables_dir, store)
    return store.read_dated("daily", schemas.DAILY, report_date).drop("report_date")


def stored_top_events(spark: SparkSession, tables_dir: str, store: ReportStore) -> DataFrame:
    """Store the latest day's top events under their report date; return the stored table."""
    ctx = ReportContext(spark, tables_dir)
    report_date = ctx.latest_day
    if report_date is not None:
        store.write_dated("top_event", U.top_events(ctx.latest_rows), report_date)
    return store.read_dated("top_event", schemas.TOP_EVENTS).select(
        "report_date", "event_name", "total", "company"
    )


# ---- past days ------------------------------------------------------------------


def store_days(store: ReportStore, rows: DataFrame, dates: list[str]) -> None:
    """Store the three dated tables for ``dates``, from cleansed rows with their ``report_date``.

    The counts are made from the stored daily rows, so the log is read and cleansed once.
    """
    daily = rows.withColumnsRenamed({"day": "originalTimestamp", "company": "group"})
    store.write_dates("daily", daily.select("report_date", *schemas.DAILY.fieldNames()), dates)
    days = F.col("report_date").isin([dt.date.fromisoformat(day) for day in dates])
    stored = store.read_dated("daily", schemas.DAILY).filter(days).withColumnRenamed("group", "company")
    store.write_dates("top_event", U.top_events(stored, "report_date"), dates)
    store.write_dates("p_values", U.property_value_counts(stored, "report_date"), dates)


def dated_rows(ctx: ReportContext, start: dt.datetime | None = None, end: dt.datetime | None = None, keep=()) -> DataFrame:
    """Cleansed rows as the daily report shows them, each with the ``report_date`` that it belongs to."""
    rows = C.show_missing_properties(ctx.cleansed(start, end, keep=keep), ctx.settings)
    return rows.withColumn("report_date", F.to_date("timestamp"))


def _dates(rows: DataFrame) -> list[str]:
    """The distinct report dates, in order: one short string per day reaches the driver."""
    return sorted(row.report_date.isoformat() for row in rows.select("report_date").distinct().collect())


def backfill_daily_reports(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Make the daily report of every day in the log; returns the stored property counts of all of them.

    A day's tables only depend on its own rows, so one pass over the log writes
    each table for all days. The event counts, the catalogue and the unused events are then
    stored as the last day's run leaves them, and the next daily run goes on from there.
    """
    store = store or ReportStore(spark, store_root(spark, "daily-replay"))
    ctx = ReportContext(spark, tables_dir, cache=True)
    rows = dated_rows(ctx)
    if dates := _dates(rows):
        store_days(store, rows, dates)
        try:
            counts = extend_event_counts(ctx, store)
            ctx.use_catalog(prior_catalog(store, ctx.tables, dates[0]))
            unused = U.unused_events(ctx.company_event_counts, ctx.catalog)
            store.write_run(DAILY_JOB, dates[-1], {"modules": ctx.catalog, "non_click_event": unused} | counts)
        finally:
            ctx.release()
    return store.read_dated("p_values", schemas.PROPERTY_VALUES).select("report_date", "company", "p_value", "total")


def restate_late_days(
    spark: SparkSession, tables_dir: str, store: ReportStore | None = None, received_from: dt.datetime | None = None
) -> DataFrame:
    """Correct the daily tables of days for which rows arrived after midnight; returns the counts that changed.

    Each row has the count that the report of ``report_date`` gave and the full one. Only days
    with a late row are written again. ``received_from`` is when this last ran: then only days with
    late rows since then are looked at. Without a store, a new one first gets the reports as they were made.
    """
    ctx = ReportContext(spark, tables_dir)
    late = F.col("receivedAt") >= F.date_add("report_date", 1).cast("timestamp_ntz")
    if store is None:
        store = ReportStore(spark, store_root(spark, "restated"))
        in_time = dated_rows(ctx, keep=("receivedAt",)).filter(~late)
        if in_time_dates := _dates(in_time):
            store_days(store, in_time, in_time_dates)
    arrived = C.cleanse(ctx.tables.activity(received_from=received_from, extra=("receivedAt",)), ctx.settings, keep=("receivedAt",))
    dates = _dates(arrived.withColumn("report_date", F.to_date("timestamp")).filter(late))
    first, last = (C.day_bounds(dates[0])[0], C.day_bounds(dates[-1])[1]) if dates else (dt.datetime.max, None)
    rows = dated_rows(ctx, first, last, keep=("receivedAt",)).filter(F.col("report_date").isin([dt.date.fromisoformat(day) for day in dates]))
    if dates:
        store_days(store, rows, dates)
    missed = (
        rows.filter(late)
        .filter(F.col("company").isNotNull())
        .groupBy("report_date", "company", F.col("events").alias("event_name"))
        .agg(F.count(F.lit(1)).alias("missed"))
    )
    full = store.read_dated("top_event", schemas.TOP_EVENTS)
    return missed.join(full, ["report_date", "company", "event_name"]).select(
        "report_date", "company", "event_name", (F.col("total") - F.col("missed")).alias("reported_total"), "total"
    )


def suggest_unused_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event that a company has never used, scored by how many companies with the same habits use it."""
    ctx = ReportContext(spark, tables_dir)
    return U.suggested_events(ctx.company_event_counts, ctx.catalog)
