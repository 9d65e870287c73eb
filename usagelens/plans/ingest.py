"""Loading delivered tracking calls into a clean activity table.

The collector can deliver a call more than once; every delivery repeats the
call's ``message_id``. Ingestion keeps the first delivery of each call (one
hash aggregate keyed by ``message_id``, which has no hot keys), sets aside
rows without an event time in a quarantine table, and stores both as one
committed version, so a rerun on the same input yields the same table. The clean
table has one folder per date, and the report jobs can read it in place of the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators.deliveries import first_deliveries
from usagelens.plans import champion, daily, weekly
from usagelens.sources.store import SEED_RUN, ReportStore, store_root
from usagelens.sources.tables import Tables

INGEST_JOB = "ingest"


def quarantined(raw: DataFrame) -> DataFrame:
    """Deliveries without an event time, all columns kept."""
    return raw.filter(F.col("originalTimestamp").isNull())


def run_ingest(spark: SparkSession, tables_dir: str, store: ReportStore, run: str) -> None:
    """Validate, deduplicate and store the raw log with its quarantine table."""
    raw = Tables(spark, tables_dir).activity_raw()
    clean = first_deliveries(raw.filter(F.col("originalTimestamp").isNotNull()))
    by_date = clean.withColumn("event_date", F.to_date("originalTimestamp")).hint("rebalance", "event_date")
    store.write_run(
        INGEST_JOB, run, {"activity": by_date, "quarantine": quarantined(raw)}, partition_by={"activity": "event_date"}
    )


def newest_receipt(spark: SparkSession, tables_dir: str) -> str:
    """The date of the newest delivery, which names an ingestion run."""
    newest = Tables(spark, tables_dir).activity(extra=("receivedAt",)).agg(F.max("receivedAt")).first()[0]
    return newest.date().isoformat() if newest is not None else SEED_RUN


def ingest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into a new store; return the stored clean activity table."""
    store = ReportStore(spark, store_root(spark, "ingest"))
    run_ingest(spark, tables_dir, store, newest_receipt(spark, tables_dir))
    return store.read_as_of(INGEST_JOB, "activity", schemas.ACTIVITY_RAW_CLEAN)


def run_all_reports(spark: SparkSession, tables_dir: str, store: ReportStore) -> None:
    """Ingest what was delivered, then run the daily, weekly and champion jobs on the clean activity.

    A call that was delivered twice counts once in all of them. Every job commits its own
    version, so a run that stopped can simply be started again.
    """
    run_ingest(spark, tables_dir, store, newest_receipt(spark, tables_dir))
    clean = store.version_path(INGEST_JOB, "activity", store.latest_run(INGEST_JOB))
    daily.run_daily_job(spark, tables_dir, store, activity=clean)
    weekly.run_weekly_company_job(spark, tables_dir, store, activity=clean)
    champion.run_champion_job(spark, tables_dir, store, activity=clean)


def ingest_and_report(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Run ingestion and all reports (:func:`run_all_reports`); returns the new user-week history."""
    store = store or ReportStore(spark, store_root(spark, "scheduled"))
    run_all_reports(spark, tables_dir, store)
    return weekly.stored_user_weeks(store)
