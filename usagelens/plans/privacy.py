"""Erasing one person from the activity log and from everything the jobs have stored.

A privacy request must reach old versions too, and later runs must be able to go on from them.
So every complete version is stored again without the person, and the old files are removed.
Totals of companies and events name nobody and stay as they are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.plans.ingest import INGEST_JOB
from usagelens.plans.weekly import WEEKLY_JOB, stored_user_weeks
from usagelens.sources.store import SEED_RUN, ReportStore, store_root
from usagelens.sources.tables import Tables

#: Versions of the raw log without erased people.
LOG_JOB = "activity_log"


def is_user(column: Column, user: str) -> Column:
    """True where a name is the user's, apart from spaces around it and the case of ASCII letters."""
    wanted = user.strip(" ").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.translate(F.trim(column), ascii_uppercase, ascii_lowercase) == F.lit(wanted), F.lit(False))


def erase_user_weeks(weeks: DataFrame, user: str) -> DataFrame:
    """User-week rows without a user. A week that only this user had keeps one row of zeros.

    That row has the name ``0``, as the rows of weeks without activity do, and the head count and
    tier of the erased rows. Weeks are found with one aggregate, so large companies need no join.
    """
    erased = is_user(F.col("username"), user)
    emptied = (
        weeks.groupBy("company", "week")
        .agg(F.every(erased).alias("emptied"), *[F.max(name).alias(name) for name in ("number_of_user", "group_size")])
        .filter("emptied")
        .select("company", "week", "number_of_user", "group_size", F.lit("0").alias("username"), *[F.lit(0).cast("long").alias(m) for m in schemas.METRICS])
    )
    return weeks.filter(~erased).unionByName(emptied)


def run_erasure(spark: SparkSession, tables_dir: str, store: ReportStore, user: str, *, activity: str | None = None) -> list[str]:
    """Erase a user from the activity log, ingested activity, user weeks and the daily rows.

    The log, or another one at the path ``activity``, is read where it is and stored again in the
    store; put that copy in its place, because this job never changes its inputs. A store without
    weekly versions starts with the inherited history. Returns the folders with the user's rows
    that earlier runs wrote (see :meth:`ReportStore.expire`): the request is met once they are
    removed. A second run changes nothing more.
    """
    tables = Tables(spark, tables_dir, activity)

    def others(rows: DataFrame) -> DataFrame:
        return rows.filter(~is_user(F.col("userId"), user))

    def by_date(rows: DataFrame) -> DataFrame:
        return others(rows).withColumn("event_date", F.to_date("originalTimestamp")).hint("rebalance", "event_date")

    def user_weeks(rows: DataFrame) -> DataFrame:
        return erase_user_weeks(rows, user)

    dated = {"activity": "event_date"}
    stored = {
        INGEST_JOB: {"activity": (schemas.ACTIVITY_RAW_CLEAN, by_date), "quarantine": (schemas.ACTIVITY_RAW_CLEAN, others)},
        WEEKLY_JOB: {"user_weeks": (schemas.USER_WEEKS, user_weeks), "tier_weeks": (schemas.TIER_WEEKS, lambda rows: rows)},
    }
    store.write_run(LOG_JOB, SEED_RUN, {"activity": by_date(tables.activity_raw())}, partition_by=dated)
    left = store.expire(LOG_JOB)
    if store.latest_run(WEEKLY_JOB) is None:
        store.seed(WEEKLY_JOB, {"user_weeks": user_weeks(tables.user_week_history()), "tier_weeks": tables.tier_week_history()})
        del stored[WEEKLY_JOB]
    for job, contents in stored.items():
        versions = [(row.run, row.attempt) for row in store.runs(job).collect()]
        for version in versions:
            changed = {name: change(store.read_version(job, name, version, schema)) for name, (schema, change) in contents.items()}
            store.write_run(job, version[0], changed, partition_by=dated)
        if versions:
            left += store.expire(job, keep=len(versions))
    return left + store.rewrite_dated("daily", schemas.DAILY, lambda rows: rows.filter(~is_user(F.col("username"), user)))


def erase_user(spark: SparkSession, tables_dir: str, *, user: str, store: ReportStore | None = None) -> DataFrame:
    """Erase a user (:func:`run_erasure`); returns the user-week history that is left."""
    store = store or ReportStore(spark, store_root(spark, "erasure"))
    run_erasure(spark, tables_dir, store, user)
    return stored_user_weeks(store)
