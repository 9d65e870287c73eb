"""How people use the product: visits, conversion, and usage before sign-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import behaviour as B
from usagelens.operators import cleanse as C
from usagelens.operators.deliveries import first_deliveries
from usagelens.plans.context import ReportContext
from usagelens.sources.tables import Tables


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of every user, with its first and last moment and number of events."""
    return B.user_sessions(ReportContext(spark, tables_dir).cleansed())


def signin_to_confirm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and day, the share of signed-in users who went on to confirm something."""
    ctx = ReportContext(spark, tables_dir)
    return B.signin_to_confirm(C.with_company(ctx.cleansed()), ctx.settings)


def next_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users do next after each event of a visit, each tracking call counted once."""
    ctx = ReportContext(spark, tables_dir)
    calls = first_deliveries(ctx.tables.activity_raw().filter(F.col("originalTimestamp").isNotNull()))
    return B.next_events(C.cleanse(calls, ctx.settings, keep=("message_id",)))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of each company on every day."""
    return B.rolling_active_users(C.with_company(ReportContext(spark, tables_dir).cleansed()))


def stitch_anonymous_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anonymous tracking call with the user who signed in on the same device."""
    raw = Tables(spark, tables_dir).activity_raw().filter(F.col("originalTimestamp").isNotNull())
    return B.stitch_anonymous(first_deliveries(raw).withColumnRenamed("originalTimestamp", "timestamp"))
