"""Schema-checked reads of the stored tables.

Every reader declares the columns it needs, checks them against the file
schema before any job runs, and selects only those columns so the Parquet scan
reads nothing else. Instants (``TIMESTAMP``) become their UTC wall clock
(``TIMESTAMP_NTZ``); time bounds are applied to the stored column with
instant literals first, so they are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens import schemas
from usagelens.functions import utc_wall_clock

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


class SchemaError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, _TIMESTAMPS):
        return isinstance(found, _TIMESTAMPS)
    return type(found) is type(declared)


def check_schema(found: T.StructType, declared: T.StructType, table: str, columns=None) -> None:
    """Raise :class:`SchemaError` naming the first missing or mistyped column."""
    present = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if columns is not None and field.name not in columns:
            continue
        if field.name not in present:
            raise SchemaError(f"{table}: column {field.name!r} is missing")
        if not _compatible(present[field.name], field.dataType):
            raise SchemaError(
                f"{table}: column {field.name!r} has type {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def _session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def _conform(df: DataFrame, declared: T.StructType, zone: str, columns) -> DataFrame:
    found = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in declared.fields:
        if columns is not None and field.name not in columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, _TIMESTAMPS):
            if isinstance(found[field.name], T.TimestampType):
                c = utc_wall_clock(c, zone)
        elif not isinstance(found[field.name], type(field.dataType)):
            c = c.cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_table(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    *,
    table: str,
    columns=None,
    where: Column | None = None,
) -> DataFrame:
    """Read a Parquet table with a declared schema; ``where`` filters stored columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, table, columns)
    if where is not None:
        df = df.filter(where)
    return _conform(df, declared, _session_zone(spark), columns)


def instant_literal(spark: SparkSession, path: str, column: str, wall_clock: dt.datetime) -> Column:
    """A literal comparable with the stored column that means the given UTC wall clock.

    For a zoned column the literal is an instant with an explicit UTC offset, so
    the comparison stays on the stored column and reaches the Parquet reader.
    """
    text = wall_clock.strftime("%Y-%m-%d %H:%M:%S.%f")
    stored = spark.read.parquet(path).schema[column].dataType
    if isinstance(stored, T.TimestampType):
        return F.lit(text + "+00:00").cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


def time_bounds(
    spark: SparkSession,
    path: str,
    column: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> Column | None:
    """``start <= column < end`` on the stored column, either bound optional."""
    cond = None
    if start is not None:
        cond = F.col(column) >= instant_literal(spark, path, column, start)
    if end is not None:
        upper = F.col(column) < instant_literal(spark, path, column, end)
        cond = upper if cond is None else cond & upper
    return cond


def scan_activity(
    spark: SparkSession,
    path: str,
    *,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    received_from: dt.datetime | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The four report columns of the raw activity log, nothing filtered.

    ``start`` and ``end`` (UTC wall clock) bound ``originalTimestamp`` and are
    pushed into the scan, as is ``received_from`` for ``receivedAt``; ``extra`` adds
    further raw columns. Of a log stored by ``event_date``, only the folders in range are read.
    """
    bounds = [
        time_bounds(spark, path, "originalTimestamp", start, end),
        time_bounds(spark, path, "receivedAt", received_from),
        _date_bounds(spark, path, start, end),
    ]
    given = [bound for bound in bounds if bound is not None]
    columns = set(schemas.ACTIVITY_COLUMNS) | set(extra)
    return read_table(
        spark,
        path,
        schemas.ACTIVITY_RAW,
        table="activity_raw",
        columns=columns,
        where=reduce(and_, given) if given else None,
    )


def _date_bounds(spark: SparkSession, path: str, start: dt.datetime | None, end: dt.datetime | None) -> Column | None:
    """The dates that a time range touches, for a log stored in one folder per ``event_date``."""
    if (start is None and end is None) or "event_date" not in spark.read.parquet(path).columns:
        return None
    first, last = start or dt.datetime.min, end or dt.datetime.max
    return F.col("event_date").between(F.lit(first.date()), F.lit(last.date()))


def read_activity_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every column of the raw activity log, checked against its declared schema."""
    return read_table(spark, path, schemas.ACTIVITY_RAW, table="activity_raw")


def newest_event_time(
    spark: SparkSession,
    path: str,
    end: dt.datetime | None = None,
    at_least: dt.datetime | None = None,
) -> dt.datetime | None:
    """Greatest ``originalTimestamp`` of the raw log (before ``end``), as UTC wall clock.

    One scalar comes back to the driver so that later filters can use it as a
    literal and prune the scan. ``at_least`` is a hint, such as the date of the
    previous run: when some row is that recent, the greatest timestamp is among
    those rows, so only they are read (the bound reaches the Parquet reader and
    skips older row groups and partitions); otherwise the whole column is read.
    """

    def newest(start):
        raw = read_table(
            spark,
            path,
            schemas.ACTIVITY_RAW,
            table="activity_raw",
            columns={"originalTimestamp"},
            where=time_bounds(spark, path, "originalTimestamp", start, end),
        )
        return raw.agg(F.max("originalTimestamp")).first()[0]

    if at_least is not None and (end is None or at_least < end):
        found = newest(at_least)
        if found is not None:
            return found
    return newest(None)


class Tables:
    """The stored tables of one deployment, found in one folder.

    ``activity`` is the path of another activity log to read, such as a clean one.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, activity: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._activity = activity

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    @property
    def has_other_activity(self) -> bool:
        return self._activity is not None

    @property
    def activity_path(self) -> str:
        return self._activity or self.path("activity_raw")

    def activity(self, **kwargs) -> DataFrame:
        return scan_activity(self.spark, self.activity_path, **kwargs)

    def activity_raw(self) -> DataFrame:
        return read_activity_raw(self.spark, self.activity_path)

    def _read(self, name: str, declared: T.StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), declared, table=name)

    def user_week_history(self) -> DataFrame:
        return self._read("user_week_history", schemas.USER_WEEKS)

    def tier_week_history(self) -> DataFrame:
        return self._read("tier_week_history", schemas.TIER_WEEKS)

    def champion_week_history(self) -> DataFrame:
        return self._read("champion_week_history", schemas.CHAMPION_WEEKS)

    def module_catalog(self) -> DataFrame:
        """The stored event catalogue as ``event_name``; older copies call it ``module``."""
        df = self.spark.read.parquet(self.path("module_catalog"))
        name = "event_name" if "event_name" in df.columns else "module"
        check_schema(df.schema, T.StructType([T.StructField(name, T.StringType())]), "module_catalog")
        return df.select(F.col(name).alias("event_name"))

    def report_settings(self) -> DataFrame:
        return self._read("report_settings", schemas.REPORT_SETTINGS)

    def override_rules(self) -> DataFrame:
        return self._read("override_rules", schemas.OVERRIDE_RULES)

    def champion_routes(self) -> DataFrame:
        return self._read("champion_routes", schemas.CHAMPION_ROUTES)
