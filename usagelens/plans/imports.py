"""Activity from other systems: catalogue tables and exports with column names of their own.

The result has the columns and types that the reports read. Written as Parquet, it can take the
place of the raw log in every job that accepts an ``activity`` path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens import schemas
from usagelens.functions import utc_wall_clock
from usagelens.operators.cleanse import normalize_columns, source_names
from usagelens.sources.tables import SchemaError

#: A time of day followed by an offset or the name of a zone.
_HAS_ZONE = r"[T ][0-9:.]+ *[-+A-Za-z]"


def _wall_clock(column: Column, kind: T.DataType, zone: str) -> Column:
    if isinstance(kind, T.TimestampNTZType):
        return column
    if isinstance(kind, T.TimestampType):
        return utc_wall_clock(column, zone)
    if isinstance(kind, T.StringType):
        return F.when(column.rlike(_HAS_ZONE), utc_wall_clock(column.try_cast("timestamp"), zone)).otherwise(
            column.try_cast("timestamp_ntz")
        )
    raise SchemaError(f"a column of type {kind.simpleString()} can't be read as time")


def _json_lines(spark: SparkSession, path: str, options: dict[str, str], names: list[str]) -> DataFrame:
    """The named fields of line-separated JSON as text.

    JSON has no stored schema, and Spark would read every file to find one. Instead, the first
    line with each field is looked for, which reads everything only if there is none.
    """
    lines = spark.read.options(**options).text(path)
    if not lines.isEmpty():
        for name in names:
            if lines.filter(F.array_contains(F.json_object_keys("value"), name)).isEmpty():
                raise SchemaError(f"{path}: column {name!r} is missing")
    declared = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return spark.read.schema(declared).options(**options).json(path)


def import_activity(
    spark: SparkSession,
    source: str,
    mapping: dict[str, str] | None = None,
    *,
    format: str | None = None,
    options: dict[str, str] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """All rows of a catalogue table, or of files of a ``format`` that Spark reads, as report activity.

    ``mapping`` maps the source's column names to those of the raw log; unmapped columns keep
    their names. ``extra`` adds columns of the raw log, such as ``receivedAt``, which the daily job
    needs. A source that lacks a column stops the import before any row is loaded, with an error
    that names it. ``options`` are Spark's for the format, such as ``{"header": "true"}`` for CSV.

    Times become their UTC wall clock. A time given as text is in UTC unless it names an offset or a
    zone; a text that is no time becomes null, which the reports treat as a missing time.
    """
    columns = tuple(f.name for f in schemas.ACTIVITY_RAW if f.name in (*schemas.ACTIVITY_COLUMNS, *extra))
    names = list(source_names(mapping, columns).values())
    if format is None:
        rows = spark.table(source)
    elif format.lower() == "json":
        rows = _json_lines(spark, source, options or {}, names)
    else:
        rows = spark.read.format(format).options(**(options or {})).load(source)
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise SchemaError(f"{source}: column {missing[0]!r} is missing")
    activity, zone = normalize_columns(rows, mapping, columns), spark.conf.get("spark.sql.session.timeZone")
    return activity.select(
        *[
            (
                _wall_clock(F.col(name), activity.schema[name].dataType, zone)
                if isinstance(schemas.ACTIVITY_RAW[name].dataType, T.TimestampType)
                else F.col(name).cast("string")
            ).alias(name)
            for name in columns
        ]
    )
