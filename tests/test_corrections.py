"""Wall clocks outside UTC, reruns without rows, settings that Spark rejects, and large companies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.columns import utc_wall_clock
from usagelens.operators import weeks
from usagelens.settings import is_valid_setting
from usagelens.sources.store import ReportStore


def test_wall_clock_in_the_hour_when_summer_time_ends(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.createDataFrame([(s,) for s in (1636263000, 1636266600, 1636270200)], "s long")
        found = instants.select(utc_wall_clock(F.timestamp_seconds("s"), "America/New_York").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.t for r in found] == [dt.datetime(2021, 11, 7, hour, 30) for hour in (5, 6, 7)]


def test_a_rerun_without_rows_replaces_the_date(spark, tmp_path):
    store, schema = ReportStore(spark, str(tmp_path)), T.StructType.fromDDL("company string, total long")
    for date in ("2026-01-05", "2026-01-06"):
        store.write_dated("counts", spark.createDataFrame([("a", 1)], schema), date)
    store.write_dated("counts", spark.createDataFrame([], schema), "2026-01-05")
    assert [str(r.report_date) for r in store.read_dated("counts", schema).collect()] == ["2026-01-06"]


@pytest.mark.parametrize(
    ("name", "value", "valid"),
    [
        ("deny_pattern", "(?P<x>a)", False),
        ("deny_pattern", "[a", False),
        ("deny_pattern", r"\p{L}++@staff", True),
        ("tier_bounds", "--5,6,12", False),
        ("tier_bounds", "-5, 6, 12", True),
        ("tier_bounds", "2,2,3", False),
    ],
)
def test_settings_are_checked_as_spark_reads_them(spark, name, value, valid):
    assert is_valid_setting(name, value) is valid


def test_a_large_company_is_dealt_over_many_groups(spark):
    rows = spark.range(1600).selectExpr("'big' AS company", "concat('u', id) AS username", "date'2026-01-05' AS date")
    bounds = spark.createDataFrame([("big", dt.date(2026, 1, 5), 1)], "company string, anchor date, last_week long")
    groups = [r["count"] for r in weeks.with_bounds(rows, bounds, "username").groupBy("company", "salt").count().collect()]
    assert sum(groups) == 1600 and len(groups) == weeks.SALTS and max(groups) < 200
