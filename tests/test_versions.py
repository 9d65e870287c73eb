"""Retiring old versions of report tables and erasing a user from all of them. All rows are made up."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from fixtures import SMALL_LOG, catalog_table, raw_table, settings_table, ts

from usagelens import schemas
from usagelens.plans import daily, ingest, privacy, weekly
from usagelens.sources.store import ReportStore

JOB, TABLE = "weekly_company", "user_weeks"


def weeks(spark, *numbers):
    return spark.createDataFrame([("acme", "ann", 1, 0, 2, 1, 1, n) for n in numbers], schemas.USER_WEEKS)


def read(store, **bounds):
    return sorted(r.week for r in store.read_as_of(JOB, TABLE, schemas.USER_WEEKS, **bounds).collect())


@pytest.fixture
def store(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    store.write_run(JOB, "2024-01-01", {TABLE: weeks(spark, 1)})
    store.write_run(JOB, "2024-01-08", {TABLE: weeks(spark, 1, 9)})
    store.write_run(JOB, "2024-01-08", {TABLE: weeks(spark, 1, 2)})
    store.write_run(JOB, "2024-01-15", {TABLE: weeks(spark, 1, 2, 3)})
    store.write_run(JOB, "2024-01-22", {TABLE: weeks(spark, 7)}, commit=False)
    return store


def test_the_newest_complete_versions_stay(store):
    assert len(store.stored_versions(JOB)) == 5
    assert sorted(store.version_rows(JOB, TABLE).values()) == [1, 2, 2, 3]
    assert store.expire(JOB, keep=2) == []
    assert sorted(run for run, _ in store.stored_versions(JOB)) == ["2024-01-08", "2024-01-15"]
    assert read(store) == [1, 2, 3] and read(store, before="2024-01-15") == [1, 2]
    # A run must not take a retired version for none at all.
    with pytest.raises(LookupError, match="retired"):
        store.latest_run(JOB, before="2024-01-08")
    assert store.latest_run(JOB, before="2024-01-01") is None
    before = store.stored_versions(JOB)
    assert store.expire(JOB, keep=2) == [] and store.stored_versions(JOB) == before
    store.expire(JOB)
    assert len(store.stored_versions(JOB)) == 1 and read(store) == [1, 2, 3]


def test_folders_of_other_runs_are_listed_not_deleted(spark, store):
    later = ReportStore(spark, store.root)
    later.write_run(JOB, "2024-01-29", {TABLE: weeks(spark, 4)})
    left = later.expire(JOB)
    assert len(left) == 5 and all(os.path.isdir(path) for path in left)
    assert read(later) == [4] and [r.run for r in later.runs(JOB).collect()] == ["2024-01-29"]


def test_nothing_to_retire(spark, tmp_path, store):
    assert ReportStore(spark, str(tmp_path / "none")).expire(JOB) == []
    with pytest.raises(ValueError):
        store.expire(JOB, keep=0)


def history(spark, *rows):
    return spark.createDataFrame(rows, schemas.USER_WEEKS)


HISTORY = [
    ("acme", "ann@acme.example", 1, 0, 2, 2, 1, 1),
    ("acme", "bob@acme.example", 1, 0, 2, 2, 1, 1),
    ("acme", " Ann@ACME.example ", 3, 1, 9, 2, 1, 2),
    ("acme", "ann@acme.example", 3, 1, 9, 3, 2, 2),
    ("acme", None, 0, 0, 0, 2, 1, 3),
    ("cove", "0", 0, 0, 0, 1, 1, 1),
]
ERASED = [HISTORY[1], ("acme", "0", 0, 0, 0, 3, 2, 2), *HISTORY[4:]]


def test_a_week_without_its_only_user_stays(spark):
    once = privacy.erase_user_weeks(history(spark, *HISTORY), "ANN@acme.example")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(ERASED, key=repr)
    for user in ("ann@acme.example", "nobody"):
        assert sorted(map(tuple, privacy.erase_user_weeks(once, user).collect()), key=repr) == sorted(ERASED, key=repr)


def test_no_stored_table_keeps_an_erased_user(spark, tmp_path, tables_dir):
    log = [*SMALL_LOG, (" ANN@acme.example", ts("2021-06-22 10:00:00"), "Signin", None), ("ann@acme.example", None, "Signin", None)]
    folder = tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark, log),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": history(spark, *HISTORY),
            "tier_week_history": spark.createDataFrame([("acme", 1, 2, 0, 4, 2, 1)], schemas.TIER_WEEKS),
        },
    )
    store = ReportStore(spark, str(tmp_path / "store"))
    ingest.run_ingest(spark, folder, store, "2021-06-23")
    daily.run_daily_job(spark, folder, store)
    for _ in range(2):
        weekly.run_weekly_company_job(spark, folder, store)
    tiers = sorted(map(tuple, weekly.stored_tier_weeks(store).collect()))
    others = store.read_dated("daily", schemas.DAILY).filter("username NOT ILIKE '%ann@acme%'").count()
    for _ in range(2):
        assert privacy.run_erasure(spark, folder, store, "ann@acme.example") == []
        kept = spark.read.parquet(store.version_path(privacy.LOG_JOB, "activity", store.latest_run(privacy.LOG_JOB)))
        assert kept.count() == len(log) - 5 and kept.filter("userId IS NULL").count() == 1
        assert sorted(map(tuple, weekly.stored_tier_weeks(store).collect())) == tiers
        assert store.read_dated("daily", schemas.DAILY).count() == others > 0
        files = [str(path) for path in (tmp_path / "store").rglob("*.parquet")]
        held = [path for path in files if any("ann@acme" in str(value).lower() for row in pq.ParquetFile(path).read().to_pylist() for value in row.values())]
        assert held == []


def test_a_new_store_starts_with_the_erased_history(spark, tables_dir):
    folder = tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark),
            "user_week_history": history(spark, *HISTORY),
            "tier_week_history": spark.createDataFrame([], schemas.TIER_WEEKS),
        },
    )
    found = privacy.erase_user(spark, folder, user="ann@acme.example")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(ERASED, key=repr)
