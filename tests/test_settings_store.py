"""Settings validation and the versioned report store."""

from __future__ import annotations

import pytest
from fixtures import SETTING_ROWS, settings_table

from usagelens import schemas
from usagelens.settings import SettingsError, load_settings, setting_validity
from usagelens.sources.store import ReportStore


def test_settings_load(spark):
    s = load_settings(settings_table(spark))
    assert s.tier_bounds == (2, 6, 12) and s.trailing_days == 6 and s.interest_threshold == 9


@pytest.mark.parametrize(
    "name, value",
    [("deny_pattern", "(unclosed"), ("tier_bounds", "6,2,12"), ("tier_bounds", "2,6"), ("trailing_days", "-1")],
)
def test_invalid_settings_stop_the_job(spark, name, value):
    rows = [(i, n, value if n == name else v) for i, n, v in SETTING_ROWS]
    with pytest.raises(SettingsError, match=name):
        load_settings(settings_table(spark, rows))
    with pytest.raises(SettingsError, match=name):
        setting_validity(spark, settings_table(spark, rows))


def test_missing_setting_is_named(spark):
    rows = [r for r in SETTING_ROWS if r[1] != "champion_pattern"]
    with pytest.raises(SettingsError, match="champion_pattern"):
        load_settings(settings_table(spark, rows))


def test_validity_flags(spark):
    rows = SETTING_ROWS + [(11, "note", "anything")]
    flags = {r["name"]: r["valid"] for r in setting_validity(spark, settings_table(spark, rows)).collect()}
    assert all(flags.values()) and len(flags) == 11


def test_versions_become_visible_at_commit(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    one = spark.createDataFrame([("a", "x")], "company string, username string")
    two = spark.createDataFrame([("b", "y")], "company string, username string")
    schema = one.schema
    assert store.read_as_of("job", "t", schema).count() == 0
    store.write_run("job", "2024-01-07", {"t": one})
    store.write_run("job", "2024-01-14", {"t": two}, commit=False)
    # The uncommitted run is never read.
    assert [r["company"] for r in store.read_as_of("job", "t", schema).collect()] == ["a"]
    assert store.latest_run("job", before="2024-01-07") is None
    store.write_run("job", "2024-01-14", {"t": two})
    assert [r["company"] for r in store.read_as_of("job", "t", schema).collect()] == ["b"]
    assert [r["company"] for r in store.read_as_of("job", "t", schema, before="2024-01-14").collect()] == ["a"]
    assert [r["company"] for r in store.read_as_of("job", "t", schema, on_or_before="2024-01-10").collect()] == ["a"]


def test_dated_rewrite_replaces_that_date_only(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    day1 = spark.createDataFrame([("Signin", 2, "acme")], schemas.TOP_EVENTS)
    day2 = spark.createDataFrame([("Report", 1, "acme")], schemas.TOP_EVENTS)
    store.write_dated("top_event", day1, "2024-01-01")
    store.write_dated("top_event", day2, "2024-01-02")
    store.write_dated("top_event", day2, "2024-01-02")
    got = sorted((str(r["report_date"]), r["event_name"]) for r in store.read_dated("top_event", schemas.TOP_EVENTS).collect())
    assert got == [("2024-01-01", "Signin"), ("2024-01-02", "Report")]


def test_newest_event_time_with_a_hint(spark, tmp_path):
    import datetime as dt

    from fixtures import raw_table

    from usagelens.sources.tables import newest_event_time

    path = str(tmp_path / "activity_raw.parquet")
    rows = [("a@x.example", dt.datetime(2024, 1, d, 9), "Signin", None) for d in (1, 5, 9)]
    raw_table(spark, rows).coalesce(1).write.parquet(path)
    newest = dt.datetime(2024, 1, 9, 9)
    assert newest_event_time(spark, path) == newest
    assert newest_event_time(spark, path, at_least=dt.datetime(2024, 1, 8)) == newest
    # A hint newer than every row falls back to the whole log.
    assert newest_event_time(spark, path, at_least=dt.datetime(2024, 2, 1)) == newest
    assert newest_event_time(spark, path, end=dt.datetime(2024, 1, 6), at_least=dt.datetime(2024, 1, 8)) == dt.datetime(2024, 1, 5, 9)
