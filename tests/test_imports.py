"""Importing activity from tables and exports with other column names. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from fixtures import SMALL_LOG, catalog_table, raw_frame, raw_table, settings_table

from usagelens import schemas
from usagelens.plans import weekly
from usagelens.plans.imports import import_activity
from usagelens.sources.store import ReportStore
from usagelens.sources.tables import SchemaError

MAPPING = {"userID": "userId", "event_name": "event"}
MOMENT = dt.datetime(2024, 3, 31, 1, 30, 0, 123456)
ODD_ROWS = [
    ("ann@acme.example", MOMENT, "Signin", " x\r\ny z "),
    ("ann@acme.example", MOMENT, "Signin", " x\r\ny z "),
    ("", MOMENT, " ", ""),
    (None, None, None, None),
    ("É é", dt.datetime(2024, 10, 27, 0, 30), "ยืนยัน", "null"),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def renamed(df):
    return df.withColumnsRenamed({column: name for name, column in MAPPING.items()})


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_every_source_gives_the_same_rows(spark, tmp_path, zone):
    table = f"activity_{uuid.uuid4().hex}"
    rows = renamed(raw_frame(spark, ODD_ROWS)).selectExpr("'more' AS more", "*")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        instants = rows.withColumn("originalTimestamp", rows.originalTimestamp.cast("timestamp"))
        instants.write.option("path", str(tmp_path / "table")).saveAsTable(table)
        instants.write.orc(str(tmp_path / "orc"))
        instants.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "json"))
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = [
            import_activity(spark, table, MAPPING),
            import_activity(spark, str(tmp_path / "orc"), MAPPING, format="orc"),
            import_activity(spark, str(tmp_path / "json"), MAPPING, format="json"),
        ]
        for df in found:
            assert df.schema.simpleString() == "struct<userId:string,originalTimestamp:timestamp_ntz,event:string,properties_value:string>"
            assert rows_of(df) == sorted(ODD_ROWS, key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_times_as_text(spark, tmp_path):
    texts = {
        "2024-03-31T03:30:00.123456+02:00": MOMENT,
        "2024-03-31 01:30:00.123456": MOMENT,
        "2024-03-31T01:30:00.123456Z": MOMENT,
        "2024-03-31": dt.datetime(2024, 3, 31),
        "soon": None,
    }
    (tmp_path / "rows.csv").write_text("userId,originalTimestamp,event,properties_value\n" + "".join(f"{i},{t},e,p\n" for i, t in enumerate(texts)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        found = import_activity(spark, str(tmp_path / "rows.csv"), format="csv", options={"header": "true"}).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {int(r.userId): r.originalTimestamp for r in found} == dict(enumerate(texts.values()))


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "rows.json").write_text(json.dumps({"userID": "a", "originalTimestamp": None, "event": "e"}) + "\n")
    with pytest.raises(SchemaError, match="event_name"):
        import_activity(spark, str(tmp_path / "rows.json"), MAPPING, format="json")
    raw_frame(spark).drop("event").write.parquet(str(tmp_path / "rows.parquet"))
    with pytest.raises(SchemaError, match="'event'"):
        import_activity(spark, str(tmp_path / "rows.parquet"), format="parquet")
    with pytest.raises(ValueError, match="user"):
        import_activity(spark, str(tmp_path / "rows.parquet"), {"userId": "user"}, format="parquet")
    (tmp_path / "empty.json").write_text("")
    assert import_activity(spark, str(tmp_path / "empty.json"), MAPPING, format="json").count() == 0


def test_a_report_runs_on_imported_activity(spark, tmp_path, tables_dir):
    folder = tables_dir(
        spark,
        {
            "activity_raw": raw_table(spark),
            "report_settings": settings_table(spark),
            "module_catalog": catalog_table(spark),
            "user_week_history": spark.createDataFrame([], schemas.USER_WEEKS),
            "tier_week_history": spark.createDataFrame([], schemas.TIER_WEEKS),
        },
    )
    renamed(raw_frame(spark, SMALL_LOG)).write.parquet(str(tmp_path / "export"))
    imported = str(tmp_path / "imported")
    import_activity(spark, str(tmp_path / "export"), MAPPING, format="parquet").write.parquet(imported)
    store = ReportStore(spark, str(tmp_path / "store"))
    weekly.run_weekly_company_job(spark, folder, store, activity=imported)
    found = rows_of(weekly.stored_user_weeks(store))
    assert found and found == rows_of(weekly.weekly_company_report(spark, folder))
