"""Scalar column expressions on edge inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from usagelens.functions import clean_property, company_key, quartile_score, size_tier


def test_company_key_edges(spark):
    # Made-up addresses covering case, sub-domains, dots, doubled '@', short and Thai domains.
    cases = {
        "x@Acme.example": "acme",
        "x@mail.acme.example": "mail",
        "x@.dot.example": ".dot",
        "x@@two.example": "two",
        "x@q": "q",
        "bo@ไทย.example": "ไทย",
        "guest": None,
        "x@my-co.example": "my",
        "n@กิ่ง.example": "ก",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r["u"]: r["c"] for r in df.select("u", company_key(F.col("u")).alias("c")).collect()}
    assert got == cases


def test_clean_property_edges(spark):
    cases = {"Form-12": "Form", "123": "", "๑๒฿": "๑๒฿", "café": "caf", "  ": "", "a1😀b": "ab"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["c"] for r in df.select("p", clean_property(F.col("p")).alias("c")).collect()}
    assert got == cases


def test_size_tier_bounds(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 2, 3, 6, 7, 12, 13, None]], "n long")
    got = [r["t"] for r in df.select(size_tier(F.col("n"), (2, 6, 12)).alias("t")).collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3, 4, None]


def test_quartile_score_ties_score_low(spark):
    df = spark.createDataFrame([(x,) for x in [0, 1, 2, 3, 4]], "x long")
    q = [F.lit(1.0), F.lit(2.0), F.lit(3.0)]
    got = [r["s"] for r in df.select(quartile_score(F.col("x"), *q).alias("s")).collect()]
    assert got == [1, 1, 2, 3, 4]


def test_display_orders(spark):
    from usagelens.operators.presentation import sort_counts, sort_weeks

    weeks = spark.createDataFrame([("b", 10), ("a", 2), ("b", 9)], "company string, week long")
    assert [tuple(r) for r in sort_weeks(weeks).collect()] == [("a", 2), ("b", 9), ("b", 10)]
    counts = spark.createDataFrame(
        [("x", "Report", 1), ("x", "Help", 3), ("x", "Admin", 1)], "company string, event_name string, total long"
    )
    assert [r["event_name"] for r in sort_counts(counts).collect()] == ["Help", "Admin", "Report"]


def test_column_mapping_and_date_parts(spark):
    import datetime as dt

    import pytest

    from usagelens.operators.cleanse import add_date_parts, normalize_columns

    raw = spark.createDataFrame(
        [("ann@acme.example", dt.datetime(2021, 6, 22, 9), "Signin", None, "x")],
        "userID string, originalTimestamp timestamp_ntz, event string, properties_value string, extra string",
    )
    out = normalize_columns(raw, {"userID": "userId"})
    assert out.columns == ["userId", "originalTimestamp", "event", "properties_value"]
    with pytest.raises(ValueError, match="userId"):
        normalize_columns(raw)
    parts = add_date_parts(out, "originalTimestamp").first()
    assert (parts["day_of_month"], parts["month"], parts["year"]) == (22, 6, 2021)
