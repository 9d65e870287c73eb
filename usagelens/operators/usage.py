"""Which events each company uses, has used and has never used.

Everything here works on the result of one hash aggregate of the cleansed
log by ``(company, events)``, which is small (companies x events) no matter
how many rows the log has, and on the event catalogue, a small dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import clean_property


def event_counts(rows: DataFrame) -> DataFrame:
    """Rows per company and exact event name; ``company`` may be null."""
    return rows.groupBy("company", "events").agg(F.count(F.lit(1)).alias("total"))


def last_day() -> Column:
    """The newest day of a group of cleansed rows, found by time: the greatest text would take a sort of all rows."""
    return F.date_format(F.max("timestamp"), "yyyy-MM-dd").alias("last_day")


def company_event_counts(cleansed: DataFrame) -> DataFrame:
    """Per company with a key and event name: how many rows. Columns company, event_name, total."""
    counts = event_counts(cleansed.filter(F.col("company").isNotNull()))
    return counts.select("company", F.col("events").alias("event_name"), "total")


def summed_counts(counts: DataFrame) -> DataFrame:
    """Adds up counts per company and event that come from different rows."""
    return counts.groupBy("company", "events").agg(F.sum("total").alias("total"), F.max("last_day").alias("last_day"))


def top_events(latest_rows: DataFrame, *by: str) -> DataFrame:
    """Latest-day counts per company and event, every pair with a count (no limit). ``by`` splits them further."""
    rows = latest_rows.filter(F.col("company").isNotNull())
    counts = rows.groupBy(*by, "company", "events").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(*by, F.col("events").alias("event_name"), "total", "company")


def event_totals(counts: DataFrame) -> DataFrame:
    """Per event name over all cleansed rows, null company included, from :func:`event_counts`."""
    return counts.groupBy(F.col("events").alias("event_name")).agg(F.sum("total").alias("total"))


def property_value_counts(latest_rows: DataFrame, *by: str) -> DataFrame:
    """Latest-day counts of cleaned property values per company (null already shown as text). ``by`` splits them further."""
    rows = latest_rows.filter(F.col("company").isNotNull())
    return (
        rows.groupBy(*by, "company", clean_property(F.col("properties_value")).alias("p_value"))
        .agg(F.count(F.lit(1)).alias("total"))
        .select(*by, "p_value", "total", "company")
    )


def clean_property_values(values: DataFrame, null_text: str = "None") -> DataFrame:
    """Each distinct property value with its cleaned form; null shows as ``null_text``."""
    distinct = values.select("properties_value").distinct()
    return distinct.select(
        "properties_value",
        clean_property(F.coalesce(F.col("properties_value"), F.lit(null_text))).alias("p_value"),
    )


def update_event_catalog(counts: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored catalogue plus every observed event name; it never shrinks."""
    seen = counts.select(F.col("events").alias("event_name"))
    return stored.select("event_name").unionByName(seen).distinct()


def unused_events(company_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per company, every catalogued event it never fired. Columns non_click_event, company.

    The candidates are the distinct companies paired with the catalogue (both
    deduplicated first, so no raw rows are paired), minus the pairs that were
    used. How the two are paired is left to Spark.
    """
    companies = company_counts.select("company").distinct()
    candidates = companies.crossJoin(catalog.select("event_name").distinct())
    unused = candidates.join(company_counts.select("company", "event_name"), ["company", "event_name"], "left_anti")
    return unused.select(F.col("event_name").alias("non_click_event"), "company")


def companies_in_common(used: DataFrame) -> DataFrame:
    """A sparse matrix of events: for ``f`` and ``e`` the ``share`` of the companies using f that also use e.

    ``used`` has one row per company and event. Each company adds the pairs of its own
    events; the pairs are counted before they are shuffled, so the exchange
    carries pairs of events, however many companies there are.
    """
    own = used.groupBy("company").agg(F.collect_list("event").alias("events"))
    pairs = own.select(F.explode("events").alias("f"), "events").select("f", F.explode("events").alias("e"))
    together = pairs.groupBy("f", "e").agg(F.count(F.lit(1)).alias("both"))
    users = together.filter("f = e").select("f", F.col("both").alias("users"))
    return together.join(users, "f").select("f", "e", (F.col("both") / F.col("users")).alias("share"))


def suggested_events(company_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """:func:`unused_events` with a score: the mean share over all events that the company uses.

    The share says how many of the companies that use one of its events also use the unused one.
    An event that nobody uses scores 0.
    """
    used = company_counts.select("company", F.col("event_name").alias("event"))
    shares = companies_in_common(used)
    total = (
        used.withColumnRenamed("event", "f").join(shares, "f")
        .groupBy("company", F.col("e").alias("non_click_event")).agg(F.sum("share").alias("fit"))
    )
    events = used.groupBy("company").agg(F.count(F.lit(1)).alias("events"))
    return (
        unused_events(company_counts, catalog)
        .join(total, ["company", "non_click_event"], "left")
        .join(events, "company")
        .select("company", "non_click_event", (F.coalesce("fit", F.lit(0.0)) / F.col("events")).alias("score"))
    )


def company_usage(company_counts: DataFrame, catalog: DataFrame, company: str) -> DataFrame:
    """Every catalogued or fired event of one company with its count (0 if never used)."""
    own = company_counts.filter(F.col("company") == F.lit(company)).select("event_name", "total")
    names = catalog.select("event_name").unionByName(own.select("event_name")).distinct()
    joined = names.join(own, "event_name", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return joined.select("event_name", total.alias("total"), (total > 0).alias("used"))


def ranked_top_events(top: DataFrame) -> DataFrame:
    """Top events ranked 1..n within each company: most frequent first, then by name."""
    order = Window.partitionBy("company").orderBy(F.col("total").desc(), F.col("event_name").asc())
    return top.select("company", "event_name", "total", F.row_number().over(order).alias("rank"))


def event_first_use(cleansed: DataFrame) -> DataFrame:
    """When each company first and last fired each event, and on how many days."""
    rows = cleansed.filter(F.col("company").isNotNull())
    return rows.groupBy("company", F.col("events").alias("event_name")).agg(
        F.min("timestamp").alias("first_used"),
        F.max("timestamp").alias("last_used"),
        F.count_distinct("day").alias("days_used"),
    )
