"""Small invented inputs with hand-derived expected results.

All names, domains and events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from usagelens import schemas
from usagelens.settings import ReportSettings

SETTINGS = ReportSettings(
    deny_pattern=r"@staff\.example|aaa",
    deny_exact="a",
    champion_pattern=r"acme\.example",
    signin_keyword="Signin",
    submitted_keyword="ยืนยัน",
    event_default="Loading_page",
    property_default="None",
    trailing_days=6,
    interest_threshold=9,
    tier_bounds=(2, 6, 12),
)

SETTING_ROWS = [
    (1, "deny_pattern", SETTINGS.deny_pattern),
    (2, "deny_exact", SETTINGS.deny_exact),
    (3, "champion_pattern", SETTINGS.champion_pattern),
    (4, "signin_keyword", SETTINGS.signin_keyword),
    (5, "submitted_keyword", SETTINGS.submitted_keyword),
    (6, "event_default", SETTINGS.event_default),
    (7, "property_default", SETTINGS.property_default),
    (8, "trailing_days", "6"),
    (9, "interest_threshold", "9"),
    (10, "tier_bounds", "2,6,12"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Raw activity: userId, originalTimestamp, event, properties_value.
SMALL_LOG = [
    ("ann@acme.example", ts("2021-06-01 10:00:00"), "Signin", None),
    ("ann@acme.example", ts("2021-06-08 09:00:00"), "ยืนยัน_form", "Form-12"),
    ("bob@acme.example", ts("2021-06-22 11:00:00"), "Signin", "123"),
    ("bob@acme.example", ts("2021-06-22 12:00:00"), None, None),
    ("ann@acme.example", ts("2021-06-22 13:00:00"), "Signin", "บันทึก 7"),
    ("cy@Cove.example", ts("2021-06-01 10:00:00"), "Report", "x"),
    ("cy@Cove.example", ts("2021-06-08 09:00:00"), "signin", "x"),
    ("u10@my-co.example", ts("2021-06-22 08:00:00"), "Report", "Form-3"),
    ("guest", ts("2021-06-22 09:00:00"), "Help", None),
    (None, ts("2021-06-22 09:30:00"), "Signin", None),
    ("qa@staff.example", ts("2021-06-23 08:00:00"), "Admin", None),
    ("a", ts("2021-06-22 10:00:00"), "Signin", None),
    ("isaaac@acme.example", ts("2021-06-22 10:30:00"), "Signin", None),
]

SMALL_CATALOG = ["Signin", "Legacy"]


def raw_frame(spark, rows=SMALL_LOG):
    """The raw activity columns, with timestamps as UTC wall clock."""
    return spark.createDataFrame(
        rows, "userId string, originalTimestamp timestamp_ntz, event string, properties_value string"
    )


def raw_table(spark, rows=SMALL_LOG):
    """A full activity_raw table (all nine columns, zoned timestamps) for folder-based queries."""
    full = [
        (f"{i:016x}", u, f"{i:012x}", t, t, e, p, "lib 1.0", "en-US")
        for i, (u, t, e, p) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        full,
        "message_id string, userId string, anonymousId string, originalTimestamp timestamp_ntz, "
        "receivedAt timestamp_ntz, event string, properties_value string, context_library string, "
        "context_locale string",
    )
    return df.select(
        *[
            df[c].cast("timestamp").alias(c) if c in ("originalTimestamp", "receivedAt") else df[c]
            for c in df.columns
        ]
    )


def settings_table(spark, rows=SETTING_ROWS):
    return spark.createDataFrame(rows, schemas.REPORT_SETTINGS)


def catalog_table(spark, names=SMALL_CATALOG):
    return spark.createDataFrame([(n,) for n in names], schemas.MODULE_CATALOG)
