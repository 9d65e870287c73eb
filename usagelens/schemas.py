"""Declared schemas of the input and report tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ACTIVITY_RAW = _struct(
    ("message_id", S),
    ("userId", S),
    ("anonymousId", S),
    ("originalTimestamp", TS),
    ("receivedAt", TS),
    ("event", S),
    ("properties_value", S),
    ("context_library", S),
    ("context_locale", S),
)

# The four columns every report reads.
ACTIVITY_COLUMNS = ("userId", "originalTimestamp", "event", "properties_value")

CLEANSED = _struct(
    ("username", S),
    ("timestamp", NTZ),
    ("day", S),
    ("events", S),
    ("properties_value", S),
    ("label", L),
    ("company", S),
)

METRICS = ("amount_of_signin", "amount_of_submitted", "all_events")

USER_WEEKS = _struct(
    ("company", S),
    ("username", S),
    ("amount_of_signin", L),
    ("amount_of_submitted", L),
    ("all_events", L),
    ("number_of_user", L),
    ("group_size", L),
    ("week", L),
)

TIER_WEEKS = _struct(
    ("company", S),
    ("week", L),
    ("amount_of_signin", L),
    ("amount_of_submitted", L),
    ("all_events", L),
    ("number_of_user", L),
    ("group_size", L),
)

CHAMPION_WEEKS = _struct(
    ("company", S),
    ("week", L),
    ("amount_of_signin", L),
    ("amount_of_submitted", L),
    ("all_events", L),
    ("group_size", L),
    ("number_of_user", L),
)

ROUTED_CHAMPION_WEEKS = _struct(("target", S), *[(f.name, f.dataType) for f in CHAMPION_WEEKS])

MODULE_CATALOG = _struct(("module", S))
EVENT_CATALOG = _struct(("event_name", S))
REPORT_SETTINGS = _struct(("setting_id", L), ("name", S), ("value", S))
OVERRIDE_RULES = _struct(("rule_order", L), ("pattern", S), ("group_size", L), ("number_of_user", L))
CHAMPION_ROUTES = _struct(("company", S), ("target", S))

DAILY = _struct(
    ("username", S),
    ("timestamp", NTZ),
    ("originalTimestamp", S),
    ("events", S),
    ("properties_value", S),
    ("label", L),
    ("group", S),
)
TOP_EVENTS = _struct(("event_name", S), ("total", L), ("company", S))
PROPERTY_VALUES = _struct(("p_value", S), ("total", L), ("company", S))
#: Events counted so far, and up to which receipt and by which rules.
EVENT_COUNTS = _struct(("company", S), ("events", S), ("total", L), ("last_day", S))
COUNTED = _struct(("received_before", NTZ), ("rules", S))
UNUSED_EVENTS = _struct(("non_click_event", S), ("company", S))

# The raw log after ingestion: same columns, instants as UTC wall clock.
ACTIVITY_RAW_CLEAN = T.StructType(
    [T.StructField(f.name, NTZ if isinstance(f.dataType, T.TimestampType) else f.dataType) for f in ACTIVITY_RAW.fields]
)
