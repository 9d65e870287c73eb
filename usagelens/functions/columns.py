"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company key: '@', one optional character of any kind, then a run of Unicode
# letters, digits or underscores. A combining mark, dot or hyphen ends the run.
COMPANY_PATTERN = r"(?s)@.?[\p{L}\p{N}_]+"

# Characters removed from property values: anything that is neither an ASCII
# letter nor in the Thai block U+0E00-U+0E7F.
PROPERTY_NOISE = r"[^\x{0E00}-\x{0E7F}a-zA-Z]"

_UTC_NAMES = frozenset({"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Zulu"})


def company_key(user: Column) -> Column:
    """First word of the e-mail domain, lower-cased; null when there is none."""
    match = F.nullif(F.regexp_extract(user, COMPANY_PATTERN, 0), F.lit(""))
    return F.lower(F.replace(match, F.lit("@"), F.lit("")))


def clean_property(value: Column) -> Column:
    """Keep only ASCII letters and Thai characters; '123' becomes ''.

    Each match takes a whole run of kept characters and the noise behind it, which is
    faster than a search for noise from every character.
    """
    kept = PROPERTY_NOISE.replace("[^", "[")
    return F.regexp_replace(value, rf"({kept}*+)(?:{PROPERTY_NOISE}++|\z)", "$1")


def contains_text(value: Column, text: str) -> Column:
    """Case-sensitive substring test (not a regex)."""
    return F.instr(value, text) > 0


def size_tier(head_count: Column, bounds: tuple[int, int, int]) -> Column:
    """Band a head count into tiers 1-4; each bound closes a tier. Null stays null."""
    first, second, third = bounds
    return (
        F.when(head_count.isNull(), F.lit(None))
        .when(head_count <= first, F.lit(1))
        .when(head_count <= second, F.lit(2))
        .when(head_count <= third, F.lit(3))
        .otherwise(F.lit(4))
        .cast("long")
    )


def quartile_score(value: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """1 up to the first quartile, 2 up to the median, 3 up to the third, else 4."""
    return (
        F.when(value <= q1, F.lit(1))
        .when(value <= q2, F.lit(2))
        .when(value <= q3, F.lit(3))
        .otherwise(F.lit(4))
        .cast("long")
    )


def utc_wall_clock(ts: Column, session_time_zone: str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall clock (TIMESTAMP_NTZ).

    Casting to TIMESTAMP_NTZ keeps the wall clock of the session time zone. Where
    that isn't UTC, the time since 1970 is added to a UTC date instead, because a
    wall clock is ambiguous in the hour in which summer time ends.
    """
    local = ts.cast("timestamp_ntz")
    if session_time_zone in _UTC_NAMES:
        return local
    seconds = F.unix_micros(ts).cast("decimal(20, 0)") / F.lit(1_000_000).cast("decimal(7, 0)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18, 6)"))
