"""Job configuration read from the ``report_settings`` table.

The table is small, fixed-size configuration (one row per setting), so it is
read to the driver once, validated, and turned into a frozen dataclass whose
values are embedded in the plans as literals. Validation happens before any
activity is read, so a bad pattern or bound stops the job early.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_SETTINGS = (
    "deny_pattern",
    "deny_exact",
    "champion_pattern",
    "signin_keyword",
    "submitted_keyword",
    "event_default",
    "property_default",
    "trailing_days",
    "interest_threshold",
    "tier_bounds",
)
PATTERN_SETTINGS = frozenset({"deny_pattern", "champion_pattern"})
COUNT_SETTINGS = frozenset({"trailing_days", "interest_threshold"})


class SettingsError(ValueError):
    """A required setting is missing or invalid."""


def _is_pattern(value: str) -> bool:
    """Whether Spark, which will search with the pattern, accepts it."""
    try:
        SparkSession.active().sql("SELECT 'a' RLIKE :pattern", {"pattern": value}).collect()
    except PySparkException:
        return False
    return True


def _is_count(value: str) -> bool:
    text = value.strip()
    return text.isascii() and text.isdigit()


def _tier_bounds(value: str) -> tuple[int, int, int] | None:
    parts = [p.strip() for p in value.split(",")]
    if len(parts) != 3 or not all(re.fullmatch(r"-?[0-9]+", p) for p in parts):
        return None
    first, second, third = (int(p) for p in parts)
    if not first < second < third:
        return None
    return first, second, third


def is_valid_setting(name: str, value: str | None) -> bool:
    """Whether one setting value is usable."""
    if value is None:
        return False
    if name in PATTERN_SETTINGS:
        return _is_pattern(value)
    if name in COUNT_SETTINGS:
        return _is_count(value)
    if name == "tier_bounds":
        return _tier_bounds(value) is not None
    return True


@dataclass(frozen=True)
class ReportSettings:
    """Everything the three report jobs need to know besides the data."""

    deny_pattern: str
    deny_exact: str
    champion_pattern: str
    signin_keyword: str = "Signin"
    submitted_keyword: str = "ยืนยัน"
    event_default: str = "Loading_page"
    property_default: str = "None"
    trailing_days: int = 6
    interest_threshold: int = 9
    tier_bounds: tuple[int, int, int] = (2, 6, 12)

    @classmethod
    def from_values(cls, values: dict[str, str]) -> ReportSettings:
        problems = []
        for name in REQUIRED_SETTINGS:
            if name not in values:
                problems.append(f"{name} is missing")
            elif not is_valid_setting(name, values[name]):
                problems.append(f"{name} is invalid: {values[name]!r}")
        if problems:
            raise SettingsError("report settings: " + "; ".join(problems))
        return cls(
            deny_pattern=values["deny_pattern"],
            deny_exact=values["deny_exact"],
            champion_pattern=values["champion_pattern"],
            signin_keyword=values["signin_keyword"],
            submitted_keyword=values["submitted_keyword"],
            event_default=values["event_default"],
            property_default=values["property_default"],
            trailing_days=int(values["trailing_days"].strip()),
            interest_threshold=int(values["interest_threshold"].strip()),
            tier_bounds=_tier_bounds(values["tier_bounds"]),
        )


def _collect_settings(settings: DataFrame) -> list[tuple[int, str, str]]:
    """The rows of the settings that the reports need; a table may hold others."""
    needed = settings.select("setting_id", "name", "value").filter(F.col("name").isin(*REQUIRED_SETTINGS))
    return [(r["setting_id"], r["name"], r["value"]) for r in needed.collect()]


def setting_validity(spark: SparkSession, settings: DataFrame) -> DataFrame:
    """One row per setting with a ``valid`` flag; raises if a required one is unusable."""
    rows = _collect_settings(settings)
    names = [name for _, name, _ in rows]
    bad = {name for _, name, value in rows if names.count(name) > 1 or not is_valid_setting(name, value)}
    bad |= set(REQUIRED_SETTINGS).difference(names)
    if bad:
        raise SettingsError("report settings missing or invalid: " + ", ".join(sorted(bad)))
    # The required settings are all valid here; any other needs a value and a name of its own.
    given = settings.groupBy("name").agg(F.count("*").alias("times"))
    return settings.join(given, "name", "left").select(
        "setting_id", "name", "value", (F.col("value").isNotNull() & (F.coalesce("times", F.lit(1)) == 1)).alias("valid")
    )


def load_settings(settings: DataFrame) -> ReportSettings:
    """Validate the settings table and return its values."""
    rows = _collect_settings(settings)
    values: dict[str, str] = {}
    duplicated = set()
    for _, name, value in rows:
        if name in values:
            duplicated.add(name)
        values[name] = value
    if duplicated & set(REQUIRED_SETTINGS):
        raise SettingsError("report settings given twice: " + ", ".join(sorted(duplicated)))
    return ReportSettings.from_values(values)
