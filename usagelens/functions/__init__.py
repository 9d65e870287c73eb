"""Column expressions used across the reports."""

from usagelens.functions.columns import (
    COMPANY_PATTERN,
    PROPERTY_NOISE,
    clean_property,
    company_key,
    contains_text,
    quartile_score,
    size_tier,
    utc_wall_clock,
)

__all__ = [
    "COMPANY_PATTERN",
    "PROPERTY_NOISE",
    "clean_property",
    "company_key",
    "contains_text",
    "quartile_score",
    "size_tier",
    "utc_wall_clock",
]
