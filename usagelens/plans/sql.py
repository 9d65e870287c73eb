"""Reference SQL of the queries, for DuckDB over the stored tables as views."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    from usagelens.plans import behaviour_sql, champion_sql, daily_sql, insights_sql, privacy_sql, weekly_sql

    out: dict[str, str] = {}
    for module in (daily_sql, weekly_sql, champion_sql, insights_sql, behaviour_sql, privacy_sql):
        out.update(module.QUERIES)
    return out
