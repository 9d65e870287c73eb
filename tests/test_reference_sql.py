"""Each query against its reference SQL, run in DuckDB over the same stored tables."""

from __future__ import annotations

import pytest
from compare import differences, duckdb_over, spark_rows, sql_rows
from locations import data_dir
from pyspark.sql import functions as F

from usagelens.plans import behaviour, champion, changes, daily, ingest, insights, privacy, streams, weekly
from usagelens.plans.sql import reference_sql

MODULES = (daily, weekly, champion, insights, ingest, streams, behaviour, privacy, changes)
SQL = reference_sql()


def query(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


_connections = {}


def connection(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


def check(spark, name: str, folder: str) -> None:
    sql, choice = SQL[name], {}
    if "$company" in sql:
        choice["company"] = daily.company_event_counts(spark, folder).orderBy(F.desc("total"), "company").first()["company"]
        sql = sql.replace("$company", f"'{choice['company']}'")
    if "$user" in sql:
        alone = "SELECT max(username) FROM user_week_history WHERE username <> '0' GROUP BY company, week HAVING count(*) = 1 ORDER BY 1 LIMIT 1"
        choice["user"] = connection(folder).sql(alone).fetchall()[0][0]
        sql = sql.replace("$user", f"'{choice['user']}'")
    expected = sql_rows(connection(folder), sql)
    got = spark_rows(query(name)(spark, folder, **choice))
    problem = differences(got, expected)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_odd_rows(spark, name):
    check(spark, name, data_dir("odd"))


@pytest.mark.parametrize("name", ["daily_report", "weekly_company_report", "weekly_champion_report"])
def test_jobs_match_sql(spark, name):
    check(spark, name, data_dir("sf0.01"))


def test_every_sql_names_a_query():
    for name in SQL:
        assert callable(query(name))
