"""Building blocks of the reference SQL (DuckDB dialect).

The reference SQL states each query's result as a plain SQL query over the
stored tables, registered as views under their table names. Tests run it in
DuckDB and compare it with the Spark result. These common table expressions
are shared by the per-report SQL modules.
"""

from __future__ import annotations

SETTINGS = """settings AS (
  SELECT
    max(value) FILTER (WHERE name = 'deny_pattern') AS deny_pattern,
    max(value) FILTER (WHERE name = 'deny_exact') AS deny_exact,
    max(value) FILTER (WHERE name = 'champion_pattern') AS champion_pattern,
    max(value) FILTER (WHERE name = 'signin_keyword') AS signin_keyword,
    max(value) FILTER (WHERE name = 'submitted_keyword') AS submitted_keyword,
    max(value) FILTER (WHERE name = 'event_default') AS event_default,
    max(value) FILTER (WHERE name = 'property_default') AS property_default,
    CAST(trim(max(value) FILTER (WHERE name = 'trailing_days')) AS INTEGER) AS trailing_days,
    CAST(trim(max(value) FILTER (WHERE name = 'interest_threshold')) AS BIGINT) AS interest_threshold,
    CAST(trim(string_split(max(value) FILTER (WHERE name = 'tier_bounds'), ',')[1]) AS BIGINT) AS tier1,
    CAST(trim(string_split(max(value) FILTER (WHERE name = 'tier_bounds'), ',')[2]) AS BIGINT) AS tier2,
    CAST(trim(string_split(max(value) FILTER (WHERE name = 'tier_bounds'), ',')[3]) AS BIGINT) AS tier3
  FROM report_settings
)"""

COMPANY_KEY = r"lower(replace(nullif(regexp_extract({u}, '(?s)@.?[\p{{L}}\p{{N}}_]+', 0), ''), '@', ''))"

RAW = """raw AS (
  SELECT userId, timezone('UTC', originalTimestamp) AS ts, event, properties_value,
         timezone('UTC', receivedAt) AS received
  FROM activity_raw
)"""

CLEANSED = (
    """cleansed AS (
  SELECT r.userId AS username, r.ts AS "timestamp", strftime(r.ts, '%Y-%m-%d') AS day,
         coalesce(r.event, s.event_default) AS events, r.properties_value,
         CAST(regexp_matches(r.userId, s.champion_pattern) AS BIGINT) AS label,
         """
    + COMPANY_KEY.format(u="r.userId")
    + """ AS company,
         r.received
  FROM raw r CROSS JOIN settings s
  WHERE r.userId IS NOT NULL AND r.ts IS NOT NULL
    AND r.userId <> s.deny_exact AND NOT regexp_matches(r.userId, s.deny_pattern)
)"""
)

LATEST = """latest AS (
  SELECT c.username, c."timestamp", c.day, c.events,
         coalesce(c.properties_value, s.property_default) AS properties_value, c.label, c.company
  FROM cleansed c CROSS JOIN settings s
  WHERE c.day = (SELECT max(day) FROM cleansed)
)"""

TRAILING = """recent AS (
  SELECT c.username, c."timestamp", c.day, c.events, c.properties_value, c.label, c.company
  FROM cleansed c CROSS JOIN settings s
  WHERE c.company IS NOT NULL
    AND c."timestamp" >= (SELECT max(ts) FROM raw) - to_days(s.trailing_days)
)"""

COUNTS = """counts AS (
  SELECT company, events AS event_name, count(*) AS total
  FROM cleansed WHERE company IS NOT NULL GROUP BY company, events
)"""

CATALOG = """catalog AS (
  SELECT module AS event_name FROM module_catalog
  UNION
  SELECT events FROM cleansed
)"""

UNUSED = """unused AS (
  SELECT k.event_name AS non_click_event, c.company
  FROM (SELECT DISTINCT company FROM cleansed WHERE company IS NOT NULL) c CROSS JOIN catalog k
  WHERE NOT EXISTS (SELECT 1 FROM counts u WHERE u.company = c.company AND u.event_name = k.event_name)
)"""


def user_weeks(src: str, p: str) -> str:
    """CTEs ``{p}_weeks`` (rows with week), ``{p}_metrics`` (user-weeks) and ``{p}_filled``."""
    return f"""{p}_bounds AS (
  SELECT company, CAST(min("timestamp") AS DATE) AS anchor,
         CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400000000.0 / 7) AS BIGINT) + 1
           AS last_week
  FROM {src} GROUP BY company
),
{p}_weeks AS (
  SELECT r.company, r.username, r."timestamp", r.events, r.label,
         least(CAST(date_diff('day', b.anchor, CAST(r."timestamp" AS DATE)) // 7 AS BIGINT) + 1, b.last_week) AS week
  FROM {src} r JOIN {p}_bounds b ON r.company = b.company
),
{p}_metrics AS (
  SELECT w.company, w.week, w.username,
         CAST(count(*) FILTER (WHERE contains(w.events, s.signin_keyword)) AS BIGINT) AS amount_of_signin,
         CAST(count(*) FILTER (WHERE contains(w.events, s.submitted_keyword)) AS BIGINT) AS amount_of_submitted,
         CAST(count(*) AS BIGINT) AS all_events
  FROM {p}_weeks w CROSS JOIN settings s
  GROUP BY w.company, w.week, w.username
),
{p}_filled AS (
  SELECT company, week, username, amount_of_signin, amount_of_submitted, all_events FROM {p}_metrics
  UNION ALL
  SELECT g.company, g.week, '0', CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  FROM (
    SELECT company, CAST(unnest(range(1, last_week + 1)) AS BIGINT) AS week
    FROM (SELECT company, max(week) AS last_week FROM {p}_metrics GROUP BY company)
  ) g
  WHERE NOT EXISTS (SELECT 1 FROM {p}_metrics x WHERE x.company = g.company AND x.week = g.week)
)"""


def tier(n: str) -> str:
    return f"CAST(CASE WHEN {n} <= s.tier1 THEN 1 WHEN {n} <= s.tier2 THEN 2 WHEN {n} <= s.tier3 THEN 3 ELSE 4 END AS BIGINT)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (SETTINGS, RAW, CLEANSED)
