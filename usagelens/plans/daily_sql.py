"""Reference SQL of the daily report queries (DuckDB dialect)."""

from __future__ import annotations

from usagelens.plans.common_sql import BASE, CATALOG, COMPANY_KEY, COUNTS, LATEST, UNUSED, with_ctes

SCAN_ACTIVITY = """
SELECT userId, timezone('UTC', originalTimestamp) AS originalTimestamp, event, properties_value
FROM activity_raw
"""

CLEANSE_ACTIVITY = with_ctes(*BASE) + """
SELECT username, "timestamp", day, events, properties_value, label, company FROM cleansed
"""

EXTRACT_COMPANY = (
    "SELECT DISTINCT userId, "
    + COMPANY_KEY.format(u="userId")
    + " AS company FROM activity_raw WHERE userId IS NOT NULL"
)

LATEST_DAY_ACTIVITY = with_ctes(*BASE, LATEST) + "SELECT * FROM latest"

TOP_EVENTS = with_ctes(*BASE, LATEST) + """
SELECT events AS event_name, count(*) AS total, company
FROM latest WHERE company IS NOT NULL GROUP BY company, events
"""

RANKED_TOP_EVENTS = with_ctes(*BASE, LATEST) + """
SELECT company, events AS event_name, count(*) AS total,
       CAST(row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, events) AS INTEGER) AS rank
FROM latest WHERE company IS NOT NULL GROUP BY company, events
"""

COMPANY_EVENT_COUNTS = with_ctes(*BASE, COUNTS) + "SELECT company, event_name, total FROM counts"

EVENT_TOTALS = with_ctes(*BASE) + "SELECT events AS event_name, count(*) AS total FROM cleansed GROUP BY events"

PROPERTY_VALUE_COUNTS = with_ctes(*BASE, LATEST) + r"""
SELECT regexp_replace(properties_value, '[^\x{0E00}-\x{0E7F}a-zA-Z]', '', 'g') AS p_value, count(*) AS total, company
FROM latest WHERE company IS NOT NULL GROUP BY ALL
"""

CLEAN_PROPERTY_VALUE = r"""
SELECT DISTINCT properties_value,
       regexp_replace(coalesce(properties_value, 'None'), '[^\x{0E00}-\x{0E7F}a-zA-Z]', '', 'g') AS p_value
FROM activity_raw
"""

UPDATE_EVENT_CATALOG = with_ctes(*BASE, CATALOG) + "SELECT event_name FROM catalog"

UNUSED_EVENTS = with_ctes(*BASE, COUNTS, CATALOG, UNUSED) + "SELECT non_click_event, company FROM unused"

# $company stands for the company asked about.
COMPANY_USAGE_DRILLDOWN = with_ctes(*BASE, COUNTS, CATALOG) + """
SELECT n.event_name, CAST(coalesce(c.total, 0) AS BIGINT) AS total, coalesce(c.total, 0) > 0 AS used
FROM (SELECT event_name FROM catalog
      UNION SELECT event_name FROM counts WHERE company = $company) n
LEFT JOIN (SELECT event_name, total FROM counts WHERE company = $company) c ON c.event_name = n.event_name
"""

EVENT_FIRST_USE = with_ctes(*BASE) + """
SELECT company, events AS event_name, min("timestamp") AS first_used, max("timestamp") AS last_used,
       count(DISTINCT day) AS days_used
FROM cleansed WHERE company IS NOT NULL GROUP BY company, events
"""

DAILY_REPORT = with_ctes(*BASE, LATEST) + """
SELECT username, "timestamp", day AS originalTimestamp, events, properties_value, label, company AS "group"
FROM latest
"""

BACKFILL_DAILY_REPORTS = with_ctes(*BASE) + r"""
SELECT CAST("timestamp" AS DATE) AS report_date, company,
       regexp_replace(coalesce(properties_value, property_default), '[^\x{0E00}-\x{0E7F}a-zA-Z]', '', 'g') AS p_value,
       count(*) AS total
FROM cleansed CROSS JOIN settings WHERE company IS NOT NULL GROUP BY ALL
"""

RESTATE_LATE_DAYS = with_ctes(*BASE) + """
SELECT CAST("timestamp" AS DATE) AS report_date, company, events AS event_name,
       count(*) FILTER (WHERE received < CAST("timestamp" AS DATE) + INTERVAL 1 DAY) AS reported_total, count(*) AS total
FROM cleansed WHERE company IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE received >= CAST("timestamp" AS DATE) + INTERVAL 1 DAY) > 0
"""

SUGGEST_UNUSED_EVENTS = with_ctes(*BASE, COUNTS, CATALOG, UNUSED, """users AS (SELECT event_name, count(*) AS users FROM counts GROUP BY event_name),
shares AS (
  SELECT a.event_name AS f, b.event_name AS e, count(*) / any_value(u.users) AS share
  FROM counts a JOIN counts b ON a.company = b.company JOIN users u ON u.event_name = a.event_name
  GROUP BY a.event_name, b.event_name
)""") + """
SELECT n.company, n.non_click_event, avg(coalesce(s.share, 0)) AS score
FROM unused n JOIN counts c ON c.company = n.company
LEFT JOIN shares s ON s.f = c.event_name AND s.e = n.non_click_event
GROUP BY n.company, n.non_click_event
"""

QUERIES = {
    "scan_activity": SCAN_ACTIVITY,
    "cleanse_activity": CLEANSE_ACTIVITY,
    "extract_company": EXTRACT_COMPANY,
    "latest_day_activity": LATEST_DAY_ACTIVITY,
    "top_events": TOP_EVENTS,
    "ranked_top_events": RANKED_TOP_EVENTS,
    "company_event_counts": COMPANY_EVENT_COUNTS,
    "event_totals": EVENT_TOTALS,
    "property_value_counts": PROPERTY_VALUE_COUNTS,
    "clean_property_value": CLEAN_PROPERTY_VALUE,
    "update_event_catalog": UPDATE_EVENT_CATALOG,
    "unused_events": UNUSED_EVENTS,
    "company_usage_drilldown": COMPANY_USAGE_DRILLDOWN,
    "event_first_use": EVENT_FIRST_USE,
    "daily_report": DAILY_REPORT,
    "backfill_daily_reports": BACKFILL_DAILY_REPORTS,
    "restate_late_days": RESTATE_LATE_DAYS,
    "suggest_unused_events": SUGGEST_UNUSED_EVENTS,
    "streaming_company_event_counts": COMPANY_EVENT_COUNTS,
    "streaming_event_catalog": UPDATE_EVENT_CATALOG,
}
