"""Reference SQL of the quality, adoption and retention queries (DuckDB dialect)."""

from __future__ import annotations

from usagelens.plans.common_sql import BASE, CATALOG, COUNTS, TRAILING, UNUSED, user_weeks, with_ctes
from usagelens.plans.weekly_sql import BATCH, SIZES, WHOLE

TEST_ACCOUNT_AUDIT = with_ctes(*BASE) + """
SELECT r.userId,
       CASE WHEN r.userId IS NULL THEN 'anonymous' WHEN r.userId = s.deny_exact THEN 'exact' ELSE 'pattern' END AS reason,
       count(*) AS rows
FROM raw r CROSS JOIN settings s
WHERE r.userId IS NULL OR r.userId = s.deny_exact OR regexp_matches(r.userId, s.deny_pattern)
GROUP BY r.userId, s.deny_exact
"""

DAILY_ACTIVITY_VOLUME = with_ctes(*BASE) + """
SELECT strftime(d.date, '%Y-%m-%d') AS day, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       CAST(day(d.date) AS INTEGER) AS day_of_month, d.raw_rows,
       coalesce(k.kept_rows, 0) AS kept_rows, coalesce(k.users, 0) AS users, coalesce(k.companies, 0) AS companies
FROM (SELECT CAST(ts AS DATE) AS date, count(*) AS raw_rows FROM raw WHERE ts IS NOT NULL GROUP BY 1) d
LEFT JOIN (
  SELECT CAST("timestamp" AS DATE) AS date, count(*) AS kept_rows, count(DISTINCT username) AS users,
         count(DISTINCT company) AS companies
  FROM cleansed GROUP BY 1
) k ON k.date = d.date
"""

LATE_ROWS_MISSED_BY_DAILY = with_ctes(*BASE) + """
SELECT company, day,
       count(*) FILTER (WHERE CAST(received AS DATE) > CAST("timestamp" AS DATE)) AS late_rows,
       count(*) AS all_rows,
       max((epoch_us(received) - epoch_us("timestamp")) / 3600000000.0)
         FILTER (WHERE CAST(received AS DATE) > CAST("timestamp" AS DATE)) AS max_delay_hours
FROM cleansed WHERE company IS NOT NULL
GROUP BY company, day
HAVING count(*) FILTER (WHERE CAST(received AS DATE) > CAST("timestamp" AS DATE)) > 0
"""

COMPANY_ACTIVITY_SUMMARY = with_ctes(*BATCH, *SIZES, COUNTS, CATALOG) + """
SELECT c.company, count(*) AS rows, count(DISTINCT c.username) AS users, min(c."timestamp") AS first_seen,
       max(c."timestamp") AS last_seen, count(DISTINCT c.events) AS events_used,
       (SELECT count(*) FROM catalog) - count(DISTINCT c.events) AS events_unused,
       max(z.group_size) AS group_size
FROM cleansed c LEFT JOIN sizes z ON z.company = c.company
WHERE c.company IS NOT NULL
GROUP BY c.company
"""

UNUSED_EVENTS_BY_TIER = with_ctes(*BATCH, *SIZES, COUNTS, CATALOG, UNUSED) + """
SELECT z.group_size, u.non_click_event, count(DISTINCT u.company) AS companies
FROM unused u LEFT JOIN sizes z ON z.company = u.company
GROUP BY z.group_size, u.non_click_event
"""

EVENT_ADOPTION_BY_WEEK = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + """
SELECT company, week, count(DISTINCT events) AS events_used FROM w_weeks GROUP BY company, week
"""

COMPANY_USER_RETENTION = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + """
SELECT company, week, count(*) AS active_users,
       count(*) FILTER (WHERE prev = week - 1) AS retained_users,
       count(*) FILTER (WHERE prev IS NULL) AS new_users
FROM (
  SELECT company, week, username, lag(week) OVER (PARTITION BY company, username ORDER BY week) AS prev
  FROM w_metrics
)
GROUP BY company, week
"""

FIRST_DELIVERIES = """
SELECT message_id, userId, anonymousId, timezone('UTC', originalTimestamp) AS originalTimestamp,
       timezone('UTC', receivedAt) AS receivedAt, event, properties_value, context_library, context_locale
FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY receivedAt) AS rn FROM activity_raw {where}
) WHERE rn = 1
"""

INGEST_ACTIVITY = FIRST_DELIVERIES.format(where="WHERE originalTimestamp IS NOT NULL")

STREAMING_DEDUPE_ACTIVITY = FIRST_DELIVERIES.format(where="")

STREAMING_DAILY_TOP_EVENTS = with_ctes(*BASE) + """
SELECT day, company, events AS event_name, count(*) AS total
FROM cleansed WHERE company IS NOT NULL GROUP BY day, company, events
"""

QUERIES = {
    "test_account_audit": TEST_ACCOUNT_AUDIT,
    "daily_activity_volume": DAILY_ACTIVITY_VOLUME,
    "late_rows_missed_by_daily": LATE_ROWS_MISSED_BY_DAILY,
    "company_activity_summary": COMPANY_ACTIVITY_SUMMARY,
    "unused_events_by_tier": UNUSED_EVENTS_BY_TIER,
    "event_adoption_by_week": EVENT_ADOPTION_BY_WEEK,
    "company_user_retention": COMPANY_USER_RETENTION,
    "ingest_activity": INGEST_ACTIVITY,
    "streaming_dedupe_activity": STREAMING_DEDUPE_ACTIVITY,
    "streaming_daily_top_events": STREAMING_DAILY_TOP_EVENTS,
}
