"""Reference SQL of the behaviour queries (DuckDB dialect)."""

from __future__ import annotations

from usagelens.plans.common_sql import BASE, COMPANY_KEY, SETTINGS, with_ctes
from usagelens.plans.insights_sql import INGEST_ACTIVITY

USER_SESSIONS = with_ctes(*BASE) + """
SELECT username, any_value(company) AS company, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS events
FROM (
  SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY username ORDER BY "timestamp") AS session
  FROM (SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY username ORDER BY "timestamp") AS pause FROM cleansed)
)
GROUP BY username, session
"""

SIGNIN_TO_CONFIRM = with_ctes(*BASE) + """
, signins AS (
  SELECT c.company, c.day, c.username, min(c."timestamp") AS since
  FROM cleansed c CROSS JOIN settings s
  WHERE c.company IS NOT NULL AND contains(c.events, s.signin_keyword) GROUP BY ALL
)
SELECT company, day, count(*) AS signed_in_users, count(*) FILTER (WHERE confirmed) AS confirmed_users,
       count(*) FILTER (WHERE confirmed) / count(*) AS conversion
FROM (
  SELECT *, EXISTS (
    SELECT 1 FROM cleansed c CROSS JOIN settings s
    WHERE c.username = i.username AND c.day = i.day AND c."timestamp" >= i.since AND contains(c.events, s.submitted_keyword)
  ) AS confirmed FROM signins i
)
GROUP BY company, day
"""

STITCH_ANONYMOUS_ACTIVITY = """
WITH calls AS (
  SELECT message_id, userId, anonymousId, originalTimestamp AS ts FROM (""" + INGEST_ACTIVITY + """)
),
matched AS (
  SELECT a.message_id, a.anonymousId, a.ts AS "timestamp", u.userId AS username,
         row_number() OVER (PARTITION BY a.message_id
                            ORDER BY u.ts > a.ts, CASE WHEN u.ts <= a.ts THEN u.ts END DESC, u.ts, u.userId) AS choice
  FROM calls a LEFT JOIN calls u ON u.anonymousId = a.anonymousId AND u.userId IS NOT NULL
  WHERE a.userId IS NULL
)
SELECT message_id, anonymousId, "timestamp", username, """ + COMPANY_KEY.format(u="username") + """ AS company
FROM matched WHERE choice = 1
"""

NEXT_EVENTS = with_ctes(SETTINGS) + """, calls AS (
  SELECT userId AS username, originalTimestamp AS ts, message_id, coalesce(event, event_default) AS event_name
  FROM (""" + INGEST_ACTIVITY + """) CROSS JOIN settings
  WHERE userId IS NOT NULL AND userId <> deny_exact AND NOT regexp_matches(userId, deny_pattern)
),
steps AS (
  SELECT event_name, lead(event_name) OVER w AS next_event, lead(ts) OVER w - ts AS pause
  FROM calls WINDOW w AS (PARTITION BY username ORDER BY ts, message_id)
)
SELECT event_name, next_event, count(*) AS total,
       count(*) / (SELECT count(*) FROM calls c WHERE c.event_name = s.event_name) AS share
FROM steps s WHERE pause <= INTERVAL 30 MINUTE GROUP BY event_name, next_event
"""

ROLLING_ACTIVE_USERS = with_ctes(*BASE) + """, active AS (
  SELECT DISTINCT company, username, CAST("timestamp" AS DATE) AS date FROM cleansed WHERE company IS NOT NULL
),
calendar AS (
  SELECT company, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM active), INTERVAL 1 DAY)) AS DATE) AS today
  FROM active GROUP BY company
)
SELECT c.company, strftime(c.today, '%Y-%m-%d') AS day, count(DISTINCT username) FILTER (date = today) AS daily_users,
       count(DISTINCT username) FILTER (date > today - 7) AS weekly_users, count(DISTINCT username) AS monthly_users,
       count(DISTINCT username) FILTER (date = today) / nullif(count(DISTINCT username), 0) AS stickiness
FROM calendar c LEFT JOIN active a ON a.company = c.company AND a.date <= c.today AND a.date > c.today - 30
GROUP BY c.company, c.today
"""

QUERIES = {
    "next_events": NEXT_EVENTS,
    "rolling_active_users": ROLLING_ACTIVE_USERS,
    "user_sessions": USER_SESSIONS,
    "signin_to_confirm": SIGNIN_TO_CONFIRM,
    "stitch_anonymous_activity": STITCH_ANONYMOUS_ACTIVITY,
}
