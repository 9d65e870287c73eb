"""Reference SQL of the weekly company report queries (DuckDB dialect)."""

from __future__ import annotations

from usagelens.plans.common_sql import BASE, TRAILING, tier, user_weeks, with_ctes

WHOLE = """whole AS (SELECT * FROM cleansed WHERE company IS NOT NULL)"""

BATCH = (*BASE, TRAILING, user_weeks("recent", "tw"))

SIZES = (
    """roster AS (
  SELECT company, username FROM user_week_history
  UNION
  SELECT company, username FROM tw_filled
)""",
    """sizes AS (
  SELECT r.company, count(*) FILTER (WHERE r.username <> '0') AS number_of_user,
         """
    + tier("count(*) FILTER (WHERE r.username <> '0')")
    + """ AS group_size
  FROM roster r CROSS JOIN settings s GROUP BY r.company, s.tier1, s.tier2, s.tier3
)""",
    """sized AS (
  SELECT f.company, f.username, f.amount_of_signin, f.amount_of_submitted, f.all_events,
         z.number_of_user, z.group_size, f.week
  FROM tw_filled f LEFT JOIN sizes z ON z.company = f.company
)""",
    """last AS (SELECT company, max(week) AS last_week FROM user_week_history GROUP BY company)""",
)

MOVED = """moved AS (
  SELECT a.company, a.username, a.amount_of_signin, a.amount_of_submitted, a.all_events,
         a.number_of_user, a.group_size, coalesce(l.last_week, 0) + a.week AS week
  FROM sized a LEFT JOIN last l ON l.company = a.company
)"""

REFRESHED = """refreshed AS (
  SELECT h.company, h.username, h.amount_of_signin, h.amount_of_submitted, h.all_events,
         CASE WHEN a.company IS NOT NULL THEN z.number_of_user ELSE h.number_of_user END AS number_of_user,
         CASE WHEN a.company IS NOT NULL THEN z.group_size ELSE h.group_size END AS group_size,
         h.week
  FROM user_week_history h
  LEFT JOIN (SELECT DISTINCT company FROM recent) a ON a.company = h.company
  LEFT JOIN sizes z ON z.company = h.company
)"""

CONTINUED = """continued AS (
  SELECT b.company, coalesce(l.last_week, 0) + b.week AS week, b.amount_of_signin, b.amount_of_submitted,
         b.all_events, b.number_of_user, b.group_size
  FROM (
    SELECT company, week, CAST(sum(amount_of_signin) AS BIGINT) AS amount_of_signin,
           CAST(sum(amount_of_submitted) AS BIGINT) AS amount_of_submitted,
           CAST(sum(all_events) AS BIGINT) AS all_events, number_of_user, group_size
    FROM sized GROUP BY company, week, number_of_user, group_size
  ) b LEFT JOIN last l ON l.company = b.company
)"""

LAST_WEEK_ROWS = """lastrows AS (
  SELECT h.company, h.week AS last_week, count(*) AS rows_in_week, CAST(sum(h.all_events) AS BIGINT) AS all_events_in_week,
         max(h.number_of_user) AS number_of_user, max(h.group_size) AS group_size
  FROM user_week_history h JOIN last l ON l.company = h.company AND l.last_week = h.week
  GROUP BY h.company, h.week
)"""

TRAILING_WINDOW = with_ctes(*BASE, TRAILING) + "SELECT * FROM recent"

ASSIGN_RELATIVE_WEEK = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + """
SELECT company, username, "timestamp", events, label, week FROM w_weeks
"""

USER_WEEK_METRICS = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + "SELECT * FROM w_metrics"

FILL_MISSING_WEEKS = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + "SELECT * FROM w_filled"

COMPANY_WEEK_TOTALS = with_ctes(*BASE, WHOLE, user_weeks("whole", "w")) + """
SELECT company, week, CAST(sum(amount_of_signin) AS BIGINT) AS amount_of_signin,
       CAST(sum(amount_of_submitted) AS BIGINT) AS amount_of_submitted, CAST(sum(all_events) AS BIGINT) AS all_events
FROM w_filled GROUP BY company, week
"""

MERGE_ROSTER = with_ctes(*BATCH, *SIZES) + "SELECT company, username FROM roster"

COMPANY_SIZES = with_ctes(*BATCH, *SIZES) + "SELECT company, number_of_user, group_size FROM sizes"

ATTACH_COMPANY_SIZE = with_ctes(*BATCH, *SIZES) + "SELECT * FROM sized"

LAST_WEEK_PER_COMPANY = with_ctes(*SIZES[3:], LAST_WEEK_ROWS) + "SELECT * FROM lastrows"

CONTINUE_USER_WEEKS = with_ctes(*BATCH, *SIZES, MOVED, REFRESHED) + """
SELECT DISTINCT * FROM (SELECT * FROM refreshed UNION ALL SELECT * FROM moved)
"""

PUBLISH_HISTORY_CHANGES = "WITH stored AS (" + CONTINUE_USER_WEEKS + """),
added AS (SELECT company, count(*) AS n FROM (SELECT * FROM stored EXCEPT SELECT * FROM user_week_history) GROUP BY company),
removed AS (SELECT company, count(*) AS n FROM (SELECT * FROM user_week_history EXCEPT SELECT * FROM stored) GROUP BY company)
SELECT s.company, coalesce(any_value(a.n), 0) AS added_rows, coalesce(any_value(r.n), 0) AS removed_rows, count(*) AS rows
FROM stored s LEFT JOIN added a ON a.company = s.company LEFT JOIN removed r ON r.company = s.company
WHERE a.n > 0 OR r.n > 0 GROUP BY s.company
"""

CONTINUE_COMPANY_WEEKS = with_ctes(*BATCH, *SIZES, CONTINUED) + "SELECT * FROM continued"

REFRESH_COMPANY_SIZE = with_ctes(*BATCH, *SIZES, REFRESHED) + "SELECT * FROM refreshed"

TIER_TABLES = with_ctes(*BATCH, *SIZES, CONTINUED) + """
SELECT DISTINCT * FROM (
  SELECT company, week, amount_of_signin, amount_of_submitted, all_events, number_of_user, group_size
  FROM tier_week_history
  UNION ALL SELECT * FROM continued
)
"""

COMPANY_CHURN_RISK = "WITH stored AS (" + TIER_TABLES + """),
weekly AS (SELECT company, week, max(all_events) AS n FROM stored GROUP BY company, week)
SELECT d.company, d.week, a.n AS previous_events, d.n AS all_events, a.n - d.n AS decline
FROM weekly d
JOIN weekly c ON c.company = d.company AND c.week = d.week - 1 AND c.n > d.n
JOIN weekly b ON b.company = d.company AND b.week = d.week - 2 AND b.n > c.n
JOIN weekly a ON a.company = d.company AND a.week = d.week - 3 AND a.n > b.n
WHERE d.week = (SELECT max(week) FROM weekly m WHERE m.company = d.company)
"""

SILENT_COMPANIES = with_ctes(*BASE, TRAILING, *SIZES[3:], LAST_WEEK_ROWS) + """
SELECT company, last_week, all_events_in_week AS last_all_events FROM lastrows
WHERE company NOT IN (SELECT company FROM recent)
"""

TIER_CHANGES = with_ctes(*BATCH, *SIZES, LAST_WEEK_ROWS) + """
SELECT o.company, o.group_size AS old_group_size, z.group_size AS new_group_size,
       o.number_of_user AS old_users, z.number_of_user AS new_users
FROM lastrows o JOIN sizes z ON z.company = o.company
WHERE o.company IN (SELECT company FROM recent) AND o.group_size IS DISTINCT FROM z.group_size
"""

HISTORY_CONFLICTS = """
SELECT company, week, username, count(*) AS copies, min(all_events) AS min_all_events, max(all_events) AS max_all_events
FROM user_week_history GROUP BY company, week, username HAVING count(*) >= 2
"""

COMPANY_WEEK_TREND = """
WITH weekly AS (SELECT company, week, max(all_events) AS all_events FROM tier_week_history GROUP BY company, week)
SELECT w.company, w.week, w.all_events, p.all_events AS previous_events, w.all_events - p.all_events AS change
FROM weekly w LEFT JOIN weekly p ON p.company = w.company AND p.week = w.week - 1
"""

READ_HISTORY_AS_OF = "SELECT * FROM user_week_history"

QUERIES = {
    "trailing_window": TRAILING_WINDOW,
    "assign_relative_week": ASSIGN_RELATIVE_WEEK,
    "user_week_metrics": USER_WEEK_METRICS,
    "fill_missing_weeks": FILL_MISSING_WEEKS,
    "company_week_totals": COMPANY_WEEK_TOTALS,
    "merge_roster": MERGE_ROSTER,
    "company_sizes": COMPANY_SIZES,
    "attach_company_size": ATTACH_COMPANY_SIZE,
    "last_week_per_company": LAST_WEEK_PER_COMPANY,
    "continue_user_weeks": CONTINUE_USER_WEEKS,
    "continue_company_weeks": CONTINUE_COMPANY_WEEKS,
    "refresh_company_size": REFRESH_COMPANY_SIZE,
    "tier_tables": TIER_TABLES,
    "company_churn_risk": COMPANY_CHURN_RISK,
    "silent_companies": SILENT_COMPANIES,
    "tier_changes": TIER_CHANGES,
    "history_conflicts": HISTORY_CONFLICTS,
    "company_week_trend": COMPANY_WEEK_TREND,
    "read_history_as_of": READ_HISTORY_AS_OF,
    "weekly_company_report": CONTINUE_USER_WEEKS,
    "publish_history_changes": PUBLISH_HISTORY_CHANGES,
    "streaming_weekly_company_report": CONTINUE_USER_WEEKS,
}
