"""Reference SQL of the weekly champion report queries (DuckDB dialect)."""

from __future__ import annotations

from usagelens.plans.common_sql import BASE, TRAILING, user_weeks, with_ctes

CHAMP = """champ AS (SELECT * FROM recent WHERE label = 1)"""
CHAMP_WEEKS = (*BASE, TRAILING, CHAMP, user_weeks("champ", "cw"))


def scoring(p: str) -> tuple[str, ...]:
    """CTEs ``{p}_q`` (quartiles), ``{p}_scored`` and ``{p}_kept`` over ``{p}_filled``."""
    return (
        f"""{p}_q AS (
  SELECT company, week,
         quantile_cont(amount_of_signin, [0.25, 0.5, 0.75]) AS qs,
         quantile_cont(amount_of_submitted, [0.25, 0.5, 0.75]) AS qm,
         quantile_cont(all_events, [0.25, 0.5, 0.75]) AS qe
  FROM {p}_filled GROUP BY company, week
)""",
        f"""{p}_scores AS (
  SELECT f.*,
         CAST(CASE WHEN f.amount_of_signin <= q.qs[1] THEN 1 WHEN f.amount_of_signin <= q.qs[2] THEN 2
                   WHEN f.amount_of_signin <= q.qs[3] THEN 3 ELSE 4 END AS BIGINT) AS Signin,
         CAST(CASE WHEN f.amount_of_submitted <= q.qm[1] THEN 1 WHEN f.amount_of_submitted <= q.qm[2] THEN 2
                   WHEN f.amount_of_submitted <= q.qm[3] THEN 3 ELSE 4 END AS BIGINT) AS Submitted,
         CAST(CASE WHEN f.all_events <= q.qe[1] THEN 1 WHEN f.all_events <= q.qe[2] THEN 2
                   WHEN f.all_events <= q.qe[3] THEN 3 ELSE 4 END AS BIGINT) AS Event
  FROM {p}_filled f JOIN {p}_q q ON q.company = f.company AND q.week = f.week
)""",
        f"""{p}_scored AS (
  SELECT *, CAST(Signin AS VARCHAR) || CAST(Submitted AS VARCHAR) || CAST(Event AS VARCHAR) AS RFMGroup,
         Signin + Submitted + Event AS RFMScore
  FROM {p}_scores
)""",
        f"""{p}_kept AS (
  SELECT x.company, x.week, x.username, x.amount_of_signin, x.amount_of_submitted, x.all_events, x.RFMScore
  FROM {p}_scored x CROSS JOIN settings s
  JOIN (SELECT company, week, max(RFMScore) AS best FROM {p}_scored GROUP BY company, week) b
    ON b.company = x.company AND b.week = x.week
  WHERE x.RFMScore >= least(s.interest_threshold, b.best)
)""",
    )


OVERRIDES = """active AS (SELECT company, count(DISTINCT username) AS active_users FROM champ GROUP BY company),
overrides AS (
  SELECT a.company,
         CAST(CASE WHEN max(r.rule_order) IS NULL THEN max(a.active_users)
                   ELSE arg_max(r.group_size, r.rule_order) END AS BIGINT) AS group_size,
         CAST(CASE WHEN max(r.rule_order) IS NULL THEN NULL
                   ELSE arg_max(r.number_of_user, r.rule_order) END AS BIGINT) AS number_of_user
  FROM active a LEFT JOIN override_rules r ON regexp_matches(a.company, r.pattern)
  GROUP BY a.company
)"""

TOTALS = """totals AS (
  SELECT k.company, k.week, CAST(sum(k.amount_of_signin) AS BIGINT) AS amount_of_signin,
         CAST(sum(k.amount_of_submitted) AS BIGINT) AS amount_of_submitted,
         CAST(sum(k.all_events) AS BIGINT) AS all_events, o.group_size, o.number_of_user
  FROM cw_kept k LEFT JOIN overrides o ON o.company = k.company
  GROUP BY k.company, k.week, o.group_size, o.number_of_user
)"""

CONTINUED = """clast AS (SELECT company, max(week) AS last_week FROM champion_week_history GROUP BY company),
ccontinued AS (
  SELECT t.company, coalesce(l.last_week, 0) + t.week AS week, t.amount_of_signin, t.amount_of_submitted,
         t.all_events, t.group_size, t.number_of_user
  FROM totals t LEFT JOIN clast l ON l.company = t.company
)"""

CARRIED = """carried AS (
  SELECT company, week + 1 AS week, CAST(0 AS BIGINT) AS amount_of_signin, CAST(0 AS BIGINT) AS amount_of_submitted,
         CAST(0 AS BIGINT) AS all_events, group_size, number_of_user
  FROM (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY week DESC, all_events DESC) AS rn
    FROM champion_week_history
  ) WHERE rn = 1 AND company NOT IN (SELECT company FROM champ)
)"""

ROUTED = """routed AS (
  SELECT r.target, m.* FROM (
    SELECT DISTINCT * FROM (
      SELECT company, week, amount_of_signin, amount_of_submitted, all_events, group_size, number_of_user
      FROM champion_week_history
      UNION ALL SELECT * FROM ccontinued
      UNION ALL SELECT * FROM carried
    )
  ) m JOIN champion_routes r ON r.company = m.company
)"""

FULL = (*CHAMP_WEEKS, *scoring("cw"), OVERRIDES, TOTALS, CONTINUED, CARRIED, ROUTED)

FILTER_CHAMPIONS = with_ctes(*BASE, TRAILING, CHAMP) + "SELECT * FROM champ"

CHAMPION_USER_WEEKS = with_ctes(*CHAMP_WEEKS) + "SELECT * FROM cw_filled"

GROUP_QUARTILES = with_ctes(*CHAMP_WEEKS, *scoring("cw")[:1]) + """
SELECT company, week, qs[1] AS signin_q1, qs[2] AS signin_q2, qs[3] AS signin_q3,
       qm[1] AS submitted_q1, qm[2] AS submitted_q2, qm[3] AS submitted_q3,
       qe[1] AS events_q1, qe[2] AS events_q2, qe[3] AS events_q3
FROM cw_q
"""

RFM_SCORES = with_ctes(*CHAMP_WEEKS, *scoring("cw")[:3]) + """
SELECT company, week, username, Signin, Submitted, Event, RFMGroup, RFMScore FROM cw_scored
"""

FLAG_INTEREST = with_ctes(*CHAMP_WEEKS, *scoring("cw")[:3]) + """
SELECT x.company, x.week, x.username, x.RFMScore, CAST(x.RFMScore >= s.interest_threshold AS BIGINT) AS interest
FROM cw_scored x CROSS JOIN settings s
"""

SELECT_ENGAGED_USERS = with_ctes(*CHAMP_WEEKS, *scoring("cw")) + "SELECT * FROM cw_kept"

USER_EVENT_COUNTS = with_ctes(*BASE, TRAILING, CHAMP) + """
SELECT username, company, count(*) AS number_of_event FROM champ GROUP BY username, company
"""

ACTIVE_USER_COUNTS = with_ctes(*BASE, TRAILING, CHAMP) + """
SELECT company, count(DISTINCT username) AS active_users FROM champ GROUP BY company
"""

APPLY_COMPANY_OVERRIDES = with_ctes(*BASE, TRAILING, CHAMP, OVERRIDES) + "SELECT * FROM overrides"

CHAMPION_COMPANY_WEEK_TOTALS = with_ctes(*CHAMP_WEEKS, *scoring("cw"), OVERRIDES, TOTALS) + """
SELECT company, week, amount_of_signin, amount_of_submitted, all_events, group_size, number_of_user FROM totals
"""

CONTINUE_CHAMPION_WEEKS = with_ctes(*CHAMP_WEEKS, *scoring("cw"), OVERRIDES, TOTALS, CONTINUED) + """
SELECT * FROM ccontinued
"""

CARRY_FORWARD_INACTIVE = with_ctes(*BASE, TRAILING, CHAMP, CARRIED) + "SELECT * FROM carried"

ROUTE_CHAMPION_TABLES = with_ctes(*FULL) + "SELECT * FROM routed"

CHAMPION_USERS = with_ctes(*BASE) + """
SELECT username, max(company) AS company, count(*) AS rows, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM cleansed WHERE label = 1 GROUP BY username
"""

ENGAGED_USERS_WHOLE_LOG = with_ctes(
    *BASE,
    """champ_all AS (SELECT * FROM cleansed WHERE label = 1 AND company IS NOT NULL)""",
    user_weeks("champ_all", "ew"),
    *scoring("ew"),
) + "SELECT * FROM ew_kept"

CHAMPION_SCORE_TREND = with_ctes(
    *BASE,
    """champ_all AS (SELECT * FROM cleansed WHERE label = 1 AND company IS NOT NULL)""",
    user_weeks("champ_all", "ew"),
    *scoring("ew")[:3],
) + """
SELECT x.company, x.week, x.username, x.RFMScore, p.RFMScore AS previous_score, x.RFMScore - p.RFMScore AS change
FROM ew_scored x
LEFT JOIN ew_scored p ON p.company = x.company AND p.username = x.username AND p.week = x.week - 1
WHERE x.username <> '0'
"""

QUERIES = {
    "filter_champions": FILTER_CHAMPIONS,
    "champion_user_weeks": CHAMPION_USER_WEEKS,
    "group_quartiles": GROUP_QUARTILES,
    "rfm_scores": RFM_SCORES,
    "flag_interest": FLAG_INTEREST,
    "select_engaged_users": SELECT_ENGAGED_USERS,
    "user_event_counts": USER_EVENT_COUNTS,
    "active_user_counts": ACTIVE_USER_COUNTS,
    "apply_company_overrides": APPLY_COMPANY_OVERRIDES,
    "champion_company_week_totals": CHAMPION_COMPANY_WEEK_TOTALS,
    "continue_champion_weeks": CONTINUE_CHAMPION_WEEKS,
    "carry_forward_inactive": CARRY_FORWARD_INACTIVE,
    "route_champion_tables": ROUTE_CHAMPION_TABLES,
    "weekly_champion_report": ROUTE_CHAMPION_TABLES,
    "champion_users": CHAMPION_USERS,
    "engaged_users_whole_log": ENGAGED_USERS_WHOLE_LOG,
    "champion_score_trend": CHAMPION_SCORE_TREND,
}
