"""Reference SQL of the erasure query (DuckDB dialect)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_PLAIN = f"translate(trim({{}}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"

ERASE_USER = f"""
WITH marked AS (
  SELECT *, coalesce({_PLAIN.format('username')} = {_PLAIN.format('$user')}, false) AS erased FROM user_week_history
)
SELECT company, username, amount_of_signin, amount_of_submitted, all_events, number_of_user, group_size, week
FROM marked WHERE NOT erased
UNION ALL
SELECT company, '0', 0, 0, 0, max(number_of_user), max(group_size), week
FROM marked GROUP BY company, week HAVING bool_and(erased)
"""

QUERIES = {"erase_user": ERASE_USER}
