"""Quartile scoring and the choice of engaged users on hand-derived groups."""

from __future__ import annotations

from usagelens.operators import engagement as E

# company, week, username, signin, submitted, all events (invented values).
SCORING_GROUPS = [
    ("A", 1, "p", 0, 0, 1),
    ("A", 1, "q", 1, 0, 4),
    ("A", 1, "r", 2, 1, 6),
    ("A", 1, "s", 5, 3, 20),
    ("B", 1, "p", 1, 0, 5),
    ("B", 1, "q", 0, 1, 5),
    ("C", 1, "p", 9, 9, 99),
    ("D", 1, "p", 2, 2, 8),
    ("D", 1, "q", 2, 2, 8),
]
SCHEMA = "company string, week long, username string, amount_of_signin long, amount_of_submitted long, all_events long"


def test_quartiles_interpolate(spark):
    q = E.group_quartiles(spark.createDataFrame(SCORING_GROUPS, SCHEMA)).filter("company = 'A'").first()
    assert (q["signin_q1"], q["signin_q2"], q["signin_q3"]) == (0.75, 1.5, 2.75)
    assert (q["submitted_q1"], q["submitted_q2"], q["submitted_q3"]) == (0.0, 0.5, 1.5)
    assert (q["events_q1"], q["events_q2"], q["events_q3"]) == (3.25, 5.0, 9.5)


def test_scores_and_kept_rows(spark):
    weeks = spark.createDataFrame(SCORING_GROUPS, SCHEMA)
    scores = E.rfm_scores(weeks, E.group_quartiles(weeks))
    got = {(r["company"], r["username"]): (r["RFMGroup"], r["RFMScore"]) for r in scores.collect()}
    assert got == {
        ("A", "p"): ("111", 3),
        ("A", "q"): ("212", 5),
        ("A", "r"): ("333", 9),
        ("A", "s"): ("444", 12),
        ("B", "p"): ("411", 6),
        ("B", "q"): ("141", 6),
        ("C", "p"): ("111", 3),
        ("D", "p"): ("111", 3),
        ("D", "q"): ("111", 3),
    }
    flags = {(r["company"], r["username"]): r["interest"] for r in E.flag_interest(scores, 9).collect()}
    assert sorted(k for k, v in flags.items() if v == 1) == [("A", "r"), ("A", "s")]
    kept = sorted((r["company"], r["username"]) for r in E.engaged_users(weeks, 9).collect())
    assert kept == [("A", "r"), ("A", "s"), ("B", "p"), ("B", "q"), ("C", "p"), ("D", "p"), ("D", "q")]


def test_every_group_keeps_a_row(spark):
    weeks = spark.createDataFrame(SCORING_GROUPS, SCHEMA)
    kept = {r["company"] for r in E.engaged_users(weeks, 12).collect()}
    assert kept == {"A", "B", "C", "D"}
