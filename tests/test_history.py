"""Continuing stored history, on a small invented store."""

from __future__ import annotations

from usagelens import schemas
from usagelens.operators import companies as CO
from usagelens.operators import history as H

# Stored: acme at weeks 4 and 5 (2 users, tier 1), beta at week 2 (3 users, tier 2).
STORED = [
    ("acme", "u1", 1, 0, 3, 2, 1, 4),
    ("acme", "u2", 0, 0, 1, 2, 1, 5),
    ("beta", "v1", 2, 1, 7, 3, 2, 2),
]
# This week, all week 1: acme (now 3 users, tier 2) and cove (1 user, tier 1).
BATCH = [
    ("acme", "u1", 1, 0, 2, 3, 2, 1),
    ("acme", "u3", 0, 1, 1, 3, 2, 1),
    ("cove", "w1", 1, 0, 1, 1, 1, 1),
]
SIZES = [("acme", 3, 2), ("cove", 1, 1), ("beta", 3, 2)]


def frames(spark):
    stored = spark.createDataFrame(STORED, schemas.USER_WEEKS)
    batch = spark.createDataFrame(BATCH, schemas.USER_WEEKS)
    sizes = spark.createDataFrame(SIZES, "company string, number_of_user long, group_size long")
    return stored, batch, sizes


def test_last_weeks(spark):
    stored, _, _ = frames(spark)
    got = {r["company"]: r["last_week"] for r in H.last_week_per_company(stored).collect()}
    assert got == {"acme": 5, "beta": 2}


def test_continue_user_weeks_and_refresh(spark):
    stored, batch, sizes = frames(spark)
    refreshed = CO.refresh_company_size(stored, sizes, batch)
    out = H.continue_user_weeks(batch, stored, refreshed).collect()
    weeks = sorted((r["company"], r["username"], r["week"]) for r in out)
    assert ("acme", "u1", 6) in weeks and ("acme", "u3", 6) in weeks and ("cove", "w1", 1) in weeks
    assert [w for w in weeks if w[0] == "beta"] == [("beta", "v1", 2)]
    acme = {(r["number_of_user"], r["group_size"]) for r in out if r["company"] == "acme"}
    assert acme == {(3, 2)}
    beta = [(r["number_of_user"], r["group_size"]) for r in out if r["company"] == "beta"]
    assert beta == [(3, 2)]


def test_continue_company_weeks(spark):
    stored, batch, _ = frames(spark)
    weeks = {r["company"]: r["week"] for r in H.continue_weeks(H.company_week_batch(batch), stored).collect()}
    assert weeks == {"acme": 6, "cove": 1}


def test_carry_forward_silent_company(spark):
    stored = spark.createDataFrame(
        [("acme", 5, 1, 0, 3, 1, 2), ("beta", 2, 2, 1, 7, 2, 3), ("beta", 2, 2, 1, 9, 2, None)],
        schemas.CHAMPION_WEEKS,
    )
    active = spark.createDataFrame([("acme",)], "company string")
    rows = [tuple(r) for r in H.carry_forward_inactive(stored, active).collect()]
    assert rows == [("beta", 3, 0, 0, 0, 2, None)]


def test_merge_removes_only_whole_row_copies(spark):
    stored, _, _ = frames(spark)
    batch = spark.createDataFrame([STORED[0], STORED[0][:4] + (4, 2, 1, 4)], schemas.USER_WEEKS)
    merged = H.merge_history(stored, batch)
    assert merged.count() == len(STORED) + 1
