"""Visits, conversion, anonymous calls and falling companies on small invented logs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from reads import counted

from usagelens.operators import behaviour, history

SETTINGS = SimpleNamespace(signin_keyword="ignin", submitted_keyword="Confirm")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-0{text}")


def found(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_visits_join_at_thirty_minutes_and_cross_midnight(spark):
    times = ["1 23:45", "2 00:15", "2 00:15", "2 00:45", "2 01:15:00.000001", "4 09:00"]
    rows = [("ann@x.example", "x", at(t)) for t in reversed(times)] + [("Ann@x.example", "x", at("2 00:20"))]
    sessions = behaviour.user_sessions(spark.createDataFrame(rows, "username string, company string, timestamp timestamp_ntz"))
    assert found(sessions.select("username", "company", "session_start", "session_end", "events")) == sorted(
        [
            ("ann@x.example", "x", at("1 23:45"), at("2 00:45"), 4),
            ("ann@x.example", "x", at("2 01:15:00.000001"), at("2 01:15:00.000001"), 1),
            ("ann@x.example", "x", at("4 09:00"), at("4 09:00"), 1),
            ("Ann@x.example", "x", at("2 00:20"), at("2 00:20"), 1),
        ],
        key=str,
    )


def test_only_confirmations_after_the_first_sign_in_count(spark):
    rows = [
        ("ann", "Signin", at("1 09:00")), ("ann", "Confirm order", at("1 09:05")),
        ("bob", "Confirm order", at("1 08:00")), ("bob", "signin", at("1 09:00")),
        ("cem", "Signin and Confirm", at("1 10:00")),
        ("dee", "Confirm order", at("1 10:00")),
        ("ann", "Signin", at("2 23:59")), ("ann", "Confirm order", at("3 00:01")),
    ]
    log = spark.createDataFrame(rows, "username string, events string, timestamp timestamp_ntz").selectExpr(
        "*", "'x' AS company", "date_format(timestamp, 'yyyy-MM-dd') AS day"
    )
    assert found(behaviour.signin_to_confirm(log, SETTINGS)) == [("x", "2026-03-01", 3, 2, 2 / 3), ("x", "2026-03-02", 1, 0, 0.0)]


def test_next_events_follow_within_thirty_minutes(spark):
    calls = [
        ("ann", "1 08:59:30", "m1", "Open"), ("ann", "1 09:00:00", "m3", "Report"), ("ann", "1 09:00:00", "m2", "Open"),
        ("ann", "1 09:30:00", "m4", "Open"),  # exactly thirty minutes later
        ("ann", "1 10:00:01", "m5", "Report"),  # a second too late
        ("bob", "1 09:00:10", "m6", "Report"),  # another user
    ]
    rows = [(user, at(moment), call, event) for user, moment, call, event in calls]
    log = spark.createDataFrame(rows, "username string, timestamp timestamp_ntz, message_id string, events string")
    assert found(behaviour.next_events(log)) == [("Open", "Open", 1, 1 / 3), ("Open", "Report", 1, 1 / 3), ("Report", "Open", 1, 1 / 3)]


def test_users_stay_active_for_the_days_of_each_span(spark):
    days = {("x", "ann"): [1, 1, 3, 20], ("x", "bob"): [9], ("y", "cem"): [19]}
    rows = [(company, user, dt.datetime(2026, 3, day, 23)) for (company, user), active in days.items() for day in active]
    log = spark.createDataFrame(rows, "company string, username string, timestamp timestamp_ntz")
    numbers = {(row.company, row.day[-2:]): tuple(row)[2:] for row in behaviour.rolling_active_users(log).collect()}
    assert len(numbers) == 20 + 2
    assert numbers["x", "01"] == numbers["x", "03"] == (1, 1, 1, 1.0)
    assert numbers["x", "02"] == (0, 1, 1, 0.0)
    assert numbers["x", "09"] == (1, 2, 2, 0.5)
    assert numbers["x", "10"] == (0, 1, 2, 0.0)  # the seven days since the 4th no longer hold ann
    assert numbers["x", "16"] == (0, 0, 2, 0.0)
    assert numbers["x", "20"] == (1, 1, 2, 0.5)
    assert numbers["y", "20"] == (0, 1, 1, 0.0)


def test_anonymous_calls_get_the_last_user_of_their_device(spark):
    rows = [
        ("m1", None, "d1", at("1 08:00")),  # before the first sign-in
        ("s1", "ann@x.example", "d1", at("1 09:10")),
        ("m2", None, "d1", at("1 09:10")),  # at the same moment
        ("m3", None, "d1", at("1 09:05")),  # the same hour, but earlier
        ("s2", "cem@y.example", "d1", at("2 10:00")),
        ("s3", "bob@z.example", "d1", at("2 10:00")),
        ("m4", None, "d1", at("4 10:00")),  # two users at one moment, days before
        ("m5", None, "d1", at("2 09:59")),
        ("m6", None, "d2", at("2 10:00")),  # nobody signed in
        ("m7", None, None, at("2 10:00")), ("s4", "eve@x.example", None, at("2 09:00")),  # no device
        ("s5", "", "d3", at("2 09:00")), ("m8", None, "d3", at("2 09:30")),
    ]
    log = spark.createDataFrame(rows, "message_id string, userId string, anonymousId string, timestamp timestamp_ntz")
    assert found(behaviour.stitch_anonymous(log).select("message_id", "username", "company")) == [
        ("m1", "ann@x.example", "x"), ("m2", "ann@x.example", "x"), ("m3", "ann@x.example", "x"),
        ("m4", "bob@z.example", "z"), ("m5", "ann@x.example", "x"), ("m6", None, None), ("m7", None, None), ("m8", "", None),
    ]


def test_falling_companies_need_three_falls_up_to_their_last_week(spark):
    events = {
        "falls": [(2, 50), (3, 90), (4, 70), (5, 69), (5, 60), (6, 10)],
        "recovers": [(1, 90), (2, 80), (3, 70), (4, 60), (5, 61)],
        "pauses": [(1, 90), (2, 80), (4, 70), (5, 60)],
        "stays": [(1, 90), (2, 80), (3, 80), (4, 60)],
        "new": [(1, 90), (2, 80), (3, 70)],
    }
    rows = [(company, week, n) for company, weeks in events.items() for week, n in weeks]
    falling = history.falling_companies(spark.createDataFrame(rows, "company string, week long, all_events long"))
    assert found(falling) == [("falls", 6, 90, 10, 80)]


def test_next_events_work_out_each_row_once(spark):
    rows = [("ann", at("1 09:00"), "m1", "Open"), ("ann", at("1 09:01"), "m2", "Report"), ("bob", at("1 09:00"), "m3", "Open")]
    log, reads = counted(spark.createDataFrame(rows, "username string, timestamp timestamp_ntz, message_id string, events string"), "events")
    assert found(behaviour.next_events(log)) == [("Open", "Report", 1, 1 / 2)]
    assert reads.value == 3


def test_stitching_works_out_each_row_once(spark):
    rows = [("m1", None, "d1", at("1 09:00")), ("m2", "ann@x.example", "d1", at("1 08:00")), ("m3", None, "d2", at("1 09:00"))]
    log, reads = counted(spark.createDataFrame(rows, "message_id string, userId string, anonymousId string, timestamp timestamp_ntz"), "userId")
    assert found(behaviour.stitch_anonymous(log)) == [
        ("m1", "d1", at("1 09:00"), "ann@x.example", "x"),
        ("m3", "d2", at("1 09:00"), None, None),
    ]
    assert reads.value == 3
