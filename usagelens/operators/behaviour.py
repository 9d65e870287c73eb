"""What users do over time: visits, the way from sign-in to confirmation, and anonymous calls.

A single account can send a large part of the log. Its rows are therefore
reduced per half hour, or dealt over hours, before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import company_key, contains_text
from usagelens.settings import ReportSettings


def user_sessions(rows: DataFrame) -> DataFrame:
    """Each user's visits: rows that follow each other within 30 minutes, 30 minutes included.

    Rows of one half hour always belong together, so the window sorts at most 48
    of their sums per user and day, however many rows there are.
    """
    moment = F.col("timestamp")
    parts = rows.groupBy(
        "username", "company", F.to_date(moment).alias("date"), F.hour(moment).alias("hour"), (F.minute(moment) >= 30).alias("half")
    ).agg(F.min(moment).alias("start"), F.max(moment).alias("end"), F.count(F.lit(1)).alias("events"))
    in_order = Window.partitionBy("username").orderBy("start")
    pause = F.col("start") - F.lag("end").over(in_order)
    numbered = parts.withColumn("new", (pause > F.expr("INTERVAL '30' MINUTE")).cast("int")).withColumn(
        "session", F.coalesce(F.sum("new").over(in_order), F.lit(0))
    )
    return (
        numbered.groupBy("username", "session")
        .agg(
            F.first("company").alias("company"),
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def signin_to_confirm(rows: DataFrame, settings: ReportSettings) -> DataFrame:
    """Per company and day: users who signed in, and those of them who confirmed something afterwards."""
    moment, events = F.col("timestamp"), F.col("events")
    users = rows.groupBy("company", "day", "username").agg(
        F.min(F.when(contains_text(events, settings.signin_keyword), moment)).alias("first_signin"),
        F.max(F.when(contains_text(events, settings.submitted_keyword), moment)).alias("last_confirmation"),
    )
    counts = (
        users.filter(F.col("first_signin").isNotNull())
        .groupBy("company", "day")
        .agg(
            F.count(F.lit(1)).alias("signed_in_users"),
            F.count_if(F.col("last_confirmation") >= F.col("first_signin")).alias("confirmed_users"),
        )
    )
    return counts.withColumn("conversion", F.col("confirmed_users") / F.col("signed_in_users"))


def next_events(rows: DataFrame) -> DataFrame:
    """How often each event is followed by each other one within 30 minutes, and its share of all such events.

    Rows need a ``message_id``, which orders those of one moment. They are put in order within
    one user and minute; between minutes only the first and last row of each are compared.
    """
    place = F.struct("timestamp", "message_id", "events")
    moments = rows.select("username", F.date_trunc("minute", "timestamp").alias("minute"), place.alias("at"))
    moments = moments.repartition("username", "minute")  # one shuffle for both uses
    following = F.lead("at").over(Window.partitionBy("username", "minute").orderBy("at"))
    within = moments.select(F.col("at").alias("one"), following.alias("next"), F.lit(1).alias("row"))
    minutes = moments.groupBy("username", "minute").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    next_minute = F.lead("first").over(Window.partitionBy("username").orderBy("minute"))
    between = minutes.select(F.col("last").alias("one"), next_minute.alias("next"), F.lit(0).alias("row"))
    follows = F.coalesce(F.expr("next.timestamp - one.timestamp <= INTERVAL '30' MINUTE"), F.lit(False))
    steps = within.unionByName(between).select(
        F.col("one.events").alias("event_name"), F.when(follows, F.col("next.events")).alias("next_event"), follows.alias("follows"), "row"
    )
    # Every row is the first of one step within its minute, so these add up to all rows of an event.
    pairs = steps.groupBy("event_name", "next_event", "follows").agg(F.count(F.lit(1)).alias("total"), F.sum("row").alias("rows"))
    of = F.sum("rows").over(Window.partitionBy("event_name"))
    return pairs.withColumn("share", F.col("total") / of).filter("follows").select("event_name", "next_event", "total", "share")


def rolling_active_users(rows: DataFrame) -> DataFrame:
    """Per company and date: users active on it, in the 7 and in the 30 dates that end with it.

    A user starts to count on an active date and stops when the span has passed or the
    next active date takes over. Adding up these changes gives the numbers of every date,
    without a row per user and date of the span.
    """
    spans = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
    active = rows.select("company", "username", F.to_date("timestamp").alias("date")).distinct()
    taken_over = F.lead("date").over(Window.partitionBy("company", "username").orderBy("date"))
    change = [F.struct("date", *[F.lit(1).alias(name) for name in spans])]
    for name, days in spans.items():
        end = F.least(F.date_add("date", days), "next")
        change.append(F.struct(end.alias("date"), *[F.lit(-int(other == name)).alias(other) for other in spans]))
    changes = (
        active.withColumn("next", taken_over)
        .select("company", F.inline(F.array(*change)))
        .groupBy("company", "date")
        .agg(*[F.sum(name).alias(name) for name in spans])
    )
    last = active.agg(F.max("date")).first()[0]
    dates = active.groupBy("company").agg(F.min("date").alias("first"))
    calendar = dates.select("company", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date"))
    so_far = Window.partitionBy("company").orderBy("date")
    return (
        calendar.join(changes, ["company", "date"], "left")
        .select("company", F.date_format("date", "yyyy-MM-dd").alias("day"), *[F.sum(name).over(so_far).alias(name) for name in spans])
        .withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))
    )


def stitch_anonymous(rows: DataFrame) -> DataFrame:
    """Every anonymous call with the user who had last signed in on its device.

    A call before the device's first sign-in gets that first user. Rows are put in
    order within one device and hour; what an earlier hour left comes from a table
    with one row per device and hour.
    """
    # As one value, the device and hour can't be null, so both sides of the join below share their rows.
    hour = F.struct("anonymousId", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"))
    calls = rows.select("message_id", "userId", "timestamp", hour.alias("hour")).repartition("hour")
    # Of several users at one moment, the first by code point counts.
    moments = (
        calls.groupBy("hour", "timestamp")
        .agg(F.min("userId").alias("userId"), F.collect_list(F.when(F.col("userId").isNull(), F.struct("message_id"))).alias("calls"))
        .withColumn("seen", F.when(F.expr("userId IS NOT NULL AND hour.anonymousId IS NOT NULL"), F.struct("timestamp", "userId")))
    )
    hours = moments.groupBy("hour").agg(F.min("seen").alias("first"), F.max("seen").alias("last"), F.max(F.size("calls")).alias("calls"))
    device = Window.partitionBy("hour.anonymousId")
    earlier = device.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "hour", "calls", F.coalesce(F.max("last").over(earlier), F.min("first").over(device)).alias("otherwise")
    ).filter("calls > 0").drop("calls")
    so_far = Window.partitionBy("hour").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = moments.withColumn("found", F.max("seen").over(so_far)).filter(F.size("calls") > 0).join(carried, "hour", "left")
    username = F.coalesce("found", "otherwise")["userId"]
    named = placed.select(F.inline("calls"), "hour.anonymousId", "timestamp", username.alias("username"))
    return named.withColumn("company", company_key(F.col("username")))
