"""Quartile scoring of user-weeks and the choice of engaged users.

Each user-week is scored 1-4 per metric against its company-week quartiles,
the three scores are added (3-12), and per company-week the users at or above
the interest threshold are kept; when nobody reaches it, the top scorers are.

The quartiles are exact (linear interpolation). Spark's ``percentile``
aggregate keeps a value -> count map, so its buffer grows with the distinct
values of a metric, not with the users of a company, and it merges partial
buffers like any hash aggregate. Per-group values are joined back on
``(company, week)`` rather than computed with a window, and the users of a
company-week are dealt over several salts for it, so a huge company-week never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import quartile_score
from usagelens.operators.weeks import with_bounds

# Short metric names used in quartile columns, and the score column of each.
METRIC_NAMES = (
    ("amount_of_signin", "signin", "Signin"),
    ("amount_of_submitted", "submitted", "Submitted"),
    ("all_events", "events", "Event"),
)
QUARTILES = (0.25, 0.5, 0.75)


def group_quartiles(user_weeks: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of each metric per company and week."""
    aggs = [F.percentile(F.col(metric), list(QUARTILES)).alias(short) for metric, short, _ in METRIC_NAMES]
    grouped = user_weeks.groupBy("company", "week").agg(*aggs)
    return grouped.select(
        "company",
        "week",
        *[F.col(short)[i].alias(f"{short}_q{i + 1}") for _, short, _ in METRIC_NAMES for i in range(3)],
    )


def rfm_scores(user_weeks: DataFrame, quartiles: DataFrame, keep_metrics: bool = False) -> DataFrame:
    """Per user-week: the three 1-4 scores, their digits as text and their sum."""
    joined = with_bounds(user_weeks, quartiles, "username", on=("company", "week"))
    scores = [
        quartile_score(F.col(metric), F.col(f"{short}_q1"), F.col(f"{short}_q2"), F.col(f"{short}_q3")).alias(name)
        for metric, short, name in METRIC_NAMES
    ]
    scored = joined.select("company", "week", "username", *[m for m, _, _ in METRIC_NAMES], *scores)
    group = F.concat(*[F.col(name).cast("string") for _, _, name in METRIC_NAMES])
    total = sum((F.col(name) for _, _, name in METRIC_NAMES[1:]), F.col(METRIC_NAMES[0][2]))
    out = scored.withColumn("RFMGroup", group).withColumn("RFMScore", total.cast("long"))
    if keep_metrics:
        return out
    return out.select("company", "week", "username", "Signin", "Submitted", "Event", "RFMGroup", "RFMScore")


def flag_interest(scores: DataFrame, threshold: int) -> DataFrame:
    """``interest`` is 1 when the combined score reaches the threshold."""
    return scores.select(
        "company", "week", "username", "RFMScore",
        (F.col("RFMScore") >= F.lit(threshold)).cast("long").alias("interest"),
    )


def select_engaged_users(scored: DataFrame, threshold: int) -> DataFrame:
    """Keep rows scoring at least the lesser of the threshold and their group's best.

    This one rule covers all three cases: a lone user is its group's best; with
    someone at the threshold, everyone at or above it stays; with nobody there,
    everyone tied for the top score stays. Every company-week keeps a row.
    """
    best = scored.groupBy("company", "week").agg(F.max("RFMScore").alias("best"))
    joined = with_bounds(scored, best, "username", on=("company", "week"))
    kept = joined.filter(F.col("RFMScore") >= F.least(F.lit(threshold).cast("long"), F.col("best")))
    return kept.select(
        "company", "week", "username", "amount_of_signin", "amount_of_submitted", "all_events", "RFMScore"
    )


def engaged_users(user_weeks: DataFrame, threshold: int) -> DataFrame:
    """Quartiles, scores and the keep rule in one go."""
    scored = rfm_scores(user_weeks, group_quartiles(user_weeks), keep_metrics=True)
    return select_engaged_users(scored, threshold)


def score_trend(scored: DataFrame) -> DataFrame:
    """Each user-week's combined score next to the same user's score the week before.

    Filler rows ('0') are not users and are left out; ``previous_score`` and
    ``change`` are null when the user had no row in the previous week. The
    previous week is found with an equi-join on (company, user, week), so a
    large company is spread over many tasks.
    """
    users = scored.filter(F.col("username") != F.lit("0")).select("company", "week", "username", "RFMScore")
    previous = users.select(
        "company", "username", (F.col("week") + 1).alias("week"), F.col("RFMScore").alias("previous_score")
    )
    joined = users.join(previous, ["company", "username", "week"], "left")
    return joined.select(
        "company", "week", "username", "RFMScore", "previous_score",
        (F.col("RFMScore") - F.col("previous_score")).alias("change"),
    )
