"""Approximate weekly statistics against their exact values."""

from __future__ import annotations

import math

from locations import data_dir
from pyspark.sql import functions as F

from usagelens.operators import cleanse as C
from usagelens.operators import weeks as W
from usagelens.plans import insights
from usagelens.plans.context import ReportContext


def test_active_user_estimates_within_error(spark):
    folder = data_dir("odd")
    approx = insights.approx_company_week_active_users(spark, folder)
    ctx = ReportContext(spark, folder)
    exact = W.user_week_metrics(C.with_company(ctx.cleansed()), ctx.settings).groupBy("company", "week").agg(
        F.count(F.lit(1)).alias("exact")
    )
    rows = exact.join(approx, ["company", "week"], "left").collect()
    assert all(r["active_users"] is not None for r in rows)
    close = [abs(r["active_users"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r["active_users"] - r["exact"]) <= max(0.10 * r["exact"], 1) for r in rows)


def test_quartile_estimates_within_rank_bounds(spark):
    folder = data_dir("odd")
    approx = {(r["company"], r["week"]): r for r in insights.approx_group_quartiles(spark, folder).collect()}
    ctx = ReportContext(spark, folder)
    weeks = W.user_week_metrics(C.with_company(ctx.cleansed()), ctx.settings)
    values = {}
    for r in weeks.select("company", "week", "all_events").collect():
        values.setdefault((r["company"], r["week"]), []).append(r["all_events"])
    assert set(values) == set(approx)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        for i, p in enumerate((0.25, 0.5, 0.75), start=1):
            lo = max(0, math.floor(p * (n - 1) - 0.01 * n))
            hi = min(n - 1, math.ceil(p * (n - 1) + 0.01 * n))
            assert vs[lo] <= approx[key][f"events_q{i}"] <= vs[hi], (key, p)
