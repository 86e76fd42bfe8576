"""Trailing-month chart series read from a KPI plan's shared aggregates.

A daily run already reduces the payment window (D2..D0) to one row per
(day, user) and the play window (D1..D0) to one row per (day, user, title).
Every chart series of that run date is a small aggregate of those rows, so the
run scans each fact window once instead of once per series. The standalone
series queries compute the same values straight from the source tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.dates import anchors, date_literal
from kpiforge.functions.metrics import r2, ratio
from kpiforge.plans.kpis import KpiPlan


def _window(plan: KpiPlan) -> tuple:
    d0, d1, d2 = anchors(plan.start)
    return d0, d1, d2


def _days(df: DataFrame, first, last) -> DataFrame:
    return df.where(F.col("day").between(date_literal(first), date_literal(last)))


def daily_trials(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return (_days(plan.pay_days, d1, d0).where(F.col("trials") > 0)
            .select("day", F.col("trials").alias("trial_count")))


def daily_payments(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return (_days(plan.pay_days, d1, d0).where(F.col("paid") > 0)
            .select("day", F.col("paid").alias("payment_count")))


def daily_cash_in(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return (_days(plan.pay_days, d1, d0).where(F.col("paid") > 0)
            .select("day", (F.col("paid") * F.lit(plan.price)).cast("long").alias("cash_in")))


def daily_new_payer_share(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    known = F.col("user_id").isNotNull()
    per_day = (_days(plan.pay_facts, d1, d0).groupBy("day")
               .agg(F.sum("t").alias("trial_rows"),
                    F.count_if((F.col("t") > 0) & known).alias("new_payers"),
                    F.count("user_id").alias("payers")))
    return (per_day.where(F.col("trial_rows") > 0)
            .select("day", "new_payers", "payers",
                    r2(ratio(F.lit(100) * F.col("new_payers"), F.col("payers"))).alias("share")))


def daily_conversion(plan: KpiPlan) -> DataFrame:
    d0, d1, d2 = _window(plan)
    before = d1 - timedelta(days=1)
    trial_days = _days(plan.pay_facts, d2, before)
    trials = (trial_days.groupBy(F.col("day").alias("trial_day")).agg(F.sum("t").alias("trials"))
              .where(F.col("trials") > 0))
    trial_users = trial_days.where((F.col("t") > 0) & F.col("user_id").isNotNull()).select("user_id")
    paid = (_days(plan.pay_facts, d1, d0).where((F.col("p") > 0) & F.col("user_id").isNotNull())
            .join(trial_users, "user_id", "left_semi")
            .groupBy(F.col("day").alias("paid_day")).agg(F.sum("p").alias("paid")))
    return (trials.withColumn("dom", F.dayofmonth("trial_day"))
            .join(paid.withColumn("dom", F.dayofmonth("paid_day")), "dom")
            .select("trial_day", "paid_day", "trials", "paid",
                    r2(ratio(F.col("paid"), F.col("trials"))).alias("conversion")))


def daily_session_minutes(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return _days(plan.play_days, d1, d0).select("day", F.col("avg_minutes").alias("avg_session_time"))


def daily_completion(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return _days(plan.completion_days, d1, d0)


def daily_unique_viewers(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    known = plan.titles.where(F.col("title_id").isNotNull()).select("title_id")
    return (_days(plan.play_facts, d1, d0).where(F.col("title_id").isNotNull())
            .join(known, "title_id", "left_semi")
            .groupBy("day").agg(F.count_distinct("user_id").alias("unique_viewers")))


def daily_views_per_user(plan: KpiPlan) -> DataFrame:
    d0, d1, _ = _window(plan)
    return (_days(plan.play_days, d1, d0)
            .select("day", F.col("plays").alias("views"), "viewers",
                    r2(ratio(F.col("plays"), F.col("viewers"))).alias("avg_views_per_user")))


def trend_series(plan: KpiPlan) -> DataFrame:
    """The five line charts as (series, day, value) rows."""
    parts = [
        daily_trials(plan).select(F.lit("trials").alias("series"), "day", F.col("trial_count").alias("value")),
        daily_cash_in(plan).select(F.lit("cash_in").alias("series"), "day", F.col("cash_in").alias("value")),
        daily_unique_viewers(plan).select(F.lit("unique_viewers").alias("series"), "day",
                                          F.col("unique_viewers").alias("value")),
        daily_views_per_user(plan).select(F.lit("avg_views_per_user").alias("series"), "day",
                                          F.col("avg_views_per_user").alias("value")),
        daily_new_payer_share(plan).select(F.lit("new_payer_share").alias("series"), "day",
                                           F.col("share").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("series", "day", F.col("value").cast("double").alias("value"))


def payments_vs_conversion(plan: KpiPlan) -> DataFrame:
    conv = daily_conversion(plan).select(F.col("paid_day").alias("day"), "trial_day", "conversion")
    return (daily_payments(plan).join(conv, "day", "left")
            .select("day", "payment_count", "trial_day", "conversion"))


def session_vs_completion(plan: KpiPlan) -> DataFrame:
    return (daily_session_minutes(plan).join(daily_completion(plan), "day", "left")
            .select("day", "avg_session_time", "avg_completion"))
