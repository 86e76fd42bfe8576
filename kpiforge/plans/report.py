"""Report outputs for one run date: KPI table, text digest and chart data.

The chart tables pair series by date, never by position, so a day missing from
one series leaves a NULL instead of shifting the other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import anchor_columns
from kpiforge.operators import engagement, payments
from kpiforge.plans.kpis import KPI_DEFINITIONS
from kpiforge.sources.tables import Sources


def _text(value: Column) -> Column:
    """Plain decimals: from ten million on, a double's own text has an exponent."""
    plain = F.when(F.abs(value) >= 1e7, value.cast("decimal(38,2)").cast("string")).otherwise(value.cast("string"))
    return F.coalesce(plain, F.lit("n/a"))


def digest_text(report: DataFrame) -> DataFrame:
    """One message per run date: a header with D0, then one line per KPI in position order.

    Each line holds the label, the current value, the previous value in
    parentheses, an up/down marker that follows trend, and the index with '%'.
    """
    label = F.expr("CASE metric " + " ".join(f"WHEN '{m}' THEN '{text}'" for _, m, _, text in KPI_DEFINITIONS)
                   + " END")
    marker = (F.when(F.col("trend") == "up", F.lit("▲ up"))
              .when(F.col("trend") == "down", F.lit("▼ down")).otherwise(F.lit("n/a")))
    line = F.format_string("%s: %s (%s) %s %s%%", label, _text(F.col("current")),
                           _text(F.col("previous")), marker, _text(F.col("mom_index")))
    lines = report.select("as_of", "position", line.alias("line"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))),
                                    lambda x: x["line"]), "\n")
    header = F.concat(F.lit("Daily KPI report for "), F.date_format(F.date_sub("as_of", 1), "yyyy-MM-dd"),
                      F.lit(", against the same day a month earlier"))
    return (lines.groupBy("as_of").agg(body.alias("body"))
            .select("as_of", F.concat_ws("\n", header, F.col("body")).alias("text")))


def trend_series(sources: Sources, as_of: date, price: int = PRICE) -> DataFrame:
    """The five line charts as (series, day, value) rows."""
    p, a, t = sources.payments, sources.activity, sources.titles
    parts = [
        payments.daily_trials(p, as_of).select(F.lit("trials").alias("series"), "day",
                                               F.col("trial_count").alias("value")),
        payments.daily_cash_in(p, as_of, price).select(F.lit("cash_in").alias("series"), "day",
                                                       F.col("cash_in").alias("value")),
        engagement.daily_unique_viewers(a, t, as_of).select(
            F.lit("unique_viewers").alias("series"), "day", F.col("unique_viewers").alias("value")),
        engagement.daily_views_per_user(a, as_of).select(
            F.lit("avg_views_per_user").alias("series"), "day", F.col("avg_views_per_user").alias("value")),
        payments.daily_new_payer_share(p, as_of).select(
            F.lit("new_payer_share").alias("series"), "day", F.col("share").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("series", "day", F.col("value").cast("double").alias("value"))


def payments_vs_conversion(sources: Sources, as_of: date) -> DataFrame:
    """Paid charges per day beside the conversion of each trial day aligned with it."""
    paid = payments.daily_payments(sources.payments, as_of)
    conv = payments.daily_conversion(sources.payments, as_of).select(
        F.col("paid_day").alias("day"), "trial_day", "conversion")
    return paid.join(conv, "day", "left").select("day", "payment_count", "trial_day", "conversion")


def session_vs_completion(sources: Sources, as_of: date) -> DataFrame:
    """Mean session minutes per day beside that day's mean completion."""
    minutes = engagement.daily_session_minutes(sources.activity, as_of)
    completion = engagement.daily_completion(sources.activity, sources.titles, as_of)
    return minutes.join(completion, "day", "left").select("day", "avg_session_time", "avg_completion")


def ltr_breakdown(report: DataFrame) -> DataFrame:
    """CAC, LTV and LTR of the current and the previous period, from the KPI rows."""
    wide = (report.where(F.col("metric").isin("cac", "predicted_ltv", "predicted_ltr"))
            .groupBy("as_of")
            .agg(*[F.max(F.when(F.col("metric") == m, F.col(c))).alias(f"{m}_{c}")
                   for m in ("cac", "predicted_ltv", "predicted_ltr") for c in ("current", "previous")]))
    return wide.selectExpr(
        "as_of",
        "stack(2, 'current', cac_current, predicted_ltv_current, predicted_ltr_current, "
        "'previous', cac_previous, predicted_ltv_previous, predicted_ltr_previous) "
        "AS (period, cac, ltv, ltr)")


def anchor_dates(payments_df: DataFrame) -> DataFrame:
    """Run dates from the day after the first payment to the day after the last, with anchors.

    Only the earliest and latest payment day are aggregated; the calendar
    between them is generated, so the output grows with the span, not the rows.
    """
    bounds = payments_df.agg(F.min(F.to_date("payment_date")).alias("lo"),
                             F.max(F.to_date("payment_date")).alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.date_add("lo", 1), F.date_add("hi", 1))).alias("as_of"))
    return days.withColumns(anchor_columns(F.col("as_of")))
