"""Forecast of the daily gross cash-in: subscribers are charged on the same day of each month.

A day's forecast is the mean of the same days one to MONTHS months earlier, each carried forward by the
monthly growth of charges. Only rows dated before the run date are used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import date_literal, day_of, run_dates, ts_literal
from kpiforge.functions.metrics import is_paid, ratio

DAYS, MONTHS = 30, 3
#: Growth is measured over this many days against as many before them, and kept within these bounds a month.
GROWTH_DAYS, SLOWEST, FASTEST = 90, 0.8, 1.25


def daily_charges(payments: DataFrame, before: date) -> DataFrame:
    """Paid rows per day dated before a day, repeats counted: a row for each date."""
    return (payments.where(is_paid() & (F.col("payment_date") < ts_literal(before)))
            .groupBy(day_of("payment_date").alias("day")).agg(F.count("*").alias("charges")))


def cash_in_forecast(charges: DataFrame, as_of: date, price: int = PRICE) -> DataFrame:
    """forecast_cash_in of as_of and the 29 days after it, from rows of daily_charges; 0 without any charges before."""
    known = charges.where(F.col("day") < date_literal(as_of))
    since = lambda days: F.col("day") >= date_literal(as_of - timedelta(days=days))
    recent = F.sum(F.when(since(GROWTH_DAYS), F.col("charges")))
    earlier = F.sum(F.when(since(2 * GROWTH_DAYS) & ~since(GROWTH_DAYS), F.col("charges")))
    monthly = F.pow(ratio(recent, earlier), F.lit(30.4 / GROWTH_DAYS))
    growth = F.least(F.greatest(F.coalesce(monthly, F.lit(1.0)), F.lit(SLOWEST)), F.lit(FASTEST))
    past = known.agg(F.struct(growth.alias("growth"), F.min("day").alias("first"))).scalar()
    days = run_dates(charges.sparkSession, as_of, as_of + timedelta(days=DAYS - 1)).select(F.col("as_of").alias("target"))
    # After a short month, the same day a month earlier may lie ahead as well; such a day starts a month further back.
    ahead = (F.add_months("target", -1) >= date_literal(as_of)).cast("int")
    lags = days.select("target", F.explode(F.transform(F.sequence(F.lit(1), F.lit(MONTHS)), lambda k: k + ahead)).alias("months"))
    like = lags.withColumn("day", F.add_months("target", -F.col("months"))).join(known, "day", "left")
    value = F.when(F.col("day") >= past["first"], F.coalesce("charges", F.lit(0)) * F.pow(past["growth"], F.col("months")))
    return (like.groupBy(F.col("target").alias("day"))
            .agg((F.coalesce(F.avg(value), F.lit(0.0)) * price).alias("forecast_cash_in")))


def forecast_error(charges: DataFrame, as_of: date, price: int = PRICE) -> DataFrame:
    """How a forecast made DAYS days before as_of turned out: its sum, the actual sum, and the mean difference a day."""
    start = as_of - timedelta(days=DAYS)
    actual = F.coalesce("charges", F.lit(0)) * price
    return (cash_in_forecast(charges, start, price).join(charges, "day", "left")
            .agg(F.sum("forecast_cash_in").alias("forecast"), F.sum(actual).cast("double").alias("actual"),
                 F.avg(F.abs(F.col("forecast_cash_in") - actual)).alias("mean_difference")))
