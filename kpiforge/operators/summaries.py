"""Per-payer, per-partner and per-month summaries across the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import day_of, month_of
from kpiforge.functions.metrics import is_paid, is_trial


def first_payment_day(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Earliest payment day and payment rows of every registered payer, trials included.

    Payments are reduced per user first; registration is a semi join, so a
    user repeated in users does not repeat its payments.
    """
    per_user = (payments.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.min(day_of("payment_date")).alias("first_payment_day"),
                     F.count("*").alias("payments")))
    return per_user.join(users.select("user_id"), "user_id", "left_semi")


def user_payment_summary(users: DataFrame, payments: DataFrame, price: int = PRICE) -> DataFrame:
    """Per payer: cohort of the earliest sign-up, first and last day, trials, paid and revenue."""
    per_user = (payments.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.min(day_of("payment_date")).alias("first_day"),
                     F.max(day_of("payment_date")).alias("last_day"),
                     F.count_if(is_trial()).alias("trials"),
                     F.count_if(is_paid()).alias("paid")))
    signup = (users.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("user_id").agg(month_of(F.min("created_at")).alias("cohort")))
    return (per_user.join(signup, "user_id", "left")
            .select("user_id", "cohort", "first_day", "last_day", "trials", "paid",
                    (F.col("paid") * F.lit(price)).alias("revenue")))


def partner_trials_monthly(payments: DataFrame, commissions: DataFrame) -> DataFrame:
    """Per (partner, month) with trials: trials, trial users, contracts and their total fee.

    Trials are counted per (partner, month) before meeting the contract table,
    so the dominant partner is one pre-aggregated row; a NULL partner is its
    own group and matches no contract.
    """
    trials = (payments.where(is_trial())
              .groupBy("partner_id", month_of("payment_date").alias("month"))
              .agg(F.count("*").alias("trials"), F.count_distinct("user_id").alias("trial_users")))
    fees = (commissions.where(F.col("partner_id").isNotNull()).groupBy("partner_id")
            .agg(F.count("*").alias("contracts"), F.sum("commission").alias("fee_sum"),
                 F.count("commission").alias("fee_n")))
    joined = trials.join(F.broadcast(fees), "partner_id", "left")
    return joined.select(
        "partner_id", "month", "trials", "trial_users",
        F.coalesce(F.col("contracts"), F.lit(0)).alias("contracts"),
        F.when(F.col("fee_n") > 0, F.col("trials") * F.col("fee_sum")).alias("total_commission"))


def monthly_kpi_summary(payments: DataFrame, activity: DataFrame, price: int = PRICE) -> DataFrame:
    """Calendar-month trials, paid charges, cash-in and payers beside plays and viewers."""
    pay = (payments.groupBy(month_of("payment_date").alias("month"))
           .agg(F.count_if(is_trial()).alias("trials"), F.count_if(is_paid()).alias("paid"),
                F.count_distinct("user_id").alias("payers")))
    act = (activity.groupBy(month_of("play_start").alias("month"))
           .agg(F.count("*").alias("plays"), F.count_distinct("user_id").alias("viewers")))
    zero = F.lit(0).cast("long")
    return (pay.join(act, "month", "full")
            .select("month",
                    F.coalesce("trials", zero).alias("trials"), F.coalesce("paid", zero).alias("paid"),
                    (F.coalesce("paid", zero) * F.lit(price)).alias("cash_in"),
                    F.coalesce("payers", zero).alias("payers"), F.coalesce("plays", zero).alias("plays"),
                    F.coalesce("viewers", zero).alias("viewers")))
