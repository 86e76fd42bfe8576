"""Payment KPIs and trailing-month payment series.

Trial rows have is_trial = 1 and paid rows is_trial = 0; rows with any other or
a NULL flag are neither. A payment's day is the date of payment_date. Every
window filter is a half-open range on payment_date, so it reaches the scan.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import anchors, day_of, in_days
from kpiforge.functions.metrics import is_paid, is_trial, r2, ratio
from kpiforge.operators.kpi import at_anchors


def daily_counts(payments: DataFrame, first: date, last: date) -> DataFrame:
    """Trial and paid rows per day from first to last; repeated rows count each time."""
    return (payments.where(in_days("payment_date", first, last))
            .groupBy(day_of("payment_date").alias("day"))
            .agg(F.count_if(is_trial()).alias("trials"),
                 F.count_if(is_paid()).alias("paid")))


def contract_fees(commissions: DataFrame) -> DataFrame:
    """Per partner: contracts, and the sum and count of their non-null fees.

    The contract table holds one row per affiliate contract and does not grow
    with the facts, so its per-partner summary is broadcast.
    """
    return (commissions.where(F.col("partner_id").isNotNull()).groupBy("partner_id")
            .agg(F.count("*").alias("contracts"), F.sum("commission").alias("fee_sum"),
                 F.count("commission").alias("fee_n")))


def user_day_facts(payments: DataFrame, commissions: DataFrame, first: date | None = None,
                   last: date | None = None) -> DataFrame:
    """Payments of days first..last, or of all history without them, reduced to one row per (day, user_id).

    t and p count trial and paid rows; pairs, fee_sum and fee_n add up the
    user's trial rows paired with their partner's contracts. Every payment KPI
    of the window reads from this one shuffle.
    """
    fees = F.broadcast(contract_fees(commissions))
    rows = ((payments.where(in_days("payment_date", first, last)) if first else payments)
            .select(day_of("payment_date").alias("day"), "user_id", "partner_id", "is_trial"))
    trial = is_trial()
    return (rows.join(fees, "partner_id", "left")
            .groupBy("day", "user_id")
            .agg(F.count_if(trial).alias("t"), F.count_if(is_paid()).alias("p"),
                 F.sum(F.when(trial, F.col("contracts"))).alias("pairs"),
                 F.sum(F.when(trial, F.col("fee_sum"))).alias("fee_sum"),
                 F.sum(F.when(trial, F.col("fee_n"))).alias("fee_n")))


def days_from(facts: DataFrame) -> DataFrame:
    """Per day from user_day_facts: trial and paid rows, pairs, and the mean non-null fee."""
    return (facts.groupBy("day")
            .agg(F.sum("t").alias("trials"), F.sum("p").alias("paid"),
                 F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
                 ratio(F.sum("fee_sum"), F.when(F.sum("fee_n") > 0, F.sum("fee_n"))).alias("mean_commission")))


def counts_from(facts: DataFrame) -> DataFrame:
    """Trial and paid rows per day from user_day_facts."""
    return facts.groupBy("day").agg(F.sum("t").alias("trials"), F.sum("p").alias("paid"))


def cac_from(facts: DataFrame) -> DataFrame:
    """Per day with a (trial row, contract) pair: pairs and the mean non-null fee."""
    return (facts.groupBy("day")
            .agg(F.sum("pairs").alias("trials"),
                 ratio(F.sum("fee_sum"), F.when(F.sum("fee_n") > 0, F.sum("fee_n"))).alias("mean_commission"))
            .where(F.col("trials") > 0))


def pairs_from(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(trial row on a, paid row on b) pairs of one user per wanted (a, b), from user_day_facts."""
    known = facts.where(F.col("user_id").isNotNull())
    trials = known.where(F.col("t") > 0).select("user_id", F.col("day").alias("a"), "t")
    paid = known.where(F.col("p") > 0).select("user_id", F.col("day").alias("b"), "p")
    wanted = pairs.select("a", "b").distinct()
    return (trials.join(F.broadcast(wanted), "a")
            .join(paid, ["user_id", "b"])
            .groupBy("a", "b").agg(F.sum(F.col("t") * F.col("p")).alias("pairs")))


def trial_commissions(payments: DataFrame, commissions: DataFrame,
                      first: date, last: date) -> DataFrame:
    """Every (trial row, contract) pair of equal partner_id on days first..last.

    A partner with two contracts counts twice and unknown or NULL partners drop
    out. The contract table holds one row per affiliate contract and does not
    grow with the facts, so it is broadcast.
    """
    trials = (payments.where(in_days("payment_date", first, last) & is_trial())
              .select(day_of("payment_date").alias("day"), "partner_id", "user_id"))
    fees = commissions.where(F.col("partner_id").isNotNull()).select("partner_id", "commission")
    return trials.join(F.broadcast(fees), "partner_id")


def daily_cac_values(payments: DataFrame, commissions: DataFrame,
                     first: date, last: date) -> DataFrame:
    """Per day with a pair: pairs and the unrounded mean commission."""
    return (trial_commissions(payments, commissions, first, last)
            .groupBy("day")
            .agg(F.count("*").alias("trials"), F.avg("commission").alias("mean_commission")))


# --- KPIs, one row per run date -------------------------------------------------

def trial_count_kpi(counts: DataFrame, run: DataFrame) -> DataFrame:
    return at_anchors(run, counts, "trials", "trial_count", F.lit(0))


def payment_count_kpi(counts: DataFrame, run: DataFrame) -> DataFrame:
    return at_anchors(run, counts, "paid", "payment_count", F.lit(0))


def gross_cash_in_kpi(counts: DataFrame, run: DataFrame, price: int = PRICE) -> DataFrame:
    cash = counts.select("day", (F.col("paid") * F.lit(price)).alias("cash_in"))
    return at_anchors(run, cash, "cash_in", "gross_cash_in", F.lit(0))


def cac_kpi(cac: DataFrame, run: DataFrame) -> DataFrame:
    return at_anchors(run, cac.select("day", r2(F.col("mean_commission")).alias("cac")),
                      "cac", "cac")


def trial_conversion_kpi(facts: DataFrame, counts: DataFrame, run: DataFrame) -> DataFrame:
    """current = r2(pairs(D1, D0) / trials on D1); previous = r2(pairs(D2, D1) / trials on D2).

    Both periods of every run date are one list of (a, b) day pairs, read in one
    pass and folded back to one row per run date.
    """
    sides = (run.selectExpr("as_of", "d1 AS a", "d0 AS b", "true AS now")
             .unionByName(run.selectExpr("as_of", "d2 AS a", "d1 AS b", "false AS now")))
    pairs = pairs_from(facts, sides)
    trials = counts.selectExpr("day AS a", "trials AS n")
    value = r2(ratio(F.coalesce(F.col("pairs"), F.lit(0)), F.when(F.col("n") > 0, F.col("n"))))
    per_side = (sides.join(pairs, ["a", "b"], "left").join(trials, "a", "left")
                .select("as_of", "now", value.alias("v")))
    return (per_side.groupBy("as_of")
            .agg(F.max(F.when(F.col("now"), F.col("v"))).alias("current"),
                 F.max(F.when(~F.col("now"), F.col("v"))).alias("previous"))
            .select("as_of", F.lit("trial_conversion").alias("metric"), "current", "previous"))


# --- trailing-month series for one run date ---------------------------------

def daily_trials(payments: DataFrame, as_of: date) -> DataFrame:
    d0, d1, _ = anchors(as_of)
    return (daily_counts(payments, d1, d0).where(F.col("trials") > 0)
            .select("day", F.col("trials").alias("trial_count")))


def daily_payments(payments: DataFrame, as_of: date) -> DataFrame:
    d0, d1, _ = anchors(as_of)
    return (daily_counts(payments, d1, d0).where(F.col("paid") > 0)
            .select("day", F.col("paid").alias("payment_count")))


def daily_cash_in(payments: DataFrame, as_of: date, price: int = PRICE) -> DataFrame:
    d0, d1, _ = anchors(as_of)
    return (daily_counts(payments, d1, d0).where(F.col("paid") > 0)
            .select("day", (F.col("paid") * F.lit(price)).cast("long").alias("cash_in")))


def daily_cac(payments: DataFrame, commissions: DataFrame, as_of: date) -> DataFrame:
    d0, d1, _ = anchors(as_of)
    return (daily_cac_values(payments, commissions, d1, d0)
            .select("day", "trials", r2(F.col("mean_commission")).alias("cac")))


def partner_cac_daily(payments: DataFrame, commissions: DataFrame, as_of: date) -> DataFrame:
    """Per (day, partner) of the trailing month: trial rows, (trial, contract) pairs and mean fee.

    Shows which affiliate moves the acquisition cost. Trials without a partner
    form their own group with no pairs; unknown partners have no pairs either.
    Trials are counted per (day, partner) before meeting the broadcast
    contract summary, so the dominant partner is one pre-aggregated row per day.
    """
    d0, d1, _ = anchors(as_of)
    trials = (payments.where(in_days("payment_date", d1, d0) & is_trial())
              .groupBy(day_of("payment_date").alias("day"), "partner_id")
              .agg(F.count("*").alias("trials")))
    fees = F.broadcast(contract_fees(commissions))
    return (trials.join(fees, "partner_id", "left")
            .select("day", "partner_id", "trials",
                    (F.col("trials") * F.coalesce(F.col("contracts"), F.lit(0))).alias("pairs"),
                    r2(ratio(F.col("fee_sum"), F.when(F.col("fee_n") > 0, F.col("fee_n")))).alias("cac")))


def daily_conversion(payments: DataFrame, as_of: date) -> DataFrame:
    """Paid rows of last month's trial users per paid day, aligned to trial days by day of month.

    Trials are counted per day in [D2, D1); paid rows per day in [D1, D0] count
    only users with any trial in [D2, D1). Days pair when their day of month is
    equal, so one trial day can meet two paid days.
    """
    d0, d1, d2 = anchors(as_of)
    trial_rows = payments.where(in_days("payment_date", d2, d1 - timedelta(days=1)) & is_trial())
    trials = (trial_rows.groupBy(day_of("payment_date").alias("trial_day"))
              .agg(F.count("*").alias("trials")))
    trial_users = trial_rows.where(F.col("user_id").isNotNull()).select("user_id")
    paid = (payments.where(in_days("payment_date", d1, d0) & is_paid())
            .join(trial_users, "user_id", "left_semi")
            .groupBy(day_of("payment_date").alias("paid_day"))
            .agg(F.count("*").alias("paid")))
    return (trials.withColumn("dom", F.dayofmonth("trial_day"))
            .join(paid.withColumn("dom", F.dayofmonth("paid_day")), "dom")
            .select("trial_day", "paid_day", "trials", "paid",
                    r2(ratio(F.col("paid"), F.col("trials"))).alias("conversion")))


def daily_new_payer_share(payments: DataFrame, as_of: date) -> DataFrame:
    """Per day with a trial row: distinct trial users over distinct payers, in percent.

    Rows are reduced to one per (day, user) first, so each day's distinct
    counts are plain counts over a pre-aggregated, evenly spread set.
    """
    d0, d1, _ = anchors(as_of)
    per_user = (payments.where(in_days("payment_date", d1, d0))
                .groupBy(day_of("payment_date").alias("day"), "user_id")
                .agg(F.count_if(is_trial()).alias("t")))
    per_day = (per_user.groupBy("day")
               .agg(F.sum("t").alias("trial_rows"),
                    F.count_if((F.col("t") > 0) & F.col("user_id").isNotNull()).alias("new_payers"),
                    F.count("user_id").alias("payers")))
    return (per_day.where(F.col("trial_rows") > 0)
            .select("day", "new_payers", "payers",
                    r2(ratio(F.lit(100) * F.col("new_payers"), F.col("payers"))).alias("share")))


def daily_payment_aggregate(payments: DataFrame, price: int = PRICE) -> DataFrame:
    """One row per day over all history: row counts by flag, distinct users, cash-in.

    Two-stage aggregate: (day, user) first, then day, so the distinct counts
    need no per-day set and every stage combines map-side.
    """
    per_user = (payments.groupBy(day_of("payment_date").alias("day"), "user_id")
                .agg(F.count_if(is_trial()).alias("t"), F.count_if(is_paid()).alias("p"),
                     F.count("*").alias("n")))
    return (per_user.groupBy("day")
            .agg(F.sum("t").alias("trials"), F.sum("p").alias("paid"),
                 (F.sum("n") - F.sum("t") - F.sum("p")).alias("unflagged"),
                 F.count_if((F.col("t") > 0) & F.col("user_id").isNotNull()).alias("trial_users"),
                 F.count("user_id").alias("payers"))
            .withColumn("cash_in", F.col("paid") * F.lit(price))
            .select("day", "trials", "paid", "unflagged", "trial_users", "payers", "cash_in"))
