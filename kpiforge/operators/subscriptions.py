"""Subscribers over time: monthly movement, conversion after a trial, and what partners' users pay back.

A paid charge is a payments row with is_trial = 0, a trial one with is_trial = 1. Rows without a user or a
payment date are left out. Payments are reduced to the facts each question needs before any join, so
repeated rows and users with very many rows are combined inside each task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import date_literal, day_of, month_of, ts_literal
from kpiforge.functions.metrics import is_paid, is_trial, ratio
from kpiforge.operators.cohorts import cohort_sizes, user_cohorts

#: Days after a trial's start within which a paid charge counts as its outcome.
TRIAL_DAYS = 40


def _dated(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())


def subscriber_churn_monthly(payments: DataFrame, as_of: date) -> DataFrame:
    """Per calendar month that ended before as_of: active, new, kept, returned and lost subscribers, and churn.

    A subscriber of a month has a paid charge in it. Months run from the first with a subscriber to the
    last ended one, months without any included. Each user's months are compared with their next and
    previous one; only the month counts meet the calendar.
    """
    open_month = as_of.replace(day=1)
    months = (_dated(payments).where(is_paid() & (F.col("payment_date") < ts_literal(open_month)))
              .select("user_id", month_of("payment_date").alias("month")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(by_user), F.lead("month").over(by_user)
    moves = months.select(
        "month", before.isNull().alias("new"),
        F.coalesce(before == F.add_months("month", -1), F.lit(False)).alias("kept"),
        F.coalesce(after != F.add_months("month", 1), F.lit(True)).alias("leaves"))
    counts = moves.groupBy("month").agg(F.count("*").alias("active"), F.count_if("new").alias("new"),
                                        F.count_if("kept").alias("kept"), F.count_if("leaves").alias("leaves"))
    span = F.sequence(F.min("month"), date_literal(open_month) - F.expr("INTERVAL 1 MONTH"), F.expr("INTERVAL 1 MONTH"))
    calendar = counts.agg(F.when(F.count("*") > 0, span).alias("m")).select(F.explode("m").alias("month"))
    zero = F.lit(0).cast("long")
    filled = calendar.join(counts, "month", "left").na.fill(0)
    past = Window.orderBy("month")  # one row for each calendar month
    previous = F.lag("active", 1, 0).over(past)
    lost = F.lag("leaves", 1, 0).over(past)
    return filled.select(
        "month", "active", "new", "kept", (F.col("active") - F.col("new") - F.col("kept")).alias("returned"),
        F.coalesce(lost, zero).alias("lost"), ratio(lost, previous).alias("churn"))


def cohort_paid_conversion(users: DataFrame, payments: DataFrame, days: int = TRIAL_DAYS) -> DataFrame:
    """Per sign-up cohort: users rows, and the distinct users whose first charge follows a trial within `days`.

    A user who paid before any trial, or later than that, did not convert, whatever follows.
    """
    rows = _dated(payments)
    first = rows.where(is_paid()).groupBy("user_id").agg(F.min("payment_date").alias("charge"))
    trials = rows.where(is_trial()).select("user_id", "payment_date").distinct()
    converted = trials.join(first, "user_id").where(
        (F.col("payment_date") < F.col("charge"))
        & (F.col("payment_date") >= F.col("charge") - F.expr(f"INTERVAL '{days}' DAY"))).select("user_id").distinct()
    counts = (user_cohorts(users).distinct().join(converted, "user_id")
              .groupBy("cohort").agg(F.count("*").alias("converted")))
    n = F.coalesce("converted", F.lit(0).cast("long"))
    return (cohort_sizes(users).join(counts, "cohort", "left")
            .select("cohort", "size", n.alias("converted"), ratio(n, F.col("size")).alias("share")))


def trial_viewing_conversion(payments: DataFrame, activity: DataFrame, since: date, as_of: date,
                             days: int = TRIAL_DAYS, watch_days: int = 7) -> DataFrame:
    """Conversion of trials by the number of their first `watch_days` days on which the user watched something.

    A user's trial is their earliest. It counts if it began on since or later and its outcome, a paid
    charge within `days`, was settled before as_of. Plays are cut to the dates that such trials can
    reach and to one row for each user and day before they meet the trials.
    """
    rows = _dated(payments)
    trials = (rows.where(is_trial()).groupBy("user_id").agg(F.min("payment_date").alias("trial"))
              .where((F.col("trial") >= ts_literal(since)) & (F.date_add(day_of("trial"), days) < date_literal(as_of))))
    charges = (rows.where(is_paid() & (F.col("payment_date") > ts_literal(since)) & (F.col("payment_date") < ts_literal(as_of)))
               .select("user_id", "payment_date").distinct())
    paid = trials.join(charges, "user_id").where(
        (F.col("payment_date") > F.col("trial"))
        & (F.col("payment_date") <= F.col("trial") + F.expr(f"INTERVAL '{days}' DAY"))).select("user_id").distinct()
    watched = (activity.where((F.col("play_start") >= ts_literal(since)) & (F.col("play_start") < ts_literal(as_of)))
               .select("user_id", day_of("play_start").alias("day")).distinct())
    seen = (trials.join(watched, "user_id")
            .where(F.col("day").between(day_of("trial"), F.date_add(day_of("trial"), watch_days - 1)))
            .groupBy("user_id").agg(F.count("*").cast("int").alias("n")))
    per_user = trials.join(seen, "user_id", "left").join(paid.withColumn("paid", F.lit(True)), "user_id", "left")
    return (per_user.groupBy(F.coalesce("n", F.lit(0)).alias("days_watched"))
            .agg(F.count("*").alias("trials"), F.count("paid").alias("converted"))
            .withColumn("conversion", ratio(F.col("converted"), F.col("trials"))))


def partner_payback(payments: DataFrame, commissions: DataFrame, price: int = PRICE) -> DataFrame:
    """Per partner: the users it brought first, what they paid since, and the month in which that repays the commission.

    A user belongs to the partner of their earliest trial that names one (ties: the smaller id). Month 0
    is the calendar month of the user's start. Charges are counted per user and instant, then per
    partner and month, before they are summed up over months, so a dominant partner is a few rows.
    """
    rows = _dated(payments)
    first = F.min(F.struct("payment_date", "partner_id"))
    owners = (rows.where(is_trial() & F.col("partner_id").isNotNull()).groupBy("user_id").agg(first.alias("first"))
              .select("user_id", "first.partner_id", F.col("first.payment_date").alias("start")))
    charges = rows.where(is_paid()).groupBy("user_id", "payment_date").agg(F.count("*").alias("charges"))
    month = F.months_between(month_of("payment_date"), month_of("start")).cast("int")
    monthly = (owners.join(charges, "user_id").where(F.col("payment_date") >= F.col("start"))
               .groupBy("partner_id", month.alias("month")).agg(F.sum("charges").alias("charges")))
    users = owners.groupBy("partner_id").agg(F.count("*").alias("users"))
    cac = commissions.groupBy("partner_id").agg(F.avg("commission").alias("cac"))
    # Month 0 is there for every partner: a free partner has paid off before any charge.
    zero = F.lit(0).cast("long")
    months = monthly.unionByName(users.select("partner_id", F.lit(0).alias("month"), zero.alias("charges")))
    so_far = F.sum("charges").over(Window.partitionBy("partner_id").orderBy("month"))
    per_user = lambda n: ratio(F.lit(price) * n, F.col("users"))
    return (months.withColumn("so_far", so_far).join(users, "partner_id").join(F.broadcast(cac), "partner_id", "left")
            .groupBy("partner_id", "users", "cac")
            .agg(F.sum("charges").alias("charges"),
                 F.min(F.when(per_user(F.col("so_far")) >= F.col("cac"), F.col("month"))).alias("payback_month"))
            .withColumn("revenue_per_user", per_user(F.col("charges")))
            .select("partner_id", "users", "cac", "charges", "revenue_per_user",
                    (F.col("revenue_per_user") - F.col("cac")).alias("net_per_user"), "payback_month"))
