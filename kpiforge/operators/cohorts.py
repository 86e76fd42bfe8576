"""Sign-up cohorts: sizes, paying users per payment month, retention and lifetime revenue.

A cohort is the first day of the month of users.created_at; rows without a
sign-up time have none. Payments join users on user_id, with every flag and
date; NULL ids never match. Lifetime sums are positional: the cohort at rank i
sums the rates of the month ranks i+1 .. i+6, which is "months 1 to 6 after
sign-up" only when cohorts and payment months start together without gaps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.config import LTR_COHORTS_CURRENT, LTR_COHORTS_PREVIOUS, LTR_HORIZON, PRICE
from kpiforge.functions.dates import date_literal, month_of, ts_literal
from kpiforge.functions.metrics import is_paid, r2, ratio


def user_cohorts(users: DataFrame) -> DataFrame:
    """(user_id, cohort) of every users row with a sign-up time; repeats kept."""
    return (users.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", month_of("created_at").alias("cohort")))


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Users rows per cohort, repeated rows and ids counted each time."""
    return (users.where(F.col("created_at").isNotNull())
            .groupBy(month_of("created_at").alias("cohort"))
            .agg(F.count("*").alias("size")))


def user_months(payments: DataFrame) -> DataFrame:
    """One row per (user_id, payment_month) over all payments, with the user's first day in it.

    Retention needs the distinct months of each payer and the new-payer KPI
    the first day of each payer; both read this one whole-history shuffle.
    Undated payments belong to no month and are left out.
    """
    return (payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("user_id", month_of("payment_date").alias("payment_month"))
            .agg(F.min(F.to_date("payment_date")).alias("first_day")))


def months_from(facts: DataFrame) -> DataFrame:
    """The rows of user_months, from one row per (day, user_id) over all payments."""
    return (facts.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("user_id", month_of("day").alias("payment_month")).agg(F.min("day").alias("first_day")))


def payer_months(payments: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Distinct (user_id, payment_month) over all payments, trials included."""
    return (months if months is not None else user_months(payments)).select("user_id", "payment_month")


def cohort_active_users(users: DataFrame, payments: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Distinct paying users per (cohort, payment_month).

    Both sides are reduced to distinct keys before the join on user_id, so the
    join sees one row per user and month and one per user and cohort; a user
    listed in two cohorts counts in both.
    """
    cohorts = user_cohorts(users).distinct()
    return (cohorts.join(payer_months(payments, months), "user_id")
            .groupBy("cohort", "payment_month").agg(F.count("*").alias("users")))


def retention_grid(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Every cohort times every payment month seen, with positions and rates.

    The month axis is generated per cohort from the first to the last month
    seen (two scalar subqueries) and kept to the months actually seen, so the
    grid is built with equi-joins on calendar-sized tables. rate is distinct
    payers over cohort size: 0 in a month without payers of a paying cohort,
    NULL in every month of a cohort that never pays.
    """
    sizes = cohort_sizes(users)
    active = cohort_active_users(users, payments)
    months = active.select("payment_month").distinct()
    month_ranks = months.withColumn(
        "month_rank", (F.row_number().over(Window.orderBy("payment_month")) - 1).cast("int"))
    cohort_ranks = sizes.withColumn(
        "cohort_rank", (F.row_number().over(Window.orderBy("cohort")) - 1).cast("int"))
    span = months.agg(F.struct(F.min("payment_month").alias("lo"),
                               F.max("payment_month").alias("hi"))).scalar()
    axis = F.explode(F.sequence(span["lo"], span["hi"], F.expr("INTERVAL 1 MONTH")))
    paying = active.select("cohort").distinct().withColumn("pays", F.lit(True))
    return (cohort_ranks.select("cohort", "size", "cohort_rank", axis.alias("payment_month"))
            .join(month_ranks, "payment_month")
            .join(active, ["cohort", "payment_month"], "left")
            .join(paying, "cohort", "left")
            .select("cohort", "payment_month", "cohort_rank", "month_rank",
                    F.when(F.col("pays"), ratio(F.coalesce(F.col("users"), F.lit(0)), F.col("size")))
                    .alias("rate")))


def retention_wide(users: DataFrame, payments: DataFrame) -> DataFrame:
    """The grid pivoted: one row per cohort, one 'YYYY-MM_ret' rate column per month."""
    grid = retention_grid(users, payments)
    rows = grid.collect()  # a row for each cohort and month of the calendar
    months = sorted({r.payment_month.strftime("%Y-%m_ret") for r in rows})
    label = F.concat(F.date_format("payment_month", "yyyy-MM"), F.lit("_ret"))
    return (users.sparkSession.createDataFrame(rows, grid.schema).withColumn("label", label)
            .groupBy("cohort").pivot("label", months).agg(F.first("rate")).orderBy("cohort"))


def cohort_lifetime(users: DataFrame, payments: DataFrame, horizon: int = LTR_HORIZON,
                    months: DataFrame | None = None) -> DataFrame:
    """Per cohort: the rates of month ranks cohort_rank+1 .. cohort_rank+horizon, summed.

    Only observed (cohort, month) pairs carry a rate above 0, so the sum runs
    over the paying pairs joined to their two ranks; cohorts without any such
    pair get 0. The ranking windows run over calendar-sized tables.
    """
    sizes = cohort_sizes(users)
    active = cohort_active_users(users, payments, months)
    cohort_ranks = sizes.withColumn(
        "cohort_rank", (F.row_number().over(Window.orderBy("cohort")) - 1).cast("int"))
    # Ranked in place: joining distinct months back would read the payment history again.
    ranked = active.withColumn("month_rank", F.dense_rank().over(Window.orderBy("payment_month")) - 1)
    within = F.col("month_rank").between(F.col("cohort_rank") + 1, F.col("cohort_rank") + horizon)
    rates = F.sum(F.when(within, ratio(F.col("users"), F.col("size"))))
    return (cohort_ranks.join(ranked, "cohort", "left").groupBy("cohort", "cohort_rank")
            .agg(F.coalesce(rates, F.lit(0.0)).alias("paid_months")))


def predicted_ltr_values(users: DataFrame, payments: DataFrame, price: int = PRICE,
                         horizon: int = LTR_HORIZON, cohorts: int = LTR_COHORTS_CURRENT,
                         previous_cohorts: int = LTR_COHORTS_PREVIOUS,
                         months: DataFrame | None = None) -> DataFrame:
    """One row: r2(price * mean lifetime) over the oldest cohorts, now and a month earlier.

    NULL when there are fewer cohorts than the mean needs.
    """
    life = cohort_lifetime(users, payments, horizon, months)
    rank = F.col("cohort_rank")
    agg = life.agg(F.count("*").alias("n"),
                   F.avg(F.when(rank < cohorts, F.col("paid_months"))).alias("cur"),
                   F.avg(F.when(rank < previous_cohorts, F.col("paid_months"))).alias("prev"))
    return agg.select(
        F.when(F.col("n") >= cohorts, r2(F.lit(float(price)) * F.col("cur"))).alias("current"),
        F.when(F.col("n") >= previous_cohorts, r2(F.lit(float(price)) * F.col("prev"))).alias("previous"))


def cohort_revenue_monthly(users: DataFrame, payments: DataFrame, price: int = PRICE) -> DataFrame:
    """Paid charges, payers and gross revenue per (cohort, payment_month).

    A payment repeats once per matching users row, as the join would repeat it;
    counts per (user, month) and per (user, cohort) are multiplied instead of
    joining raw rows.
    """
    paid = (payments.where(is_paid() & F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("user_id", month_of("payment_date").alias("payment_month"))
            .agg(F.count("*").alias("p")))
    members = user_cohorts(users).groupBy("user_id", "cohort").agg(F.count("*").alias("u"))
    return (members.join(paid, "user_id")
            .groupBy("cohort", "payment_month")
            .agg(F.sum(F.col("p") * F.col("u")).alias("paid_charges"),
                 F.count("*").alias("payers"))
            .withColumn("revenue", F.col("paid_charges") * F.lit(price)))


def cohort_viewing_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Viewers, plays and share of cohort size per (cohort, calendar month of play)."""
    plays = (activity.where(F.col("user_id").isNotNull() & F.col("play_start").isNotNull())
             .groupBy("user_id", month_of("play_start").alias("play_month"))
             .agg(F.count("*").alias("a")))
    members = user_cohorts(users).groupBy("user_id", "cohort").agg(F.count("*").alias("u"))
    return (members.join(plays, "user_id")
            .groupBy("cohort", "play_month")
            .agg(F.count("*").alias("viewers"), F.sum(F.col("a") * F.col("u")).alias("plays"))
            .join(cohort_sizes(users), "cohort")
            .select("cohort", "play_month", "viewers", "plays",
                    ratio(F.col("viewers"), F.col("size")).alias("share")))


def ltr_forecast_young_cohorts(users: DataFrame, payments: DataFrame, as_of: date,
                               price: int = PRICE, horizon: int = LTR_HORIZON) -> DataFrame:
    """Forecast lifetime revenue for cohorts with fewer than `horizon` complete months after sign-up.

    Offsets are calendar months after the cohort month (k = 1 .. horizon), and
    a month counts as observed once it has ended before the run date's month,
    so future-dated rows cannot make a cohort look older than it is. The curve
    is the mean retention rate at each offset over the cohorts that observed
    all offsets. A young cohort keeps its observed rates and takes the curve
    for the offsets still ahead, scaled by how its observed offsets compare with
    the curve there (1 when it has observed none). Sign-ups on or after the run date
    are left out. Without a cohort that observed all offsets the forecast is NULL.
    """
    users = users.where(F.col("created_at") < ts_literal(as_of))
    last_month = date_literal(as_of.replace(day=1))
    sizes = cohort_sizes(users)
    reach = (F.months_between(last_month, F.col("cohort")).cast("int") - 1).alias("reach")
    cohorts_ = sizes.select("cohort", "size", reach)
    active = cohort_active_users(users, payments).withColumn(
        "k", F.months_between(F.col("payment_month"), F.col("cohort")).cast("int"))
    rates = (active.where(F.col("k").between(1, horizon)).join(sizes, "cohort")
             .select("cohort", "k", ratio(F.col("users"), F.col("size")).alias("rate")))
    mature = cohorts_.where(F.col("reach") >= horizon)
    n_mature = mature.agg(F.count("*")).scalar()
    curve = (rates.join(mature.select("cohort"), "cohort").groupBy("k")
             .agg(F.sum("rate").alias("s"))
             .select("k", F.try_divide(F.col("s"), n_mature.cast("double")).alias("curve")))
    offsets = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    grid = (cohorts_.where(F.col("reach") < horizon).select("cohort", "reach", offsets)
            .join(rates, ["cohort", "k"], "left")
            .join(F.broadcast(curve), "k", "left")
            .withColumn("seen", F.col("k") <= F.col("reach")))
    zero = F.lit(0.0)
    per_cohort = grid.groupBy("cohort", "reach").agg(
        F.sum(F.when(F.col("seen"), F.coalesce(F.col("rate"), zero)).otherwise(zero)).alias("observed"),
        F.sum(F.when(F.col("seen"), F.coalesce(F.col("curve"), zero)).otherwise(zero)).alias("seen_curve"),
        F.sum(F.when(~F.col("seen"), F.coalesce(F.col("curve"), zero)).otherwise(zero)).alias("rest_curve"))
    scale = F.when(F.col("seen_curve") > 0, F.col("observed") / F.col("seen_curve")).otherwise(F.lit(1.0))
    forecast = F.when(n_mature > 0, F.col("observed") + scale * F.col("rest_curve"))
    return per_cohort.select(
        "cohort", F.greatest(F.col("reach"), F.lit(0)).alias("observed_months"),
        F.col("observed").alias("observed_paid_months"), forecast.alias("forecast_paid_months"),
        (F.lit(float(price)) * forecast).alias("forecast_ltr"))
