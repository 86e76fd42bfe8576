"""Bootstrap interval of the trial-to-paid conversion rate.

The conversion of trial day a to paid day b is the mean, over the trial rows
of a, of the paid rows of the same user on b (each trial row counts its
pairs, as the KPI does). The interval comes from a Poisson bootstrap: every
resample gives each block of trial rows an independent Poisson(1) weight, which matches
resampling with replacement for large samples and needs no shuffle of the
resampled rows. Blocks and weights come from hashes, with equal rows
numbered, so the result is the same on every run, however the files are split.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.dates import anchors, in_days
from kpiforge.functions.metrics import is_paid, is_trial


#: Random blocks of trials that a resample weights.
BLOCKS = 2000


def poisson_one(u: Column, terms: int = 12) -> Column:
    """Inverse CDF of Poisson(1) at a uniform u in [0, 1)."""
    cdf, p = 0.0, math.exp(-1.0)
    expr = None
    for k in range(terms):
        cdf += p
        step = (u < F.lit(cdf), F.lit(k))
        expr = F.when(*step) if expr is None else expr.when(*step)
        p /= (k + 1)
    return expr.otherwise(F.lit(terms))


def trial_outcomes(payments: DataFrame, trial_day: date, paid_day: date) -> DataFrame:
    """One row per trial row on trial_day with the user's paid rows on paid_day."""
    row = ["user_payment_id", "user_id", "payment_date", "partner_id"]
    trials = (payments.where(in_days("payment_date", trial_day, trial_day) & is_trial())
              .groupBy(*row).agg(F.count("*").alias("copies"))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
              .select("user_id", F.xxhash64(*row, "copy").alias("row_key")))
    paid = (payments.where(in_days("payment_date", paid_day, paid_day) & is_paid()
                           & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count("*").alias("paid")))
    return (trials.join(paid, "user_id", "left")
            .select("row_key", F.coalesce(F.col("paid"), F.lit(0)).alias("paid")))


def conversion_bootstrap_interval(payments: DataFrame, as_of: date, resamples: int = 1000,
                                  confidence: float = 0.95, seed: int = 7) -> DataFrame:
    """Percentile interval of the D1 -> D0 conversion from Poisson-bootstrap resamples.

    Rows are first dealt into BLOCKS random blocks, which are then weighted as a whole. So the work
    of resampling doesn't grow with the number of trials, and with few trials a block is a row.
    """
    d0, d1, _ = anchors(as_of)
    rows = trial_outcomes(payments, d1, d0)
    b = F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("b")
    u = F.pmod(F.xxhash64(F.col("row_key"), F.col("b"), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    w = poisson_one(u)
    blocks = (rows.groupBy(F.pmod("row_key", F.lit(BLOCKS)).alias("row_key"))
              .agg(F.count("*").alias("n"), F.sum("paid").alias("paid")))
    per_sample = (blocks.select("row_key", "n", "paid", b)
                  .withColumn("w", w)
                  .groupBy("b")
                  .agg(F.sum(F.col("w") * F.col("paid")).alias("num"), F.sum(F.col("w") * F.col("n")).alias("den"))
                  .where(F.col("den") > 0)
                  .select((F.col("num") / F.col("den")).alias("rate")))
    alpha = (1.0 - confidence) / 2.0
    interval = per_sample.agg(
        F.percentile(F.col("rate"), F.lit(alpha)).alias("ci_low"),
        F.percentile(F.col("rate"), F.lit(1.0 - alpha)).alias("ci_high"),
        F.count("*").alias("resamples"))
    point = rows.agg(F.count("*").alias("trials"), F.sum("paid").alias("paid"))
    return (point.select(
        F.lit(d1).alias("trial_day"), F.lit(d0).alias("paid_day"), "trials", "paid",
        F.try_divide(F.col("paid").cast("double"), F.col("trials").cast("double")).alias("conversion"),
        interval.select("ci_low").scalar().alias("ci_low"),
        interval.select("ci_high").scalar().alias("ci_high"),
        interval.select("resamples").scalar().alias("resamples"),
        F.lit(confidence).alias("confidence")))
