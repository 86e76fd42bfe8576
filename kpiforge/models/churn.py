"""Probability that a current subscriber doesn't renew, learned from earlier cuts in time.

Every example belongs to a cut, a day: its signals come from rows before the cut, its outcome from the
OUTCOME_DAYS after it. Scores are for a cut whose outcome nobody knows yet. The model learns from cuts whose
outcomes had been settled, and is measured on the latest settled one, which it hasn't seen.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.dates import date_literal, ts_literal
from kpiforge.functions.metrics import is_paid, is_trial

#: A current subscriber paid in this many days before the cut; one who churns doesn't in as many days after it.
CURRENT_DAYS, OUTCOME_DAYS = 31, 35
#: Settled cuts to learn from, besides the one that measures the model.
LEARNT_CUTS = 3
#: Probabilities stay this far from 0 and 1.
LEAST = 0.001

SIGNALS = ["paid_recent", "paid_before", "paid_months", "paid_age", "trial_age", "first_age", "signup_age",
           "plays_recent", "plays_before", "play_age"]


def cuts(as_of: date, learnt: int = LEARNT_CUTS) -> list[date]:
    """The run date, the latest cut with a known outcome, and those before it to learn from."""
    return [as_of - timedelta(days=OUTCOME_DAYS * i) for i in range(learnt + 2)]


def _between(ts: str, cut: date, first: int, last: int) -> Column:
    """From `first` days after the cut up to, not including, `last` days after it."""
    return (F.col(ts) >= ts_literal(cut + timedelta(days=first))) & (F.col(ts) < ts_literal(cut + timedelta(days=last)))


def _age(ts: Column, cut: date, most: int = 400) -> Column:
    """Days from a time to the cut, `most` where there is none."""
    return F.least(F.coalesce(F.date_diff(date_literal(cut), F.to_date(ts)), F.lit(most)), F.lit(most)).cast("double")


def examples(users: DataFrame, payments: DataFrame, activity: DataFrame, as_of: date, learnt: int = LEARNT_CUTS) -> DataFrame:
    """One row per cut and subscriber current at it: their signals, and churned (null for the run date).

    Each table is reduced to a row per user once, with the sums of all cuts side by side. No row dated
    as_of or later is read.
    """
    days = cuts(as_of, learnt)
    pay, play = {}, {}
    for i, cut in enumerate(days):
        before, paid = F.col("payment_date") < ts_literal(cut), is_paid()
        pay |= {f"current{i}": F.count_if(paid & _between("payment_date", cut, -CURRENT_DAYS, 0)),
                f"renewed{i}": F.count_if(paid & _between("payment_date", cut, 0, OUTCOME_DAYS)),
                f"older{i}": F.count_if(paid & _between("payment_date", cut, -2 * CURRENT_DAYS, -CURRENT_DAYS)),
                f"total{i}": F.count_if(paid & before),
                f"last{i}": F.max(F.when(paid & before, F.col("payment_date"))),
                f"trial{i}": F.max(F.when(is_trial() & before, F.col("payment_date")))}
        play |= {f"near{i}": F.count_if(_between("play_start", cut, -30, 0)), f"far{i}": F.count_if(_between("play_start", cut, -60, -30)),
                 f"played{i}": F.max(F.when(F.col("play_start") < ts_literal(cut), F.col("play_start")))}
    known = lambda df, ts: df.where(F.col("user_id").isNotNull() & (F.col(ts) < ts_literal(as_of))).groupBy("user_id")
    paid = known(payments, "payment_date").agg(F.min("payment_date").alias("first"), *[v.alias(k) for k, v in pay.items()])
    recent = activity.where(F.col("play_start") >= ts_literal(days[-1] - timedelta(days=60)))
    played = known(recent, "play_start").agg(*[v.alias(k) for k, v in play.items()])
    joined = known(users, "created_at").agg(F.min("created_at").alias("created"))
    everyone = (paid.where(" or ".join(f"current{i} > 0" for i in range(len(days))))
                .join(played, "user_id", "left").join(joined, "user_id", "left"))

    def at(i: int, cut: date) -> Column:
        count = lambda name: F.log1p(F.coalesce(F.col(f"{name}{i}"), F.lit(0)).cast("double"))
        values = [count("current"), count("older"), count("total"), _age(F.col(f"last{i}"), cut), _age(F.col(f"trial{i}"), cut),
                  _age(F.col("first"), cut), _age(F.col("created"), cut), count("near"), count("far"), _age(F.col(f"played{i}"), cut)]
        churned = F.lit(None) if i == 0 else (F.col(f"renewed{i}") == 0).cast("double")
        return F.struct(F.lit(i).alias("cut"), (F.col(f"current{i}") > 0).alias("current"), churned.cast("double").alias("churned"),
                        *[v.alias(n) for v, n in zip(values, SIGNALS)])

    return everyone.select("user_id", F.inline(F.array(*[at(i, cut) for i, cut in enumerate(days)]))).where("current").drop("current")


def churn_risk(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores (user_id, churn_probability) of the run date's subscribers, and the model's error on the held-out cut.

    rows come from `examples`; keep them meanwhile. The error is one row: examples, churned, the mean squared
    error of the model and that of giving everyone the churn rate it had learned from. Where the settled cuts
    hold no one, or only one outcome, everyone gets the share of those who churned (a half without any).
    """
    learnt = rows.where("cut > 1")
    n, rate = learnt.agg(F.count("*"), F.avg("churned")).first()
    if not n or rate in (0.0, 1.0):
        rate = 0.5 if rate is None else rate
        scored = rows.withColumn("p", F.lit(rate))
    else:
        vectors = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
        model = LogisticRegression(featuresCol="signals", labelCol="churned", regParam=0.01, maxIter=50).fit(vectors.transform(learnt))
        scored = model.transform(vectors.transform(rows.withColumn("churned", F.coalesce("churned", F.lit(-1.0)))))
        scored = scored.withColumn("p", vector_to_array("probability")[1])
    scored = scored.withColumn("churn_probability", F.least(F.greatest("p", F.lit(LEAST)), F.lit(1 - LEAST)))
    square = lambda guess: F.avg((guess - F.col("churned")) ** 2)
    error = scored.where("cut = 1").agg(F.count("*").alias("subscribers"), F.sum("churned").cast("long").alias("churned"),
                                        square(F.col("churn_probability")).alias("error"), square(F.lit(rate)).alias("plain_error"))
    return scored.where("cut = 0").select("user_id", "churn_probability"), error
