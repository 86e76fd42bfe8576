"""Churn scores: who is scored, what they may depend on, and how well they fit what happened."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kpiforge import jobs
from kpiforge.models.churn import churn_risk, examples
from kpiforge.sources.tables import Sources
from tests.cases import sources, ts


def test_later_rows_change_nothing_and_errors_are_small(spark, sf001, scratch):
    as_of = date(2024, 10, 18)
    s = Sources.parquet(spark, sf001)
    past = [df.where(F.col(c) < F.lit("2024-10-18")) for df, c in ((s.users, "created_at"), (s.payments, "payment_date"), (s.activity, "play_start"))]
    got = {r.user_id: r.churn_probability for r in jobs.churn_risk_scores(spark, sf001, out_dir=scratch).collect()}
    scores, _ = churn_risk(examples(*past, as_of).persist())
    again = {r.user_id: r.churn_probability for r in scores.collect()}
    assert got.keys() == again.keys() and all(abs(got[u] - again[u]) < 1e-6 for u in got)
    paid = s.payments.where("is_trial = 0 and user_id is not null")
    within = lambda a, b: {r[0] for r in paid.where(f"payment_date >= '{a}' and payment_date < '{b}'").select("user_id").distinct().collect()}
    assert got.keys() == within("2024-09-17", "2024-10-18")
    renewed = within("2024-10-18", "2024-11-22")
    actual = {u: float(u not in renewed) for u in got}
    rate = sum(actual.values()) / len(actual)
    assert sum((p - actual[u]) ** 2 for u, p in got.items()) / len(got) <= 1.05 * rate * (1 - rate)
    held_out = spark.read.parquet(f"{scratch}/churn_risk_error").first()
    assert held_out.subscribers > 100 and held_out.error <= 1.05 * held_out.plain_error


def test_without_settled_outcomes_everyone_gets_one_score(spark):
    s = sources(spark, user_payments=[(1, 1, None, ts("2024-10-01"), 0), (2, None, None, ts("2024-10-01"), 0), (3, 2, None, ts("2024-10-18"), 0),
                                      (4, 3, None, ts("2024-09-17"), 0), (5, 4, None, ts("2024-10-02"), 1)])
    scores, error = churn_risk(examples(s.users, s.payments, s.activity, date(2024, 10, 18)))
    assert sorted(map(tuple, scores.collect())) == [(1, 0.5), (3, 0.5)]
    assert error.first().subscribers == 0
