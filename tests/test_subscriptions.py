"""Subscriber movement, conversions and partner payback on small made-up tables with worked-out results."""

from __future__ import annotations

from datetime import date

from kpiforge.operators.subscriptions import (cohort_paid_conversion, partner_payback, subscriber_churn_monthly,
                                              trial_viewing_conversion)
from tests.cases import sources, ts


def pay(user, when, trial=0, partner=None, n=[0]):
    n[0] += 1
    return (n[0], user, partner, ts(when), trial)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_churn_counts_every_month_once(spark):
    s = sources(spark, user_payments=[
        pay(1, "2024-01-05"), pay(1, "2024-01-05"), pay(1, "2024-02-05"), pay(1, "2024-05-31T23:59:59"),
        pay(2, "2024-01-31"), pay(3, "2024-02-01", trial=1), pay(3, "2024-02-10", trial=None), pay(None, "2024-02-10"),
        pay(4, "2024-02-29"), pay(4, "2024-06-01"), pay(5, "2023-01-01", trial=1)])
    got = rows(subscriber_churn_monthly(s.payments, date(2024, 6, 30)))
    assert got == [
        (date(2024, 1, 1), 2, 2, 0, 0, 0, None),
        (date(2024, 2, 1), 2, 1, 1, 0, 1, 0.5),
        (date(2024, 3, 1), 0, 0, 0, 0, 2, 1.0),
        (date(2024, 4, 1), 0, 0, 0, 0, 0, None),
        (date(2024, 5, 1), 1, 0, 0, 1, 0, None)]
    assert len(rows(subscriber_churn_monthly(s.payments, date(2024, 7, 1)))) == 6
    assert rows(subscriber_churn_monthly(s.payments.limit(0), date(2024, 7, 1))) == []


def test_first_charge_must_follow_a_trial_within_40_days(spark):
    s = sources(spark, users=[(1, ts("2024-01-02")), (1, ts("2024-01-02")), (1, ts("2024-02-02")), (2, ts("2024-01-03")),
                              (3, ts("2024-01-04")), (4, ts("2024-01-05")), (5, None), (6, ts("2024-03-01"))],
                user_payments=[
                    pay(1, "2024-01-01", 1), pay(1, "2024-02-10"), pay(1, "2024-02-10"),     # exactly 40 days
                    pay(2, "2024-01-01", 1), pay(2, "2024-02-10T00:00:01"),                  # a second too late
                    pay(3, "2024-01-01"), pay(3, "2024-01-02", 1), pay(3, "2024-01-20"),     # paid before any trial
                    pay(4, "2024-01-01", 1), pay(4, "2024-01-01"),                           # same instant
                    pay(5, "2024-01-01", 1), pay(5, "2024-01-02"), pay(None, "2024-01-01", 1)])
    assert rows(cohort_paid_conversion(s.users, s.payments)) == [
        (date(2024, 1, 1), 5, 1, 0.2), (date(2024, 2, 1), 1, 1, 1.0), (date(2024, 3, 1), 1, 0, 0.0)]


def test_trials_by_days_watched(spark):
    s = sources(spark, user_payments=[
        pay(1, "2024-03-01T20:00", 1), pay(1, "2024-03-01T20:00", 1), pay(1, "2024-04-10T20:00"),  # 960 hours
        pay(2, "2024-03-01T20:00", 1), pay(2, "2024-04-10T20:00:01"), pay(2, "2024-03-01T19:00"),
        pay(3, "2024-03-31", 1), pay(3, "2024-04-01"),     # the last trial whose outcome is known
        pay(4, "2024-04-01", 1), pay(5, "2023-12-31", 1), pay(5, "2024-02-01", 1)],
        user_activity=[
            (1, None, ts("2024-03-01T00:00"), None), (1, 7, ts("2024-03-07T23:59"), None), (1, 7, ts("2024-03-07T12:00"), None),
            (1, 7, ts("2024-03-08T00:00"), None), (2, 7, ts("2024-02-29T23:59"), ts("2024-03-01T02:00"))])
    got = rows(trial_viewing_conversion(s.payments, s.activity, date(2024, 1, 1), date(2024, 5, 11)))
    assert got == [(0, 2, 1, 0.5), (2, 1, 1, 1.0)]


def test_partner_payback(spark):
    s = sources(spark, partner_commission=[(1, 10, 200.0), (2, 10, 400.0), (3, 20, None), (4, 30, 5000.0), (5, 40, 0.0)],
                user_payments=[
                    pay(1, "2024-01-31", 1, 10), pay(1, "2024-02-01", 0, 99), pay(1, "2024-03-01"), pay(1, "2024-01-30"),
                    pay(2, "2024-01-01", 1, None), pay(2, "2024-02-01", 1, 20), pay(2, "2024-02-01", 1, 10),  # tie: 10
                    pay(2, "2024-04-01"), pay(2, "2024-04-01"),
                    pay(3, "2024-01-01", 1, 20), pay(3, "2024-01-01", 0, 20), pay(4, "2024-01-01", 1, 30), pay(5, "2024-01-01", 1, 40),
                    pay(6, "2024-01-01", 0, 50), pay(None, "2024-01-01", 1, 10)])
    assert rows(partner_payback(s.payments, s.commissions, price=300)) == [
        (10, 2, 300.0, 4, 600.0, 300.0, 2), (20, 1, None, 1, 300.0, None, None),
        (30, 1, 5000.0, 0, 0.0, -5000.0, None), (40, 1, 0.0, 0, 0.0, 0.0, 0)]
