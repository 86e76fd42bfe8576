"""Edge cases of the KPI definitions on hand-built rows (run date 2024-10-18).

D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kpiforge.operators import engagement, payments
from kpiforge.plans.kpis import KpiPlan
from tests.cases import sources, ts

AS_OF = date(2024, 10, 18)


def kpi(src, metric, as_of=AS_OF, **kw):
    row = KpiPlan(src, as_of, **kw).kpi(metric).collect()
    assert len(row) == 1
    return row[0]


def pay(pid, user, day, trial, partner=None, time="10:00:00"):
    return (pid, user, partner, ts(f"{day} {time}"), trial)


def test_empty_previous_day(spark):
    src = sources(spark, user_payments=[pay(1, 1, "2024-10-17", 1), pay(2, 2, "2024-10-17", 1)])
    r = kpi(src, "trial_count")
    assert (r.current, r.previous, r.mom_index, r.trend) == (2.0, 0.0, None, "n/a")


def test_flat_kpi_is_down(spark):
    src = sources(spark, user_payments=[pay(1, 1, "2024-10-17", 0), pay(2, 2, "2024-09-17", 0)])
    r = kpi(src, "payment_count")
    assert (r.mom_index, r.trend) == (100.0, "down")


def test_opposite_trends_use_their_own_index(spark):
    rows = [pay(1, 1, "2024-09-17", 1), pay(2, 2, "2024-09-17", 1), pay(3, 3, "2024-10-17", 1),
            pay(4, 4, "2024-10-17", 0), pay(5, 5, "2024-10-17", 0), pay(6, 6, "2024-09-17", 0)]
    plan = KpiPlan(sources(spark, user_payments=rows), AS_OF)
    trials, paid = plan.kpi("trial_count").first(), plan.kpi("payment_count").first()
    assert (trials.trend, paid.trend) == ("down", "up")
    assert (trials.mom_index, paid.mom_index) == (50.0, 200.0)


def test_conversion_fan_out(spark):
    rows = [pay(1, 7, "2024-09-17", 1), pay(2, 7, "2024-10-17", 0, time="09:00:00"),
            pay(3, 7, "2024-10-17", 0, time="11:00:00")]
    assert kpi(sources(spark, user_payments=rows), "trial_conversion").current == 2.0


def test_conversion_without_trials_is_null(spark):
    rows = [pay(1, 7, "2024-10-17", 0)]
    r = kpi(sources(spark, user_payments=rows), "trial_conversion")
    assert (r.current, r.previous, r.trend) == (None, None, "n/a")


def test_commission_fan_out_and_null_keys(spark):
    rows = [pay(1, 1, "2024-10-17", 1, partner=1), pay(2, 2, "2024-10-17", 1, partner=2),
            pay(3, 3, "2024-10-17", 1, partner=None), pay(4, 4, "2024-10-17", 1, partner=99)]
    fees = [(10, 1, 10.0), (11, 1, 30.0), (12, 2, 80.0), (13, None, 1000.0)]
    r = kpi(sources(spark, user_payments=rows, partner_commission=fees), "cac")
    assert r.current == 40.0 and r.previous is None


def test_flags_other_than_zero_and_one_count_as_neither(spark):
    rows = [pay(1, 1, "2024-10-17", None), pay(2, 2, "2024-10-17", 2), pay(3, 3, "2024-10-17", 1)]
    plan = KpiPlan(sources(spark, user_payments=rows), AS_OF)
    assert plan.kpi("trial_count").first().current == 1.0
    assert plan.kpi("payment_count").first().current == 0.0


def _users(n_cohorts, start_year=2023):
    rows, uid = [], 0
    for i in range(n_cohorts):
        y, m = divmod(i, 12)
        for _ in range(2):
            uid += 1
            rows.append((uid, ts(f"{start_year + y}-{m + 1:02d}-05 12:00:00")))
    return rows


def test_short_history_nulls_current_ltr(spark):
    users = _users(10)
    paid = [(u, u, None, ts("2023-02-10 10:00:00"), 0) for u, _ in users[:2]]
    r = kpi(sources(spark, users=users, user_payments=paid), "predicted_ltr")
    assert r.current is None and r.previous is not None


def test_silent_cohort_and_month_gap_follow_positions(spark):
    # Cohorts 2023-01..2023-11 with two users each; only the first cohort pays.
    users = _users(11)
    # Payments of cohort 0 in 2023-01, 2023-02 and 2023-04 (a gap in 2023-03).
    paid = [(1, 1, None, ts("2023-01-10 10:00:00"), 1), (2, 1, None, ts("2023-02-10 10:00:00"), 0),
            (3, 2, None, ts("2023-04-10 10:00:00"), 0)]
    src = sources(spark, users=users, user_payments=paid)
    from kpiforge.operators.cohorts import cohort_lifetime, retention_grid
    grid = {(r.cohort_rank, r.month_rank): r.rate for r in retention_grid(src.users, src.payments).collect()}
    assert grid[(0, 0)] == 0.5 and grid[(0, 1)] == 0.5 and grid[(0, 2)] == 0.5
    assert grid[(1, 0)] is None  # a cohort that never pays has NULL rates
    life = {r.cohort_rank: r.paid_months for r in cohort_lifetime(src.users, src.payments).collect()}
    # Month rank 2 is 2023-04: positions, not calendar distance.
    assert life[0] == 1.0 and life[1] == 0.0 and len(life) == 11
    r = kpi(src, "predicted_ltr")
    assert r.current == round(299 * 1.0 / 11, 2) and r.previous == round(299 * 1.0 / 10, 2)


def test_zero_duration_and_unknown_title(spark):
    plays = [(1, 100, ts("2024-10-17 10:00:00"), ts("2024-10-17 10:30:00")),
             (2, 200, ts("2024-10-17 11:00:00"), ts("2024-10-17 11:10:00")),
             (3, 999, ts("2024-10-17 12:00:00"), ts("2024-10-17 12:10:00"))]
    titles = [(100, 60.0), (200, 0.0)]
    src = sources(spark, user_activity=plays, titles=titles)
    assert kpi(src, "completion_rate").current == 0.5
    assert kpi(src, "unique_viewers").current == 3.0
    series = {r.day: r.unique_viewers for r in engagement.daily_unique_viewers(
        src.activity, src.titles, AS_OF).collect()}
    assert series == {date(2024, 10, 17): 2}


def test_midnight_play_belongs_to_start_day(spark):
    plays = [(1, 100, ts("2024-10-16 23:50:00"), ts("2024-10-17 00:20:00"))]
    src = sources(spark, user_activity=plays, titles=[(100, 60.0)])
    rows = engagement.daily_session_minutes(src.activity, AS_OF).collect()
    assert [(r.day, r.avg_session_time) for r in rows] == [(date(2024, 10, 16), 30.0)]


def test_cut_off_is_strict(spark):
    plays = [(1, 100, ts("2024-09-17 00:00:00"), ts("2024-09-17 00:30:00")),
             (2, 100, ts("2024-09-17 00:00:01"), ts("2024-09-17 00:10:01"))]
    src = sources(spark, user_activity=plays)
    r = kpi(src, "avg_session_minutes", since=ts("2024-09-17 00:00:00"))
    assert r.previous == 10.0
    kept = engagement.plays_after(src.activity, ts("2024-09-17 00:00:00")).count()
    assert kept == 1


def test_repeat_trial_is_new_in_series_not_in_kpi(spark):
    users = [(5, ts("2024-01-01 00:00:00"))]
    rows = [pay(1, 5, "2024-05-01", 1), pay(2, 5, "2024-10-17", 1)]
    src = sources(spark, users=users, user_payments=rows)
    assert kpi(src, "new_payer_share").current == 0.0
    t9 = payments.daily_new_payer_share(src.payments, AS_OF).where(F.col("day") == date(2024, 10, 17)).first()
    assert (t9.new_payers, t9.payers, t9.share) == (1, 1, 100.0)


def test_repeated_day_of_month_gives_two_rows(spark):
    rows = [pay(1, 9, "2024-08-17", 1), pay(2, 9, "2024-09-17", 0), pay(3, 9, "2024-10-17", 0)]
    out = payments.daily_conversion(sources(spark, user_payments=rows).payments, AS_OF).collect()
    assert sorted((r.trial_day, r.paid_day, r.conversion) for r in out) == [
        (date(2024, 8, 17), date(2024, 9, 17), 1.0), (date(2024, 8, 17), date(2024, 10, 17), 1.0)]


def test_ltv_plus_cac_is_ltr(spark, sf0001):
    from kpiforge.sources.tables import Sources
    rep = {r.metric: r for r in KpiPlan(Sources.parquet(spark, sf0001), AS_OF).report().collect()}
    for side in ("current", "previous"):
        ltr, ltv, cac = (getattr(rep[m], side) for m in ("predicted_ltr", "predicted_ltv", "cac"))
        if None not in (ltr, cac):
            assert abs(ltv + cac - ltr) < 1e-9
