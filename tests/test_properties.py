"""Stated properties of queries without a fixed answer, and invariants across KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from kpiforge import jobs
from kpiforge.config import PRICE
from kpiforge.operators import cohorts, engagement, payments
from kpiforge.plans.kpis import KpiPlan
from kpiforge.sources.tables import Sources

AS_OF = date(2024, 10, 18)


def test_approx_daily_viewers_within_five_percent(spark, sf001):
    approx = {r.day: r for r in jobs.approx_daily_viewers(spark, sf001).collect()}
    exact = {r.day: r for r in jobs.daily_activity_aggregate(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, e in exact.items():
        assert approx[day].plays == e.plays
        assert abs(approx[day].approx_viewers - e.viewers) <= 0.05 * e.viewers


def test_approx_cohort_users_within_five_percent(spark, sf001):
    approx = {(r.cohort, r.payment_month): r.users for r in jobs.approx_cohort_active_users(spark, sf001).collect()}
    exact = {(r.cohort, r.payment_month): r.users for r in jobs.cohort_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_rank_within_one_percent(spark, sf001):
    src = Sources.parquet(spark, sf001)
    plays = engagement.trailing_plays(src.activity, AS_OF).where(F.col("minutes").isNotNull())
    by_day = {}
    for r in plays.select("day", "minutes").collect():
        by_day.setdefault(r.day, []).append(r.minutes)
    for r in jobs.session_minutes_quantiles(spark, sf001).collect():
        values = sorted(by_day[r.day])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(0, int(q * n + 0.999999) - 1)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v) - 1
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_title_completion_quantiles(spark, sf001):
    src = Sources.parquet(spark, sf001)
    plays = engagement.trailing_plays(src.activity, AS_OF).where(F.col("minutes").isNotNull())
    entries = engagement.catalogue(src.titles).where("duration IS NOT NULL AND duration != 0")
    by_title = {}
    for r in plays.join(entries, "title_id").select("title_id", (F.col("minutes") / F.col("duration")).alias("x")).collect():
        by_title.setdefault(r.title_id, []).append(r.x)
    got = jobs.title_completion_quantiles(spark, sf001).collect()
    assert {r.title_id for r in got} == set(by_title)
    for r in got:
        values = sorted(by_title[r.title_id])
        n = len(values)
        assert r.n == n and abs(r.avg_completion - sum(values) / n) < 1e-9
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(0, int(q * n + 0.999999) - 1)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v) - 1
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_bootstrap_interval_brackets_the_rate(spark, sf001):
    r = jobs.conversion_bootstrap_interval(spark, sf001, resamples=300).first()
    exact = KpiPlan(Sources.parquet(spark, sf001), AS_OF).kpi("trial_conversion").first().current
    # Resamples whose Poisson weights are all zero carry no rate and are not counted.
    assert r.trials > 0 and 0.9 * 300 <= r.resamples <= 300
    assert r.ci_low <= r.conversion <= r.ci_high
    assert abs(round(r.conversion, 2) - exact) < 1e-9
    # The same rows, dealt to tasks in another way.
    from kpiforge.operators.sampling import conversion_bootstrap_interval
    dealt = Sources.parquet(spark, sf001).payments.repartition(7)
    again = conversion_bootstrap_interval(dealt, AS_OF, resamples=300).first()
    assert (again.ci_low, again.ci_high) == (r.ci_low, r.ci_high)


def test_viewing_means_do_not_depend_on_the_file_layout(spark, sf001):
    from kpiforge.operators.engagement import daily_completion, daily_session_minutes
    src = Sources.parquet(spark, sf001)
    for layout in (src.activity.repartition(7), src.activity.repartition(3, "user_id")):
        for series in (lambda a: daily_session_minutes(a, AS_OF), lambda a: daily_completion(a, src.titles, AS_OF)):
            assert sorted(series(layout).collect()) == sorted(series(src.activity).collect())


def test_young_cohort_forecast_keeps_observed_months(spark, sf001):
    rows = jobs.ltr_forecast_young_cohorts(spark, sf001).collect()
    # Run date 2024-10-18: months up to 2024-09 are complete, so cohorts from 2024-04 on are young.
    assert sorted(r.cohort for r in rows)[0] == date(2024, 4, 1)
    for r in rows:
        assert 0 <= r.observed_months < 6
        assert r.forecast_paid_months >= r.observed_paid_months - 1e-12
        assert abs(r.forecast_ltr - PRICE * r.forecast_paid_months) < 1e-6


def test_young_cohort_forecast_on_hand_built_rows(spark):
    from tests.cases import sources, ts
    # Made-up sign-ups: cohorts 2024-01 (mature) and 2024-08 (only 2024-09 complete by 2024-10-18).
    users = [(1, ts("2024-01-05 10:00:00")), (2, ts("2024-01-06 10:00:00")), (3, ts("2024-08-05 10:00:00"))]
    pays = [(i, 1, None, ts(f"2024-{m:02d}-10 10:00:00"), 0) for i, m in enumerate([2, 3, 4, 5, 6, 7])]
    pays += [(10, 3, None, ts("2024-09-10 10:00:00"), 0)]
    src = sources(spark, users=users, user_payments=pays)
    from kpiforge.operators.cohorts import ltr_forecast_young_cohorts
    rows = {r.cohort: r for r in ltr_forecast_young_cohorts(src.users, src.payments, date(2024, 10, 18)).collect()}
    young = rows[date(2024, 8, 1)]
    # Curve: 0.5 at every offset. The young cohort observed 1.0 at offset 1 against the curve's
    # 0.5, so the five offsets ahead (2.5 on the curve) are scaled by 2: 1.0 + 5.0.
    assert young.observed_months == 1 and young.observed_paid_months == 1.0
    assert abs(young.forecast_paid_months - 6.0) < 1e-12
    assert date(2024, 1, 1) not in rows


def test_wide_grid_matches_long_grid(spark, sf001):
    src = Sources.parquet(spark, sf001)
    long = {(r.cohort, r.payment_month.strftime("%Y-%m") + "_ret"): r.rate
            for r in cohorts.retention_grid(src.users, src.payments).collect()}
    wide = cohorts.retention_wide(src.users, src.payments).collect()
    for row in wide:
        for col, value in row.asDict().items():
            if col != "cohort":
                assert value == long[(row.cohort, col)]


def test_kpi_invariants(spark, sf001):
    src = Sources.parquet(spark, sf001)
    plan = KpiPlan(src, AS_OF)
    rep = {r.metric: r for r in plan.report().collect()}
    assert rep["gross_cash_in"].current == PRICE * rep["payment_count"].current
    trials = {r.day: r.trial_count for r in payments.daily_trials(src.payments, AS_OF).collect()}
    assert trials.get(date(2024, 10, 17), 0) == rep["trial_count"].current
    viewers = {r.day: r.unique_viewers for r in engagement.daily_unique_viewers(src.activity, src.titles, AS_OF).collect()}
    assert viewers.get(date(2024, 10, 17), 0) <= rep["unique_viewers"].current
    for metric in rep:
        single = plan.kpi(metric).first()
        assert (single.current, single.previous, single.mom_index, single.trend) == (
            rep[metric].current, rep[metric].previous, rep[metric].mom_index, rep[metric].trend)


def test_results_survive_repartitioning(spark, sf001):
    src = Sources.parquet(spark, sf001)
    shuffled = Sources.frames(spark, users=src.users.repartition(7), user_payments=src.payments.repartition(5),
                              partner_commission=src.commissions, user_activity=src.activity.repartition(3),
                              titles=src.titles.repartition(2))
    a = sorted(tuple(r) for r in KpiPlan(src, AS_OF).report().collect())
    b = sorted(tuple(r) for r in KpiPlan(shuffled, AS_OF).report().collect())
    assert a == b


def test_ingest_splits_every_row(spark, sf001, scratch):
    src = Sources.parquet(spark, sf001)
    for name, table in [("ingest_users", "users"), ("ingest_payments", "user_payments"),
                        ("ingest_commissions", "partner_commission")]:
        out = f"{scratch}/{name}"
        accepted = getattr(jobs, name)(spark, sf001, out_dir=out).count()
        rejected = spark.read.parquet(f"{out}/quarantine")
        assert rejected.where(F.col("reason").isNull()).count() == 0
        assert accepted + rejected.count() == src.tables.read(table).count()
    snap = {r.table_name: r.row_count for r in jobs.snapshot_source_tables(spark, sf001, out_dir=f"{scratch}/s").collect()}
    assert snap["user_activity"] == src.activity.count()
    copied = spark.read.parquet(f"{scratch}/s/user_payments")
    assert copied.exceptAll(src.payments).count() == 0 and src.payments.exceptAll(copied).count() == 0


def test_forecast_without_a_mature_cohort_and_with_future_sign_ups(spark):
    from kpiforge.operators.cohorts import ltr_forecast_young_cohorts
    from tests.cases import sources, ts
    # Made-up sign-ups: one young cohort, one after the run date.
    src = sources(spark, users=[(1, ts("2024-08-05 10:00:00")), (2, ts("2024-11-05 10:00:00"))],
                  user_payments=[(1, 1, None, ts("2024-09-10 10:00:00"), 0)])
    rows = ltr_forecast_young_cohorts(src.users, src.payments, date(2024, 10, 18)).collect()
    assert [(r.cohort, r.observed_paid_months, r.forecast_ltr) for r in rows] == [(date(2024, 8, 1), 1.0, None)]


def test_digest_prints_large_values_in_full(spark):
    from kpiforge.plans.report import digest_text
    report = spark.createDataFrame([(date(2024, 10, 18), 4, "gross_cash_in", 12345678.0, 9.5, 129954505.26, "up")],
                                   "as_of date, position int, metric string, current double, previous double, mom_index double, trend string")
    assert ": 12345678.00 (9.5) ▲ up 129954505.26%" in digest_text(report).first().text
