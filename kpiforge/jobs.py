"""Runnable jobs: one function per report output, reading the source tables from a folder.

Every job takes the Spark session and the folder holding the five source
tables as <name>.parquet (or, but for the streams, the JDBC URL of a store that has them), plus its own parameters with the report's defaults,
and returns a DataFrame. Jobs that publish tables write them below `out_dir`,
by default a folder in the cluster's shared checkpoint folder keyed by the
source folder, and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.config import (DEFAULT_AS_OF, DEFAULT_BACKFILL_END, DEFAULT_BACKFILL_START, DEFAULT_SINCE,
                             DEFAULT_TRIALS_SINCE, DEFAULT_UPSERT_CUT, PRICE)
from kpiforge.functions.dates import anchors, month_of, parse_date, parse_timestamp
from kpiforge.functions.metrics import r2, ratio
from kpiforge.models import cash_in, churn, recommend
from kpiforge.operators import audience, cohorts, engagement, payments, quality, sampling, subscriptions, summaries
from kpiforge.operators.kpi import single_row
from kpiforge.plans import kpis, report, runs
from kpiforge.sources import ingest as ingest_ops
from kpiforge.sources import readiness, snapshot
from kpiforge.sources.sinks import write_table
from kpiforge.sources.tables import Sources
from kpiforge.session import lake_dir
from kpiforge.streaming import jobs as streams
from kpiforge.streaming import history, upsert


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.open(spark, source_dir)


def _since(since) -> datetime | None:
    return None if since is None else parse_timestamp(since)


def _kpi(spark: SparkSession, source_dir: str, metric: str, as_of, since=None, price: int = PRICE) -> DataFrame:
    plan = kpis.KpiPlan(_src(spark, source_dir), parse_date(as_of), since=_since(since), price=price)
    return single_row(getattr(plan, metric)())


# --- the twelve KPIs ---------------------------------------------------------------

def trial_count(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trial starts on D0 against D1."""
    return _kpi(spark, source_dir, "trial_count", as_of)


def payment_count(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid charges on D0 against D1."""
    return _kpi(spark, source_dir, "payment_count", as_of)


def trial_conversion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid charges on D0 per trial started on D1, against D1 per D2."""
    return _kpi(spark, source_dir, "trial_conversion", as_of)


def gross_cash_in(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, price=PRICE) -> DataFrame:
    """Paid charges times the price, D0 against D1."""
    return _kpi(spark, source_dir, "gross_cash_in", as_of, price=price)


def cac(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean partner commission over the day's trial starts."""
    return _kpi(spark, source_dir, "cac", as_of)


def predicted_ltr(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, price=PRICE) -> DataFrame:
    """Lifetime revenue per user from six months of retention of the oldest cohorts."""
    return _kpi(spark, source_dir, "predicted_ltr", as_of, price=price)


def predicted_ltv(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, price=PRICE) -> DataFrame:
    """Predicted lifetime revenue minus acquisition cost."""
    return _kpi(spark, source_dir, "predicted_ltv", as_of, price=price)


def avg_session_minutes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Mean play length of the day's plays."""
    return _kpi(spark, source_dir, "avg_session_minutes", as_of, since)


def completion_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Mean fraction of the title watched per play."""
    return _kpi(spark, source_dir, "completion_rate", as_of, since)


def unique_viewers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Distinct users starting a play on the day."""
    return _kpi(spark, source_dir, "unique_viewers", as_of, since)


def views_per_user(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Plays per distinct viewer on the day."""
    return _kpi(spark, source_dir, "views_per_user", as_of, since)


def new_payer_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent of the day's registered payers paying for the first time."""
    return _kpi(spark, source_dir, "new_payer_share", as_of)


# --- trailing-month series -----------------------------------------------------------

def daily_trials(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trial rows per day of the trailing month (D1..D0)."""
    return payments.daily_trials(_src(spark, source_dir).payments, parse_date(as_of))


def daily_payments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid charges per day of the trailing month."""
    return payments.daily_payments(_src(spark, source_dir).payments, parse_date(as_of))


def daily_cash_in(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, price=PRICE) -> DataFrame:
    """Paid charges times the price per day of the trailing month."""
    return payments.daily_cash_in(_src(spark, source_dir).payments, parse_date(as_of), price)


def daily_conversion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid charges of last month's trial users per paid day, aligned to trial days by day of month."""
    return payments.daily_conversion(_src(spark, source_dir).payments, parse_date(as_of))


def daily_cac(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contract pairs and mean commission over each day's trial rows in the trailing month."""
    s = _src(spark, source_dir)
    return payments.daily_cac(s.payments, s.commissions, parse_date(as_of))


def partner_cac_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day and partner of the trailing month: trials, contract pairs and mean fee."""
    s = _src(spark, source_dir)
    return payments.partner_cac_daily(s.payments, s.commissions, parse_date(as_of))


def daily_new_payer_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct trial users over distinct payers per day with a trial, in percent."""
    return payments.daily_new_payer_share(_src(spark, source_dir).payments, parse_date(as_of))


def daily_first_payment_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day of the trailing month: registered payers and those paying for the first time."""
    d = parse_date(as_of)
    plan = kpis.KpiPlan(_src(spark, source_dir), d)
    d0, d1, _ = anchors(d)
    return (plan.new_payer_days.where(F.col("day").between(F.lit(d1), F.lit(d0)))
            .select("day", "new_payers", "payers",
                    r2(ratio(F.lit(100) * F.col("new_payers"), F.col("payers"))).alias("share")))


def daily_session_minutes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Mean play minutes per day of the trailing month, unrounded."""
    return engagement.daily_session_minutes(_src(spark, source_dir).activity, parse_date(as_of), _since(since))


def daily_completion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Mean minutes / duration over catalogue-matched plays per day, unrounded."""
    s = _src(spark, source_dir)
    return engagement.daily_completion(s.activity, s.titles, parse_date(as_of), _since(since))


def daily_unique_viewers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Distinct viewers of catalogue titles per day of the trailing month."""
    s = _src(spark, source_dir)
    return engagement.daily_unique_viewers(s.activity, s.titles, parse_date(as_of), _since(since))


def daily_views_per_user(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Plays, distinct viewers and plays per viewer per day of the trailing month."""
    return engagement.daily_views_per_user(_src(spark, source_dir).activity, parse_date(as_of), _since(since))


def session_minutes_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of play minutes per day; exact counts."""
    return engagement.session_minutes_quantiles(_src(spark, source_dir).activity, parse_date(as_of),
                                                _since(since))


def title_engagement(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None) -> DataFrame:
    """Per title played in the trailing month: plays, viewers, mean minutes and completion."""
    s = _src(spark, source_dir)
    return engagement.title_engagement(s.activity, s.titles, parse_date(as_of), _since(since))


def title_completion_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               since=None) -> DataFrame:
    """Per title of the trailing month: completion ratios counted, averaged and approximately ranked."""
    s = _src(spark, source_dir)
    return engagement.title_completion_quantiles(s.activity, s.titles, parse_date(as_of), _since(since))


def top_titles_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, since=None, top=10) -> DataFrame:
    """The titles with the most distinct viewers on each day of the trailing month."""
    return engagement.top_titles_daily(_src(spark, source_dir).activity, parse_date(as_of), top,
                                       _since(since))


# --- whole-history aggregates ------------------------------------------------------------

def daily_payment_aggregate(spark: SparkSession, source_dir: str, price=PRICE) -> DataFrame:
    """Per day over all payments: rows by flag, distinct trial users and payers, cash-in."""
    return payments.daily_payment_aggregate(_src(spark, source_dir).payments, price)


def daily_activity_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day over all plays: plays, viewers, closed plays, total and mean minutes."""
    return engagement.daily_activity_aggregate(_src(spark, source_dir).activity)


def approx_daily_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day over all plays: estimated distinct viewers (HyperLogLog++) and exact plays."""
    return engagement.approx_daily_viewers(_src(spark, source_dir).activity)


def watch_time_per_user_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and month of play: plays, distinct titles and watched minutes."""
    return engagement.watch_time_per_user_monthly(_src(spark, source_dir).activity)


def watched_titles(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Distinct catalogue entries of titles played after the cut-off."""
    s = _src(spark, source_dir)
    return engagement.watched_titles(s.titles, s.activity, parse_timestamp(since))


def first_payment_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """First payment day and payment rows of every registered payer."""
    s = _src(spark, source_dir)
    return summaries.first_payment_day(s.users, s.payments)


def user_payment_summary(spark: SparkSession, source_dir: str, price=PRICE) -> DataFrame:
    """Per payer: sign-up cohort, first and last payment day, trials, paid charges, revenue."""
    s = _src(spark, source_dir)
    return summaries.user_payment_summary(s.users, s.payments, price)


def partner_trials_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per partner and month: trials, trial users, contracts and the commission they cost."""
    s = _src(spark, source_dir)
    return summaries.partner_trials_monthly(s.payments, s.commissions)


def monthly_kpi_summary(spark: SparkSession, source_dir: str, price=PRICE) -> DataFrame:
    """Per calendar month: trials, paid charges, cash-in, payers, plays and viewers."""
    s = _src(spark, source_dir)
    return summaries.monthly_kpi_summary(s.payments, s.activity, price)


def report_anchor_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """D0, D1 and D2 of every run date the payments span."""
    return report.anchor_dates(_src(spark, source_dir).payments)


# --- cohorts ---------------------------------------------------------------------------

def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up rows per monthly cohort."""
    return cohorts.cohort_sizes(_src(spark, source_dir).users)


def cohort_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct paying users per sign-up cohort and payment month."""
    s = _src(spark, source_dir)
    return cohorts.cohort_active_users(s.users, s.payments)


def approx_cohort_active_users(spark: SparkSession, source_dir: str, rsd=0.01) -> DataFrame:
    """Like cohort_active_users with a HyperLogLog++ estimate of the distinct payers."""
    s = _src(spark, source_dir)
    members = cohorts.user_cohorts(s.users)
    pays = s.payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull()).select(
        "user_id", month_of("payment_date").alias("payment_month"))
    return (members.distinct().join(pays, "user_id")
            .groupBy("cohort", "payment_month")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention grid: every cohort times every payment month, with ranks and rates."""
    s = _src(spark, source_dir)
    return cohorts.retention_grid(s.users, s.payments)


def cohort_retention_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention grid pivoted: one row per cohort, one rate column per payment month."""
    s = _src(spark, source_dir)
    return cohorts.retention_wide(s.users, s.payments)


def cohort_lifetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort: retention rates of the six month positions after its own, summed."""
    s = _src(spark, source_dir)
    return cohorts.cohort_lifetime(s.users, s.payments)


def cohort_revenue_monthly(spark: SparkSession, source_dir: str, price=PRICE) -> DataFrame:
    """Paid charges, payers and revenue per sign-up cohort and payment month."""
    s = _src(spark, source_dir)
    return cohorts.cohort_revenue_monthly(s.users, s.payments, price)


def cohort_viewing_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewers, plays and share of cohort size per cohort and month of play."""
    s = _src(spark, source_dir)
    return cohorts.cohort_viewing_retention(s.users, s.activity)


def ltr_forecast_young_cohorts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               price=PRICE) -> DataFrame:
    """Lifetime revenue forecast of cohorts with fewer than six complete months before the run date."""
    s = _src(spark, source_dir)
    return cohorts.ltr_forecast_young_cohorts(s.users, s.payments, parse_date(as_of), price)


# --- subscribers, partners and audiences ---------------------------------------------------

def subscriber_churn_monthly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ended calendar month: active, new, kept, returned and lost subscribers, and the churn rate."""
    return subscriptions.subscriber_churn_monthly(_src(spark, source_dir).payments, parse_date(as_of))


def cohort_paid_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sign-up cohort: the share of users whose first paid charge follows a trial within 40 days."""
    s = _src(spark, source_dir)
    return subscriptions.cohort_paid_conversion(s.users, s.payments)


def trial_viewing_conversion(spark: SparkSession, source_dir: str, since=DEFAULT_TRIALS_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trials and their conversion by the number of days watched in the first week."""
    s = _src(spark, source_dir)
    return subscriptions.trial_viewing_conversion(s.payments, s.activity, parse_date(since), parse_date(as_of))


def partner_payback(spark: SparkSession, source_dir: str, price=PRICE) -> DataFrame:
    """Per partner: users brought, their revenue against the commission, and the month that pays it back."""
    s = _src(spark, source_dir)
    return subscriptions.partner_payback(s.payments, s.commissions, price)


def similar_titles(spark: SparkSession, source_dir: str, top=10, out_dir=None) -> DataFrame:
    """Per title the ten titles whose audience overlaps most with its own, written as a table."""
    out = out_dir or lake_dir(spark, "similar_titles", source_dir)
    seen = audience.title_viewers(_src(spark, source_dir).activity)
    shared = audience.common_viewers(seen)
    with kpis.kept(seen):
        return write_table(audience.similar_titles(seen, shared, top), f"{out}/similar_titles")


def viewer_recommendations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    """Ten titles for every viewer that they haven't played yet, written as a table beside the hit shares of an earlier period."""
    out, s, run_date = out_dir or lake_dir(spark, "viewer_recommendations", source_dir), _src(spark, source_dir), parse_date(as_of)

    def offers(cut, weights, write):
        seen = audience.title_viewers(recommend.played_before(s.activity, cut))
        shared, catalogue = audience.common_viewers(seen), recommend.ranked_catalogue(seen, s.titles)
        with kpis.kept(seen, catalogue):
            return write(recommend.recommended(seen, catalogue, audience.similar_titles(seen, shared), weights), seen, catalogue)

    earlier = run_date - timedelta(days=recommend.HIT_DAYS)
    shares = offers(earlier, recommend.WEIGHTS, lambda found, seen, catalogue: write_table(
        recommend.hit_shares(found, seen, catalogue, s.activity, earlier), f"{out}/recommendation_hit_shares"))
    best = shares.orderBy(F.desc("hit_share"), "weight").first()
    return offers(run_date, [best.weight if best else 0.0], lambda found, *_: write_table(
        found.select("user_id", "rank", "title_id", "score"), f"{out}/viewer_recommendations"))


def churn_risk_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    """Every current subscriber's probability of not renewing, written as a table beside the error of the model."""
    out, s = out_dir or lake_dir(spark, "churn_risk_scores", source_dir), _src(spark, source_dir)
    rows = churn.examples(s.users, s.payments, s.activity, parse_date(as_of))
    with kpis.kept(rows):
        scores, error = churn.churn_risk(rows)
        write_table(error, f"{out}/churn_risk_error")
        return write_table(scores, f"{out}/churn_risk_scores")


def cash_in_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, price=PRICE, out_dir=None) -> DataFrame:
    """Gross cash-in expected on each of the 30 days from as_of, written as a table beside the error of an earlier forecast."""
    out, run_date = out_dir or lake_dir(spark, "cash_in_forecast", source_dir), parse_date(as_of)
    charges = cash_in.daily_charges(_src(spark, source_dir).payments, run_date)
    with kpis.kept(charges):
        write_table(cash_in.forecast_error(charges, run_date, price), f"{out}/cash_in_forecast_error")
        return write_table(cash_in.cash_in_forecast(charges, run_date, price), f"{out}/cash_in_forecast")


def peak_concurrent_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: the most plays running at the same moment, and when."""
    return audience.peak_concurrent_plays(_src(spark, source_dir).activity)


def viewing_visits(spark: SparkSession, source_dir: str, gap_minutes=30) -> DataFrame:
    """Each viewer's plays joined into visits, with plays, titles and watched minutes."""
    return audience.viewing_visits(_src(spark, source_dir).activity, gap_minutes)


# --- data quality ----------------------------------------------------------------------

def payments_quality_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Data-quality counts of the payments, one row per check."""
    s = _src(spark, source_dir)
    return quality.payments_quality_report(s.payments, s.users, s.commissions, parse_date(as_of))


def activity_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality counts of the plays, one row per check."""
    s = _src(spark, source_dir)
    return quality.activity_quality_report(s.activity, s.titles, s.users)


def title_duration_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles listed with more than one running time."""
    return quality.title_duration_conflicts(_src(spark, source_dir).titles)


# --- report outputs --------------------------------------------------------------------

def _history(spark: SparkSession, source_dir: str, path: str | None) -> DataFrame | None:
    return history.payment_month_history(spark, source_dir, path) if path else None


def daily_kpi_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, out_dir=None, history_dir=None) -> DataFrame:
    """The twelve KPIs for as_of, published to a table partitioned by run date.

    With history_dir, payers by month are kept there between runs, and only new and recent payments are read.
    """
    out = out_dir or lake_dir(spark, "daily_kpi_report", source_dir)
    return runs.publish_kpi_report(_src(spark, source_dir), parse_date(as_of), out, _history(spark, source_dir, history_dir))


def kpi_digest_text(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report as one text message: header with D0, then one line per KPI. Nothing is published."""
    return report.digest_text(kpis.KpiPlan(_src(spark, source_dir), parse_date(as_of)).report())


def trend_series(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The five line-chart series of the trailing month as (series, day, value)."""
    return report.trend_series(_src(spark, source_dir), parse_date(as_of))


def payments_vs_conversion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Paid charges per day beside the conversion of the trial day aligned with it."""
    return report.payments_vs_conversion(_src(spark, source_dir), parse_date(as_of))


def session_vs_completion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean session minutes per day beside that day's mean completion."""
    return report.session_vs_completion(_src(spark, source_dir), parse_date(as_of))


def ltr_breakdown(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """CAC, LTV and LTR now and a month earlier; only those three KPIs are computed."""
    plan = kpis.KpiPlan(_src(spark, source_dir), parse_date(as_of))
    rows = plan.cac().unionByName(plan.predicted_ltr()).unionByName(plan.predicted_ltv())
    return report.ltr_breakdown(rows).select("period", "cac", "ltv", "ltr")


def daily_report_run(spark: SparkSession, source_dir: str, as_of=None, out_dir=None) -> DataFrame:
    """Compute and publish every report output for one run date (today by default).

    Payers by month are kept below out_dir, so the next run reads only new and recent payments. A relational
    store has no files to tell new rows by; there, all payments are read.
    """
    run_date = parse_date(as_of) if as_of is not None else date.today()
    out = out_dir or lake_dir(spark, "daily_report_run", source_dir)
    kept = None if source_dir.startswith("jdbc:") else f"{out}/payment_month_history"
    return runs.daily_report_run(_src(spark, source_dir), run_date, out, _history(spark, source_dir, kept))


def report_backfill(spark, source_dir, start=DEFAULT_BACKFILL_START, end=DEFAULT_BACKFILL_END,
                    out_dir=None):
    """Rebuild the KPI report for every run date in start..end, resuming after a stop."""
    out = out_dir or lake_dir(spark, "report_backfill", source_dir)
    return runs.report_backfill(_src(spark, source_dir), parse_date(start), parse_date(end), out)


def conversion_bootstrap_interval(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  resamples: int = 1000, confidence: float = 0.95, seed: int = 7) -> DataFrame:
    """Poisson-bootstrap percentile interval of the D1 -> D0 trial conversion."""
    return sampling.conversion_bootstrap_interval(_src(spark, source_dir).payments, parse_date(as_of),
                                                  resamples, confidence, seed)


# --- sources ---------------------------------------------------------------------------

def source_readiness(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per source table: can it be read, and does it hold rows of the day before as_of?"""
    return readiness.source_readiness(_src(spark, source_dir), parse_date(as_of))


# --- loads ------------------------------------------------------------------------------

def ingest_users(spark: SparkSession, source_dir: str, out_dir=None) -> DataFrame:
    """Typed sign-ups, written as a table by cohort month."""
    out = out_dir or lake_dir(spark, "ingest_users", source_dir)
    return ingest_ops.ingest_users(_src(spark, source_dir), out)


def ingest_payments(spark: SparkSession, source_dir: str, out_dir=None) -> DataFrame:
    """Typed payments with day and month; unclassifiable rows are quarantined."""
    out = out_dir or lake_dir(spark, "ingest_payments", source_dir)
    return ingest_ops.ingest_payments(_src(spark, source_dir), out)


def ingest_commissions(spark: SparkSession, source_dir: str, out_dir=None) -> DataFrame:
    """Typed contracts; contracts without a usable fee are quarantined."""
    out = out_dir or lake_dir(spark, "ingest_commissions", source_dir)
    return ingest_ops.ingest_commissions(_src(spark, source_dir), out)


def ingest_titles(spark: SparkSession, source_dir: str, out_dir=None) -> DataFrame:
    """Distinct catalogue entries with a positive running time; others are quarantined."""
    out = out_dir or lake_dir(spark, "ingest_titles", source_dir)
    return ingest_ops.ingest_titles(_src(spark, source_dir), out)


def ingest_activity(spark: SparkSession, source_dir: str, since=DEFAULT_SINCE, out_dir=None) -> DataFrame:
    """Plays after the cut-off with play day and minutes, written as a table."""
    out = out_dir or lake_dir(spark, "ingest_activity", source_dir)
    return ingest_ops.ingest_activity(_src(spark, source_dir), out, parse_timestamp(since))


def snapshot_source_tables(spark: SparkSession, source_dir: str, out_dir=None) -> DataFrame:
    """Copy the five source tables into lake tables, all at once; row counts per table."""
    out = out_dir or lake_dir(spark, "snapshot_source_tables", source_dir)
    return snapshot.snapshot_source_tables(_src(spark, source_dir), out)


def upsert_late_payments(spark: SparkSession, source_dir: str, cut=None, out_dir=None) -> DataFrame:
    """Merge a re-delivered batch of recent payments into the payments table by payment id."""
    out = out_dir or lake_dir(spark, "upsert_late_payments", source_dir)
    cut_ts = parse_timestamp(cut) if cut is not None else DEFAULT_UPSERT_CUT
    return upsert.upsert_late_payments_job(_src(spark, source_dir), cut_ts, out)


# --- streams ----------------------------------------------------------------------------

def stream_daily_payments(spark: SparkSession, source_dir: str, out_dir=None,
                          max_files_per_trigger=None) -> DataFrame:
    """Running trial, paid and cash-in counts per day as payment files arrive."""
    out = out_dir or lake_dir(spark, "stream_daily_payments", source_dir)
    return streams.stream_daily_payments(spark, source_dir, out, max_files=max_files_per_trigger)


def stream_daily_activity(spark: SparkSession, source_dir: str, out_dir=None,
                          max_files_per_trigger=None) -> DataFrame:
    """Running plays, exact distinct viewers and mean minutes per day as play files arrive."""
    out = out_dir or lake_dir(spark, "stream_daily_activity", source_dir)
    return streams.stream_daily_activity(spark, source_dir, out, max_files=max_files_per_trigger)


def stream_new_payers(spark: SparkSession, source_dir: str, out_dir=None,
                      max_files_per_trigger=None) -> DataFrame:
    """Running count of users per first-ever payment day as payment files arrive."""
    out = out_dir or lake_dir(spark, "stream_new_payers", source_dir)
    return streams.stream_new_payers(spark, source_dir, out, max_files=max_files_per_trigger)


def payment_month_history(spark: SparkSession, source_dir: str, out_dir=None, max_files_per_trigger=None) -> DataFrame:
    """Every payer's months with first day, trials and paid charges, updated from payment files not taken in before."""
    out = out_dir or lake_dir(spark, "payment_month_history", source_dir)
    return history.payment_month_history(spark, source_dir, out, max_files_per_trigger)


def stream_dedup_payments(spark: SparkSession, source_dir: str, out_dir=None,
                          max_files_per_trigger=None) -> DataFrame:
    """Payment files streamed into a table that holds each distinct row once."""
    out = out_dir or lake_dir(spark, "stream_dedup_payments", source_dir)
    return streams.stream_dedup_payments(spark, source_dir, out, max_files=max_files_per_trigger)


def incremental_activity_load(spark: SparkSession, source_dir: str, out_dir=None,
                              max_files_per_trigger=None) -> DataFrame:
    """Append play files not loaded before into the lake table, late uploads included."""
    out = out_dir or lake_dir(spark, "incremental_activity_load", source_dir)
    return streams.incremental_activity_load(spark, source_dir, out, max_files=max_files_per_trigger)
