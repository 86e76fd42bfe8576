"""The twelve KPIs for a range of run dates, computed as one set-based plan.

Each fact table is read over the days the range needs (D2 of the first run
date to D0 of the last) and reduced once, to one row per (day, user) for
payments and per (day, user, title) for plays; every KPI of that table reads
the reduced rows, and run dates read the per-day values at their D0 and D1. A single report is the range
of one date, and a backfill of a year is the same plan over a wider window.
Cohort lifetime revenue needs the whole payment history and does not depend
on the run date.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.config import PRICE
from kpiforge.functions.dates import anchors, date_literal, run_dates, window_of
from kpiforge.functions.metrics import r2, ratio
from kpiforge.operators import cohorts, engagement, payments
from kpiforge.operators.kpi import at_anchors, with_index
from kpiforge.sources.tables import Sources

# Position, name, unit and digest label of each KPI, in report order.
KPI_DEFINITIONS = [
    (1, "trial_count", "count", "Trials started"),
    (2, "payment_count", "count", "Paid charges"),
    (3, "trial_conversion", "fraction", "Trial to first payment conversion"),
    (4, "gross_cash_in", "rub", "Gross cash-in, RUB"),
    (5, "cac", "rub", "Acquisition cost CAC, RUB"),
    (6, "predicted_ltr", "rub", "Predicted lifetime revenue LTR, RUB"),
    (7, "predicted_ltv", "rub", "Predicted lifetime value LTV, RUB"),
    (8, "avg_session_minutes", "minutes", "Mean session, minutes"),
    (9, "completion_rate", "fraction", "Completion rate"),
    (10, "unique_viewers", "count", "Unique viewers"),
    (11, "views_per_user", "plays per viewer", "Plays per viewer"),
    (12, "new_payer_share", "percent", "New payer share, percent"),
]

# KPIs whose value is read from one day; counts read 0 on a day without rows.
DAY_METRICS = ["trial_count", "payment_count", "gross_cash_in", "cac", "avg_session_minutes",
               "completion_rate", "unique_viewers", "views_per_user", "new_payer_share"]
COUNT_METRICS = ["trial_count", "payment_count", "gross_cash_in", "unique_viewers"]

def _lookup(field: int) -> str:
    """SQL CASE mapping a metric name to one field of its KPI_DEFINITIONS entry."""
    cases = " ".join(f"WHEN '{d[1]}' THEN {d[field]!r}" if isinstance(d[field], str) else
                     f"WHEN '{d[1]}' THEN {d[field]}" for d in KPI_DEFINITIONS)
    return f"CASE metric {cases} END"


def _day_values(days: DataFrame, **values: Column) -> DataFrame:
    """(day, metric, value) rows of columns named as their metrics."""
    pairs = [c for name, value in values.items() for c in (F.lit(name), value.cast("double"))]
    return days.select("day", F.stack(F.lit(len(values)), *pairs).alias("metric", "value"))


REPORT_COLUMNS = ["as_of", "position", "metric", "unit", "current", "previous", "mom_index", "trend"]


@contextmanager
def kept(*frames: DataFrame) -> Iterator[None]:
    """Keep frames while several queries read them; a lost block is recomputed from its lineage."""
    for frame in frames:
        frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


class ReducedTables:
    """The source tables of a publishing run, each reduced once to what all its outputs read.

    Plays are not among them: they are reduced per window of run dates, by KpiPlan. With a history of
    payers by month that is kept between runs, only the payments from `first` to `last` are read.
    """

    def __init__(self, sources: Sources, history: DataFrame | None = None, first: date | None = None, last: date | None = None):
        self.users = sources.users.select("user_id", "created_at")
        self.titles = engagement.catalogue(sources.titles)
        if history is None:
            # Users pay about monthly, so this is hardly larger than a row per user and month.
            self.payer_days = payments.user_day_facts(sources.payments, sources.commissions)
            self.history = cohorts.months_from(self.payer_days)
        else:
            self.payer_days = payments.user_day_facts(sources.payments, sources.commissions, first, last)
            self.history = history

    @contextmanager
    def kept(self) -> Iterator["ReducedTables"]:
        with kept(self.users, self.titles, self.payer_days):
            yield self


class KpiPlan:
    """Shared per-day aggregates and the KPI frames built on them for start..end."""

    def __init__(self, sources: Sources, start: date, end: date | None = None,
                 since: datetime | None = None, price: int = PRICE,
                 reduced: ReducedTables | None = None, ltr: DataFrame | None = None):
        """With reduced tables all but the plays is read from them, else each KPI reads its own window
        of the sources. ltr may be handed in when several plans share it (backfill chunks)."""
        self.src = sources
        self.reduced = reduced
        self.users = reduced.users if reduced else sources.users
        self.titles = reduced.titles if reduced else sources.titles
        if ltr is not None:
            self.ltr_values = ltr
        self.start, self.end = start, end or start
        self.since = since
        self.price = price
        self.first, self.last = window_of(self.start, self.end)
        self.view_first = anchors(self.start)[1]

    @cached_property
    def run(self) -> DataFrame:
        return run_dates(self.src.spark, self.start, self.end)

    # --- shared per-day aggregates ---------------------------------------------
    @cached_property
    def pay_facts(self) -> DataFrame:
        if self.reduced:
            return self.reduced.payer_days.where(F.col("day").between(date_literal(self.first), date_literal(self.last)))
        return payments.user_day_facts(self.src.payments, self.src.commissions, self.first, self.last)

    @cached_property
    def pay_days(self) -> DataFrame:
        return payments.days_from(self.pay_facts)

    @cached_property
    def counts(self) -> DataFrame:
        return payments.counts_from(self.pay_facts)

    @cached_property
    def cac_days(self) -> DataFrame:
        return payments.cac_from(self.pay_facts)

    @cached_property
    def history(self) -> DataFrame:
        """Whole-history (user, payment month) rows shared by retention and first payment days."""
        if self.reduced:
            return self.reduced.history
        return cohorts.user_months(self.src.payments)

    @cached_property
    def plays(self) -> DataFrame:
        return engagement.plays_in(self.src.activity, self.view_first, self.last, self.since)

    @cached_property
    def play_facts(self) -> DataFrame:
        return engagement.user_title_day_facts(self.plays)

    @cached_property
    def play_days(self) -> DataFrame:
        return engagement.play_facts_from(self.play_facts)

    @cached_property
    def completion_days(self) -> DataFrame:
        return engagement.completion_from(self.play_facts, self.titles)

    @cached_property
    def new_payer_days(self) -> DataFrame:
        """Per day: registered payers and those whose first-ever payment it is."""
        registered = self.users.select("user_id")
        window = (self.pay_facts
                  .where(F.col("day").between(F.lit(self.view_first), F.lit(self.last))
                         & F.col("user_id").isNotNull())
                  .join(registered, "user_id", "left_semi"))
        payers = window.groupBy("day").agg(F.count("*").alias("payers"))
        first = (self.history.groupBy("user_id").agg(F.min("first_day").alias("day"))
                 .where(F.col("day").between(F.lit(self.view_first), F.lit(self.last)))
                 .join(registered, "user_id", "left_semi"))
        new = first.groupBy("day").agg(F.count("*").alias("new_payers"))
        return (payers.join(new, "day", "left")
                .select("day", F.coalesce("new_payers", F.lit(0)).alias("new_payers"), "payers"))

    @cached_property
    def ltr_values(self) -> DataFrame:
        return cohorts.predicted_ltr_values(self.users, self.src.payments, self.price,
                                            months=self.history)

    # --- KPI frames: (as_of, metric, current, previous) ------------------------
    def trial_count(self) -> DataFrame:
        return payments.trial_count_kpi(self.counts, self.run)

    def payment_count(self) -> DataFrame:
        return payments.payment_count_kpi(self.counts, self.run)

    def trial_conversion(self) -> DataFrame:
        return payments.trial_conversion_kpi(self.pay_facts, self.counts, self.run)

    def gross_cash_in(self) -> DataFrame:
        return payments.gross_cash_in_kpi(self.counts, self.run, self.price)

    def cac(self) -> DataFrame:
        return payments.cac_kpi(self.cac_days, self.run)

    def predicted_ltr(self) -> DataFrame:
        """The same pair of values for every run date.

        The one-row LTR frame generates the run dates itself, so no join or
        subquery is needed to attach it to them.
        """
        dates = F.sequence(date_literal(self.start), date_literal(self.end))
        return self.ltr_values.select(F.explode(dates).alias("as_of"), F.lit("predicted_ltr").alias("metric"),
                                      "current", "previous")

    def predicted_ltv(self) -> DataFrame:
        """Rounded LTR minus rounded CAC, not rounded again."""
        ltr = self.predicted_ltr().select("as_of", F.col("current").alias("lc"), F.col("previous").alias("lp"))
        cac = self.cac().select("as_of", F.col("current").alias("cc"), F.col("previous").alias("cp"))
        return ltr.join(cac, "as_of").select(
            "as_of", F.lit("predicted_ltv").alias("metric"),
            (F.col("lc") - F.col("cc")).alias("current"), (F.col("lp") - F.col("cp")).alias("previous"))

    def avg_session_minutes(self) -> DataFrame:
        days = self.play_days.select("day", r2(F.col("avg_minutes")).alias("v"))
        return at_anchors(self.run, days, "v", "avg_session_minutes")

    def completion_rate(self) -> DataFrame:
        days = self.completion_days.select("day", r2(F.col("avg_completion")).alias("v"))
        return at_anchors(self.run, days, "v", "completion_rate")

    def unique_viewers(self) -> DataFrame:
        return at_anchors(self.run, self.play_days, "viewers", "unique_viewers", F.lit(0))

    def views_per_user(self) -> DataFrame:
        days = self.play_days.select("day", r2(ratio(F.col("plays"), F.col("viewers"))).alias("v"))
        return at_anchors(self.run, days, "v", "views_per_user")

    def new_payer_share(self) -> DataFrame:
        days = self.new_payer_days.select(
            "day", r2(ratio(F.lit(100) * F.col("new_payers"), F.col("payers"))).alias("v"))
        return at_anchors(self.run, days, "v", "new_payer_share")

    def kpi(self, metric: str) -> DataFrame:
        """One KPI with its index and trend: (as_of, metric, current, previous, mom_index, trend)."""
        return with_index(getattr(self, metric)())

    # --- the whole report ------------------------------------------------------
    @cached_property
    def daily_long(self) -> DataFrame:
        """(day, metric, value) for every KPI whose value is a function of one day."""
        c = F.col
        parts = [
            _day_values(self.pay_days, trial_count=c("trials"), payment_count=c("paid"),
                        gross_cash_in=c("paid") * F.lit(self.price), cac=r2(c("mean_commission"))),
            _day_values(self.play_days, avg_session_minutes=r2(c("avg_minutes")), unique_viewers=c("viewers"),
                        views_per_user=r2(ratio(c("plays"), c("viewers")))),
            _day_values(self.completion_days, completion_rate=r2(c("avg_completion"))),
            _day_values(self.new_payer_days, new_payer_share=r2(ratio(F.lit(100) * c("new_payers"), c("payers")))),
        ]
        return reduce(DataFrame.unionByName, parts)

    def day_kpis(self) -> DataFrame:
        """Every day-valued KPI read at D0 and D1 of each run date, in two joins."""
        names = ", ".join(f"'{m}'" for m in DAY_METRICS)
        per_run = self.run.selectExpr("as_of", "d0", "d1", f"explode(array({names})) AS metric")
        now = self.daily_long.selectExpr("day AS d0", "metric", "value AS current")
        before = self.daily_long.selectExpr("day AS d1", "metric", "value AS previous")
        counted = "metric IN (" + ", ".join(f"'{m}'" for m in COUNT_METRICS) + ")"
        return (per_run.join(now, ["d0", "metric"], "left").join(before, ["d1", "metric"], "left")
                .selectExpr("as_of", "metric",
                            f"CASE WHEN {counted} THEN coalesce(current, 0D) ELSE current END AS current",
                            f"CASE WHEN {counted} THEN coalesce(previous, 0D) ELSE previous END AS previous"))

    def report(self) -> DataFrame:
        """All twelve KPIs per run date, in report order, with unit, index and trend."""
        days = self.day_kpis()
        ltr = self.predicted_ltr()
        cac = days.where("metric = 'cac'").selectExpr("as_of", "current AS cc", "previous AS cp")
        ltv = ltr.join(cac, "as_of").selectExpr(
            "as_of", "'predicted_ltv' AS metric", "current - cc AS current", "previous - cp AS previous")
        rows = reduce(DataFrame.unionByName, [days, self.trial_conversion(), ltr, ltv])
        return (with_index(rows)
                .selectExpr("*", f"{_lookup(0)} AS position", f"{_lookup(2)} AS unit")
                .select(*REPORT_COLUMNS))
