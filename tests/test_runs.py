"""Publishing: partition-per-date writes, reruns, failures and backfill resumption."""

from __future__ import annotations

from datetime import date

from kpiforge import jobs
from kpiforge.plans import runs
from kpiforge.plans.kpis import KpiPlan
from kpiforge.sources.tables import Sources


def counted(df, reads):
    """df, adding each row that a query reads from it to the accumulator reads."""
    def pass_on(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch
    return df.mapInArrow(pass_on, df.schema)


def test_a_run_reads_each_source_row_once(spark, sf0001, scratch):
    src = Sources.parquet(spark, sf0001)
    tables = {n: getattr(src, a) for n, a in [("users", "users"), ("user_payments", "payments"), ("titles", "titles"),
                                              ("partner_commission", "commissions"), ("user_activity", "activity")]}
    reads = {n: spark.sparkContext.accumulator(0) for n in tables}
    watched = Sources.frames(spark, **{n: counted(df, reads[n]) for n, df in tables.items()})
    runs.daily_report_run(watched, date(2024, 10, 18), scratch)
    assert {n: a.value for n, a in reads.items()} == {n: df.count() for n, df in tables.items()}


def test_backfill_resumes_and_equals_one_run(spark, sf0001, scratch):
    src = Sources.parquet(spark, sf0001)
    whole = f"{scratch}/whole"
    stopped = f"{scratch}/stopped"
    full = runs.report_backfill(src, date(2024, 9, 25), date(2024, 10, 5), whole, chunk_days=4)
    # A stopped run: only some dates were committed before the stop.
    runs.report_backfill(src, date(2024, 9, 27), date(2024, 9, 29), stopped)
    resumed = runs.report_backfill(src, date(2024, 9, 25), date(2024, 10, 5), stopped, chunk_days=4)
    key = lambda r: (r.as_of, r.position)
    a, b = sorted(full.collect(), key=key), sorted(resumed.collect(), key=key)
    assert len(a) == 11 * 12 and [tuple(r) for r in a] == [tuple(r) for r in b]
    single = sorted(KpiPlan(src, date(2024, 10, 1)).report().collect(), key=key)
    assert [tuple(r) for r in single] == [tuple(r) for r in a if r.as_of == date(2024, 10, 1)]


def test_run_series_equal_the_standalone_queries(spark, sf001):
    from tests.compare import compare
    from kpiforge.plans import series
    src = Sources.parquet(spark, sf001)
    plan = KpiPlan(src, date(2024, 10, 18))
    pairs = [("trend_series", series.trend_series(plan)),
             ("payments_vs_conversion", series.payments_vs_conversion(plan)),
             ("session_vs_completion", series.session_vs_completion(plan)),
             ("daily_conversion", series.daily_conversion(plan)),
             ("daily_completion", series.daily_completion(plan)),
             ("daily_new_payer_share", series.daily_new_payer_share(plan))]
    for name, derived in pairs:
        direct = getattr(jobs, name)(spark, sf001)
        assert derived.columns == direct.columns, name
        rows = [tuple(r) for r in derived.collect()]
        assert compare(derived.columns, rows, direct.columns, [tuple(r) for r in direct.collect()]) == [], name
