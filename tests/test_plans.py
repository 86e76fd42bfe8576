"""Plan checks: date filters reach the scans, no row-at-a-time Python, pruned columns."""

from __future__ import annotations

from datetime import date

from kpiforge.operators import engagement, payments
from kpiforge.plans.kpis import KpiPlan
from kpiforge.sources.tables import Sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_window_is_pushed_to_the_scan(spark, sf0001):
    src = Sources.parquet(spark, sf0001)
    text = plan_text(payments.daily_trials(src.payments, date(2024, 10, 18)))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in text


def test_activity_window_is_pushed_and_columns_pruned(spark, sf0001):
    src = Sources.parquet(spark, sf0001)
    text = plan_text(engagement.daily_session_minutes(src.activity, date(2024, 10, 18)))
    assert "GreaterThanOrEqual(play_start" in text
    assert "ReadSchema: struct<play_start:timestamp_ntz,play_end:timestamp_ntz>" in text


def test_report_has_no_python_evaluation(spark, sf0001):
    text = plan_text(KpiPlan(Sources.parquet(spark, sf0001), date(2024, 10, 18)).report())
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _partial_before_exchange(text: str, marker: str) -> bool:
    """True when a partial operator (e.g. partial_sum) feeds a hash exchange in the plan text."""
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 4])
            if marker in below:
                return True
    return False


def test_hot_title_is_combined_before_the_shuffle(spark, sf0001):
    src = Sources.parquet(spark, sf0001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(engagement.daily_completion(src.activity, src.titles, date(2024, 10, 18)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Plays are summed per (day, title) map-side, so the hot title leaves each task as one row.
    assert _partial_before_exchange(text, "partial_sum")


def test_top_titles_limit_each_day_before_the_shuffle(spark, sf0001):
    src = Sources.parquet(spark, sf0001)
    text = plan_text(engagement.top_titles_daily(src.activity, date(2024, 10, 18)))
    assert "WindowGroupLimit" in text and "Partial" in text
