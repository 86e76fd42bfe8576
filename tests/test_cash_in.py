"""The cash-in forecast: its days, what it may depend on, and its error."""

from __future__ import annotations

import os
from datetime import date, timedelta

from kpiforge import jobs
from kpiforge.models.cash_in import cash_in_forecast, daily_charges
from kpiforge.sources.tables import Sources
from tests.cases import sources, ts
from tests.conftest import DATA_DIR


def test_forecast_is_close_and_its_error_is_written(spark, scratch):
    folder = os.path.join(DATA_DIR, "sf0.1")
    got = {r.day: r.forecast_cash_in for r in jobs.cash_in_forecast(spark, folder, out_dir=scratch).collect()}
    first = date(2024, 10, 18)
    assert sorted(got) == [first + timedelta(days=i) for i in range(30)]
    charges = {r.day: r.charges for r in daily_charges(Sources.parquet(spark, folder).payments, date(2024, 11, 17)).collect()}
    actual = {d: 299 * charges.get(d, 0) for d in got}
    total = sum(actual.values())
    assert abs(sum(got.values()) - total) <= 0.1 * total
    assert sum(abs(got[d] - actual[d]) for d in got) <= 0.15 * total
    earlier = spark.read.parquet(f"{scratch}/cash_in_forecast_error").first()
    assert abs(earlier.forecast - earlier.actual) <= 0.1 * earlier.actual and earlier.mean_difference <= 0.15 * earlier.actual / 30


def test_odd_tables(spark):
    empty = sources(spark).payments
    assert {r.forecast_cash_in for r in cash_in_forecast(daily_charges(empty, date(2024, 2, 10)), date(2024, 2, 10)).collect()} == {0.0}
    later = sources(spark, user_payments=[(1, 1, None, ts("2024-01-20"), 0), (2, 1, None, ts("2024-02-10"), 0), (3, 1, None, ts("2024-01-21"), 1)]).payments
    got = {r.day: r.forecast_cash_in for r in cash_in_forecast(daily_charges(later, date(2024, 3, 1)), date(2024, 2, 10), 100).collect()}
    assert len(got) == 30 and {d for d, v in got.items() if v} == {date(2024, 2, 20)} and got[date(2024, 2, 20)] == 100.0
