"""Anchor days with calendar-month clamping, rounding, index and trend."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from kpiforge.functions.dates import anchors, months_back, run_dates
from kpiforge.functions.metrics import minutes_between, mom_index, r2, trend


@pytest.mark.parametrize("as_of, expected", [
    (date(2024, 3, 31), (date(2024, 3, 30), date(2024, 2, 28), date(2024, 1, 30))),
    (date(2024, 10, 1), (date(2024, 9, 30), date(2024, 8, 31), date(2024, 7, 31))),
    (date(2024, 10, 18), (date(2024, 10, 17), date(2024, 9, 17), date(2024, 8, 17))),
    (date(2023, 3, 29), (date(2023, 3, 28), date(2023, 2, 27), date(2023, 1, 28))),
])
def test_anchors(as_of, expected):
    assert anchors(as_of) == expected


def test_spark_anchors_agree_with_python(spark):
    rows = run_dates(spark, date(2023, 12, 25), date(2024, 3, 31)).collect()
    assert len(rows) == 98
    for r in rows:
        assert (r["d0"], r["d1"], r["d2"]) == anchors(r["as_of"])


def test_months_back_clamps():
    assert months_back(date(2024, 5, 31), 3) == date(2024, 2, 29)
    assert months_back(date(2024, 1, 15), 2) == date(2023, 11, 15)


def test_rounding_ties_to_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.575,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 0.57, 2.5, -0.12]


def test_index_and_trend(spark):
    df = spark.createDataFrame([(9.0, 3.0), (5.0, 5.0), (1.0, 0.0), (None, 2.0), (2.0, None), (1.0, 3.0)],
                               "c double, p double")
    rows = df.select(mom_index(F.col("c"), F.col("p")).alias("i")).select(
        "i", trend(F.col("i")).alias("t")).collect()
    assert [(r.i, r.t) for r in rows] == [(300.0, "up"), (100.0, "down"), (None, "n/a"), (None, "n/a"),
                                          (None, "n/a"), (33.33, "down")]


def test_minutes_over_midnight_and_open(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (TIMESTAMP_NTZ'2024-10-17 23:50:00', TIMESTAMP_NTZ'2024-10-18 00:20:00'),
        (TIMESTAMP_NTZ'2024-10-17 10:00:00', TIMESTAMP_NTZ'2024-10-17 09:59:30'),
        (TIMESTAMP_NTZ'2024-10-17 10:00:00', CAST(NULL AS TIMESTAMP_NTZ)) AS t(s, e)""")
    got = [r[0] for r in df.select(minutes_between("s", "e")).collect()]
    assert got == [30.0, -0.5, None]
