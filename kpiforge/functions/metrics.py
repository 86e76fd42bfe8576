"""Expressions shared by the KPIs: rounding, minutes, ratios, index and trend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(value: Column) -> Column:
    """Round to 2 decimals with ties to even, on the binary value times 100.

    1.015 is stored just below 1.015 and rounds to 1.01, 0.125 rounds to 0.12.
    """
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from start to end; negative when end is earlier, NULL if open.

    Sums of these are exact, so they don't depend on the order in which tasks add them.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def as_minutes(micros: Column) -> Column:
    """Fractional minutes of a number of microseconds."""
    return micros.cast("double") / F.lit(60_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end; negative when end is earlier, NULL if open."""
    return as_minutes(micros_between(start, end))


def ratio(numerator: Column, denominator: Column) -> Column:
    """True division, NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mom_index(current: Column, previous: Column) -> Column:
    """r2(100 * current / previous); NULL if either is NULL or previous is 0."""
    return r2(F.try_divide(F.lit(100.0) * current.cast("double"), previous.cast("double")))


def trend(index: Column) -> Column:
    """'up' above 100, 'down' at or below it, 'n/a' without an index."""
    return F.when(index.isNull(), F.lit("n/a")).when(index > 100, F.lit("up")).otherwise(F.lit("down"))


def is_trial() -> Column:
    return F.col("is_trial") == 1


def is_paid() -> Column:
    return F.col("is_trial") == 0
