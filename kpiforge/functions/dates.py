"""Calendar helpers: report anchor days, day and month truncation, time literals.

D0 is the day before the run date, D1 the same day a calendar month earlier and
D2 two months earlier. The month is taken first, clamped to the month's end, and
the day after: a run on 2024-03-31 compares 2024-03-30 with 2024-02-28, and its
older day is 2024-01-30.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def months_back(d: date, months: int) -> date:
    """d moved back by whole calendar months, its day clamped to the month's end."""
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def anchors(as_of: date) -> tuple[date, date, date]:
    """(D0, D1, D2) of a run date."""
    one = timedelta(days=1)
    return as_of - one, months_back(as_of, 1) - one, months_back(as_of, 2) - one


def parse_date(value: date | str) -> date:
    """A run date given as a date or as 'YYYY-MM-DD' text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.strptime(value, "%Y-%m-%d").date()


def parse_timestamp(value: datetime | date | str) -> datetime:
    """A cut-off given as a datetime, a date or ISO text."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def ts_literal(value: datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with naive columns reach the scan."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def day_of(ts: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(ts)


def month_of(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def in_days(ts: str, first: date, last: date) -> Column:
    """ts falls on a day from first to last inclusive.

    Written as a half-open range on the raw timestamp so that the parquet
    reader can skip row groups and files.
    """
    return (F.col(ts) >= ts_literal(first)) & (F.col(ts) < ts_literal(last + timedelta(days=1)))


def anchor_columns(as_of: Column) -> dict[str, Column]:
    """D0, D1 and D2 as columns of a run-date column."""
    return {
        "d0": F.date_sub(as_of, 1),
        "d1": F.date_sub(F.add_months(as_of, -1), 1),
        "d2": F.date_sub(F.add_months(as_of, -2), 1),
    }


def run_dates(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per run date from start to end inclusive with its anchor days."""
    n = (end - start).days + 1
    if n <= 0:
        raise ValueError(f"empty run-date range {start}..{end}")
    frame = spark.range(n, numPartitions=1).select(
        F.date_add(date_literal(start), F.col("id").cast("int")).alias("as_of"))
    return frame.withColumns(anchor_columns(F.col("as_of")))


def window_of(start: date, end: date) -> tuple[date, date]:
    """Days any run date in start..end reads: from D2 of the first to D0 of the last."""
    return anchors(start)[2], anchors(end)[0]
