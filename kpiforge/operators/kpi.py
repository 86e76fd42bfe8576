"""The shape every KPI shares: a value per run date now (D0) and a month earlier (D1).

A KPI is first computed as one value per calendar day, then read at each run
date's anchor days. Run dates are a small table (one row per date), so the same
plan serves one report or a backfill over many dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.metrics import mom_index, trend

KPI_COLUMNS = ["as_of", "metric", "current", "previous", "mom_index", "trend"]


def at_anchors(anchors: DataFrame, daily: DataFrame, value: str, metric: str,
               missing: Column | None = None) -> DataFrame:
    """Read a per-day value at D0 (current) and D1 (previous) of every run date.

    missing fills days without a row (0 for counts); means stay NULL.
    """
    now = daily.select(F.col("day").alias("d0"), F.col(value).alias("current"))
    before = daily.select(F.col("day").alias("d1"), F.col(value).alias("previous"))
    out = anchors.select("as_of", "d0", "d1").join(now, "d0", "left").join(before, "d1", "left")
    current, previous = F.col("current"), F.col("previous")
    if missing is not None:
        current, previous = F.coalesce(current, missing), F.coalesce(previous, missing)
    return out.select("as_of", F.lit(metric).alias("metric"),
                      current.cast("double").alias("current"),
                      previous.cast("double").alias("previous"))


def with_index(kpi: DataFrame) -> DataFrame:
    """Add mom_index and trend to (as_of, metric, current, previous) rows."""
    return (kpi.withColumn("mom_index", mom_index(F.col("current"), F.col("previous")))
            .withColumn("trend", trend(F.col("mom_index"))))


def single_row(kpi: DataFrame) -> DataFrame:
    """The one-row form of a KPI query: metric, current, previous, mom_index, trend."""
    return with_index(kpi).select("metric", "current", "previous", "mom_index", "trend")
