"""Publishing runs: the daily run of every report output, and backfills of the KPI table.

Every output table is partitioned by run date and written with dynamic
partition overwrite: a run replaces only its own date, a failed run leaves the
other dates as they were, and a rerun writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from kpiforge.functions.dates import date_literal, window_of
from kpiforge.plans import report, series
from kpiforge.plans.kpis import KPI_DEFINITIONS, KpiPlan, ReducedTables, kept
from kpiforge.sources.sinks import read_run_table, replace_run_partition, write_run_partition, written_dates
from kpiforge.sources.tables import Sources

REPORT_SCHEMA = StructType([
    StructField("as_of", DateType()), StructField("position", IntegerType()),
    StructField("metric", StringType()), StructField("unit", StringType()),
    StructField("current", DoubleType()), StructField("previous", DoubleType()),
    StructField("mom_index", DoubleType()), StructField("trend", StringType()),
])

DIGEST_SCHEMA = StructType([StructField("as_of", DateType()), StructField("text", StringType())])

TREND_SCHEMA = StructType([StructField("series", StringType()), StructField("day", DateType()),
                           StructField("value", DoubleType()), StructField("as_of", DateType())])

PAYMENTS_VS_CONVERSION_SCHEMA = StructType([
    StructField("day", DateType()), StructField("payment_count", LongType()),
    StructField("trial_day", DateType()), StructField("conversion", DoubleType()),
    StructField("as_of", DateType())])

SESSION_VS_COMPLETION_SCHEMA = StructType([
    StructField("day", DateType()), StructField("avg_session_time", DoubleType()),
    StructField("avg_completion", DoubleType()), StructField("as_of", DateType())])

LTR_SCHEMA = StructType([
    StructField("as_of", DateType()), StructField("period", StringType()),
    StructField("cac", DoubleType()), StructField("ltv", DoubleType()), StructField("ltr", DoubleType())])

OUTPUTS = ["daily_kpi_report", "kpi_digest_text", "trend_series", "payments_vs_conversion",
           "session_vs_completion", "ltr_breakdown"]


def _published(sources: Sources, path: str, schema: StructType, as_of: date) -> DataFrame:
    return read_run_table(sources.spark, path, schema).where(F.col("as_of") == date_literal(as_of))


@contextmanager
def _plan(sources: Sources, as_of: date, history: DataFrame | None = None) -> Iterator[KpiPlan]:
    """The plan of one run date, reading each source table once for all outputs."""
    with ReducedTables(sources, history, *window_of(as_of, as_of)).kept() as reduced:
        plan = KpiPlan(sources, as_of, reduced=reduced)
        with kept(plan.play_facts):
            yield plan


def publish_kpi_report(sources: Sources, as_of: date, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Write the KPI rows of one run date and return them as published.

    history holds payers by month, as payment_month_history keeps them; without it all payments are read.
    """
    path = f"{out_dir}/daily_kpi_report"
    with _plan(sources, as_of, history) as plan:
        write_run_partition(plan.report(), path)
    return _published(sources, path, REPORT_SCHEMA, as_of)


def daily_report_run(sources: Sources, as_of: date, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Publish all six report outputs for as_of; one row per output with the rows written.

    The KPI table is written first; the digest and the LTR breakdown are read
    from its published rows, so they always agree with it. The chart tables are
    read from the same reduced tables as the KPIs, so the run reads each source
    table once; given a history of payers by month, it reads only recent payments.
    """
    tag = date_literal(as_of).alias("as_of")
    path = f"{out_dir}/daily_kpi_report"
    with _plan(sources, as_of, history) as plan:
        write_run_partition(plan.report(), path)
        kpi = _published(sources, path, REPORT_SCHEMA, as_of)
        outputs = {
            "kpi_digest_text": (report.digest_text(kpi), DIGEST_SCHEMA),
            "trend_series": (series.trend_series(plan).select("*", tag), TREND_SCHEMA),
            "payments_vs_conversion": (series.payments_vs_conversion(plan).select("*", tag),
                                       PAYMENTS_VS_CONVERSION_SCHEMA),
            "session_vs_completion": (series.session_vs_completion(plan).select("*", tag),
                                      SESSION_VS_COMPLETION_SCHEMA),
            "ltr_breakdown": (report.ltr_breakdown(kpi), LTR_SCHEMA),
        }
        for name, (frame, schema) in outputs.items():
            replace_run_partition(frame.select([f.name for f in schema.fields]), f"{out_dir}/{name}", as_of)
    schemas = {"daily_kpi_report": REPORT_SCHEMA, **{n: s for n, (_, s) in outputs.items()}}
    counts = [
        _published(sources, f"{out_dir}/{name}", schemas[name], as_of)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("output"), tag, "row_count")
        for name in OUTPUTS
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def _chunks(days: list[date], size: int) -> list[list[date]]:
    """Split sorted dates into runs of consecutive days of at most size dates."""
    out: list[list[date]] = []
    for d in days:
        if out and len(out[-1]) < size and out[-1][-1] + timedelta(days=1) == d:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def report_backfill(sources: Sources, start: date, end: date, out_dir: str,
                    chunk_days: int = 31) -> DataFrame:
    """Write the KPI report for every run date in start..end, skipping dates already written.

    Dates are rebuilt in chunks of consecutive days, each one set-based job over
    the chunk's window. A date folder appears only when its chunk commits, so a
    stop never leaves a partial date and a restart redoes only missing dates.
    """
    if end < start:
        raise ValueError(f"backfill range is empty: {start} is after {end}")
    path = f"{out_dir}/daily_kpi_report"
    done = written_dates(sources.spark, path, len(KPI_DEFINITIONS))
    todo = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    todo = [d for d in todo if d.isoformat() not in done]
    if not todo:
        return (read_run_table(sources.spark, path, REPORT_SCHEMA)
                .where(F.col("as_of").between(date_literal(start), date_literal(end))))
    with ReducedTables(sources).kept() as reduced:
        ltr = KpiPlan(sources, start, end, reduced=reduced).ltr_values  # the same for every run date
        with kept(ltr):
            for chunk in _chunks(todo, chunk_days):
                plan = KpiPlan(sources, chunk[0], chunk[-1], reduced=reduced, ltr=ltr)
                with kept(plan.play_facts):
                    write_run_partition(plan.report(), path)
    return (read_run_table(sources.spark, path, REPORT_SCHEMA)
            .where(F.col("as_of").between(date_literal(start), date_literal(end))))
