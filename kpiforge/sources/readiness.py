"""Checks the source tables before a run: are they all there, and do they hold yesterday's rows?"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.dates import in_days, ts_literal
from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.tables import Sources

#: When the rows of the growing tables happened; the other tables aren't dated.
DATED_BY = {"users": "created_at", "user_payments": "payment_date", "user_activity": "play_start"}


def missing_parts(sources: Sources) -> list[str]:
    """Every source table that can't be read, and every column that the report needs and a table lacks, by the store's names."""
    missing = []
    for name, schema in SCHEMAS.items():
        try:
            found = {c.lower() for c in sources.tables.columns(name)}
        except (PySparkException, Py4JJavaError):
            missing.append(f"table {sources.tables.called(name)}")
            continue
        missing += [f"column {sources.tables.called(name)}.{c}" for c in schema.names if c not in found]
    return missing


def source_readiness(sources: Sources, as_of: date) -> DataFrame:
    """Per source table: its rows, those of the day before as_of, the latest time before as_of, and whether it is ready.

    A dated table is ready if it has rows of that day, another if it has any. Rows dated later don't
    hide a gap. Fails with a list of all missing tables and columns, if there are any.
    """
    if missing := missing_parts(sources):
        raise ValueError("the source store lacks " + ", ".join(missing))
    day = as_of - timedelta(days=1)
    parts = []
    for name in SCHEMAS:
        table, at = sources.tables.read(name), DATED_BY.get(name)
        rows = F.count("*").alias("row_count")
        if at:
            counts = table.agg(rows, F.count_if(in_days(at, day, day)).alias("day_rows"),
                               F.max(F.when(F.col(at) < ts_literal(as_of), F.col(at))).alias("last_time"))
        else:
            counts = table.agg(rows).select("row_count", F.lit(None).cast("long").alias("day_rows"), F.lit(None).cast("timestamp_ntz").alias("last_time"))
        ready = F.col("day_rows" if at else "row_count") > 0
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", "day_rows", "last_time", ready.alias("ready")))
    return reduce(DataFrame.unionByName, parts)
