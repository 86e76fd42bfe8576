"""Input snapshot: copy the five source tables into lake tables, all five at once.

Each copy is its own Spark job; the jobs are submitted from a small thread pool
so the scheduler runs them side by side. From a relational store each table is
read in parallel ranges of its first column (see JdbcTables).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.config import SOURCE_TABLES
from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.tables import Sources


def snapshot_source_tables(sources: Sources, out_dir: str) -> DataFrame:
    """Write <out_dir>/<name> for every source table and return (table_name, row_count)."""
    spark = sources.spark

    def copy(name: str) -> None:
        sources.tables.read(name).write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=len(SOURCE_TABLES)) as pool:
        list(pool.map(copy, SOURCE_TABLES))
    parts = [spark.read.schema(SCHEMAS[n]).parquet(f"{out_dir}/{n}")
             .agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
