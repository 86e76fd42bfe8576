"""Each query against its DuckDB reference SQL at sf0.01, as row multisets."""

from __future__ import annotations

import glob
import os

import pytest

from kpiforge import jobs
from tests.compare import compare, duckdb_rows

SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(__file__), "..", "kpiforge", "*", "*.sql")))
WRITES = {"daily_kpi_report", "ingest_users", "ingest_payments", "ingest_commissions", "ingest_titles", "ingest_activity",
          "snapshot_source_tables", "stream_daily_payments", "stream_daily_activity", "stream_new_payers",
          "stream_dedup_payments", "incremental_activity_load", "similar_titles", "payment_month_history"}


@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_matches_reference_sql(spark, sf001, scratch, path):
    name = os.path.basename(path)[:-4]
    with open(path) as fh:
        duck_cols, duck_rows = duckdb_rows(sf001, fh.read())
    job = getattr(jobs, name)
    df = job(spark, sf001, out_dir=scratch) if name in WRITES else job(spark, sf001)
    rows = [tuple(r) for r in df.collect()]
    assert compare(df.columns, rows, duck_cols, duck_rows) == []
