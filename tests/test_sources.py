"""Source readers: declared schemas, and the parallel range read of a relational store.

No database is started for these tests; the JDBC reader is replaced by one that
records the call and serves the same rows from parquet.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from kpiforge import jobs
from kpiforge.sources.readiness import source_readiness
from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.tables import JdbcTables, ParquetTables, Sources
from tests.cases import sources, ts


def test_parquet_tables_use_declared_schemas(spark, sf0001):
    tables = ParquetTables(spark, sf0001)
    for name, schema in SCHEMAS.items():
        assert tables.read(name).schema == schema


def stand_in(spark, folder, calls):
    """A JDBC reader that records its calls and serves the tables of a folder."""

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append((table, column, lowerBound, upperBound, numPartitions))
        if table.startswith("(SELECT MIN("):
            name = table.split(" FROM ")[1].split(")")[0].replace("src_", "")
            col = SCHEMAS[name].fields[0].name
            df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
            return df.selectExpr(f"min({col}) AS lo", f"max({col}) AS hi")
        name = table.replace("src_", "")
        # Served as the store would: ids as DECIMAL, to be conformed to the declared types.
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        first = SCHEMAS[name].fields[0].name
        return df.withColumn(first, df[first].cast("decimal(20,0)"))

    return fake_jdbc


def test_a_snapshot_of_a_store_reads_in_ranges(spark, sf0001, scratch, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameReader, "jdbc", stand_in(spark, sf0001, calls))
    got = {r.table_name: r.row_count for r in jobs.snapshot_source_tables(spark, "jdbc:store://example/db", scratch).collect()}
    assert got == {n: ParquetTables(spark, sf0001).read(n).count() for n in SCHEMAS}
    assert {c[0] for c in calls if c[4] == 32} == set(SCHEMAS)


def test_jdbc_reads_in_ranges_of_the_first_column(spark, sf0001, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameReader, "jdbc", stand_in(spark, sf0001, calls))
    tables = JdbcTables(spark, "jdbc:store://example/db", {"user": "reader"}, table_prefix="src_", num_partitions=4)
    src = Sources(tables)
    payments = src.payments
    assert payments.schema == SCHEMAS["user_payments"]
    ranged = [c for c in calls if c[0] == "src_user_payments"]
    assert ranged and ranged[0][1] == "user_payment_id" and ranged[0][4] == 4
    lo, hi = ranged[0][2], ranged[0][3]
    ids = spark.read.parquet(os.path.join(sf0001, "user_payments.parquet")).selectExpr(
        "min(user_payment_id) AS lo", "max(user_payment_id) AS hi").first()
    assert (lo, hi) == (ids.lo, ids.hi + 1)
    assert payments.count() == spark.read.parquet(os.path.join(sf0001, "user_payments.parquet")).count()


def test_a_store_with_its_own_table_names_and_a_login(spark, sf0001, scratch, monkeypatch):
    """Made-up names and login."""
    seen, own = [], {"shop.tv_title": "titles", "shop.tv_users": "users", "shop.tv_user_payments": "user_payments",
                     "shop.tv_partner_commission": "partner_commission", "shop.tv_user_activity": "user_activity"}

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        seen.append(properties)
        bounds = table.startswith("(SELECT MIN(")
        name = own[table.split(" FROM ")[1].split(")")[0] if bounds else table]
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        first = SCHEMAS[name].fields[0].name
        return df.selectExpr(f"min({first}) AS lo", f"max({first}) AS hi") if bounds else df

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    monkeypatch.setenv("KPIFORGE_STORE_USER", "made-up-reader")
    monkeypatch.setenv("KPIFORGE_STORE_PASSWORD", "made-up-password")
    spark.conf.set("spark.kpiforge.tablePrefix", "shop.tv_")
    spark.conf.set("spark.kpiforge.tableNames", "titles=title")
    try:
        url = "jdbc:store://example/db"
        ready = {tuple(r) for r in jobs.source_readiness(spark, url).collect()}
        assert ready == {tuple(r) for r in jobs.source_readiness(spark, sf0001).collect()} and len(ready) == 5
        assert jobs.title_duration_conflicts(spark, url).count() == jobs.title_duration_conflicts(spark, sf0001).count()
        assert all(p["user"] == "made-up-reader" and p["password"] == "made-up-password" for p in seen)
    finally:
        spark.conf.unset("spark.kpiforge.tablePrefix")
        spark.conf.unset("spark.kpiforge.tableNames")


def test_readiness_names_all_that_is_missing(spark, sf0001, scratch):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    read("users").write.parquet(f"{scratch}/users.parquet")
    read("user_payments").drop("partner_id", "is_trial").write.parquet(f"{scratch}/user_payments.parquet")
    read("user_activity").write.parquet(f"{scratch}/user_activity.parquet")
    read("partner_commission").write.parquet(f"{scratch}/partner_commission.parquet")
    with pytest.raises(ValueError) as error:
        jobs.source_readiness(spark, scratch)
    assert str(error.value).endswith("lacks column user_payments.parquet.partner_id, column user_payments.parquet.is_trial, table titles.parquet")


def test_readiness_on_a_day_without_rows(spark):
    at = ts("2024-10-16T23:59:59")
    s = sources(spark, users=[(1, at), (2, ts("2025-01-01")), (3, None)], user_payments=[(1, 1, None, ts("2024-10-17"), 0)], titles=[(1, None)])
    got = {r[0]: tuple(r)[1:] for r in source_readiness(s, date(2024, 10, 18)).collect()}
    assert got == {"users": (3, 0, at, False), "user_payments": (1, 1, ts("2024-10-17"), True), "user_activity": (0, 0, None, False),
                   "partner_commission": (0, None, None, False), "titles": (1, None, None, True)}
