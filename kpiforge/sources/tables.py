"""Readers of the source tables: a lake folder of parquet tables or a relational store.

Both return DataFrames with the declared schema, so every operator sees the same
types whatever the store.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.schemas import SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of a source table, in declared order."""
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class ParquetTables:
    """Source tables stored as <root>/<name>.parquet (a file or a folder of parts)."""

    spark: SparkSession
    root: str

    def called(self, name: str) -> str:
        return f"{name}.parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.called(name)}"

    def columns(self, name: str) -> list[str]:
        return self.spark.read.parquet(self.path(name)).columns

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


@dataclass
class JdbcTables:
    """Source tables in a relational store, read in parallel ranges of the first column.

    The bounds of the first column come from one MIN/MAX query that the store
    answers; Spark then issues num_partitions range queries in parallel. Rows
    outside the bounds still land in the first or last range, so nothing is lost.
    Rows are fetched fetch_rows at a time, as some drivers hold a whole range otherwise.
    names holds the store's own name of a table where it differs; table_prefix (a schema with its dot, the
    beginning of all names, or both) comes before either.
    """

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)
    table_prefix: str = ""
    names: dict = field(default_factory=dict)
    num_partitions: int = 32
    fetch_rows: int = 10_000

    def __post_init__(self):
        self.properties = {"fetchsize": str(self.fetch_rows), **self.properties}

    def called(self, name: str) -> str:
        return f"{self.table_prefix}{self.names.get(name, name)}"

    def columns(self, name: str) -> list[str]:
        return self.spark.read.jdbc(self.url, self.called(name), properties=self.properties).columns

    def bounds(self, name: str) -> tuple[int | None, int | None]:
        column = SCHEMAS[name].fields[0].name
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.called(name)}) b"
        row = self.spark.read.jdbc(self.url, query, properties=self.properties).first()
        return row["lo"], row["hi"]

    def read(self, name: str) -> DataFrame:
        column = SCHEMAS[name].fields[0].name
        lo, hi = self.bounds(name)
        if lo is None or hi is None or hi <= lo:
            df = self.spark.read.jdbc(self.url, self.called(name), properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, self.called(name), column=column,
                                      lowerBound=int(lo), upperBound=int(hi) + 1,
                                      numPartitions=self.num_partitions,
                                      properties=self.properties)
        return conform(df, name)


@dataclass
class FrameTables:
    """Source tables already held as DataFrames, conformed to the declared schemas."""

    spark: SparkSession
    frames: dict

    def called(self, name: str) -> str:
        return name

    def columns(self, name: str) -> list[str]:
        return self.frames[name].columns

    def read(self, name: str) -> DataFrame:
        return conform(self.frames[name], name)


class Sources:
    """The five source tables of one run, each read once and shared by all operators."""

    def __init__(self, tables: ParquetTables | JdbcTables):
        self.tables = tables

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(ParquetTables(spark, root))

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> "Sources":
        """Tables of a folder, or of a relational store if source is a JDBC URL.

        How a store is read is set in the session: spark.kpiforge.tablePrefix comes before all table names,
        spark.kpiforge.tableNames renames tables (titles=title,users=account) and spark.kpiforge.jdbcPartitions
        says in how many ranges a table is read. User and password come from the environment variables
        KPIFORGE_STORE_USER and KPIFORGE_STORE_PASSWORD, so that no setting or log holds them.
        """
        if not source.startswith("jdbc:"):
            return cls.parquet(spark, source)
        setting = lambda name, default: spark.conf.get(f"spark.kpiforge.{name}", default)
        renamed = dict(pair.split("=") for pair in setting("tableNames", "").replace(" ", "").split(",") if pair)
        login = {key: os.environ[name] for key, name in (("user", "KPIFORGE_STORE_USER"), ("password", "KPIFORGE_STORE_PASSWORD"))
                 if name in os.environ}
        return cls(JdbcTables(spark, source, login, setting("tablePrefix", ""), renamed, int(setting("jdbcPartitions", "32"))))

    @classmethod
    def frames(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        """Sources over DataFrames named as the tables (users=..., user_payments=..., ...)."""
        return cls(FrameTables(spark, frames))

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def users(self) -> DataFrame:
        return self.tables.read("users")

    @cached_property
    def payments(self) -> DataFrame:
        return self.tables.read("user_payments")

    @cached_property
    def commissions(self) -> DataFrame:
        return self.tables.read("partner_commission")

    @cached_property
    def activity(self) -> DataFrame:
        return self.tables.read("user_activity")

    @cached_property
    def titles(self) -> DataFrame:
        return self.tables.read("titles")
