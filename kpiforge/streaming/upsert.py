"""Upsert of a re-delivered payment batch into the payments table by payment id.

Spark has no MERGE for plain parquet tables, so the merge is a union of base
and batch rows and one pick per id: a batch row wins over base rows, and among
several rows of one side the largest by all columns wins, so the pick is the
same on every run and merging the same batch again changes nothing. The pick
is a combinable aggregate, so even an id repeated very often is reduced
map-side before the shuffle. The table is partitioned by payment month, so that
a batch rewrites only the months it touches.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kpiforge.functions.dates import ts_literal
from kpiforge.sources.schemas import USER_PAYMENTS
from kpiforge.sources.sinks import write_run_partition
from kpiforge.sources.tables import Sources


def upsert_by_key(base: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """One row per key: the batch's row where the batch has the key, else the base's."""
    cols = base.columns
    tagged = (base.select(*cols, F.lit(0).alias("_side"))
              .unionByName(batch.select(*cols, F.lit(1).alias("_side"))))
    order = F.struct(F.col("_side"), *[F.col(c) for c in cols])
    picked = tagged.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
    return picked.select(*[F.col("r")[c].alias(c) for c in cols])


def late_batch_split(payments: DataFrame, cut: datetime, overlap: timedelta = timedelta(days=3)):
    """(base: rows before cut or undated, batch: rows from cut - overlap on, overlapping the base)."""
    base = payments.where(F.col("payment_date").isNull() | (F.col("payment_date") < ts_literal(cut)))
    batch = payments.where(F.col("payment_date") >= ts_literal(cut - overlap))
    return base, batch


def _by_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn("month", F.coalesce(F.date_format("payment_date", "yyyy-MM"), F.lit("none")))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*USER_PAYMENTS.fields, StructField("month", StringType())])).parquet(path)


def merge_payments(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert batch into the payments table at path, rewriting only months that gain, lose or change a row.

    A stop between the two writes can leave a moved payment in its old month, too; merging the same
    batch again mends it.
    """
    table = _read(spark, path)
    held = table.join(batch.select("user_payment_id").distinct(), "user_payment_id", "left_semi").select("month")
    months = [r.month for r in held.union(_by_month(batch).select("month")).distinct().collect()]
    merged = _by_month(upsert_by_key(table.where(F.col("month").isin(months)).drop("month"), batch, "user_payment_id"))
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled = {r.month for r in merged.select("month").distinct().collect()}
        write_run_partition(merged.hint("rebalance", "month"), path, "month")
    finally:
        merged.unpersist()
    for month in set(months) - filled:  # all its payments have moved to other months
        (spark.createDataFrame([], USER_PAYMENTS).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(f"{path}/month={month}"))


def upsert_late_payments_job(sources: Sources, cut: datetime, out_dir: str) -> DataFrame:
    """Write the payments before cut as a table by month, merge the late batch into it, and return it."""
    spark, path = sources.spark, f"{out_dir}/user_payments"
    base, batch = late_batch_split(sources.payments, cut)
    first = _by_month(upsert_by_key(base, base.limit(0), "user_payment_id"))
    (first.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("month").parquet(path))
    merge_payments(spark, path, batch)
    return _read(spark, path).drop("month")
