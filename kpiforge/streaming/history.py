"""The payers' monthly history, kept as a table that every run brings up to date from new payment files only.

Each calendar month has two places for its rows, of which one is current. A run merges new payments with the
current rows of the months they belong to, writes the result to those months' other places, and then writes a
new list of the current places. Until that list is there, readers see the state before. So a run can stop at
any point: the stream repeats the batch from the same state, and nothing is lost or counted twice. Two places a
month and two lists are all there ever is, however many runs there are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from kpiforge.functions.dates import month_of
from kpiforge.functions.metrics import is_paid, is_trial
from kpiforge.sources.schemas import USER_PAYMENTS
from kpiforge.sources.sinks import write_run_partition
from kpiforge.streaming.sinks import read_stream

HISTORY = StructType([StructField("user_id", LongType()), StructField("payment_month", DateType()), StructField("first_day", DateType()),
                      StructField("trials", LongType()), StructField("paid", LongType())])
_STORED = StructType([*HISTORY.fields, StructField("place", IntegerType())])
_PLACES = StructType([StructField("payment_month", DateType()), StructField("place", IntegerType()),
                      StructField("batch", LongType()), StructField("turn", IntegerType())])


def monthly_payments(payments: DataFrame) -> DataFrame:
    """One row per user and month with a payment: its first day, trials and paid charges. Undated rows and those without a user are left out."""
    return (payments.where(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("user_id", month_of("payment_date").alias("payment_month"))
            .agg(F.min(F.to_date("payment_date")).alias("first_day"), F.count_if(is_trial()).alias("trials"),
                 F.count_if(is_paid()).alias("paid")))


def _current(spark: SparkSession, path: str, before: int | None = None) -> tuple[dict, int]:
    """The place of each month's rows after the last batch (before a given one), and which of the two lists says so."""
    try:
        rows = spark.read.schema(_PLACES).parquet(f"{path}/places").collect()  # a row for each calendar month
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    rows = [r for r in rows if before is None or r.batch < before]
    last = max((r.batch for r in rows), default=None)
    return {r.payment_month: r.place for r in rows if r.batch == last}, next((r.turn for r in rows if r.batch == last), 1)


def _months(spark: SparkSession, path: str, places: dict) -> DataFrame:
    """The stored rows of the months in places; no other folder is read."""
    if not places:
        return spark.createDataFrame([], HISTORY)
    at = [F.col("payment_month").isin([m for m, p in places.items() if p == place]) & (F.col("place") == place)
          for place in set(places.values())]
    wanted = at[0] if len(at) == 1 else at[0] | at[1]
    return spark.read.schema(_STORED).parquet(f"{path}/months").where(wanted).select(*HISTORY.names)


def merge_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Adds one batch of payments to the history at path; repeating the latest batch changes nothing."""
    spark = batch.sparkSession
    new = monthly_payments(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in new.select("payment_month").distinct().collect()]
        places, turn = _current(spark, path, before=batch_id)
        held = {m: places[m] for m in months if m in places}
        moved = {m: 1 - places.get(m, 1) for m in months}
        if months:
            merged = (_months(spark, path, held).unionByName(new).groupBy("user_id", "payment_month")
                      .agg(F.min("first_day").alias("first_day"), F.sum("trials").alias("trials"), F.sum("paid").alias("paid")))
            second = F.col("payment_month").isin([m for m, p in moved.items() if p])
            write_run_partition(merged.withColumn("place", second.cast("int")).hint("rebalance", "payment_month"),
                                f"{path}/months", "payment_month", "place")
        rows = [(m, p, batch_id) for m, p in {**places, **moved}.items()]
        (spark.createDataFrame(rows, "payment_month date, place int, batch long").coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/places/turn={1 - turn}"))
    finally:
        new.unpersist()


def payment_month_history(spark: SparkSession, source: str, path: str, max_files: int | None = None) -> DataFrame:
    """Brings the history at path up to date with the payment files of source, and returns it."""
    rows = read_stream(spark, source, "user_payments", USER_PAYMENTS, max_files)
    query = (rows.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(path, batch, batch_id))
             .option("checkpointLocation", f"{path}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return _months(spark, path, _current(spark, path)[0])
