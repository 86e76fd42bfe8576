"""Streaming jobs over arriving payment and play files.

Each job runs with an available-now trigger: it processes every file not yet
seen, commits its offsets and state to the checkpoint under out_dir, and
stops. Running it again resumes from the checkpoint, so a stop at any point
neither loses nor double counts rows, and rows arriving late (in later files,
with old timestamps) update the day they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from kpiforge.config import PRICE
from kpiforge.functions.dates import day_of
from kpiforge.functions.metrics import as_minutes, is_paid, is_trial, micros_between, ratio
from kpiforge.sources.schemas import USER_ACTIVITY, USER_PAYMENTS
from kpiforge.streaming.sinks import batch_writer, read_latest, read_stream


def _run(df: DataFrame, out_dir: str, name: str, schema: StructType, keys: list[str]) -> None:
    query = (df.writeStream.outputMode("update")
             .foreachBatch(batch_writer(f"{out_dir}/{name}", schema, keys))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


DAILY_PAYMENTS = StructType([StructField("day", DateType()), StructField("trials", LongType()),
                             StructField("paid", LongType())])


def running_daily_payments(payments: DataFrame) -> DataFrame:
    """Running trial and paid rows per payment day."""
    return (payments.groupBy(day_of("payment_date").alias("day"))
            .agg(F.count_if(is_trial()).alias("trials"), F.count_if(is_paid()).alias("paid")))


def stream_daily_payments(spark: SparkSession, source: str, out_dir: str, price: int = PRICE,
                          max_files: int | None = None) -> DataFrame:
    _run(running_daily_payments(read_stream(spark, source, "user_payments", USER_PAYMENTS, max_files)),
         out_dir, "daily_payments", DAILY_PAYMENTS, ["day"])
    return (read_latest(spark, f"{out_dir}/daily_payments", DAILY_PAYMENTS, ["day"])
            .withColumn("cash_in", F.col("paid") * F.lit(price)))


USER_DAYS = StructType([StructField("day", DateType()), StructField("user_id", LongType()),
                        StructField("plays", LongType()), StructField("closed", LongType()),
                        StructField("micros", LongType())])


def stream_daily_activity(spark: SparkSession, source: str, out_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Running plays, exact distinct viewers and mean minutes per play day.

    One running aggregate per (day, user) gives all three, so plays are read once
    and a day's numbers always speak of the same files.
    """
    plays = read_stream(spark, source, "user_activity", USER_ACTIVITY, max_files).withColumns(
        {"day": day_of("play_start"), "m": micros_between("play_start", "play_end")})
    _run(plays.groupBy("day", "user_id").agg(F.count("*").alias("plays"), F.count("m").alias("closed"),
                                             F.sum("m").alias("micros")),
         out_dir, "user_days", USER_DAYS, ["day", "user_id"])
    return (read_latest(spark, f"{out_dir}/user_days", USER_DAYS, ["day", "user_id"]).groupBy("day")
            .agg(F.sum("plays").alias("plays"), F.count("user_id").alias("viewers"),
                 ratio(as_minutes(F.sum("micros")), F.sum("closed")).alias("avg_minutes")))


FIRST_DAYS = StructType([StructField("user_id", LongType()), StructField("day", DateType())])


def stream_new_payers(spark: SparkSession, source: str, out_dir: str,
                      max_files: int | None = None) -> DataFrame:
    """Running count of users per first-ever payment day.

    The stream keeps each user's earliest day; users are counted per day when the
    result is read, so a late row that moves a user to an earlier day needs no correction.
    """
    rows = read_stream(spark, source, "user_payments", USER_PAYMENTS, max_files).where(F.col("user_id").isNotNull())
    _run(rows.groupBy("user_id").agg(F.min(day_of("payment_date")).alias("day")), out_dir, "first_days", FIRST_DAYS, ["user_id"])
    return (read_latest(spark, f"{out_dir}/first_days", FIRST_DAYS, ["user_id"]).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count("*").alias("new_payers")))


def stream_dedup_payments(spark: SparkSession, source: str, out_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Append each distinct payment row once, whatever the order its copies arrive in."""
    rows = read_stream(spark, source, "user_payments", USER_PAYMENTS, max_files)
    query = (rows.dropDuplicates().writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_dir}/user_payments")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/user_payments")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(USER_PAYMENTS).parquet(f"{out_dir}/user_payments")


def incremental_activity_load(spark: SparkSession, source: str, out_dir: str,
                              max_files: int | None = None) -> DataFrame:
    """Append play files not loaded before into the lake table, rows kept as they are.

    Progress is tracked per file, not by timestamp, so a late upload of old
    plays is still loaded, and the file sink's commit log makes a restarted
    run skip what an earlier run already committed.
    """
    rows = read_stream(spark, source, "user_activity", USER_ACTIVITY, max_files)
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out_dir}/user_activity")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/user_activity")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(USER_ACTIVITY).parquet(f"{out_dir}/user_activity")
