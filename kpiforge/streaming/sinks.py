"""Stream sinks for running aggregates and their readers.

A running aggregate in update mode emits, per micro-batch, the new totals of the keys it touched. These rows
go to a log, and readers take each key's row from its latest batch. The log has a fixed number of folders:

* RECENT folders take the batches in turn. A batch replayed after a failure replaces its own folder.
* When the last of them is written, all rows are folded to the latest of each key, into one of two further
  folders, in turn. What a fold reads it doesn't write: the recent folders and the other fold. So a stop inside a
  fold loses nothing, and the recent folders are only reused once the fold's batch is done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Batches between two folds.
RECENT = 32


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField("batch", LongType()), StructField("folder", IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _latest(log: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    """Each key's row of its latest batch, with that batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    found = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"), F.max("batch").alias("batch"))
    return found.select(*keys, *[F.col("v")[c].alias(c) for c in values], "batch")


def batch_writer(path: str, schema: StructType, keys: list[str], recent: int = RECENT) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes each micro-batch to the log at path, and folds the log from time to time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_id % recent
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/folder={folder}")
        if folder == recent - 1:
            fold = recent + batch_id // recent % 2
            kept = _read_log(batch.sparkSession, path, schema).where(F.col("folder") != fold)
            _latest(kept, schema, keys).write.mode("overwrite").parquet(f"{path}/folder={fold}")
    return write


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that touched it."""
    return _latest(_read_log(spark, path, schema), schema, keys).select(*schema.names)


def read_stream(spark: SparkSession, source: str, table: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """<source>/<table>.parquet, a file or a folder that files arrive in, as a stream.

    Files arriving late are still picked up. A table that isn't there is an error.
    """
    path = f"{source.rstrip('/')}/{table}.parquet"
    spark.read.schema(schema).parquet(path)  # fails on a missing path, as a stream would not
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern may name a file as well as a folder; a plain path to a stream must be a folder.
    return reader.parquet(f"{path[:-1]}[t]")
