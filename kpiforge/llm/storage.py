"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kpiforge.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """df written once and read again: ends its lineage, survives lost executors.

    The table gets a new folder in spark.checkpoint.dir and stays there, as the
    result is read later; clear that folder when no job needs it any more.
    """
    return _written(df, _new_folder(df.sparkSession))


@contextmanager
def stored_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like stored, whose tables are removed when the block ends.

    What is still needed then must have been written elsewhere.
    """
    folder = _new_folder(spark)
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _new_folder(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/kpiforge-llm/{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
