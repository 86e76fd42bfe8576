"""Spark session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "kpiforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job relies on.

    Timestamps are naive local times, so the session zone is pinned to UTC;
    ANSI mode stays on (divisions use try_divide). AQE re-plans joins and
    coalesces or splits shuffle partitions at run time, which also handles the
    hot title and the dominant partner. Settings given to an existing session
    that Spark treats as static are ignored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               # Streaming state (distinct viewer pairs, seen payments, first days) can
               # outgrow executor memory; RocksDB keeps it on local disk with checkpoints.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: pass an explicit output folder or set the "
            "shared folder of the cluster in spark.checkpoint.dir")
    return root.rstrip("/")


def lake_dir(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of a job run against one source folder.

    The folder lies in the shared checkpoint folder and is keyed by the source,
    so reruns against the same source resume or overwrite the same tables and
    different sources never mix.
    """
    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kpiforge-lake/v3/{job}/{key}"
