"""Loads of the source tables into clean lake tables, with rejected rows set aside.

Every load reads with the declared schema, tags each row with the first rule it
breaks, writes accepted rows as a table and rejected rows with their reason to
a quarantine table beside it. Accepted plus quarantined rows equal the input.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.config import DEFAULT_SINCE
from kpiforge.functions.dates import day_of, month_of
from kpiforge.operators.engagement import plays_after
from kpiforge.sources.tables import Sources


def reject_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule a row breaks, or NULL if it passes all of them."""
    return reduce(lambda acc, rule: acc.when(rule[1], F.lit(rule[0])),
                  rules[1:], F.when(rules[0][1], F.lit(rules[0][0])))


def split(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a `reason` column)."""
    tagged = df.withColumn("reason", reject_reason(rules))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def _publish(accepted: DataFrame, rejected: DataFrame | None, out_dir: str,
             partition: str | None = None) -> DataFrame:
    """Write accepted (partitioned by a date column, when given) and quarantined rows.

    Date partitions let later window reads skip whole folders; the table is read
    back with its columns in their declared order.
    """
    columns, schema = accepted.columns, accepted.schema
    # A load replaces the whole table, whatever the session's partition overwrite mode.
    writer = accepted.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition:
        # Rows of one date meet in few tasks, split where they are many: few files in each folder.
        writer = (accepted.hint("rebalance", partition).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static").partitionBy(partition))
    writer.parquet(f"{out_dir}/accepted")
    if rejected is not None:
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return accepted.sparkSession.read.schema(schema).parquet(f"{out_dir}/accepted").select(*columns)


def users_split(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted, rejected = split(users, [("null_created_at", F.col("created_at").isNull())])
    return accepted.withColumn("cohort", month_of("created_at")), rejected


def payments_split(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = [("null_user_id", F.col("user_id").isNull()),
             ("null_payment_date", F.col("payment_date").isNull()),
             ("bad_is_trial", F.col("is_trial").isNull() | ~F.col("is_trial").isin(0, 1))]
    accepted, rejected = split(payments, rules)
    return (accepted.withColumns({"payment_day": day_of("payment_date"),
                                  "payment_month": month_of("payment_date")}), rejected)


def commissions_split(commissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    rules = [("null_commission", F.col("commission").isNull()),
             ("negative_commission", F.col("commission") < 0)]
    return split(commissions, rules)


def titles_split(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted entries are distinct (title_id, duration) with a positive running time."""
    rules = [("null_duration", F.col("duration").isNull()),
             ("non_positive_duration", F.col("duration") <= 0)]
    accepted, rejected = split(titles, rules)
    return accepted.distinct(), rejected


def ingest_users(sources: Sources, out_dir: str) -> DataFrame:
    return _publish(*users_split(sources.users), out_dir, partition="cohort")


def ingest_payments(sources: Sources, out_dir: str) -> DataFrame:
    return _publish(*payments_split(sources.payments), out_dir, partition="payment_month")


def ingest_commissions(sources: Sources, out_dir: str) -> DataFrame:
    return _publish(*commissions_split(sources.commissions), out_dir)


def ingest_titles(sources: Sources, out_dir: str) -> DataFrame:
    return _publish(*titles_split(sources.titles), out_dir)


def ingest_activity(sources: Sources, out_dir: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Plays strictly after since with play_day and minutes; no other row is dropped."""
    return _publish(plays_after(sources.activity, since), None, out_dir, partition="play_day")
