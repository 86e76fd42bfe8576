"""Data-quality counts of the fact tables and catalogue conflicts.

Each report groups equal rows of its table once, and reads all checks from the groups;
every check is returned, with 0 when no row fails it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.dates import ts_literal


def _check_rows(parts: list[DataFrame], order: list[str]) -> DataFrame:
    """Union one-row count frames into (check, bad_rows) rows, one per check."""
    rows = None
    for part in parts:
        stack = ", ".join(f"'{n}', `{n}`" for n in part.columns)
        long = part.selectExpr(f"stack({len(part.columns)}, {stack}) AS (check, bad_rows)")
        rows = long if rows is None else rows.unionByName(long)
    position = F.array_position(F.array([F.lit(n) for n in order]), F.col("check"))
    return rows.select("check", F.col("bad_rows").cast("long")).orderBy(position)


def _groups(df: DataFrame) -> DataFrame:
    """Distinct rows, nulls equal, with how often each occurs as k.

    All checks of a table are read from these groups, so Spark scans and shuffles the table once and reuses that.
    """
    return df.groupBy(*df.columns).agg(F.count("*").alias("k"))


def _failing(check: Column) -> Column:
    return F.coalesce(F.sum(F.when(check, F.col("k"))), F.lit(0))


def _repeated() -> Column:
    return F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).alias("repeated_row")


def unknown_keys(groups: DataFrame, key: str, reference: DataFrame, ref_key: str, name: str) -> DataFrame:
    """Rows whose non-null key is absent from reference, as one-row column `name`."""
    refs = reference.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias(key))
    # Counted per key first, so that a hot key reaches the join as one row.
    return (groups.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("k").alias("n"))
            .join(refs, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name)))


def payments_quality_report(payments: DataFrame, users: DataFrame,
                            commissions: DataFrame, as_of: date) -> DataFrame:
    groups, flag = _groups(payments), F.col("is_trial")
    base = groups.agg(
        _failing(F.col("user_id").isNull()).alias("null_user_id"), _failing(F.col("partner_id").isNull()).alias("null_partner"),
        _failing(flag.isNull() | ~flag.isin(0, 1)).alias("bad_is_trial"),
        _failing(F.col("payment_date") >= ts_literal(as_of)).alias("future_date"), _repeated())
    ids = groups.groupBy("user_payment_id").agg(F.sum("k").alias("n")).agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("user_payment_id")).alias("repeated_id"))
    parts = [base, ids, unknown_keys(groups, "user_id", users, "user_id", "unknown_user"),
             unknown_keys(groups, "partner_id", commissions, "partner_id", "unknown_partner")]
    return _check_rows(parts, ["null_user_id", "unknown_user", "null_partner", "unknown_partner",
                          "bad_is_trial", "future_date", "repeated_row", "repeated_id"])


def activity_quality_report(activity: DataFrame, titles: DataFrame, users: DataFrame) -> DataFrame:
    groups, start, end = _groups(activity), F.col("play_start"), F.col("play_end")
    base = groups.agg(
        _failing(end.isNull()).alias("null_play_end"), _failing(end < start).alias("end_before_start"),
        _failing(F.timestamp_diff("MICROSECOND", start, end) > 12 * 3600 * 1_000_000).alias("over_12h"),
        _failing(F.col("title_id").isNull()).alias("null_title_id"), _repeated())
    parts = [base, unknown_keys(groups, "title_id", titles, "title_id", "unknown_title"),
             unknown_keys(groups, "user_id", users, "user_id", "unknown_user")]
    return _check_rows(parts, ["null_play_end", "end_before_start", "over_12h", "null_title_id",
                          "unknown_title", "unknown_user", "repeated_row"])


def title_duration_conflicts(titles: DataFrame) -> DataFrame:
    """Titles with two or more distinct non-null durations, which fan out completion."""
    return (titles.where(F.col("title_id").isNotNull())
            .groupBy("title_id")
            .agg(F.count_distinct("duration").alias("durations"),
                 F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
                 F.count("*").alias("rows"))
            .where(F.col("durations") >= 2))
