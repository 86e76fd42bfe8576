"""Declared schemas of the five source tables.

Timestamps are naive local times (TIMESTAMP_NTZ); ids are BIGINT.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField, StructType,
                               TimestampNTZType)

USERS = StructType([
    StructField("user_id", LongType()),
    StructField("created_at", TimestampNTZType()),
])

USER_PAYMENTS = StructType([
    StructField("user_payment_id", LongType()),
    StructField("user_id", LongType()),
    StructField("partner_id", LongType()),
    StructField("payment_date", TimestampNTZType()),
    StructField("is_trial", IntegerType()),
])

PARTNER_COMMISSION = StructType([
    StructField("partner_commission_id", LongType()),
    StructField("partner_id", LongType()),
    StructField("commission", DoubleType()),
])

USER_ACTIVITY = StructType([
    StructField("user_id", LongType()),
    StructField("title_id", LongType()),
    StructField("play_start", TimestampNTZType()),
    StructField("play_end", TimestampNTZType()),
])

TITLES = StructType([
    StructField("title_id", LongType()),
    StructField("duration", DoubleType()),
])

SCHEMAS = {
    "users": USERS,
    "user_payments": USER_PAYMENTS,
    "partner_commission": PARTNER_COMMISSION,
    "user_activity": USER_ACTIVITY,
    "titles": TITLES,
}
