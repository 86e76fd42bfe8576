"""Small hand-built source tables for edge cases; every row is made up for the tests."""

from __future__ import annotations

from datetime import datetime

from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.tables import Sources


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def sources(spark, users=(), user_payments=(), partner_commission=(), user_activity=(), titles=()) -> Sources:
    frames = {
        "users": users, "user_payments": user_payments, "partner_commission": partner_commission,
        "user_activity": user_activity, "titles": titles,
    }
    return Sources.frames(spark, **{n: spark.createDataFrame(list(rows), SCHEMAS[n]) for n, rows in frames.items()})
