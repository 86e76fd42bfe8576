"""Keeps the names of given columns apart from those that an operator uses inside."""

from __future__ import annotations

from pyspark.sql import DataFrame


def apart(df: DataFrame, *kept: str) -> DataFrame:
    """df with all columns but the kept ones renamed by their place; `toDF` gives them their names back."""
    return df.toDF(*(c if c in kept else f"given_{i}" for i, c in enumerate(df.columns)))
