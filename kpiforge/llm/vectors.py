"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.arrays import column


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector is there and holds finite numbers only, and how long their vectors are.

    Where lengths differ, the most frequent one counts (of equally frequent ones the greatest); others are dropped.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))
    sizes = kept.groupBy(F.size(vector).alias("n")).count().where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    size = sizes[0] if sizes else 0
    return kept.where(F.size(vector) == size), size


def matrix(batch: pa.RecordBatch, name: str, size: int) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column(batch, name).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, size)


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Whole numbers: each entry times scale, rounded down."""
    return np.floor(vectors * scale).astype(np.int64)
