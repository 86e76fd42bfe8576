"""Whitening of embeddings: rotated to their principal axes, with variance 1 on each.

The covariance is never built from raw products. Each task keeps the eigendecomposition of its rows'
scatter around their mean and updates it row by row: a row adds a rank-one term, whose new eigenvalues are
the roots of a secular equation. Decompositions are joined the same way, an eigenvector at a time. As such
updates pile up rounding, a last pass over all rows projects them on the axes found, and the small
matrix of their products gives the final axes (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from kpiforge.llm.arrays import column
from kpiforge.llm.storage import stored
from kpiforge.llm.vectors import matrix, scaled

#: Entries are counted in steps of 1 / SCALE from an offset that keeps them positive.
SCALE, OFFSET = 64, 1_000_000
#: Rows that one task decomposes, about.
TASK_ROWS = 100_000
#: Partial results joined by one task, or by the driver at the end.
JOINED = 32
#: Halvings that place a root of the secular equation between its poles; the last pass makes up for the rest.
HALVINGS = 26
#: An axis with less than this share of the greatest variance has none: it can't be scaled to 1.
LEAST_SHARE = 1e-12


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Root j less pole i, for all roots of 1 + sum(weights / (poles - root)) = 0; poles ascend, weights are positive.

    Each root is placed relative to the nearer pole, so that small differences keep their digits.
    """
    gap = np.diff(poles, append=poles[-1] + weights.sum())
    middle = poles + gap / 2
    left = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) >= 0
    left[-1] = True
    origin = np.where(left, poles, np.append(poles[1:], poles[-1]))
    away = poles[:, None] - origin
    low = np.where(left, 0.0, -gap / 2)
    high = np.where(left, np.where(np.arange(len(poles)) == len(poles) - 1, gap, gap / 2), 0.0)
    for _ in range(HALVINGS):
        at = (low + high) / 2
        right = 1 + (weights[:, None] / (away - at)).sum(axis=0) < 0
        low, high = np.where(right, at, low), np.where(right, high, at)
    return (low + high) / 2 - away


def add_rank_one(values: np.ndarray, axes: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and axes (columns) of axes diag(values) axes' + z z'."""
    w = z @ axes
    size = max(values[-1], w @ w)
    if size == 0:
        return values, axes
    axes = axes.copy()
    # Deflation: of two equal eigenvalues one axis can be turned away from z, and an axis at right angles to z stays.
    for i in np.flatnonzero(np.diff(values) <= 1e-14 * size):
        r = np.hypot(w[i], w[i + 1])
        if r > 0:
            c, s = w[i + 1] / r, w[i] / r
            axes[:, [i, i + 1]] = axes[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            w[i], w[i + 1] = 0.0, r
    active = np.flatnonzero(w * w > 1e-16 * size * np.finfo(float).eps)
    if len(active) == 0:
        return values, axes
    poles = values[active]
    beyond = _roots(poles, w[active] ** 2)
    # Weights for which these roots are exact: they keep the axes at right angles.
    apart = poles[None, :] - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = beyond / np.where(apart == 0, 1.0, apart)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(w[active])
    turn = exact[:, None] / -beyond
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[active] = poles + np.diagonal(beyond)
    axes[:, active] = axes[:, active] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum(NamedTuple):
    """Row count, mean, and the eigendecomposition of the rows' scatter around it."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, mean: np.ndarray) -> "Spectrum":
        """With n more rows, all equal to mean."""
        apart, total = mean - self.mean, self.n + n
        values, axes = add_rank_one(self.values, self.axes, apart * np.sqrt(self.n * n / total))
        return Spectrum(total, self.mean + apart * (n / total), values, axes)

    def join(self, other: "Spectrum") -> "Spectrum":
        out = self.add(other.n, other.mean)
        values, axes = out.values, out.axes
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                values, axes = add_rank_one(values, axes, axis * np.sqrt(value))
        return Spectrum(out.n, out.mean, values, axes)

    def packed(self) -> np.ndarray:
        return np.concatenate(([self.n], self.mean, self.values, self.axes.ravel()))

    @classmethod
    def unpacked(cls, x: np.ndarray, size: int) -> "Spectrum":
        return cls(int(x[0]), x[1:size + 1], x[size + 1:2 * size + 1], x[2 * size + 1:].reshape(size, size))


def _reduced(rows: DataFrame, parts: int, make: Callable[[Iterator[np.ndarray]], np.ndarray | None], size: int,
             join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """One array made from each of `parts` partitions' rows of whole numbers, joined in tasks until the driver gets few of them."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = make(column(b, "x").flatten().to_numpy().reshape(-1, size) for b in batches if b.num_rows)
        if made is not None:
            yield pa.record_batch({"made": pa.array([made.tobytes()], pa.binary())})

    def more(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (made := _joined((x.as_py() for b in batches for x in column(b, "made")), join)) is not None:
            yield pa.record_batch({"made": pa.array([made.tobytes()], pa.binary())})

    out = rows.mapInArrow(first, "made binary")
    while parts > JOINED:
        parts = -(-parts // JOINED)
        out = out.repartition(parts).mapInArrow(more, "made binary")
    return _joined((bytes(r[0]) for r in out.collect()), join)


def _joined(packed: Iterator[bytes], join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    made = None
    for x in packed:
        x = np.frombuffer(x)
        made = x if made is None else join(made, x)
    return made


class Whitening(NamedTuple):
    """What whitens a vector: see fit_whitening."""

    n: int                  # distinct vectors it was fitted to
    sums: list[int]         # of their whole-numbered entries
    axes: np.ndarray        # principal axes as columns, greatest variance first
    variances: np.ndarray   # along the axes, in squared steps
    explained: np.ndarray   # each axis' share of the whole variance
    identity_error: float   # greatest departure of the whitened rows' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x less the mean; whole parts are subtracted as whole numbers, so no digits are lost."""
    whole = [s // n for s in sums]
    return (x - np.array(whole)) - np.array([(s - n * w) / n for s, w in zip(sums, whole)])


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return scaled(vectors, SCALE) + OFFSET


def fit_whitening(df: DataFrame, vector: str, size: int, components: int = 16) -> Whitening | None:
    """Principal axes of the distinct vectors of usable_vectors' rows, up to `components` that have any variance.

    None for an empty table. Repeated vectors are combined inside each task, before they are shuffled.
    """
    entry = lambda c: F.floor(c.cast("double") * SCALE).cast("long") + F.lit(OFFSET)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS)
    rows = stored(df.select(F.transform(vector, entry).alias("x")).distinct())
    totals = rows.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    n, sums = totals[0], list(totals[1:])
    if not n:
        return None

    def decompose(batches: Iterator[np.ndarray]) -> np.ndarray | None:
        found = Spectrum.empty(size)
        for x in batches:
            for row in _centred(x, n, sums):
                found = found.add(1, row)
        return found.packed() if found.n else None

    join = lambda a, b: Spectrum.unpacked(a, size).join(Spectrum.unpacked(b, size)).packed()
    axes = Spectrum.unpacked(_reduced(rows.repartition(tasks), tasks, decompose, size, join), size).axes

    def products(turn: np.ndarray) -> np.ndarray:
        """The covariance of all rows, turned to these axes."""
        def make(batches: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros((turn.shape[1], turn.shape[1]))
            for x in batches:
                y = _centred(x, n, sums) @ turn
                total += y.T @ y
            return total
        return _reduced(rows, tasks, make, size, np.add).reshape(turn.shape[1], -1) / n

    axes, _ = np.linalg.qr(axes)
    small = products(axes)
    variances, turn = np.linalg.eigh((small + small.T) / 2)
    variances, axes = variances[::-1], (axes @ turn)[:, ::-1]
    some = int((variances > LEAST_SHARE * variances[0]).sum()) if variances[0] > 0 else 0
    some = min(some, components)
    explained = variances[:some] / variances.sum() if some else variances[:0]
    variances, axes = variances[:some], axes[:, :some]
    error = float(np.abs(products(axes / np.sqrt(variances)) - np.eye(some)).max()) if some else 0.0
    return Whitening(n, sums, axes, variances, explained, error)


def whiten(df: DataFrame, vector: str, size: int, fitted: Whitening) -> DataFrame:
    """The rows of usable_vectors with whitened (a number for each axis) and deviation.

    deviation is the squared distance from the mean, times the square of fitted.n: a whole number, null
    where it exceeds 63 bits. Both replace input columns of these names.
    """
    given = df.drop("whitened", "deviation")
    names = [*given.columns, "whitened", "deviation"]
    turn, n, sums = fitted.axes / np.sqrt(fitted.variances), fitted.n, fitted.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array([s // n for s in sums])
        rest = np.array([s % n for s in sums])
        for batch in batches:
            x = whole_numbers(matrix(batch, vector, size))
            y = fitted.centred(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1]
            fits = (y * y).sum(axis=1) * float(n) ** 2 < 2.0 ** 62
            apart = np.where(fits[:, None], x - whole, 0) * n - rest
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, (y @ turn).ravel()), deviation], names=names)

    return given.mapInArrow(run, StructType([*given.schema.fields, StructField("whitened", ArrayType(DoubleType())),
                                             StructField("deviation", LongType())]))
