"""Compresses vectors to one code a part: the nearest entry of a small codebook for that part.

Nearest entries are found with a geometric near-neighbour access tree over the entries. A node has
split points; every other entry belongs to the nearest of them. The node also knows, for each split point,
the range of its distances to each subtree. A query's distance to one split point so rules out whole
subtrees that cannot hold anything nearer than the best entry so far. Distances are compared with a margin
for rounding and only strictly greater ones are ruled out; what decides are whole squared distances, so ties
always go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kpiforge.llm.vectors import matrix, scaled

#: Vector entries are multiplied by this and rounded down. Exact for entries up to a million.
SCALE = 256
#: Split points of a node; with fewer entries than twice that, all are compared.
SPLITS = 8
#: Relative margin for rounding in distances, far above that of a double.
MARGIN = 1e-12


class Tree:
    """Codebook entries (rows of whole numbers), searched for many queries at once."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        self.splits, self.below = members, []
        if len(members) < 2 * SPLITS:
            return
        splits = [members[0]]  # each next one lies farthest from those before
        away = self._squares(entries[members], splits[0])
        while len(splits) < SPLITS:
            away[np.isin(members, splits)] = -1
            splits.append(members[np.argmax(away)])
            away = np.minimum(away, self._squares(entries[members], splits[-1]))
        self.splits, rest = np.array(splits), np.setdiff1d(members, splits)
        home = np.argmin([self._squares(entries[rest], s) for s in splits], axis=0)
        groups = [rest[home == i] for i in range(SPLITS)]
        distances = [[np.sqrt(self._squares(entries[np.append(g, s)], p)) for g, s in zip(groups, splits)] for p in splits]
        self.nearest = np.array([[d.min() for d in row] for row in distances]) * (1 - MARGIN)
        self.farthest = np.array([[d.max() for d in row] for row in distances]) * (1 + MARGIN)
        self.below = [Tree(entries, g) if len(g) else None for g in groups]

    def _squares(self, points: np.ndarray, entry: int) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=1)

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point: the nearest entry and its squared distance."""
        best, found = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(self.entries))
        self._visit(points, np.arange(len(points)), best, found)
        return found, best

    def _visit(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(self.splits)), bool)
        for i, entry in enumerate(self.splits):
            at = np.flatnonzero(open_[:, i])
            row = rows[at]
            square = self._squares(points[row], entry)
            nearer = (square < best[row]) | ((square == best[row]) & (entry < found[row]))
            best[row[nearer]], found[row[nearer]] = square[nearer], entry
            if self.below:
                distance, reach = np.sqrt(square)[:, None], np.sqrt(best[row])[:, None] * (1 + MARGIN)
                slack = distance * MARGIN
                open_[at] &= (distance + reach + slack >= self.nearest[i]) & (distance - reach - slack <= self.farthest[i])
        for i, tree in enumerate(self.below):
            if tree and open_[:, i].any():
                tree._visit(points, rows[open_[:, i]], best, found)


def _cuts(size: int, parts: int) -> list[tuple[int, int]]:
    return [(i * size // parts, (i + 1) * size // parts) for i in range(parts)]


def fit_codebooks(df: DataFrame, vector: str, size: int, order: str, parts: int = 16, entries: int = 64,
                  rounds: int = 2) -> list[np.ndarray]:
    """A codebook of up to `entries` entries for each part, from rows of usable_vectors.

    Begins with the parts of the first rows by `order` (ties: by vector). Each round assigns all rows, then moves
    each entry to the mean of its parts, rounded down; an unused entry stays. Tasks send back sums for
    each entry, so what reaches the driver doesn't grow with the table.
    """
    first = df.select(vector).orderBy(order, vector).limit(entries).collect()
    start = scaled(np.array([r[0] for r in first], np.float64).reshape(len(first), size), SCALE)
    books = [start[:, a:b].copy() for a, b in _cuts(size, parts)]
    for _ in range(rounds if len(start) else 0):
        trees = [Tree(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(start), size), np.int64)
            count = np.zeros((parts, len(start)), np.int64)
            for batch in batches:
                x = scaled(matrix(batch, vector, size), SCALE)
                for part, (a, b) in enumerate(_cuts(size, parts)):
                    code, _ = trees[part].search(x[:, a:b])
                    np.add.at(total[:, a:b], code, x[:, a:b])
                    count[part] += np.bincount(code, minlength=len(start))
            place = np.arange(size)
            part = np.repeat(np.arange(parts), [b - a for a, b in _cuts(size, parts)])
            yield pa.record_batch({"entry": np.repeat(np.arange(len(start)), size), "place": np.tile(place, len(start)),
                                   "total": total.ravel(), "n": count[part].T.ravel()})

        rows = (df.select(vector).mapInArrow(sums, "entry long, place long, total long, n long")
                .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        whole = np.concatenate(books, axis=1)
        for r in rows:
            whole[r.entry, r.place] = r.total // r.n
        books = [whole[:, a:b] for a, b in _cuts(size, parts)]
    return books


def encode_vectors(df: DataFrame, vector: str, books: list[np.ndarray]) -> DataFrame:
    """The rows of usable_vectors with code (a byte a part) and error, the squared distance to what the code stands for.

    error is in whole steps of 1 / SCALE, squared. Both replace input columns of these names.
    """
    given = df.drop("code", "error")
    size = sum(book.shape[1] for book in books)
    names = [*given.columns, "code", "error"]
    trees = [Tree(book) for book in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(matrix(batch, vector, size), SCALE)
            found = [tree.search(x[:, a:b]) for tree, (a, b) in zip(trees, _cuts(size, len(books)))]
            code = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(books)
            packed = pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(code))])
            yield pa.record_batch([*batch.columns, packed, pa.array(sum(f[1] for f in found))], names=names)

    return given.mapInArrow(encode, StructType([*given.schema.fields, StructField("code", BinaryType()), StructField("error", LongType())]))


def decode_codes(codes: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """The vectors that codes (rows of one byte a part) stand for."""
    return np.concatenate([book[codes[:, i]] for i, book in enumerate(books)], axis=1) / SCALE
