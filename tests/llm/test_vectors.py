"""Vector codes and whitening against brute-force versions, on made-up embeddings."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kpiforge.llm import jobs
from kpiforge.llm.codes import Tree, decode_codes, encode_vectors, fit_codebooks
from kpiforge.llm.vectors import usable_vectors
from kpiforge.llm.whitening import Spectrum, fit_whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def embeddings(seed: int = 4, count: int = 400, size: int = 32) -> list[tuple]:
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 20).astype(np.float32)
    x[50:90] = x[7]                                    # copies
    rows = [(i * 2, x[i].tolist(), [None, 1, 2, 2][i % 4]) for i in range(count)]
    bad = x[0].tolist()
    rows += [(1, None, 1), (3, [None] + bad[1:], 1), (5, [math.nan] + bad[1:], 1), (7, bad[1:] + [math.inf], 2), (9, [], 1), (11, bad[:5], 1)]
    rng.shuffle(rows)
    return rows


def usable(rows: list[tuple], size: int = 32) -> tuple[list[tuple], np.ndarray]:
    kept = sorted(r for r in rows if r[1] and len(r[1]) == size and all(v is not None and math.isfinite(v) for v in r[1]))
    return kept, np.array([r[1] for r in kept], np.float32).astype(np.float64)


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = ((x[:, None] - book[None]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def write(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("entries,spread", [(1, 3), (15, 3), (64, 3), (64, 2000), (500, 6)])
def test_tree_finds_the_nearest_entry_and_the_lower_of_equal_ones(entries, spread):
    rng = np.random.default_rng(entries)
    book, points = rng.integers(-spread, spread + 1, (entries, 3)), rng.integers(-2 * spread, 2 * spread + 1, (3000, 3))
    code, error = Tree(book).search(points)
    want = nearest(points, book)
    assert (code == want[0]).all() and (error == want[1]).all()


def test_codes_equal_brute_force(spark, tmp_path):
    rows = embeddings()
    kept, x = usable(rows)
    x = np.floor(x * 256).astype(np.int64)
    books, codes, errors = [], [], 0
    for part in range(16):
        y = x[:, part * 2:part * 2 + 2]
        book = y[:64].copy()
        for _ in range(2):
            code, _ = nearest(y, book)
            for e in set(code.tolist()):
                book[e] = y[code == e].sum(axis=0) // (code == e).sum()
        code, error = nearest(y, book)
        books.append(book), codes.append(code)
        errors = errors + error
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    label = {l: sum(int(e) for r, e in zip(kept, errors) if r[2] == l) for l in (None, 1, 2)}
    want = {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(errors[i]), label[r[2]], digest) for i, r in enumerate(kept)}
    got = {r[0]: tuple(r)[1:] for r in jobs.vector_codes(spark, write(spark, tmp_path, rows)).collect()}
    assert got == want


def test_decoded_vectors_lie_where_the_error_says(spark):
    df = spark.createDataFrame(embeddings(), SCHEMA).withColumnRenamed("label", "code")  # an input column of that name is replaced
    kept, size = usable_vectors(df, "embedding")
    books = fit_codebooks(kept, "embedding", size, "vec_id", parts=5, entries=20)
    rows = encode_vectors(kept, "embedding", books).collect()
    near = decode_codes(np.array([list(r.code) for r in rows]), books)
    x = np.floor(np.array([r.embedding for r in rows]) * 256)
    assert np.allclose(((x - near * 256) ** 2).sum(axis=1), [r.error for r in rows])


def test_rank_one_updates_equal_a_whole_decomposition():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12)) @ np.diag([5, 5, 5, 3, 2, 1, 1, 1, 0.1, 0.01, 0, 0])
    x[100:150] = x[3]
    halves = [Spectrum.empty(12), Spectrum.empty(12)]
    for i, row in enumerate(x):
        halves[i % 2] = halves[i % 2].add(1, row)
    found = halves[0].join(halves[1])
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    assert np.allclose(found.axes.T @ found.axes, np.eye(12), atol=1e-10)
    assert np.allclose((found.axes * found.values) @ found.axes.T, scatter, atol=1e-5 * np.abs(scatter).max())


def test_whitened_equal_brute_force(spark, tmp_path):
    rows = embeddings()
    kept, x = usable(rows)
    x = np.floor(x * 64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums, mean = len(distinct), distinct.sum(axis=0), distinct.mean(axis=0)
    values, axes = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = jobs.whitened_vectors(spark, write(spark, tmp_path, rows)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 16 * len(kept) and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9
    assert np.allclose(got.explained[:16], values[:16] / values.sum(), rtol=1e-10)
    y, want = got.whitened.to_numpy().reshape(-1, 16), (x - mean) @ axes[:, :16] / np.sqrt(values[:16])
    assert np.allclose(y * np.sign((y * want).sum(axis=0)), want, atol=1e-8)
    assert (got.deviation.to_numpy()[::16] == ((n * x - sums) ** 2).sum(axis=1).astype(np.int64)).all()


def test_tables_without_any_variance(spark, tmp_path):
    rows = [(1, [0.5, 0.25], 1), (2, [0.5, 0.25], None)]
    one = write(spark, tmp_path / "one", rows)
    assert jobs.whitened_vectors(spark, one).count() == 0   # no axis has a variance to scale
    assert [r.error for r in jobs.vector_codes(spark, one).collect()] == [0, 0]
    none = write(spark, tmp_path / "none", rows[:0])
    assert jobs.whitened_vectors(spark, none).count() == 0 and jobs.vector_codes(spark, none).count() == 0
    assert fit_whitening(*[usable_vectors(spark.read.parquet(f"{none}/embeddings.parquet"), "embedding")[0], "embedding", 0]) is None
