"""Text quality as a logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.arrays import Words, column, hash_words, runs, slices, text_bytes

#: Weights; n-grams are hashed to them.
BUCKETS = 1 << 18
#: Longest n-gram.
GRAM = 3
#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 16_000
PASSES = 3

KIND = np.full(256, 1, np.uint8)  # letters, digits and all characters outside of ASCII
KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2
KIND[[9, 10, 11, 12, 13, 32]] = 0


def _pieces(texts: pa.Array) -> Words:
    """Words and runs of punctuation, which count as words here."""
    data, at = text_bytes(texts)
    kind = KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[at] = True
    cuts = np.flatnonzero(new)
    full = np.flatnonzero(kind[cuts[:-1]] > 0)
    start = cuts[full]
    return Words(data, start, cuts[full + 1], np.searchsorted(start, at))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's n-grams, and where each text's begin."""
    words = _pieces(texts)
    hashes = hash_words(words)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))
    grams = np.zeros((len(hashes), GRAM), np.int64)
    for n in range(1, GRAM + 1):
        run = runs(hashes, n) if len(hashes) >= n else hashes[:0]
        grams[:len(run), n - 1] = run % np.uint64(BUCKETS)
    again = np.flatnonzero(hashes[1:] == hashes[:-1])
    grams[again, 1] = 0  # a word said twice is the same feature for all words
    inside = left[:, None] >= np.arange(1, GRAM + 1)
    return grams[inside], np.concatenate(([0], np.cumsum(inside.sum(axis=1))))[words.first]


#: A text's n-gram shares are multiplied by this, so that weights stay near 1.
SCALE = 10.0
#: Bytes of text whose n-grams are held at once.
GRAM_BYTES = 1 << 20


def _counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the distinct buckets of its n-grams, and how many n-grams each has, in as few bytes as they need."""
    buckets, first = _features(texts)
    for a, b in zip(first[:-1], first[1:]):
        found, count = np.unique(buckets[a:b], return_counts=True)
        yield found.astype(np.int32), count.astype(np.min_scalar_type(count.max(initial=0)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow-the-regularised-leader updates, one document at a time in the order given."""
    rate, smooth, l1, l2 = 1.0, 1.0, 1e-4, 1e-3
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last weight is the bias
    rows = [(y, *row) for batch in slices(batches, limit=GRAM_BYTES)
            for y, row in zip(column(batch, "label").to_pylist(), _counts(column(batch, "text")))]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(n)) / rate + l2)

    for _ in range(PASSES):
        for y, found, count in rows:
            i, x = np.append(found, BUCKETS), np.append(SCALE * count / max(1, count.sum()), 1.0)
            w, old = weights(z[i], n[i]), n[i]
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            n[i] = old + g * g
            z[i] += g - (np.sqrt(n[i]) - np.sqrt(old)) / rate * w
    if rows:
        yield pa.record_batch({"weights": pa.array([weights(z, n).astype("<f4").tobytes()], pa.binary())})


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learnt from labels (doc_id, label 0 or 1) of documents (doc_id, text).

    Learns from at most sample_rows labelled documents, chosen by a hash of doc_id; one task trains
    on them. Rows with a null id, label or text are left out. Without any labelled text all weights are 0.
    """
    chosen = (labels.where("doc_id is not null and label is not null")
              .select("doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("turn"))
              .orderBy("turn", "label").limit(sample_rows))
    examples = (documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                .select("turn", "label", "text").repartition(1).sortWithinPartitions("turn", "label", "text"))
    fitted = examples.mapInArrow(_train, "weights binary").first()
    return np.frombuffer(bytes(fitted[0]), "<f4") if fitted else np.zeros(BUCKETS + 1, np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1 each, in a column that replaces any other of its name.

    A null or empty text gets the score of the bias alone.
    """
    given = documents.drop(name)
    names = [*given.columns, name]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=GRAM_BYTES):
            buckets, first = _features(column(batch, "text"))
            total = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
            logit = weights[-1] + SCALE * (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], names=names)

    return given.mapInArrow(score, given.withColumn(name, F.lit(0.0)).schema)
