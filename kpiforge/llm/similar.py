"""Documents whose sets of word shingles have a Jaccard similarity over a threshold.

Each set becomes a parity sketch: its shingles are dealt to parts, and a part keeps the XOR of its
shingles' hashes and a word of 64 parity bits. A shingle that only one of two sets has changes one
part and at most one bit, so the sketches' Hamming distance and the number of differing parts are
never above the symmetric difference, which the threshold bounds by the sizes.

* Sketches are compared within size bands; a band has more parts than similar sets can change.
* Of its parts, a set sends only as many as may differ, plus one, those with most parity bits first.
  Two similar sets rank their common parts alike, so at least one part is sent by both.
* Sets that share a part are candidates if their whole sketches' Hamming distance allows it. The
  texts then decide.
* A group of copies isn't expanded into pairs. First each set meets the smallest one it shares a part
  with, and links join sets into components. Then only pairs across components are left to check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.arrays import column, hash_words, mix, runs, slices, split_words
from kpiforge.llm.components import connected
from kpiforge.llm.storage import stored, stored_meanwhile

#: Parts of a band for each part that similar sets can change.
SPARE_PARTS = 1.4
#: 64-bit words of the whole sketch of a set.
SKETCH_WORDS = 16
#: Tasks that share the copies of one text.
SALTS = 16


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, and where each text's begin.

    A text with fewer than `length` words has one shingle, all its words; without words it has none.
    """
    words = split_words(texts, lower=True)
    hashes = hash_words(words)
    count = np.diff(words.first)
    size = np.where(count < length, np.minimum(count, 1), count - length + 1)
    first = np.concatenate(([0], np.cumsum(size)))
    take = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], size)
    long = runs(hashes, length)
    out = long[np.minimum(take, len(long) - 1)] if len(long) else np.zeros(len(take), np.uint64)
    for few in range(1, length):
        short = np.flatnonzero(count == few)
        out[first[short]] = mix(runs(hashes, few)[words.first[short]] + np.uint64(few))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[first[:-1][size > 0]] = True
    return out[new], np.concatenate(([0], np.cumsum(new)))[first]


def _sketches(length: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(column(batch, "text"), length)
            n = np.diff(first)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            words = np.zeros(batch.num_rows * SKETCH_WORDS, np.uint64)
            full = first[:-1][n > 0]
            if len(full):
                for row, salt in zip(sums, (1, 2)):
                    row[n > 0] = np.add.reduceat(mix(values + np.uint64(salt)), full)
                at = np.repeat(np.arange(batch.num_rows), n) * SKETCH_WORDS + ((values >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
                np.bitwise_xor.at(words, at, np.uint64(1) << (values & np.uint64(63)))
            sketch = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH_WORDS, words.view(np.int64))
            yield pa.record_batch({"doc_id": column(batch, "doc_id"), "n": n, "sum_1": sums[0].view(np.int64),
                                   "sum_2": sums[1].view(np.int64), "sketch": sketch})
    return make


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


def _parts(length: int, percent: int):
    """Rows (part, spread, doc_id) of each set. spread is null where other tasks may have the part, too."""
    edges = _band_edges()

    def differ(total: np.ndarray) -> np.ndarray:
        """Most elements that only one of two similar sets of this total size has."""
        return total * (100 - percent) // (100 + percent)

    def sent(values: np.ndarray, first: np.ndarray, rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = np.diff(first)[rows]
        low, high = edges[band], edges[band + 1] - 1
        partner = np.minimum(high, 100 * n // percent)
        parts = np.ceil(SPARE_PARTS * (differ(2 * high) + 1)).astype(np.int64)
        begin = np.concatenate(([0], np.cumsum(parts)))
        take = np.arange(n.sum()) + np.repeat(first[:-1][rows] - (np.cumsum(n) - n), n)
        x = values[take]  # ascending within a set, as are the parts
        slot = np.repeat(begin[:-1], n) + (((x >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
        bits, key = np.zeros(begin[-1], np.uint64), np.zeros(begin[-1], np.uint64)
        bits[slot[new]] = np.bitwise_xor.reduceat(np.uint64(1) << (x & np.uint64(63)), new)
        key[slot[new]] = np.bitwise_xor.reduceat(mix(x), new)
        row = np.repeat(np.arange(len(rows)), parts)
        place = np.arange(begin[-1]) - begin[row]
        key = mix(key + mix((place + (low[row] << 20)).astype(np.uint64)))
        rank = ((np.uint64(64) - np.bitwise_count(bits).astype(np.uint64)) << np.uint64(57)) | (key >> np.uint64(7))
        order = np.lexsort((rank, row))
        chosen = order[place <= differ(n + partner)[row]]
        return key[chosen], rows[row[chosen]]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(column(batch, "text"), length)
            n = np.diff(first)
            rows = np.flatnonzero(n)
            if len(rows) == 0:
                continue
            band = np.searchsorted(edges, n[rows], side="right") - 1
            upper = 100 * n[rows] // percent >= edges[band + 1]  # may resemble sets of the next band
            key, row = (np.concatenate(x) for x in zip(sent(values, first, rows, band), *(
                [sent(values, first, rows[upper], band[upper] + 1)] if upper.any() else [])))
            doc = column(batch, "doc_id").to_numpy()[row]
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            new = np.concatenate(([True], key[1:] != key[:-1]))
            size = np.diff(np.append(np.flatnonzero(new), len(key)))
            common = np.repeat(size > 1, size)
            # A part found twice here is surely shared: only its first document asks the other tasks.
            key, doc = np.concatenate((key[new], key[common])), np.concatenate((doc[new], doc[common]))
            spread = pa.array(doc, mask=np.arange(len(doc)) < new.sum())
            yield pa.record_batch({"part": key.view(np.int64), "spread": spread, "doc_id": doc})
    return make


def _verified(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", 2 << 20):
            (x, first_x), (y, first_y) = (shingle_sets(column(batch, c), length) for c in ("text_a", "text_b"))
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = x[first_x[i]:first_x[i + 1]], y[first_y[i]:first_y[i + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield pa.record_batch({"a": column(batch, "a"), "b": column(batch, "b")}).filter(pa.array(keep))

    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def similar_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per row of documents: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their sets of distinct shingles of `length` words (A-Z in lower case)
    have a Jaccard similarity of `percent` / 100 or more. Reads doc_id and text.

    A text without words, or null, links with nothing. Rows that share a doc_id get the smallest
    component of its texts. A null doc_id links with nothing and has a null component.

    Only the result is left in the shared folder; the sketches and texts that led to it are removed.
    """
    with stored_meanwhile(documents.sparkSession) as keep:
        return stored(_groups(documents, length, percent, keep))


def _groups(documents: DataFrame, length: int, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    sets = keep(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches(length), "doc_id long, n long, sum_1 long, sum_2 long, sketch array<long>"))
    filled = sets.where("doc_id is not null and n > 0")
    # Equal sets first: the smallest doc_id stands for all. Those with copies are known to SALTS tasks each, which share the copies.
    equal = (filled.groupBy("sum_1", "sum_2").agg(F.min("doc_id").alias("set"), F.count("*").alias("copies")).where("copies > 1")
             .select("sum_1", "sum_2", "set", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    classes = keep(filled.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(equal, ["sum_1", "sum_2", "salt"], "left")
                   .select("doc_id", F.coalesce("set", "doc_id").alias("set"), "n", "sketch"))

    given = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = given.mapInArrow(_parts(length, percent), "part long, spread long, doc_id long")
    groups = parts.selectExpr("part", "doc_id", "spread", "min(doc_id) over (partition by part, spread) low",
                              "max(doc_id) over (partition by part, spread) high").where("low < high or spread is not null")
    shared = keep(groups.select("part", "doc_id").join(classes.select("doc_id", "set"), "doc_id")
                  .select("part", "set").distinct())
    several = shared.groupBy("part").agg(F.min("set").alias("center"), F.max("set").alias("last")).where("center < last")
    texts = keep(given.join(shared.select(F.col("set").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    about = classes.where("doc_id = set").select("set", "n", "sketch").distinct()
    # Sketches and sizes that allow a link between a and b.
    distance = " + ".join(f"bit_count(s_a[{i}] ^ s_b[{i}])" for i in range(SKETCH_WORDS))
    alike = f"({distance}) * {100 + percent} <= (n_a + n_b) * {100 - percent}"
    side = lambda rows, c: rows.withColumnsRenamed({"set": c, "n": f"n_{c}", "sketch": f"s_{c}"})

    centered = shared.join(several, "part").where("center < set").select(F.col("center").alias("a"), F.col("set").alias("b")).distinct()
    centered = centered.join(side(about, "a"), "a").join(side(about, "b"), "b").where(alike).select("a", "b")
    links = keep(_verified(centered, texts, length, percent))
    joined = connected(links)
    # What is left: sets that share a part and are still apart.
    placed = keep(shared.join(several.select("part"), "part").join(joined, F.col("set") == F.col("node"), "left")
                  .select("part", "set", F.coalesce("component", "set").alias("component")))
    mixed = placed.groupBy("part").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("part")
    apart = keep(placed.join(mixed, "part").join(about, "set"))
    one, other = side(apart, "a").withColumnRenamed("component", "in_a"), side(apart, "b").withColumnRenamed("component", "in_b")
    across = one.join(other, "part").where(f"a < b and in_a <> in_b and {alike}").select("a", "b").distinct()
    links = links.union(_verified(across, texts, length, percent))
    joined = connected(links)

    found = (classes.select("doc_id", "set").distinct().join(joined, F.col("set") == F.col("node"), "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "set")).alias("component_id")))
    return (sets.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
