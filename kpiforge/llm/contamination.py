"""Benchmark items that training documents contain.

Each passage of each document is a query against a BM25 inverted index of the items. Scores are
shares of the score that an item gets from its own text, so one threshold serves all items. Every
item above the threshold is retrieved, by block-max WAND, and then checked word by word.

Frequent words give no item more than COMMON_SHARE of its score. A passage whose rarer words can't
give any item the rest is passed over; this is decided for all passages of a slice at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.arrays import Words, column, hash_words, runs, slices, split_words
from kpiforge.llm.storage import stored

K1, B = 1.2, 0.75
#: Postings that share one upper bound.
BLOCK = 16
#: Most that the words left out of the first look give any item.
COMMON_SHARE = 0.2
#: Items in one index; more are searched in several rounds over the documents.
INDEX_ITEMS = 20_000
#: Bytes of text searched at once: a frequent word meets many postings, and all of a slice's are held side by side.
SEARCHED_BYTES = 1 << 20
SHINGLE = 5
BETWEEN_WORDS = re.compile(r"[\W_]+")


class Postings(NamedTuple):
    items: list[int]      # ascending
    impacts: list[float]
    blocks: list[float]   # highest impact of each BLOCK postings
    most: float


class Index(NamedTuple):
    terms: np.ndarray         # word hashes, ascending
    rare: np.ndarray          # postings of each term in the next two; none for frequent words
    rare_items: np.ndarray
    rare_impacts: np.ndarray
    postings: list[Postings]
    item_ids: list[int | None]
    parts: list[list[tuple[np.ndarray, int]]]  # of question and answer: shingle hashes, words in a shingle
    longest: int              # words of the longest item


def _letter_words(texts: pa.Array) -> Words:
    """Runs of letters and digits, equal in any letter case: punctuation and what follows it don't change a word."""
    plain = [t and BETWEEN_WORDS.sub(" ", t.decode(errors="replace").casefold()) for t in texts.cast(pa.binary()).to_pylist()]
    return split_words(pa.array(plain, pa.large_string()))


def _shingles(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    length = min(SHINGLE, len(hashes))
    return (np.unique(runs(hashes, length)) if length else hashes), length


def _item_words(items: DataFrame) -> DataFrame:
    """Word hashes of the items: item (a number of its own), item_id, question array<long>, answer array<long>."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: column(batch, name) for name in ("item", "item_id")}
            for name in ("question", "answer"):
                words = _letter_words(column(batch, name))
                out[name] = pa.ListArray.from_arrays(words.first.astype(np.int32), hash_words(words).view(np.int64))
            yield pa.record_batch(out)
    return items.mapInArrow(run, "item long, item_id long, question array<long>, answer array<long>")


def _index(words: DataFrame, impacts: DataFrame, group: int) -> Index:
    """The index of one group of at most about INDEX_ITEMS items."""
    items = words.where(F.col("round") == group).select("item", "item_id", "question", "answer").collect()
    number = {r.item: i for i, r in enumerate(items)}
    lists: dict[int, list[tuple[int, float]]] = {}
    for r in impacts.where(F.col("round") == group).select("term", "item", "impact").collect():
        lists.setdefault(r.term, []).append((number[r.item], r.impact))
    terms = np.sort(np.array(list(lists), np.int64).view(np.uint64))
    postings = []
    for term in terms.view(np.int64).tolist():
        found, impact = map(list, zip(*sorted(lists[term])))
        blocks = [max(impact[i:i + BLOCK]) for i in range(0, len(impact), BLOCK)]
        postings.append(Postings(found, impact, blocks, max(blocks)))
    hashes = [[np.array(x, np.int64).view(np.uint64) for x in (r.question, r.answer)] for r in items]
    common, left_out = np.zeros(len(items)), set()
    for t in sorted(range(len(postings)), key=lambda t: -len(postings[t].items)):
        more = common[postings[t].items] + postings[t].impacts
        if more.max() <= COMMON_SHARE:
            common[postings[t].items] = more
            left_out.add(t)
    rare = [([], []) if t in left_out else p[:2] for t, p in enumerate(postings)]
    return Index(terms, np.array([len(x) for x, _ in rare], np.int64), np.array(sum((x for x, _ in rare), []), np.int64),
                 np.array(sum((y for _, y in rare), []), np.float64), postings, [r.item_id for r in items],
                 [[_shingles(x) for x in both] for both in hashes], max((len(q) + len(a) for q, a in hashes), default=0))


def search(lists: list[Postings], threshold: float) -> list[tuple[int, float]]:
    """Items whose impacts in the lists add up to the threshold or more, by block-max WAND."""
    cursors = [[p.items[0], 0, p] for p in lists]
    out = []
    while cursors:
        cursors.sort(key=lambda c: c[0])
        bound = 0.0
        for pivot, c in enumerate(cursors):
            bound += c[2].most
            if bound >= threshold:
                break
        else:
            break  # all lists together can't reach it
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        # Closer bounds: of the blocks that may hold the item.
        bound, end = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else 1 << 62
        for _, at, p in cursors[:pivot + 1]:
            block = bisect_left(p.items, item, at) // BLOCK
            if block < len(p.blocks):
                bound += p.blocks[block]
                end = min(end, p.items[min(len(p.items), (block + 1) * BLOCK) - 1] + 1)
        if bound < threshold:
            item = max(end, item + 1)
        elif cursors[0][0] == item:
            score = sum(p.impacts[at] for _, at, p in cursors[:pivot + 1])
            if score >= threshold:
                out.append((item, score))
            item += 1
        for c in cursors[:pivot + 1]:
            c[1] = bisect_left(c[2].items, item, c[1])
            c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
        cursors = [c for c in cursors if c[0] >= 0]
    return out


def _promising(index: Index, threshold: float, first: np.ndarray, count: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Passages in which the rarer words may give an item the threshold. A word said twice counts twice, which is safe."""
    at = np.flatnonzero(term >= 0)
    at = at[index.rare[term[at]] > 0]
    n = index.rare[term[at]]
    posting = np.arange(n.sum()) + np.repeat((np.cumsum(index.rare) - index.rare)[term[at]] - (np.cumsum(n) - n), n)
    row = np.searchsorted(first, at, side="right") - 1
    half = (at - first[row]) // index.longest  # a word lies in the passage that begins here and in the one before
    start = (np.cumsum(count) - count)[row]
    key, weight = [], []
    for passage, inside in ((half, half < count[row]), (half - 1, half > 0)):
        inside = np.repeat(inside, n)
        key.append((np.repeat(start + passage, n) * len(index.item_ids) + index.rare_items[posting])[inside])
        weight.append(index.rare_impacts[posting][inside])
    key, inverse = np.unique(np.concatenate(key), return_inverse=True)
    total = np.bincount(inverse, np.concatenate(weight), len(key))
    return np.unique(key[total >= threshold - COMMON_SHARE - 1e-6] // len(index.item_ids))


def _search_documents(index: Index, threshold: float, question: float, answer: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SEARCHED_BYTES):
            words = _letter_words(column(batch, "text"))
            hashes = hash_words(words)
            term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
            known = index.terms[term] == hashes
            # Passages of twice the longest item, each beginning in the middle of the last.
            count = np.maximum(1, -(-np.diff(words.first) // index.longest) - 1)
            row = np.repeat(np.arange(batch.num_rows), count)
            begin = words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * index.longest
            end = np.minimum(begin + 2 * index.longest, words.first[row + 1])
            found: dict[tuple[int, int], tuple[float, float, float]] = {}
            for i in _promising(index, threshold, words.first, count, np.where(known, term, -1)).tolist():
                part = slice(begin[i], end[i])
                lists = np.unique(term[part][known[part]])
                passage = None
                for item, score in search([index.postings[t] for t in lists.tolist()], threshold):
                    passage = hashes[part] if passage is None else passage
                    shares = tuple(_overlap(*shingles, passage) for shingles in index.parts[item])
                    if shares[0] >= question and shares[1] >= answer:
                        key = (int(row[i]), item)
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (score, *shares))
            if found:
                rows, items = zip(*found)
                scores, questions, answers = zip(*found.values())
                yield pa.record_batch({"doc_id": column(batch, "doc_id").take(pa.array(rows)), "item_id": pa.array([index.item_ids[i] for i in items], pa.int64()),
                                       "score": scores, "question_overlap": questions, "answer_overlap": answers})
    return run


def _overlap(wanted: np.ndarray, length: int, passage: np.ndarray) -> float:
    """Share of an item part's shingles that the passage has; a part without words is always there."""
    return float(np.isin(wanted, runs(passage, length)).mean()) if length and len(passage) >= length else float(not length)


def find_items(documents: DataFrame, items: DataFrame, threshold: float = 0.5, question: float = 0.8, answer: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    documents: doc_id, text. items: item_id, question, answer. A pair is returned if a passage scores
    `threshold` of the item's own score, and has the shares `question` and `answer` of the shingles of
    five words of the two parts. Words are runs of letters and digits, in any letter case. Columns doc_id, item_id, score,
    question_overlap, answer_overlap, each the best passage's.

    Null or empty texts contain nothing, items without words are in no document. Documents with equal ids
    are searched each for itself and may give equal pairs. So are different items that share an id or have
    none, as in benchmarks that each count from 0; repeated items count once.

    The driver holds the index of one round of INDEX_ITEMS items, whatever the benchmark's size: with several
    rounds, each one's pairs are written before the next index is built.
    """
    distinct = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    words = stored(_item_words(distinct.withColumn("item", F.monotonically_increasing_id())).where("size(question) + size(answer) > 0"))
    n, mean = words.agg(F.count("*"), F.avg(F.size("question") + F.size("answer"))).first()
    rounds = max(1, -(-n // INDEX_ITEMS))
    words = words.withColumn("round", F.pmod(F.xxhash64("item"), F.lit(rounds)))
    counts = (words.select("item", "round", (F.size("question") + F.size("answer")).alias("length"), F.explode(F.concat("question", "answer")).alias("term"))
              .groupBy("item", "round", "length", "term").count())
    terms = counts.groupBy("term").agg(F.count("*").alias("df"))
    impact = (F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)) * F.col("count") * (K1 + 1)
              / (F.col("count") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0))))
    impacts = counts.join(terms, "term").withColumn("impact", impact)
    own = impacts.groupBy("item").agg(F.sum("impact").alias("own"))
    impacts = stored(impacts.join(own, "item").select("round", "term", "item", (F.col("impact") / F.col("own")).alias("impact")))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts, found = documents.select(F.col("doc_id").cast("long"), "text"), []
    for group in range(rounds if n else 0):
        index = _index(words, impacts, group)
        if index.item_ids:
            pairs = texts.mapInArrow(_search_documents(index, threshold, question, answer), schema)
            found.append(pairs if rounds == 1 else stored(pairs))
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)
