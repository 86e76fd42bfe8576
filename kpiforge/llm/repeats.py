"""Removes passages that repeat across or within documents.

The word suffixes of all documents form one suffix tree. It is never built whole: a prefix
partitions the suffixes into groups that fit in memory, and only the part of the tree that lies
within `window` words matters, as a node at that depth with several leaves is a repeated passage.

* Every stretch of `window` words holds exactly one anchor, its phrase of PHRASE words with the
  smallest hash. Equal stretches have equal anchors, so suffixes that share an anchor phrase go to
  one group, and neighbouring stretches with the same anchor travel as one row.
* A phrase that more than `group_rows` suffixes share is too short a prefix; the suffixes below it
  are partitioned by all of their `window` words instead.
* Copies that meet in one slice of a task are settled there; only their first goes on. So a passage
  in a third of all documents sends one row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kpiforge.llm.arrays import NO_ID, column, free_memory, hash_words, ids, mix, runs, slices, split_words, whole_runs
from kpiforge.llm.names import apart

PHRASE = 6
#: Suffixes of one prefix that a task may hold. They are told apart by HASH_BYTES bytes, which in the largest group take two
#: different ones for equal about once in 1,000 groups.
GROUP_ROWS = 50_000
#: Phrases are counted at one in so many of their places, wherever these lie.
COUNTED = 64
#: Bytes of a stretch's hash that travel, beside the eight of its anchor.
HASH_BYTES = 6
SALT_BITS = 24


def _anchors(batch: pa.RecordBatch, window: int):
    """Per stretch of `window` words: its position, its hash and its anchor's position; and phrase hashes."""
    words = split_words(column(batch, "text"))
    hashes = hash_words(words)
    at = whole_runs(words, window)
    phrases = runs(hashes, PHRASE)
    low, width = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(phrases), dtype=np.uint64), 1
    span = window - PHRASE + 1
    while width < span:  # smallest of 1, 2, 4, ... phrases
        step = min(width, span - width)
        low = np.minimum(low[:max(0, len(low) - step)], low[step:])
        width += step
    return words, at, runs(hashes, window)[at], (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64), phrases


def _frequent_phrases(documents: DataFrame, window: int, group_rows: int) -> np.ndarray:
    """Hashes of the phrases with over about group_rows suffixes: at most one for each group_rows words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, _, anchor, phrases = _anchors(batch, window)
            anchor = np.unique(anchor)
            anchor = anchor[mix(anchor.astype(np.uint64) + phrases[:1].sum()) % np.uint64(COUNTED) == 0]
            found, n = np.unique(phrases[anchor], return_counts=True)
            yield pa.record_batch({"phrase": found.view(np.int64), "n": n.astype(np.int64)})

    rows = (documents.select("text").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") * COUNTED > group_rows).select("phrase").collect())
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _suffix_rows(window: int, frequent: np.ndarray):
    schema = pa.schema({"prefix": pa.int64(), "doc": pa.int64(), "at": pa.int64(), "n": pa.int32(), "stretches": pa.binary()})

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at, stretch, anchor, phrases = _anchors(batch, window)
            if len(at) == 0:
                continue
            prefix = phrases[anchor]
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
            if len(frequent):
                longer = np.isin(prefix, frequent)
                prefix = np.where(longer, mix(stretch), prefix)
                new |= longer
            new = np.flatnonzero(new)
            n = np.diff(np.append(new, len(at)))
            text = words.owner()[at[new]]
            doc = ids(batch, "doc")[text]
            place = (ids(batch, "salt")[text] << 32) | (at[new] - words.first[text])
            prefix = prefix[new]
            # Settle equal rows of this slice: all but the first are repeats as a whole.
            content = mix(mix(np.add.reduceat(mix(stretch), new)) + prefix)
            order = np.lexsort((place, doc, content))
            lead = np.ones(len(order), bool)
            lead[1:] = content[order[1:]] != content[order[:-1]]
            leader = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
            settled = np.zeros(len(order), bool)
            settled[order] = (doc[leader] != doc[order]) | (place[leader] != place[order])
            prefix = np.where(settled, mix(place.view(np.uint64) ^ mix(doc.view(np.uint64))), prefix)
            # The bytes of stretches that are still open.
            kept = stretch[np.repeat(~settled, n)]
            size = np.where(settled, 0, n * HASH_BYTES)
            ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
            bytes_ = np.ascontiguousarray(kept.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:])
            stretches = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(bytes_)])
            yield pa.record_batch([pa.array(prefix.view(np.int64)), pa.array(doc), pa.array(place),
                                   pa.array(n.astype(np.int32)), stretches], schema=schema)
    return make


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _repeated_spans(window: int):
    """Subtrees of the prefixes of one partition, which come in order of prefix, document and place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table in _gathered(batches, 80_000):
            table = (pa.concat_tables([held, table]) if held is not None else table).combine_chunks()
            prefix, doc, place, n = (table[c].to_numpy() for c in ("prefix", "doc", "at", "n"))
            data, ends = _fixed(table["stretches"])
            settled = ends[1:] == ends[:-1]
            new = np.ones(len(prefix), bool)
            new[1:] = prefix[1:] != prefix[:-1]
            group = np.cumsum(new) - 1
            several = (np.bincount(group)[group] > 1) & ~settled
            # One leaf for each stretch: the node it hangs from is its group and its hash.
            row = np.repeat(np.arange(len(n)), np.where(several, n, 0))
            wide = np.zeros((len(row), 8), np.uint8)
            wide[:, :HASH_BYTES] = data[np.repeat(several, np.where(settled, 0, n))]
            node = wide.view("<u8").ravel() | (group[row].astype(np.uint64) << np.uint64(8 * HASH_BYTES))
            offset = np.arange(len(row)) - np.searchsorted(row, row)
            leaf = place[row] + offset
            order = np.argsort(node, kind="stable")
            lead = np.ones(len(order), bool)
            lead[1:] = node[order[1:]] != node[order[:-1]]
            leader = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
            later = np.zeros(len(order), bool)
            later[order] = (doc[row[leader]] != doc[row[order]]) | (leaf[leader] != leaf[order])
            begins, stops = later.copy(), later.copy()
            begins[1:] &= ~(later[:-1] & (row[1:] == row[:-1]))
            stops[:-1] &= ~(later[1:] & (row[1:] == row[:-1]))
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
            whole = np.flatnonzero(settled)
            yield pa.record_batch({
                "doc": np.concatenate((doc[row[begins]], doc[whole])),
                "salt": np.concatenate((place[row[begins]], place[whole])) >> 32,
                "begin": np.concatenate((leaf[begins], place[whole])) & 0xFFFFFFFF,
                "end": (np.concatenate((leaf[stops], place[whole] + n[whole] - 1)) & 0xFFFFFFFF) + window})
            # The last prefix may go on: keep its rows that hold the first leaf of a node.
            firsts = np.zeros(len(n), bool)
            firsts[row[leader]] = True
            firsts[np.flatnonzero(new)[-1]] = True
            held = table.filter(pa.array((group == group[-1]) & (firsts | ~several) & ~settled))
        free_memory()
    return find


def _fixed(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of HASH_BYTES, and where each value begins."""
    values = pa.concat_arrays(values.chunks).cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[ends[0]:ends[-1]] if buffer else np.zeros(0, np.uint8)
    return data.reshape(-1, HASH_BYTES), ends


def _cut(schema: StructType):
    """Texts without their repeated spans. White space after a kept word stays, except at the text's end."""
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(column(batch, "text"))
            count = np.diff(words.first)
            spans = column(batch, "repeat_spans")
            texts = column(batch, "text").to_pylist()
            removed = np.zeros(len(texts), np.int64)
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)):
                found, depth = spans[i].as_py(), np.zeros(count[i] + 1, np.int64)
                np.add.at(depth, [s["begin"] for s in found], 1)
                np.add.at(depth, [s["end"] for s in found], -1)
                keep = np.concatenate(([False], np.cumsum(depth)[:-1] == 0, [False]))
                removed[i] = count[i] - keep.sum()
                begin = np.flatnonzero(keep[1:] & ~keep[:-1]) + words.first[i]
                stop = np.flatnonzero(keep[:-1] & ~keep[1:]) + words.first[i]
                pieces = []
                for a, b in zip(begin, stop):
                    last = b == words.first[i + 1]
                    pieces.append(words.data[words.start[a]:words.end[b - 1] if last else words.start[b]].tobytes())
                texts[i] = b"".join(pieces).decode()
            own = {"text": pa.array(texts, pa.string()), "n_words": pa.array(count), "n_removed": pa.array(removed)}
            yield pa.record_batch([own[c] if c in own else column(batch, c) for c in names], names=names)
    return cut


def repeated_spans(documents: DataFrame, window: int = 20, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Word spans covered by a run of `window` words that starts earlier, too.

    Reads doc and salt (see remove_repeats) and text. Returns doc, salt, begin, end; end is the
    word after the span. Spans may overlap.
    """
    frequent = _frequent_phrases(documents, window, group_rows)
    rows = documents.select("doc", "salt", "text").mapInArrow(
        _suffix_rows(window, frequent), "prefix long, doc long, at long, n int, stretches binary")
    return (rows.repartition("prefix").sortWithinPartitions("prefix", "doc", "at")
            .mapInArrow(_repeated_spans(window), "doc long, salt long, begin long, end long"))


def remove_repeats(documents: DataFrame, window: int = 20, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The documents with each word removed that lies in a repeated run of `window` words.

    The first occurrence stays: that of the smallest doc_id, then the earliest in the document.
    Whether a run repeats is judged on the texts as given. Adds n_words (of the whole text) and
    n_removed, which replace input columns of these names; all other columns pass through.

    Null texts stay null and have no words. A null doc_id comes before all others. Rows that share a
    doc_id but not the text are separate documents, ordered by a hash of the text; rows equal in
    both are one document, so a repeated row loses nothing to its twin.
    """
    keys = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
            "salt": F.coalesce(F.pmod(F.xxhash64("text"), F.lit(1 << SALT_BITS)), F.lit(0))}
    spans = repeated_spans(documents.select(*(v.alias(k) for k, v in keys.items()), "text"), window, group_rows)
    spans = (spans.groupBy(F.col("doc").alias("repeat_doc"), F.col("salt").alias("repeat_salt"))
             .agg(F.collect_list(F.struct("begin", "end")).alias("repeat_spans")))
    names = documents.drop("n_words", "n_removed").columns
    given = apart(documents.drop("n_words", "n_removed"), "doc_id", "text")
    joined = given.join(spans, (keys["doc"] == F.col("repeat_doc")) & (keys["salt"] == F.col("repeat_salt")), "left")
    schema = StructType(given.schema.fields + [StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.drop("repeat_doc", "repeat_salt").mapInArrow(_cut(schema), schema).toDF(*names, "n_words", "n_removed")
