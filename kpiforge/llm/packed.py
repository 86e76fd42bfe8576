"""Token files: the ids of all documents in order, in a canonical Huffman code of limited length.

A file table holds one row per block of documents, which can be decoded by itself:

* part, block: its place; parts and blocks ascend with doc_id, and so do the files.
* first_id: ids before it in its part.
* docs, sizes: the documents and their numbers of ids.
* marks: the bit at which each run of MARK_IDS ids of a document begins; runs are decoded side by side.
* bits: the codes. Each document begins at a whole byte.

A second small table has the code length of each id, from which the code follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiforge.llm.arrays import column, ids as doc_ids, slices
from kpiforge.llm.storage import stored
from kpiforge.llm.tokens import ENCODE_BYTES, byte_level

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
MARK_IDS = 512
#: Ids counted or packed at a time, in bytes.
IDS_BYTES = 1 << 20
#: Ids in a block, but for a longer document.
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = ("part int, block int, first_id long, docs array<long>, sizes array<long>, marks array<long>, bits binary")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code with no code over `limit` bits; 0 for ids that don't occur.

    Package-merge: pairs of the last level's cheapest items compete with the ids on each level.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    level, single = weights, []
    for _ in range(limit):
        order = np.argsort(level, kind="stable")
        single.append(order < len(used))
        level = level[order]
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate((weights, pairs))
    take, depth = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for own in reversed(single):
        ids = int(own[:take].sum())
        depth[:ids] += 1
        take = 2 * (take - ids)
    lengths[used] = depth
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: ascending by length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    out = np.zeros(len(lengths), np.uint64)
    out[order] = (np.cumsum(span) - span) // span
    return out


def pack(ids: np.ndarray, first: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bits of each document from a whole byte on, where its bytes begin, and each id's first bit."""
    size = lengths[ids].astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(size)))
    taken = -(-np.diff(ends[first]) // 8)
    begin = np.concatenate(([0], np.cumsum(taken)))
    bit = ends[:-1] + np.repeat(begin[:-1] * 8 - ends[first[:-1]], np.diff(first))
    words = np.zeros(begin[-1] // 8 + 2, np.uint64)
    if len(ids):
        value, word, over = code[ids], bit >> 6, (bit & 63) + size - 64
        shift = np.abs(over).astype(np.uint64)
        new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        words[word[new]] = np.add.reduceat(np.where(over > 0, value >> shift, value << (shift & np.uint64(63))), new)
        cut = np.flatnonzero(over > 0)
        words[word[cut] + 1] |= value[cut] << (np.uint64(64) - shift[cut])
    return words.byteswap().tobytes()[:begin[-1]], begin, bit


def unpack(bits: bytes, sizes: np.ndarray, marks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block: one table look-up for each id, in all marked runs at once."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order, 1 << (MAX_BITS - lengths[order].astype(np.int64))).astype(np.uint32)
    table = np.pad(table, (0, (1 << MAX_BITS) - len(table)))
    runs = -(-sizes // MARK_IDS)
    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    left = np.minimum(MARK_IDS, np.repeat(sizes, runs) - place * MARK_IDS)
    at = np.cumsum(left) - left
    longest = np.argsort(-left, kind="stable")
    left, at, bit = left[longest], at[longest], marks[longest].copy()
    active = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
    padded = np.frombuffer(bits + bytes(8), np.uint8)
    eight = np.ndarray((len(bits) + 1,), ">u8", padded, strides=(1,))
    out, width = np.zeros(int(sizes.sum()), np.uint32), lengths.astype(np.int64)
    for step, n in enumerate(active.tolist()):
        now = bit[:n]
        window = (eight[now >> 3].astype(np.uint64) << (now & 7).astype(np.uint64)) >> np.uint64(64 - MAX_BITS)
        found = table[window]
        out[at[:n] + step] = found
        now += width[found]
    return out


def _tokenised(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(tokenizer)
        for batch in slices(batches, limit=ENCODE_BYTES):
            ids, first = encode(column(batch, "text"))
            ids = np.ascontiguousarray(np.insert(ids, first[1:], end_id).astype("<u4"))
            ends = (first + np.arange(len(first))) * 4
            yield pa.record_batch({"doc": doc_ids(batch), "ids": pa.Array.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])})
    return documents.select("doc_id", "text").mapInArrow(run, "doc long, ids binary")


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a binary column in one array, and where each row's begin."""
    values = values.cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[ends[0]:ends[-1]].view("<u4"), (ends - ends[0]) // 4


def _counts(tokenised: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all documents: a row for each id and task at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in slices(batches, "ids", IDS_BYTES):
            total += np.bincount(_flat(column(batch, "ids"))[0], minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    out = np.zeros(size, np.int64)
    for r in tokenised.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[r.id] = r.n
    return out


def _encoded(lengths: np.ndarray, bounds: np.ndarray):
    code = codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", IDS_BYTES):
            ids, first = _flat(column(batch, "ids"))
            bits, begin, bit = pack(ids, first, lengths, code)
            # Marks count from the document's own first bit.
            runs = -(-np.diff(first) // MARK_IDS)
            ends = np.concatenate(([0], np.cumsum(runs)))
            row = np.repeat(np.arange(len(runs)), runs)
            marks = bit[first[row] + (np.arange(ends[-1]) - ends[row]) * MARK_IDS] - begin[row] * 8
            doc = column(batch, "doc").to_numpy()
            yield pa.record_batch({
                "part": np.searchsorted(bounds, doc, side="right").astype(np.int32), "doc": doc, "size": np.diff(first),
                "marks": pa.ListArray.from_arrays(ends.astype(np.int32), marks),
                "bits": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(bits)])})
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the documents of one part, in order, into blocks."""
    part, block, first_id, held = None, 0, 0, []

    def close() -> pa.RecordBatch:
        docs, sizes, marks, bits = zip(*held)
        begin = np.cumsum([0, *map(len, bits)])[:-1] * 8
        return pa.record_batch({
            "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "first_id": pa.array([first_id], pa.int64()),
            "docs": [list(docs)], "sizes": [list(sizes)], "marks": [np.concatenate([m + b for m, b in zip(marks, begin)])],
            "bits": pa.array([b"".join(bits)], pa.binary())})

    for batch in batches:
        for p, doc, size, marks, bits in zip(*(column(batch, c) for c in ("part", "doc", "size", "marks", "bits"))):
            p, size = p.as_py(), size.as_py()
            if held and (p != part or sum(h[1] for h in held[-1:]) and total + size > BLOCK_IDS):
                yield close()
                block, first_id, held = (block + 1, first_id + total, []) if p == part else (0, 0, [])
            if not held:
                total = 0
            part, total = p, total + size
            held.append((doc.as_py(), size, marks.values.to_numpy(), bits.as_py()))
    if held:
        yield close()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, part_rows: int = 20_000) -> None:
    """Writes the ids of all texts, each followed by end_id, in ascending doc_id order below path.

    tokenizer is a byte-level vocabulary file of the tokenizers library. part_rows is the aimed number
    of documents in a file. A null text has the end id only; a null doc_id comes first, as the smallest number.
    """
    tokenised = stored(_tokenised(documents, tokenizer, end_id))
    lengths = code_lengths(_counts(tokenised, max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size())))
    parts = max(1, -(-tokenised.count() // part_rows))
    shares = [i / parts for i in range(1, parts)]
    bounds = np.unique(np.array(tokenised.agg(F.percentile_approx("doc", shares, 20 * parts)).first()[0] if shares else [], np.int64))
    rows = tokenised.mapInArrow(_encoded(lengths, bounds), "part int, doc long, size long, marks array<long>, bits binary")
    (rows.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "doc", "size", "bits")
     .mapInArrow(_blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks", compression="none"))
    code = pa.array(lengths)
    documents.sparkSession.createDataFrame([(code.buffers()[1].to_pybytes()[:len(lengths)],)], "lengths binary").write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{path}/code").first()[0]), np.uint8)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = dict(blocks.groupBy("part").agg(F.max(F.col("first_id") + F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).collect())
    before = dict(zip(sorted(sizes), accumulate([0, *(sizes[p] for p in sorted(sizes))])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first_id, docs, n, marks, bits = (column(batch, c)[row] for c in ("part", "first_id", "docs", "sizes", "marks", "bits"))
                n = n.values.to_numpy()
                data = memoryview(unpack(bits.as_py(), n, marks.values.to_numpy(), lengths)).cast("B")
                ends = np.cumsum(n)
                yield pa.record_batch({
                    "doc_id": docs.values, "start": ends - n + (before[part.as_py()] + first_id.as_py()), "n_tokens": n,
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (b - a):4 * b]) for a, b in zip(n.tolist(), ends.tolist())], pa.int64())})
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
