"""Words of whole Arrow text columns as numpy arrays: positions, 64-bit hashes, hashes of word runs.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; bounds the numpy arrays, not the result.
SLICE_BYTES = 8 << 20
#: Stands for a null id, so that such rows keep a place: before all others.
NO_ID = -(1 << 63)

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    data: np.ndarray    # bytes of all texts
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    first: np.ndarray   # text i has the words first[i] to first[i + 1] - 1

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def ids(batch: pa.RecordBatch, name: str = "doc_id") -> np.ndarray:
    return pc.fill_null(column(batch, name).cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[at[0]:at[-1]] if buffer else np.zeros(0, np.uint8)
    return data, at - at[0]


def free_memory() -> None:
    """Returns freed memory to the system. Spark keeps Python workers for later stages, which need the room."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only in the GNU C library
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], name: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about limit bytes of text; a longer text is a piece of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, at = text_bytes(column(batch, name))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
    free_memory()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    word = WORD_BYTE[data]
    filled = at[1:] > at[:-1]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[at[:-1][filled]] = False
    after[at[1:][filled] - 1] = False
    start = np.flatnonzero(word & ~before)
    return Words(data, start, np.flatnonzero(word & ~after) + 1, np.searchsorted(start, at))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: eight bytes a step, very long words by a digest."""
    start, left = words.start, words.end - words.start
    padded = np.concatenate((words.data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    out = mix(left.astype(np.uint64))
    rows = slice(None)
    for _ in range(8):
        cut = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        piece = eight[start] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - cut))
        out[rows] = mix(out[rows] * np.uint64(0x2545F4914F6CDD1D) + piece)
        more = np.flatnonzero(left > 8)
        if len(more) == 0:
            return out
        rows = more if isinstance(rows, slice) else rows[more]
        start, left = start[more] + 8, left[more] - 8
    for row, a, n in zip(rows.tolist(), start.tolist(), left.tolist()):
        rest = blake2b(words.data[a:a + n].tobytes(), digest_size=8).digest()
        out[row] ^= np.frombuffer(rest, np.uint64)[0]
    return out


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive values, joined from runs of 1, 2, 4, ... values."""
    count, size, part, out, done = max(0, len(values) - length + 1), 1, values, None, 0
    while size <= length:
        if length & size:
            piece = part[done:done + count]
            out = piece if out is None else mix(out * np.uint64(0x2545F4914F6CDD1D) + piece)
            done += size
        if size * 2 <= length:
            part = mix(part[:max(0, len(part) - size)] * np.uint64(0x9FB21C651E98DF25) + part[size:])
        size *= 2
    return out[:count]


def whole_runs(words: Words, length: int) -> np.ndarray:
    """Positions of the runs of `length` words that lie in one text."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return np.flatnonzero(left >= length)
