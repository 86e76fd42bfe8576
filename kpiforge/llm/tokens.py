"""Token ids of whole texts, made word by word.

Most words of a corpus repeat, so a task splits its texts where no token can reach across, encodes
each distinct word once, and joins the ids again. The result equals that of encoding whole texts.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kpiforge.llm.arrays import column, slices, text_bytes

#: Distinct words whose ids a Python worker keeps for its next texts, in each of two generations.
KEPT_WORDS = 300_000
#: Texts encoded at a time, in bytes.
ENCODE_BYTES = 4 << 20


def _solid(data: np.ndarray) -> np.ndarray:
    """Whether a character that isn't white space ends at each byte; unsure outside of ASCII and Latin letters."""
    solid = (data > 32) & (data < 127)
    solid[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    return solid


class WordIds:
    """Encodes texts through their distinct words, which begin at a space or line end after other characters."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], marks: bool = False):
        """encode: the ids of each word, four bytes an id. marks: no token joins a letter and a comma or full stop after it."""
        self.encode, self.marks, self.kept, self.older = encode, marks, {}, {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        data, at = text_bytes(texts)
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & _solid(data)[:-1]
        if self.marks:
            new[1:-1] |= ((data[1:] == 44) | (data[1:] == 46)) & ((data[:-1] | 32) - np.uint8(97) < 26)
        new[at] = True
        new[-1] = True
        cuts = np.flatnonzero(new)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.kept) > KEPT_WORDS:  # words not seen for long are forgotten
            self.kept, self.older = {}, self.kept
        ids, missing = list(map(self.kept.get, distinct)), []
        for i in [i for i, x in enumerate(ids) if x is None]:
            ids[i] = self.older.get(distinct[i])
            if ids[i] is None:
                missing.append(i)
            else:
                self.kept[distinct[i]] = ids[i]
        for i, found in zip(missing, self.encode([distinct[i].decode() for i in missing])):
            ids[i] = found
            self.kept[distinct[i]] = found
        size = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        begin = np.cumsum(size, dtype=np.int32) - size
        word = coded.indices.to_numpy()
        n = size[word]
        ends = np.concatenate(([0], np.cumsum(n)))
        take = np.repeat(begin[word] - ends[:-1].astype(np.int32), n)
        take += np.arange(ends[-1], dtype=np.int32)
        return np.frombuffer(b"".join(ids), "<u4")[take], ends[np.searchsorted(cuts, at)]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@cache
def byte_level(path: str) -> WordIds:
    """Ids of a byte-level vocabulary file of the tokenizers library, without special tokens added.

    A Python worker makes one for all its tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on each core
    model = Tokenizer.from_file(path)
    model.post_processor = None  # it only adds special tokens and trims offsets, which nobody reads
    opens = np.zeros(model.get_vocab_size(), bool)  # pieces that begin with a space
    opens[[i for piece, i in model.get_vocab().items() if piece[0] == "Ġ"]] = True

    def encode(words: list[str]) -> list[bytes]:
        """Words of one space and then no other go together, as each begins with the only such piece in it."""
        out: list[bytes] = [b""] * len(words)
        plain = [i for i, w in enumerate(words) if w[:1] == " " and w[1:].split() == [w[1:]] and "<|" not in w]
        for at in range(0, len(plain), 2000):
            some = plain[at:at + 2000]
            texts = ["".join([words[i] for i in some[k:k + 20]]) for k in range(0, len(some), 20)]  # the library is fastest on short texts
            ids = np.array(list(chain.from_iterable([x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)])), "<u4")
            begin = np.flatnonzero(opens[ids]) * 4
            data, ends = ids.tobytes(), [*begin[1:].tolist(), len(ids) * 4]
            for i, a, b in zip(some, begin.tolist(), ends, strict=True):
                out[i] = data[a:b]
        rest = sorted(set(range(len(words))).difference(plain))
        for i, x in zip(rest, model.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = _packed(x.ids)
        return out

    return WordIds(encode, marks=True)


class Merges:
    """Encodes words with a merge-type sentencepiece vocabulary.

    An agenda holds the adjacent symbols that form a piece. The pair with the best score, then the
    leftmost, is merged, and the pairs that the new symbol forms join the agenda. What no piece
    covers becomes its bytes.
    """

    SPACE = "▁"

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = range(self.library.get_piece_size())
        special = {i for i in pieces if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in pieces if i not in special}
        self.cost = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def merge(self, word: str) -> list[int]:
        symbols, cost = list(word), self.cost
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(cost[p], i, p) for i, p in enumerate(map("".join, zip(word, word[1:]))) if p in cost]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j == len(symbols) or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = piece, ""
            after[i] = j = after[j]
            if j < len(symbols):
                before[j] = i
                if (p := piece + symbols[j]) in cost:
                    heapq.heappush(agenda, (cost[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + piece) in cost:
                heapq.heappush(agenda, (cost[p], h, p))
        out = []
        for s in symbols:
            if s:
                out.extend([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])
        return out

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of the distinct words of one batch. The library encodes them, too, and any difference is an error."""
        own = [self.merge(w.replace(" ", self.SPACE)) for w in words]
        # The library puts a space before each text: the word's own first space, or one to take away.
        # It has no way to encode a lone space.
        spaced = [w[:1] == " " for w in words]
        library = [x if s else x[1:] for s, x in zip(spaced, self.library.encode([w[s:] for s, w in zip(spaced, words)]))]
        library = [a if w == " " else b for w, a, b in zip(words, own, library)]
        if own != library:
            word = next(w for w, a, b in zip(words, own, library) if a != b)
            raise ValueError(f"merging gives other ids than the sentencepiece library for {word[:100]!r}")
        return list(map(_packed, own))


@cache
def merge_type(path: str) -> tuple[WordIds, SentencePieceProcessor]:
    """Ids of a merge-type vocabulary file, and its library; one for all tasks of a Python worker."""
    merges = Merges(path)
    return WordIds(merges.encode), merges.library


def piece_round_trip(documents: DataFrame, model: str) -> DataFrame:
    """Each text's sentencepiece ids, with begin and end id, and the text decoded from them.

    Columns doc_id, ids (binary, four little-endian bytes an id) and decoded. model is the path of a merge-type vocabulary on every executor.
    A null text counts as empty: it has the two marks only and decodes to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, library = merge_type(model)
        for batch in slices(batches, limit=ENCODE_BYTES):
            texts = pc.fill_null(column(batch, "text"), "")
            marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            ids, first = encode(marked)
            # Begin and end id around each text.
            framed = np.insert(ids.astype(np.int32), np.repeat(first, 2)[1:-1],
                               np.tile(np.array([library.bos_id(), library.eos_id()], np.int32), batch.num_rows))
            ends = first + 2 * np.arange(len(first))
            decoded = [library.decode(framed[a:b].tolist()) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            packed = pa.Array.from_buffers(pa.binary(), len(decoded), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(framed)])
            yield pa.record_batch({"doc_id": column(batch, "doc_id"), "ids": packed, "decoded": pa.array(decoded, pa.string())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
