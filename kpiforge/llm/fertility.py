"""Quality rules from how well public vocabularies fit a text.

Prose in a language that a vocabulary knows needs about the same number of characters a token everywhere, few
tokens that are single bytes, and varied tokens. Garbled text, tables of symbols and endless repetition
depart from that. Languages differ, and so do short and long texts, so each text is held against a band
for its language and length, which is set by all texts of that kind, and a wider one for its language, as
some lengths are rare.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from kpiforge.llm.arrays import WORD_BYTE, Words, column, hash_words, mix, runs, slices, split_words, text_bytes, whole_runs
from kpiforge.llm.storage import stored
from kpiforge.llm.tokens import ENCODE_BYTES, WordIds, _packed

#: Splits text for the byte-level vocabulary, as its publisher does.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words are encoded in pieces of this many characters, which costs at most a token each.
PIECE_CHARS = 50_000
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

#: Texts with fewer words fail, and so do those of which more than this percentage of words lies in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A band reaches this many times the distance between the median and the ninth decile to either side: for
#: texts of about one length, and for all of a language.
REACH, WIDE_REACH = 4.0, 8.0
#: That distance is at least this share of the median, or for shares of bytes this much: so many equal texts don't close a band.
LEAST_WIDTH, LEAST_BYTE_WIDTH = 0.01, 0.003

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


@cache
def _byte_ranks(path: str) -> WordIds:
    """Ids of a vocabulary file of byte sequences and their ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(word: str) -> list[int]:
        if len(word) <= PIECE_CHARS:
            return model.encode_ordinary(word)
        return [i for at in range(0, len(word), PIECE_CHARS) for i in model.encode_ordinary(word[at:at + PIECE_CHARS])]
    return WordIds(lambda words: [_packed(ids(w)) for w in words])


@cache
def _pieces(path: str) -> tuple[WordIds, np.ndarray]:
    """Ids of a sentencepiece vocabulary file, and which ids stand for single bytes."""
    model = SentencePieceProcessor(model_file=path)
    single = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    space = [model.piece_to_id("▁")]

    def encode(words: list[str]) -> list[bytes]:
        """The library puts a space before each text: the word's own first one, or one to take away. It has no ids for a lone space."""
        spaced = [w[:1] == " " for w in words]
        found = model.encode([w[s:] for s, w in zip(spaced, words)], num_threads=1)
        return [_packed(space if w == " " else x if s else x[1:]) for s, w, x in zip(spaced, words, found)]
    return WordIds(encode), single


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the values from at[i] to at[i + 1]."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[at[1:]] - total[at[:-1]]


def _repeated_words(words: Words, length: int = 3) -> np.ndarray:
    """Per text: the words that lie in a run of `length` words which the text has twice or more."""
    hashes, owner = hash_words(words), words.owner()
    at = whole_runs(words, length)
    run = runs(hashes, length)[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes) + length, bool)
    for step in range(length):
        inside[at[count[which] > 1] + step] = True
    return _sums(inside[:len(hashes)], words.first)


def _repeated_lines(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text: its lines with a word that equal an earlier line."""
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, at)
    begin, ends = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
    word = np.concatenate(([0], np.cumsum(WORD_BYTE[data])))
    full = word[ends] > word[begin]
    begin, ends = begin[full], ends[full]
    text = np.searchsorted(at, begin, side="right") - 1
    line = hash_words(Words(data, begin, ends, np.array([0, len(begin)]))) ^ mix(text.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(line), bool)
    first[np.unique(line, return_index=True)[1]] = True
    return np.bincount(text[~first], minlength=len(at) - 1)


def _measures(texts: pa.Array, ranks: str, pieces: str) -> dict[str, np.ndarray]:
    data, at = text_bytes(texts)
    words = split_words(texts)
    starts = (data & 0xC0) != 0x80  # first bytes of characters
    encode, single = _pieces(pieces)
    ids, first = encode(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    bytes_, n = _sums(single[ids], first), np.diff(first)
    ids, first = _byte_ranks(ranks)(texts)
    tokens = np.diff(first)
    owner = np.repeat(np.arange(len(tokens)), tokens)
    kinds, count = np.unique((owner << 32) | ids, return_counts=True)
    surprise = np.bincount(kinds >> 32, weights=count * np.log2(count), minlength=len(tokens))
    some = np.maximum(tokens, 1)
    return {"n_words": np.diff(words.first), "word_chars": _sums(starts & WORD_BYTE[data], at), "n_symbols": _sums(SYMBOL[data], at),
            "n_dup_lines": _repeated_lines(data, at), "n_repeat_words": _repeated_words(words), "n_tokens": tokens,
            "chars_per_token": _sums(starts, at) / some, "byte_share": bytes_ / np.maximum(n, 1),
            "token_entropy": np.log2(some) - surprise / some}


def measure_texts(documents: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """The documents with counts of their words, symbols and repetitions, and how two vocabularies fit their text.

    ranks and pieces are paths, on every executor, of a byte-level vocabulary in ranks and of a sentencepiece one.
    Adds the columns COUNTS and MEASURES, which replace input columns of these names. Null texts count as empty: all is 0.
    """
    given = documents.drop(*COUNTS, *MEASURES)
    names = [*given.columns, *COUNTS, *MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=ENCODE_BYTES):
            found = _measures(pc.fill_null(column(batch, "text"), ""), ranks, pieces)
            yield pa.record_batch([*batch.columns, *(pa.array(found[c].astype(np.int64)) for c in COUNTS),
                                   *(pa.array(found[c].astype(np.float64)) for c in MEASURES)], names=names)

    return given.mapInArrow(run, StructType([*given.schema.fields, *(StructField(c, LongType()) for c in COUNTS),
                                             *(StructField(c, DoubleType()) for c in MEASURES)]))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_texts(measured: DataFrame, language: str = "lang") -> DataFrame:
    """Rows of measure_texts with base_failed and kept, which replace input columns of these names.

    kept is false where the base rules fail, or where a text has too many or too few characters a token, too
    many single bytes, or too little variety for its language and length (in doublings of its tokens).
    A null language is one of its own. measured is read several times: store it first.
    """
    given = measured.drop("base_failed", "kept")
    kind = {"band_language": F.coalesce(F.col(language).cast("string"), F.lit("")), "band_size": F.floor(F.log2(F.col("n_tokens") + 1))}
    sound = given.where(~base_failed()).select(*[v.alias(k) for k, v in kind.items()], *MEASURES)

    def bands(name: str, *keys: str) -> DataFrame:
        """Median and ninth decile of each measure: a row for each language, or language and length."""
        return sound.groupBy(*keys).agg(F.struct(*[F.percentile_approx(m, F.array(F.lit(0.5), F.lit(0.9)), 1000).alias(m) for m in MEASURES]).alias(name))

    def beyond(band: str, reach: float, measure: str, side: int) -> Column:
        middle, high = F.col(f"{band}.{measure}")[0], F.col(f"{band}.{measure}")[1]
        value = F.col(f"row.{measure}")
        least = F.lit(LEAST_BYTE_WIDTH) if measure == "byte_share" else LEAST_WIDTH * middle
        return side * (value - middle) > reach * F.greatest(high - middle, least)

    unfit = beyond("band", REACH, "token_entropy", -1)  # grows with length, so only texts of one length compare
    for band in (("band", REACH), ("wide_band", WIDE_REACH)):
        unfit |= beyond(*band, "chars_per_token", 1) | beyond(*band, "chars_per_token", -1) | beyond(*band, "byte_share", 1)
    # The rows travel as one column, so names of theirs can't clash with those of the bands. The bands are stored first: Spark
    # then knows their size and broadcasts them if they are small, so a language with most of the texts stays spread out.
    held = (given.select(F.struct(*given.columns).alias("row"), base_failed().alias("failed"), *[v.alias(k) for k, v in kind.items()])
            .join(stored(bands("band", *kind).join(bands("wide_band", "band_language"), "band_language")), list(kind), "left"))
    return held.select("row.*", F.col("failed").alias("base_failed"), (~F.col("failed") & ~F.coalesce(unfit, F.lit(False))).alias("kept"))
