"""Fertility rules against plain Python on made-up texts, and texts that each band should reject."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from kpiforge.llm import jobs
from kpiforge.llm.fertility import PATTERN, judge_texts, measure_texts
from tests.llm.made_up import SCHEMA, documents

RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"))


def base_counts(text: str) -> tuple:
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, repeated, lines = Counter(runs), set(), Counter()
    for i, run in enumerate(runs):
        if often[run] > 1:
            repeated.update((i, i + 1, i + 2))
    duplicates = 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            duplicates += lines[line] > 0
            lines[line] += 1
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), duplicates, len(repeated), failed)


def test_counts_and_measures_equal_plain_python(spark, tmp_path):
    rows = documents()
    odd = ["a b\na b\n\n\n a b\na b", "\n", "x\n\nx\n", "one # two | <b>\n" * 40, "漢字 é\n漢字 é", " lead  and trail \n", "%" * 200]
    rows += [(1000 + i, t, None, "s", len(t)) for i, t in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    tokens = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = SentencePieceProcessor(model_file=PIECES)
    got = {r.doc_id: r for r in jobs.fertility_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        r = got[doc]
        assert tuple(r)[1:7] == base_counts(text), repr(text)[:80]
        assert not (r.base_failed and r.kept)
        ids, small = tokens.encode_ordinary(text or ""), pieces.encode(text or "")
        if ids:
            entropy = -sum(c / len(ids) * math.log2(c / len(ids)) for c in Counter(ids).values())
            assert r.chars_per_token == pytest.approx(len(text) / len(ids)) and r.token_entropy == pytest.approx(entropy, abs=1e-9)
        if small:
            assert r.byte_share == pytest.approx(sum(map(pieces.is_byte, small)) / len(small), abs=1e-9)


def test_misfits_are_rejected_and_prose_is_kept(spark):
    rng = random.Random(1)
    words = "the report says that most people who came to town last year have since found work or gone back home again because".split()
    prose = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(300)]
    misfits = [  # made up: garbled letters, symbols, control bytes, two words over and over
        " ".join("".join(rng.choice("qxzjkvw") for _ in range(5)) for _ in range(90)),
        " ".join("%$#" * rng.randrange(1, 9) + rng.choice(words) for _ in range(40)) + " word" * 20,
        " ".join(rng.choice(words) + chr(rng.randrange(1, 9)) for _ in range(60)),
        " ".join(rng.choice(["yes", "no"]) + str(i) for i in range(60)) + " yes no" * 20]
    rows = [(i, t, None if i % 2 else "en") for i, t in enumerate(prose + misfits)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in judge_texts(measure_texts(df, RANKS, PIECES)).collect()}
    assert all(got[i] for i in range(300))
    assert [i for i in range(300, 304) if got[i]] == []


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, None, None, 5, "x", 7), (1, None, None, 5, "x", 7), (None, "", "en", 6, "y", 7)],
                               "doc_id long, text string, lang string, n_words int, kept string, band_language int")
    out = judge_texts(measure_texts(df, RANKS, PIECES))
    assert sorted((r.n_words, r.base_failed, r.kept, r.band_language) for r in out.collect()) == [(0, True, False, 7)] * 3
    assert judge_texts(measure_texts(df.limit(0), RANKS, PIECES)).collect() == []
