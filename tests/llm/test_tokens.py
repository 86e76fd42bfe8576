"""Token ids against the libraries on whole texts, and round trips through token files."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import zlib

import numpy as np
import pytest

from kpiforge.llm import jobs, packed
from tests.llm.made_up import SCHEMA, documents

ODD = ["a  b  c\n\n d ", " ", "\n", "  x", "don't  we'll\t\n x", "<|endoftext|> a <|endoftext|>", "é ü  b 　 c 4!!",
       "a\r\n b\x1c c \x85 d", "▁a ▁ b▁", "漢字 かな\n😀 x", "<s> </s> <0x0A>", "Ã  x", "a" * 5000, " \n \n", "x \n", "it's, a.b,c.'s.\n.x <|endoftext|>, é,."]


@pytest.fixture
def source(spark, tmp_path):
    rng = random.Random(3)
    odd = [*ODD, *("".join(rng.choice(" \n\tab1.,éß漢'▁<|>") for _ in range(40)) for _ in range(150))]
    rows = documents() + [(1000 + i, t, "en", "s", len(t)) for i, t in enumerate(odd)] + [(None, "no id", "en", "s", 5)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), rows


def test_piece_ids_equal_the_library(spark, source):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    path, rows = source
    got = {r.doc_id: tuple(r)[1:] for r in jobs.piece_ids(spark, path).collect()}
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = {}
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[doc] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode()))
    assert got == want


def test_agenda_equals_the_library():
    from kpiforge.llm.tokens import Merges
    merges = Merges(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    words = {"".join(rng.choice("etaoin shrdlu123éü漢") for _ in range(rng.randrange(1, 30))) for _ in range(3000)}
    assert [w for w in words if merges.merge("▁" + w.replace(" ", "▁")) != merges.library.encode(w)] == []


def test_token_files_hold_every_id_in_order(spark, source, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packed, "BLOCK_IDS", 3000)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path, rows = source
    got = {r.doc_id: tuple(r)[1:] for r in jobs.token_files(spark, path).collect()}
    start, want = 0, {}
    for doc, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_several_parts_and_no_rows(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df = spark.range(500).selectExpr("id doc_id", "concat('word ', id) text")
    packed.write_token_files(df, f"{tmp_path}/a", tokenizer, 2, part_rows=60)
    got = sorted(tuple(r)[:3] for r in packed.read_token_files(spark, f"{tmp_path}/a").collect())
    assert spark.read.parquet(f"{tmp_path}/a/blocks").select("part").distinct().count() > 5
    assert [g[0] for g in got] == list(range(500))
    assert all(a[1] + a[2] == b[1] for a, b in zip(got, got[1:]))
    packed.write_token_files(df.limit(0), f"{tmp_path}/b", tokenizer, 2)
    assert packed.read_token_files(spark, f"{tmp_path}/b").collect() == []


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 0, 128], [3] * 9, [0, 0]])
def test_code_lengths(counts):
    counts = np.array(counts)
    free = packed.code_lengths(counts)
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = sum(heap) if len(heap) == 1 else 0
    while len(heap) > 1:
        cost += (pair := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, pair)
    assert int((free * counts).sum()) == cost
    tight = packed.code_lengths(counts, 4)
    assert tight.max() <= 4 and sum(2.0 ** -int(x) for x in tight if x) <= 1
