"""URL rules, licences, shards and fingerprints on small made-up rows."""

from __future__ import annotations

import random
import textwrap
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import fingerprints, jobs, shards
from kpiforge.llm.licences import find_licences, known_licences
from kpiforge.llm.urls import judge_urls
from tests.llm.made_up import SCHEMA, documents, prose

RULES = [(h, p, v) for h, p, v in jobs.URL_RULES]


def verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def test_url_verdicts(spark):
    rng = random.Random(1)
    urls = [None, "", "no scheme.org/", "http://", "http://ORG/", "https://a.Example.ORG/en/1?x=/de/", "x://example.org/en/2#/es/",
            "http://borg/", "http://com/de/", "http://com?/de/", "http://É.com/fr/", "a://b.com/fr/http://c.org/"]
    urls += [f"http://{rng.choice(['', 'a.', 'b.a.'])}{rng.choice(['example.org', 'x.org', 'y.com', 'z.net'])}/{rng.choice(['es', 'en', 'de', 'fr'])}/{rng.randrange(30)}"
             for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls)}
    none = judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "allow")} and none.count() == len(urls)


def test_licences(spark):
    texts = {r.licence: r.text for r in known_licences(spark).collect()}
    assert len(texts) == 7
    # Made-up copyright lines and spellings.
    rows = [(1, "Copyright (c) 2020 A. Holder\nAll rights reserved.\n\n" + texts["MIT"].upper(), "MIT"), (2, texts["Zlib"].replace("acknowledgment", "acknowledgement"), "Zlib"),
            (3, " * ".join(texts["ISC"].split()), "ISC"), (4, "x " + texts["MIT"], None), (5, None, None), (6, "", None), (7, "Copyright 2020 A. Holder", None),
            (8, texts["0BSD"], "0BSD"), (8, texts["0BSD"], "0BSD"), (None, texts["BSD-3-Clause"], "BSD-3-Clause")]
    df = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    got = find_licences(df, known_licences(spark)).collect()
    assert sorted([(r.doc_id, r.text, r.licence) for r in got], key=str) == sorted(rows, key=str)
    assert find_licences(df.limit(0), known_licences(spark)).collect() == []


def layouts(text):
    """The text with other line breaks: none, one word a line, all usual widths, and as a comment."""
    wrapped = [textwrap.fill(text, width, break_long_words=False) for width in range(20, 100)]
    return [text, " ".join(text.split()), "\n".join(text.split()), *wrapped, textwrap.indent(wrapped[50], " * ")]


def test_licences_in_every_layout(spark):
    # Made-up copyright notices.
    notices = ["", "Copyright (c) 2021 A. Holder\n\n", "Copyright A. Holder\nCopyright B. Holder\n\n", "(c) 2020-2021 A. Holder\nAll rights reserved.\n\n",
               "© Holder, Inc.\n", "Copyright (C) 2019 The Holders of the University of Somewhere.  All rights reserved.\n\n"]
    rows = []
    for known in known_licences(spark).collect():
        for notice in notices:
            rows += [(known.licence, notice + x) for x in layouts(known.text)] + [(known.licence, x) for x in layouts(notice + known.text)]
        rows.append((known.licence, f"{known.text}\nCopyright 2020 A. Holder"))
    df = spark.createDataFrame(rows, "wanted string, text string")
    assert find_licences(df, known_licences(spark)).where("not wanted <=> licence").select("wanted", "text").collect() == []


def test_shards_hold_every_row_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "PIECE_ROWS", 4)
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.training_shards(spark, str(tmp_path)).collect()
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in text.items()}
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in sorted(counts) for i in range(counts[s])]


def test_shards_are_dealt_whole_documents(spark, tmp_path, monkeypatch):
    spark.createDataFrame(documents(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    given = []

    def shuffle(rows, count):
        given.extend(rows.columns)
        return shards.shuffle_into_shards(rows, count).withColumn("text", F.lit("as dealt"))

    monkeypatch.setattr(jobs, "shuffle_into_shards", shuffle)
    got = jobs.training_shards(spark, str(tmp_path)).collect()
    assert given == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {(r["size"], r.text_crc32) for r in got} == {(9, zlib.crc32(b"as dealt"))}


def test_shards_are_uniform_and_take_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "x")], "shard int, text string")
    assert sorted((r.shard, r.slot) for r in shards.shuffle_into_shards(df, 2).collect()) == [(0, 0), (0, 1), (1, 0)]
    assert shards.shuffle_into_shards(df.limit(0), 2).collect() == []
    clash = spark.createDataFrame([(i, -i, "x") for i in range(9)], "row_place long, row_before long, given_0 string")
    got = shards.shuffle_into_shards(clash, 2)
    assert got.columns == ["row_place", "row_before", "given_0", "shard", "slot"]
    assert sorted(r[:3] for r in got.collect()) == [(i, -i, "x") for i in range(9)]
    rng = random.Random(7)
    drawn = [shards.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(drawn) / len(drawn)
    assert mean == pytest.approx(6, abs=0.06)
    assert sum((x - mean) ** 2 for x in drawn) / len(drawn) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    assert [sum(c) for c in zip(*shards.communication_matrix(rng, [5, 0, 17, 9], 4))] == [8, 8, 8, 7]


def test_fingerprints(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.text_fingerprints(spark, str(tmp_path)).collect()}
    ordered = sorted((d, t or "") for d, t, *_ in rows)
    assert len(got) == len(rows)
    import hashlib
    prints = {}
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[doc].n_chars == len(text) and got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, got[doc].fingerprint) == got[doc].fingerprint


def test_shards_of_long_texts_are_permuted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(shards, "PIECE_BYTES", 5_000)
    df = spark.createDataFrame([(i, "x" * 1000) for i in range(40)], "doc_id long, text string")
    got = shards.shuffle_into_shards(df, 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in (0, 1) for i in range(20)]
    assert sorted(r.doc_id for r in got) == list(range(40))


def test_one_character_changes_little_in_scripts_without_spaces(spark):
    rng = random.Random(8)
    for first in (0x4E00, 0x0E01):  # made-up texts of Chinese and of Thai characters
        text = "".join(chr(first + rng.randrange(40)) for _ in range(2000))
        df = spark.createDataFrame([(text, text[:1000] + "x" + text[1001:], 1)], "a string, b string, fp_words int")
        df = fingerprints.with_samples(fingerprints.with_samples(df, "a", "x"), "b", "y")
        assert df.columns == ["a", "b", "fp_words", "x", "y"]
        assert 0.85 < df.select(fingerprints.likeness("x", "y")).first()[0] <= 1


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(3)
    words = prose(rng, 400, 10**6)
    few, many = list(words), list(words)
    for i in range(0, 400, 40):
        few[i] = "new"
    for i in range(0, 400, 4):
        many[i] = "new"
    moved = words[200:] + words[:200]
    texts = [" ".join(w) for w in (words, few, many, moved, prose(rng, 400, 10**6), words * 2)]
    df = spark.createDataFrame([(" ".join(words), t) for t in texts], "a string, b string")
    df = fingerprints.with_samples(fingerprints.with_samples(df, "a", "x"), "b", "y")
    same, few, many, moved, other, twice = (r[0] for r in df.select(fingerprints.likeness("x", "y")).collect())
    assert same == 1 and few > 0.7 and few > many > other and 0.3 < moved < 0.8 and other == 0 and twice < 0.8
