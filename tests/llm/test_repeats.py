"""Repeat removal against a brute-force version over every run of 20 words."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import jobs
from kpiforge.llm.repeats import remove_repeats
from tests.llm.made_up import SCHEMA, documents


def brute_force(rows, window=20):
    first, words = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words[doc] = (text or "").encode().split()
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), (doc, i))
    out = {}
    for doc, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] != (doc, i):
                gone.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_equals_brute_force(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    want = brute_force(rows)
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 10


@pytest.mark.parametrize("group_rows", [0, 3])
def test_long_prefixes_give_the_same_spans(spark, group_rows, monkeypatch):
    monkeypatch.setattr("kpiforge.llm.repeats.COUNTED", 1)
    rows = documents(8)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.n_removed for r in remove_repeats(df, group_rows=group_rows).collect()}
    assert got == {k: v[1] for k, v in brute_force(rows).items()}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 9), (1, text, 9), (2, text, 9), (None, "a b", 9), (None, None, 9), (3, f"start  {text} end\n", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    out = remove_repeats(df)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = {(r.doc_id, r.text, r.n_words, r.n_removed) for r in out.collect()}
    assert got == {(1, text, 30, 0), (2, "", 30, 30), (None, "a b", 2, 0), (None, None, 0, 0), (3, "start  end", 32, 30)}
    assert out.count() == 6
    assert remove_repeats(df.limit(0)).collect() == []


def test_a_frequent_phrase_that_goes_on_differently_is_no_repeat(spark):
    """A phrase that anchors its surroundings, in many texts of otherwise random words."""
    word = lambda i: F.hex(F.xxhash64("doc_id", i))
    text = F.array_join(F.concat(F.transform(F.sequence(F.lit(1), F.lit(16)), word), F.split(F.lit("p1790 p5445 p3706 p380 p1852 p7352"), " "),
                                  F.transform(F.sequence(F.lit(17), F.lit(32)), word)), " ")
    df = spark.range(200_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    assert remove_repeats(df).where("n_removed > 0").count() == 0


def test_columns_named_like_the_operators_own_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, "a", text, 7), (2, "b", text, 8)], "repeat_doc long, repeat_spans string, text string, doc_id long")
    got = remove_repeats(df)
    assert got.columns == ["repeat_doc", "repeat_spans", "text", "doc_id", "n_words", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", text, 7, 30, 0), (2, "b", "", 8, 30, 30)]
