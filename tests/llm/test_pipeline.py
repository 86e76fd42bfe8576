"""The pipeline's stages on made-up documents with one fault each."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from tests.llm.made_up import SCHEMA, prose


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(6)
    item = " ".join(prose(rng, 30, 10**6))
    clean = {i: " ".join(prose(rng, 80, 10**6)) for i in range(60)}
    texts = clean | {100: clean[0] + " more", 101: clean[1], 102: " ".join(prose(rng, 60, 10**6)) + f" {item} end",
                     103: " ".join(prose(rng, 60, 10**6) + clean[2].split()[:50]), 104: "", 105: None}
    junk = {i: "%% ".join(prose(rng, 80, 10**6)) for i in range(200, 230)}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in (texts | junk).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in (*clean, *junk) if i % 2], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == clean | {103: " ".join(texts[103].split()[:60]) + " ", 104: "", 105: ""}


def test_one_row_of_similar_ones_stays_whatever_their_ids(spark, tmp_path):
    rng = random.Random(9)
    a, b, c = (" ".join(prose(rng, 60, 10**6)) for _ in range(3))
    rows = [(5, a), (4, a + " more"), (4, a), (None, a), (None, b), (None, b), (7, c), (7, c), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], SCHEMA)
    got = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted((i for i, _ in kept), key=str) == [4, 7, 8, 8, 9, None] and (None, b) in kept


def test_similar_documents_leave_no_copy_of_the_texts(spark, tmp_path):
    rng = random.Random(4)
    words = [prose(rng, 4000, 10**6) for _ in range(60)]
    texts = [" ".join(w) for w in words] + [" ".join(w[5:]) for w in words[:20]]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    shared = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    size = lambda folder: sum(p.stat().st_size for p in folder.rglob("*.parquet") if p.is_file())
    before = size(shared)
    got = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == list(range(60))
    assert size(shared) - before < size(tmp_path) / 4
