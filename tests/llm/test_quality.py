"""The quality classifier on held-out documents, and on odd rows."""

from __future__ import annotations

import os

import numpy as np

from kpiforge.llm import jobs
from kpiforge.llm.quality import fit_quality, score_quality


def test_held_out_accuracy(spark, sf001):
    scores = jobs.quality_scores(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    assert all(r.predicted == 1 for r in rows if r.quality == 1)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good words here", 5), (2, "bad !! bad !!", 5), (None, None, 5), (3, "", 5), (3, "x" * 9999, 5)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, label int")
    out = score_quality(docs, fit_quality(docs, labels))
    assert out.columns == ["doc_id", "text", "score"]
    got = [(r.doc_id, r.text, r.score) for r in out.collect()]
    assert len(got) == 5 and all(0 <= s <= 1 for *_, s in got)
    assert {s for _, t, s in got if not t} == {got[2][2]}
    assert got[0][2] > got[1][2]
    unlearnt = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert {r.score for r in unlearnt.collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).collect() == []
