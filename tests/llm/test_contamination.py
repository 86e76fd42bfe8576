"""Benchmark items in documents: planted items are found, and the pruned search misses none."""

from __future__ import annotations

import random

import pytest

from kpiforge.llm import contamination
from kpiforge.llm.contamination import BLOCK, Postings, find_items, search
from tests.llm.made_up import prose


def test_search_equals_summing_all_postings():
    rng = random.Random(2)
    for _ in range(300):
        lists = []
        for _ in range(rng.randrange(1, 12)):
            items = sorted(rng.sample(range(200), rng.randrange(1, 120)))
            impacts = [rng.random() ** 3 for _ in items]
            blocks = [max(impacts[i:i + BLOCK]) for i in range(0, len(items), BLOCK)]
            lists.append(Postings(items, impacts, blocks, max(blocks)))
        total = {}
        for p in lists:
            for item, impact in zip(p.items, p.impacts):
                total[item] = total.get(item, 0) + impact
        got = dict(search(lists, 1.2))
        assert got == pytest.approx({i: s for i, s in total.items() if s >= 1.2})


@pytest.mark.parametrize("index_items", [20_000, 7])
def test_planted_items_are_found(spark, monkeypatch, index_items):
    monkeypatch.setattr(contamination, "INDEX_ITEMS", index_items)
    rng = random.Random(4)
    items = [(i, " ".join(prose(rng, 30)), " ".join(prose(rng, 1 + i % 9))) for i in range(40)]
    rows, want = [], set()
    for doc in range(200):
        words = prose(rng, rng.randrange(0, 800))
        if doc % 4 == 0:
            item, question, answer = rng.choice(items)
            at = rng.randrange(len(words) + 1)
            words[at:at] = f"{question} {answer}".upper().split()
            want.add((doc, item))
        elif doc % 4 == 1:  # a question without its answer is no leak
            words += rng.choice(items[8::9])[1].split()
        rows.append((doc, "\n".join(words)))
    got = find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_punctuation_and_letter_case_do_not_hide_an_item(spark):
    question, answer = "Où est né l'écrivain Émile Ñandú Ärger, à Straße six?", "What the élan was for."
    items = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    whole = f"{question} {answer}"
    texts = [whole, f"{whole}&&&", f"so:{whole}Next one", whole.upper(), whole.lower(), f"({whole.upper()})", question, f"{question} What the élan was forty."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in find_items(docs, items).collect()) == [0, 1, 2, 3, 4, 5]


def test_odd_rows(spark):
    text = "what is the name of the red planet"
    items = spark.createDataFrame([(1, text, "mars"), (1, text, "mars"), (2, None, None), (None, text, "mars"), (3, "", "one two three four five six")],
                                  "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, f"{text} mars"), (1, f"{text} mars"), (None, f"so: {text} mars"), (3, None), (4, ""), (5, "one two three four five six")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.item_id) for r in find_items(docs, items).collect()), key=str)
    assert got == [(1, 1), (1, 1), (1, None), (1, None), (5, 3), (None, 1), (None, None)]
    assert find_items(docs.limit(0), items).collect() == []
    assert find_items(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("index_items", [20_000, 2])
def test_different_items_that_share_an_id_are_all_found(spark, monkeypatch, index_items):
    """As where several benchmarks are joined that each count from 0."""
    monkeypatch.setattr(contamination, "INDEX_ITEMS", index_items)
    rng = random.Random(5)
    items = [(i % 2, " ".join(prose(rng, 20)), " ".join(prose(rng, 3))) for i in range(8)]
    docs = spark.createDataFrame([(i, f"{q} {a}") for i, (_, q, a) in enumerate(items)], "doc_id long, text string")
    got = find_items(docs, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i % 2) for i in range(8)]
