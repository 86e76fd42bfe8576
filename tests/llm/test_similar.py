"""Similarity groups against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest

from kpiforge.llm.components import connected
from kpiforge.llm.similar import similar_groups
from tests.llm.made_up import SCHEMA, documents


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def brute_force(rows, length, percent):
    sets = {r[0]: shingles(r[1], length) for r in rows}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def near_copies(seed):
    """Made-up texts of many lengths, each with copies that have more and more words changed."""
    rng, texts = random.Random(seed), []
    for n in (5, 8, 12, 20, 40, 90, 200, 500):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for changes in range(0, 14):
            words = list(base)
            for _ in range(rng.randrange(changes + 1)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,length,percent", [(1, 4, 85), (2, 5, 80), (3, 2, 70)])
def test_equals_all_pairs(spark, seed, length, percent):
    shift = 10_000
    rows = near_copies(seed) + [(r[0] + shift, *r[1:]) for r in documents(seed)]
    got = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(6), length, percent).collect()
    assert len(got) == len(rows)
    want = brute_force(rows, length, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({v[1] for v in want.values()}) < len(rows) - 20


def test_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None), (4, ""), (5, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(similar_groups(df).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 1, 5), (None, 2, None)]
    assert similar_groups(df.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    edges = spark.range(300).selectExpr("id a", "id + 1 b").union(spark.sql("select 1000L a, 999L b"))
    got = {r.node: r.component for r in connected(edges).collect()}
    assert got == {**{i: 0 for i in range(301)}, 999: 999, 1000: 999}
