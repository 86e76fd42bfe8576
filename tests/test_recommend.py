"""Recommendations: their rules, the places of popular titles, and how often they hit."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from kpiforge import jobs
from kpiforge.sources.tables import Sources


def _seen(spark, pairs):
    return spark.createDataFrame(pairs, "user_id long, title_id long")


def _titles(spark, ids):
    return spark.createDataFrame([(i, 90.0) for i in ids], "title_id long, duration double")


def test_recommendations_hit_as_often_as_the_most_popular_titles(spark, sf001, scratch):
    rows = jobs.viewer_recommendations(spark, sf001, out_dir=scratch).collect()
    s = Sources.parquet(spark, sf001)
    plays = s.activity.where("title_id is not null").select("user_id", "title_id", (F.col("play_start") < "2024-10-18").alias("old"),
                                                             (F.col("play_start") < "2024-11-17").alias("near")).distinct().collect()
    catalogue = {r.title_id for r in s.titles.collect()}
    seen, later = defaultdict(set), defaultdict(set)
    for r in plays:
        if r.old:
            seen[r.user_id].add(r.title_id)
    for r in plays:
        if r.near and not r.old and r.title_id in catalogue and r.user_id in seen and r.title_id not in seen[r.user_id]:
            later[r.user_id].add(r.title_id)
    offered = defaultdict(dict)
    for r in rows:
        offered[r.user_id][r["rank"]] = (r.title_id, r.score)
    assert offered.keys() == seen.keys() and len(rows) == sum(map(len, offered.values()))
    for user, ranks in offered.items():
        titles = {t for t, _ in ranks.values()}
        assert sorted(ranks) == list(range(1, min(10, len(catalogue - seen[user])) + 1))
        assert len(titles) == len(ranks) and titles <= catalogue - seen[user]
        assert all(ranks[i][1] >= ranks[i + 1][1] for i in range(1, len(ranks)))
    viewers = Counter(t for titles in seen.values() for t in titles)
    best = sorted(catalogue, key=lambda t: (-viewers[t], t))
    popular = {u: [t for t in best if t not in seen[u]][:10] for u in later}
    share = lambda offer: sum(bool(later[u] & set(offer(u))) for u in later) / len(later)
    mine, plain = share(lambda u: [t for t, _ in offered[u].values()]), share(popular.get)
    assert mine >= 0.95 * plain, (mine, plain)
    assert {r.weight for r in spark.read.parquet(f"{scratch}/recommendation_hit_shares").collect()} == {0.0, 0.1, 1.0}
