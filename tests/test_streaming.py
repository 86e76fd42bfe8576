"""Streaming jobs: files arrive in batches, late and repeated rows included, runs resume."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kpiforge.operators import engagement, payments
from kpiforge.sources.schemas import USER_ACTIVITY, USER_PAYMENTS
from kpiforge.streaming import jobs as streams
from kpiforge.streaming.upsert import late_batch_split, merge_payments, upsert_by_key, upsert_late_payments_job


def land(df, folder, parts):
    """Write df as `parts` files in a shuffled order, one file per call, into folder."""
    os.makedirs(folder, exist_ok=True)
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{folder}/tmp{i}")
    return [f"{folder}/tmp{i}" for i in range(parts)]


def publish(part_dir, landing):
    """Move the single data file of a written part into the landing folder."""
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            os.rename(os.path.join(part_dir, name), os.path.join(landing, f"{os.path.basename(part_dir)}.parquet"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_running_payments_resume_and_late_rows(spark, sf0001, scratch):
    src = spark.read.schema(USER_PAYMENTS).parquet(f"{sf0001}/user_payments.parquet")
    # Late rows: the oldest payments arrive again in the last file.
    late = src.orderBy("payment_date").limit(50)
    staged = land(src.unionByName(late), f"{scratch}/staged", 3)
    source = f"{scratch}/source"
    landing = f"{source}/user_payments.parquet"
    os.makedirs(landing)
    out = f"{scratch}/out"
    for part in staged[:2]:
        publish(part, landing)
    streams.stream_daily_payments(spark, source, out)
    publish(staged[2], landing)
    got = streams.stream_daily_payments(spark, source, out)
    again = streams.stream_daily_payments(spark, source, out)
    expect = payments.daily_payment_aggregate(src.unionByName(late)).select("day", "trials", "paid", "cash_in")
    assert rows(got) == rows(expect) == rows(again)


def test_dedup_and_new_payers(spark, sf0001, scratch):
    src = spark.read.schema(USER_PAYMENTS).parquet(f"{sf0001}/user_payments.parquet")
    staged = land(src.unionByName(src.limit(100)), f"{scratch}/staged", 4)
    source = f"{scratch}/source"
    landing = f"{source}/user_payments.parquet"
    os.makedirs(landing)
    out_d, out_n = f"{scratch}/dedup", f"{scratch}/new"
    for i, part in enumerate(staged):
        publish(part, landing)
        if i % 2 == 1:
            streams.stream_dedup_payments(spark, source, out_d, max_files=1)
            streams.stream_new_payers(spark, source, out_n, max_files=1)
    dedup = streams.stream_dedup_payments(spark, source, out_d)
    assert rows(dedup) == rows(src.distinct())
    firsts = (src.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min(F.to_date("payment_date")).alias("day"))
              .groupBy("day").agg(F.count("*").alias("new_payers")))
    assert rows(streams.stream_new_payers(spark, source, out_n)) == rows(firsts)


def test_daily_activity_and_incremental_load(spark, sf0001, scratch):
    src = spark.read.schema(USER_ACTIVITY).parquet(f"{sf0001}/user_activity.parquet")
    staged = land(src, f"{scratch}/staged", 3)
    source = f"{scratch}/source"
    landing = f"{source}/user_activity.parquet"
    os.makedirs(landing)
    out_a, out_l = f"{scratch}/daily", f"{scratch}/load"
    publish(staged[2], landing)
    streams.stream_daily_activity(spark, source, out_a)
    streams.incremental_activity_load(spark, source, out_l)
    for part in staged[:2]:
        publish(part, landing)
    daily = streams.stream_daily_activity(spark, source, out_a)
    loaded = streams.incremental_activity_load(spark, source, out_l)
    expect = engagement.daily_activity_aggregate(src).select("day", "plays", "viewers", "avg_minutes")
    got = {r.day: r for r in daily.collect()}
    for e in expect.collect():
        g = got.pop(e.day)
        assert (g.plays, g.viewers) == (e.plays, e.viewers)
        assert (g.avg_minutes is None and e.avg_minutes is None) or abs(g.avg_minutes - e.avg_minutes) < 1e-9
    assert not got
    assert rows(loaded) == rows(src)


def test_upsert_is_idempotent(spark, sf0001):
    from datetime import datetime
    src = spark.read.schema(USER_PAYMENTS).parquet(f"{sf0001}/user_payments.parquet")
    base, batch = late_batch_split(src, datetime(2024, 12, 1))
    once = upsert_by_key(base, batch, "user_payment_id")
    twice = upsert_by_key(once, batch, "user_payment_id")
    assert rows(once) == rows(twice)
    assert once.count() == src.select("user_payment_id").distinct().count()
    assert once.groupBy("user_payment_id").count().where("count > 1").count() == 0


def test_a_merge_rewrites_only_months_it_touches(spark, scratch):
    from tests.cases import sources, ts
    pay = lambda i, day: (i, i, 1, ts(day) if day else None, 0)
    src = sources(spark, user_payments=[pay(1, "2024-01-05"), pay(2, "2024-02-05"), pay(3, "2024-03-05"), pay(4, None)])
    upsert_late_payments_job(src, ts("2024-06-01"), scratch)
    files = lambda month: sorted(f for f in os.listdir(f"{scratch}/user_payments/month={month}") if f.startswith("part"))
    before = files("2024-01")
    batch = sources(spark, user_payments=[pay(2, "2024-03-09"), pay(5, "2024-04-01")]).payments  # 2 leaves its month empty
    for _ in range(2):
        merge_payments(spark, f"{scratch}/user_payments", batch)
        got = spark.read.schema(USER_PAYMENTS).parquet(f"{scratch}/user_payments")
        assert rows(got.select("user_payment_id", F.to_date("payment_date").cast("string"))) == [
            (1, "2024-01-05"), (2, "2024-03-09"), (3, "2024-03-05"), (4, None), (5, "2024-04-01")]
    assert files("2024-01") == before


def test_a_missing_table_is_an_error(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/users.parquet").write.parquet(f"{scratch}/users.parquet")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_dedup_payments(spark, scratch, f"{scratch}/out")
