"""The kept payment history and the logs of running totals: late rows, reruns, and stops in the middle."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from kpiforge import jobs
from kpiforge.sources.schemas import USER_PAYMENTS
from kpiforge.streaming import history
from kpiforge.streaming.sinks import batch_writer, read_latest
from tests.cases import ts
from tests.test_streaming import land, publish, rows


def files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_history_takes_each_file_once_and_leaves_other_months_alone(spark, scratch):
    landing, out = f"{scratch}/source/user_payments.parquet", f"{scratch}/out"
    os.makedirs(landing)

    def arrive(name, *payments):
        df = spark.createDataFrame([(i, u, None, ts(t), f) for i, (u, t, f) in enumerate(payments)], USER_PAYMENTS)
        df.coalesce(1).write.parquet(f"{scratch}/{name}")
        publish(f"{scratch}/{name}", landing)
        return rows(history.payment_month_history(spark, f"{scratch}/source", out))

    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    assert arrive("a", (1, "2024-01-09", 1), (1, "2024-02-09", 0), (None, "2024-01-01", 0), (2, "2024-01-31T23:59", None)) == [
        (1, jan, date(2024, 1, 9), 1, 0), (1, feb, date(2024, 2, 9), 0, 1), (2, jan, date(2024, 1, 31), 0, 0)]
    before = {f for f in files(f"{out}/months") if "2024-02" in f}
    got = arrive("b", (1, "2024-01-03", 0), (1, "2024-01-03", 0))
    assert got == [(1, jan, date(2024, 1, 3), 1, 2), (1, feb, date(2024, 2, 9), 0, 1), (2, jan, date(2024, 1, 31), 0, 0)]
    assert {f for f in files(f"{out}/months") if "2024-02" in f} == before
    held = files(out)
    assert rows(history.payment_month_history(spark, f"{scratch}/source", out)) == got and files(out) == held
    for i in range(4):
        got = arrive(f"c{i}", (3, "2024-01-05", 0))
    assert (3, jan, date(2024, 1, 5), 0, 4) in got and len(files(out)) <= len(held) + 2


@pytest.mark.parametrize("step", ["before", "months", "places"])
def test_a_stop_at_any_point_counts_nothing_twice(spark, sf0001, scratch, monkeypatch, step):
    src = spark.read.schema(USER_PAYMENTS).parquet(f"{sf0001}/user_payments.parquet")
    staged = land(src, f"{scratch}/staged", 3)
    landing, out = f"{scratch}/source/user_payments.parquet", f"{scratch}/out"
    os.makedirs(landing)
    publish(staged[0], landing)
    history.payment_month_history(spark, f"{scratch}/source", out)
    for part in staged[1:]:
        publish(part, landing)
    merge, write = history.merge_batch, history.write_run_partition

    def stop(*_):
        raise RuntimeError("made-up stop")

    def written_then_stopped(*args):
        write(*args)
        stop()

    def merged_then_stopped(*args):
        merge(*args)
        stop()
    with monkeypatch.context() as m:
        if step == "months":
            m.setattr(history, "write_run_partition", written_then_stopped)
        else:
            m.setattr(history, "merge_batch", stop if step == "before" else merged_then_stopped)
        with pytest.raises(Exception):
            history.payment_month_history(spark, f"{scratch}/source", out, max_files=1)
    got = history.payment_month_history(spark, f"{scratch}/source", out, max_files=1)
    assert rows(got) == rows(history.monthly_payments(src))


def test_a_daily_run_from_the_history_equals_a_full_one(spark, sf0001, scratch):
    for as_of in ("2024-10-17", "2024-10-18"):  # the second run finds the history up to date
        kept = jobs.daily_kpi_report(spark, sf0001, as_of, f"{scratch}/kept", f"{scratch}/history")
        full = jobs.daily_kpi_report(spark, sf0001, as_of, f"{scratch}/full")
        assert rows(kept) == rows(full)


def test_log_folders_stay_few_and_totals_survive_a_stop_inside_a_fold(spark, scratch):
    schema = "key long, total long"
    full = spark.createDataFrame([], schema).schema
    path, want = f"{scratch}/log", {}
    write = batch_writer(path, full, ["key"], recent=3)
    for batch in range(14):
        new = {k: batch * 10 + k for k in (batch % 5, batch % 2, 7)}
        df = spark.createDataFrame(list(new.items()), schema).coalesce(1)
        want |= new
        write(df, batch)
        if batch % 3 == 2:  # stopped while the fold was being written: some of its rows are there
            fold = f"{path}/folder={3 + batch // 3 % 2}"
            spark.read.parquet(fold).limit(1).persist().write.mode("overwrite").parquet(f"{scratch}/part{batch}")
            spark.read.parquet(f"{scratch}/part{batch}").write.mode("overwrite").parquet(fold)
            assert dict(map(tuple, read_latest(spark, path, full, ["key"]).collect())) == want
            write(df, batch)
        assert dict(map(tuple, read_latest(spark, path, full, ["key"]).collect())) == want
    assert len([f for f in os.listdir(path) if f.startswith("folder=")]) == 5


def test_an_undated_payment_changes_no_cohort_figure(spark, sf001):
    from kpiforge.operators import cohorts
    from kpiforge.sources.tables import Sources
    s = Sources.parquet(spark, sf001)
    user = s.users.where("created_at is not null").first().user_id
    more = s.payments.unionByName(spark.createDataFrame([(-1, user, None, None, 0)], USER_PAYMENTS))
    for figure in (cohorts.predicted_ltr_values, cohorts.cohort_lifetime, cohorts.retention_grid, cohorts.cohort_active_users):
        assert rows(figure(s.users, more)) == rows(figure(s.users, s.payments)), figure.__name__
    wide = cohorts.retention_wide(s.users, more)
    assert wide.columns[1:] == sorted(wide.columns[1:]) and wide.count() == 24
