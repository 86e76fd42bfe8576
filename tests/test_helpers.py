"""Small pieces: bootstrap weights, the command line."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from kpiforge.__main__ import job_names, main
from kpiforge.operators.sampling import poisson_one


def test_poisson_weights_follow_poisson_one(spark):
    n = 200_000
    u = (F.col("id") + F.lit(0.5)) / F.lit(float(n))
    row = spark.range(n).select(poisson_one(u).alias("w")).agg(
        F.avg("w").alias("mean"), F.variance("w").alias("var"),
        F.avg((F.col("w") == 0).cast("double")).alias("p0")).first()
    assert abs(row.mean - 1.0) < 1e-3 and abs(row.var - 1.0) < 5e-3
    assert abs(row.p0 - math.exp(-1.0)) < 1e-4


def test_command_line_runs_a_job(spark, sf0001, capsys):
    names = job_names()
    assert "daily_kpi_report" in names and "stream_new_payers" in names and len(names) >= 70
    main(["trial_count", "--source", sf0001, "--as-of", "2024-10-18", "--show", "5"])
    out = capsys.readouterr().out
    assert "trial_count" in out and "mom_index" in out
