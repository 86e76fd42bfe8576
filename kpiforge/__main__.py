"""Command line: run one job against a folder of source tables and print or publish its result.

    python -m kpiforge daily_report_run --source /lake/raw --as-of 2024-10-18 --out /lake/report
    python -m kpiforge trial_count --source /lake/raw --show 20
"""

from __future__ import annotations

import argparse
import inspect

from kpiforge import jobs
from kpiforge.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kpiforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet source tables, or the JDBC URL of a store")
    parser.add_argument("--as-of", help="run date YYYY-MM-DD")
    parser.add_argument("--start", help="first run date of a backfill")
    parser.add_argument("--end", help="last run date of a backfill")
    parser.add_argument("--out", help="output folder of publishing jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    func = getattr(jobs, args.job)
    accepted = inspect.signature(func).parameters
    given = {"as_of": args.as_of, "start": args.start, "end": args.end, "out_dir": args.out}
    kwargs = {k: v for k, v in given.items() if v is not None and k in accepted}
    spark = build_session(args.master)
    func(spark, args.source, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
