"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files hearthbook.zip hearthbook/__main__.py JOB BASE_DIR OUTPUT [--as-of YYYY-MM-DD]
    python -m hearthbook account_balances /data/ledger /data/out/balances --as-of 2024-06-30
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from hearthbook.plans import daily, imports, maintenance, reports
from hearthbook.session import build_session
from hearthbook.streaming import jobs as streams

MODULES = [reports, imports, maintenance, daily, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearthbook", description="Run one household-ledger job.")
    parser.add_argument("job")
    parser.add_argument("base_dir", help="folder holding the stored tables")
    parser.add_argument("output", help="new folder for the job's result (must not exist)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (default: the job's)")
    parser.add_argument("--master", help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    job(spark, args.base_dir, **kwargs).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
