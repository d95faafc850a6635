"""Run one job over a folder of raw tables from the command line.

    python -m storelens monthly_kpis /data/raw                      # print the result
    python -m storelens run_etl /data/raw --out /data/reports/etl   # write it as Parquet

Under spark-submit the session (master, memory, checkpoint folder) comes from
the submit configuration; ``--master`` starts a session of its own instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from storelens.plans import jobs
from storelens.session import build_session

_HELPERS = {"workspace", "prepare"}


def available_jobs() -> list[str]:
    """Names of the runnable jobs: public functions of the jobs module."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storelens", description="Run one storelens job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="start a session with this master, e.g. local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
