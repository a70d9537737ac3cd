"""Run one job from the command line.

    spark-submit --py-files churnlens.zip -m churnlens churn_base_table /data/churn/raw --show 20
    python -m churnlens monthly_revenue /data/churn/raw --output /shared/reports/monthly_revenue

The job's result is either shown (``--show N`` rows) or published as a new
committed version under ``--output``; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from churnlens import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith(("_", "build_")):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens", description="Run a churnlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the five raw Parquet tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="publish the result as a new version under this folder")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")

    from pyspark.sql import SparkSession

    from churnlens.sources.store import publish_table

    spark = SparkSession.builder.appName(f"churnlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        version = publish_table(result, args.output)
        print(f"published {args.output}/v={version}")
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
