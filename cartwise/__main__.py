"""Run one job from the command line.

    python -m cartwise <job> <source folder> [--rows N] [--out PATH]

Prints the first rows of the result, or writes it as Parquet to ``--out``,
a folder that must not exist yet.
``run_data_tests`` exits with status 1 when any check fails, after the whole
report has been stored and printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cartwise import jobs
from cartwise.plans.testing import DataTestFailure, raise_on_failure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwise")
    parser.add_argument("job")
    parser.add_argument("source")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"cartwise-{args.job}").getOrCreate()
    result = job(spark, args.source)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "run_data_tests":
        try:
            raise_on_failure(result)
        except DataTestFailure as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
