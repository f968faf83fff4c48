"""Command line: run one job and write or show its result.

    spark-submit -m marquee JOB ROOT [--out PATH] [--format parquet|csv] [--show N]
    python -m marquee --list

``ROOT`` is the folder holding the store extracts. Without ``--out`` the
first rows are shown instead of written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and the extracts folder")

    from pyspark.sql import SparkSession

    from marquee.plans.export import write_dataset

    spark = SparkSession.builder.appName(f"marquee {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        rows = write_dataset(result, args.out, args.format)
        print(f"{args.job}: {rows} rows written to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
