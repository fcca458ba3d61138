"""Runs one job from the command line.

    python -m salesmart <job> <input folder> [--out <folder>] [--show <rows>]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to that (new) folder. ``python -m salesmart --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from salesmart import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "load_star"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(job_names())}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
