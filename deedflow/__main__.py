"""Run one job from the command line.

    python -m deedflow JOB TABLES_DIR [--out FOLDER] [--format parquet|json] [--show N]
    python -m deedflow --list

The job reads the landed tables under TABLES_DIR.  With ``--out`` its
result is written there (the folder must not exist yet); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from deedflow.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deedflow", description="Run a deedflow job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the landed tables as Parquet")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job!r}")

    from pyspark.sql import SparkSession

    # Batch runs need no web UI; it would only open a port.
    spark = SparkSession.builder.appName(f"deedflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("error").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
