"""Run one job from the command line.

    python -m slotlake <job> <source_dir> [--output <path>] [--state <path>] [--master <url>]

Without --output the first rows are printed; with it the result is written
as Parquet.  --state names the folder where nightly loads, builds and
streams keep their tables and go on from.  ``run_data_tests`` and
``release_warehouse`` exit with an error if a test fails.  ``python -m slotlake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from slotlake.operators.quality import DataTestFailure, raise_on_failures
from slotlake.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slotlake", description="Run a slotlake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--state")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.source_dir:
        parser.error("unknown job or missing source_dir (see --list)")
    from slotlake.session import build_session
    spark = build_session(app_name=f"slotlake-{args.job}", master=args.master)
    job = getattr(jobs, args.job)
    if args.state and "state_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")
    df = job(spark, args.source_dir, **({"state_dir": args.state} if args.state else {}))
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(50, truncate=False)
    if args.job == "release_warehouse" and df.where("failed_tests > 0").count():
        print("some models failed their data tests and were not released", file=sys.stderr)
        return 1
    if args.job == "run_data_tests":
        try:
            raise_on_failures(df)
        except DataTestFailure as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
