"""Run one fillwatch job from the command line.

    python -m fillwatch <job> <tables_dir> [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the full result is
written as Parquet.  ``python -m fillwatch --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fillwatch.plans import jobs as batch_jobs
from fillwatch.session import build_session
from fillwatch.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (batch_jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fillwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
