"""Command line: run one job on a folder of raw files.

    python -m reelstar JOB FOLDER [--show N] [--out PATH]

Without ``--out`` the first N rows (default 20) are printed; with it the result is written as
Parquet to PATH (which must not exist yet). ``python -m reelstar --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstar import jobs
from reelstar.session import local_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = local_session()
    result = names[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
