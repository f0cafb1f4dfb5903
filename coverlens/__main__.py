"""Run one job from the command line.

    python -m coverlens JOB FOLDER [--out PATH] [--format parquet|csv] [--show N]

``JOB`` is a function of :mod:`coverlens.plans.jobs` and ``FOLDER`` the
folder holding the project tables. With ``--out`` the result is written
there (overwriting), otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from coverlens.plans import jobs
from coverlens.session import build_session
from coverlens.sources.csv_io import write_csv_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m coverlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = known[args.job](spark, args.folder)
    if args.out:
        if args.format == "csv":
            write_csv_table(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
