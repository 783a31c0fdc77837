"""Run one report from the command line.

    python -m postscope REPORT TABLES [--out PATH] [--show N]

``TABLES`` is a folder holding ``posts.parquet`` (and ``post_lines.parquet``,
``emoji_names.parquet`` for the reports that need them).  With ``--out`` the
report is written there as Parquet; otherwise its first rows are printed.
``python -m postscope --list`` names every report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import local_session


def reports() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m postscope", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.tables:
        parser.error(f"unknown report {args.report!r} or missing TABLES")
    spark = local_session()
    df = available[args.report](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
