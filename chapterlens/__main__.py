"""Run one query over a data folder and store its result as Parquet.

    python -m chapterlens daily_summary /data/reading /data/out/daily_summary
    python -m chapterlens value_top100 /data/reading /data/out/top --set end=2025-04-04 --shared /data/shared
    python -m chapterlens --list
"""

from __future__ import annotations

import argparse
import sys

from chapterlens.registry import QUERIES
from chapterlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chapterlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--shared", help="folder shared by all executors, for tables that jobs write or stage")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query, such as end=2025-04-04")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(QUERIES.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in QUERIES or not args.data_dir or not args.out:
        parser.error("give a known query name, a data folder and an output folder")
    shared = {"spark.checkpoint.dir": args.shared} if args.shared else {}
    spark = build_session(f"chapterlens-{args.query}", **shared)
    given = dict(pair.split("=", 1) for pair in args.set)
    parameters = {name: int(value) if value.isdigit() else value for name, value in given.items()}
    QUERIES[args.query](spark, args.data_dir, **parameters).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
