"""Run one named job over a folder of landed tables and write its result as Parquet.

    python -m sitelens list
    python -m sitelens run QUERY TABLE_FOLDER OUTPUT_FOLDER [--master local[8]]
"""

from __future__ import annotations

import argparse

from sitelens.plans.registry import QUERIES
from sitelens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sitelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:30} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    QUERIES[args.query](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
