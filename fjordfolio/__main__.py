"""Run one query over a data folder from the command line.

    python -m fjordfolio status_by_instrument /data/portfolio --show 20
    python -m fjordfolio position_status /data/portfolio --out /warehouse/fact

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet.  ``--list`` prints the available query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fjordfolio.plans import queries
from fjordfolio.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fjordfolio", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--warehouse", help="folder for published tables, shared by all executors")
    parser.add_argument("--checkpoints", help="folder for stream state, shared by all executors")
    parser.add_argument("--list", action="store_true", help="list query names and exit")
    args = parser.parse_args(argv)
    names = available()
    if args.list:
        print("\n".join(sorted(names)))
        return 0
    if args.query not in names or not args.data_dir:
        parser.error("give a query name from --list and a data folder")
    spark = build_session(app=f"fjordfolio-{args.query}", warehouse=args.warehouse,
                          checkpoints=args.checkpoints)
    result = names[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
