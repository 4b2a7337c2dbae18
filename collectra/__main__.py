"""Command line: ``python -m collectra <job> <tables folder> [--show N] [--out PATH]``.

Runs one job over the Parquet tables in a folder on a local session and
prints the first rows, or writes the whole result as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse

from collectra.plans.catalog import jobs
from collectra.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="collectra")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args()
    spark = local_session(args.master)
    df = jobs()[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
