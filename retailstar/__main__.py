"""Run one job over a folder of landed feeds.

    python -m retailstar monthly_revenue /data/landed --show 20
    python -m retailstar customer_lifetime_value /data/landed --out /reports/clv --format parquet
    python -m retailstar --list
    python -m retailstar monthly_revenue --star /warehouse/retail     # over the published star
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retailstar import runs


def jobs() -> dict:
    """Every public job of ``retailstar.runs``: functions taking (spark, root)."""
    out = {}
    for name, fn in vars(runs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != runs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and len(params) == 2:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retailstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("feeds", nargs="?", help="folder holding the landed feeds")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--star", help="run a report over the star published under this folder")
    args = parser.parse_args(argv)

    from retailstar.plans import REPORTS

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.star:
        if args.job not in REPORTS:
            parser.error(f"{args.job!r} is not a report over the star; reports: {sorted(REPORTS)}")
    elif args.job not in available or not args.feeds:
        parser.error(f"unknown job {args.job!r} or missing feeds folder; see --list")

    if args.master:
        from retailstar.session import local_session

        spark = local_session(args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"retailstar-{args.job}").getOrCreate()
    if args.star:
        from retailstar.sources.tables import read_star

        df = REPORTS[args.job](read_star(spark, args.star))
    else:
        df = available[args.job](spark, args.feeds)
    if args.out:
        df.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
