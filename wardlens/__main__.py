"""Run a job by name: ``python -m wardlens run <job> --root <tables> --out <folder>``.

``python -m wardlens list`` prints the job names.  The session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` and its
configuration apply unchanged.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from wardlens.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding <table>.parquet for every hospital table")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    run.add_argument("--state", help="folder in which a streaming or upsert job keeps its table and progress between runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    job = JOBS[args.job]
    if args.state and "state" not in signature(job).parameters:
        parser.error(f"{args.job} keeps no state")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wardlens-{args.job}").getOrCreate()
    result = job(spark, args.root, **({"state": args.state} if args.state else {}))
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
