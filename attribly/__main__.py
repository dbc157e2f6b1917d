"""Command line: ``python -m attribly --source DIR --output DIR``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from attribly.plans.run import run_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="attribly", description="Build the monthly campaign report.")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet for the nine inputs")
    parser.add_argument("--output", required=True, help="where the report table is written (replaced)")
    parser.add_argument("--cutover", default="2024-07-01", help="first day of the current systems (first of a month)")
    parser.add_argument("--fx-year", type=int, default=2025, help="year whose exchange rates convert revenue")
    parser.add_argument("--quarantine", default=None, help="where unparseable values are written")
    parser.add_argument("--max-unattributed-share", type=float, default=None, help="publish nothing if a month exceeds this share")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("attribly-report").getOrCreate()
    report = run_report(spark, args.source, args.output, args.cutover, args.fx_year, args.quarantine, args.max_unattributed_share)
    print(f"wrote {report.count()} report rows to {args.output}")


if __name__ == "__main__":
    main()
