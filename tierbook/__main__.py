"""Command line for the batch jobs.

    python -m tierbook customer-totals INPUT_FOLDER OUTPUT_FOLDER
    python -m tierbook tier-report TOTALS_FOLDER OUTPUT_FOLDER
    python -m tierbook segmentation TABLES_FOLDER

`customer-totals` reads every export file under INPUT_FOLDER and writes
per-customer totals as tab-separated text; `tier-report` reads totals files
and writes the one-file tier report; `segmentation` prints the tier summary of
the `activity_lines` table in TABLES_FOLDER. Output folders must not exist.
Run it with `spark-submit` on a cluster, or plainly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tierbook", description="Loyalty-points batch jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    totals = sub.add_parser("customer-totals", help="export files to per-customer totals text")
    totals.add_argument("input", help="folder of export files (read recursively)")
    totals.add_argument("output", help="new folder for the totals text; must not exist")
    report = sub.add_parser("tier-report", help="totals text to the one-file tier report")
    report.add_argument("input", help="folder of totals files (read recursively)")
    report.add_argument("output", help="new folder for the one-file report; must not exist")
    seg = sub.add_parser("segmentation", help="print the tier summary of a folder of tables")
    seg.add_argument("tables", help="folder holding activity_lines.parquet")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; returns the process exit status (0 on success)."""
    args = _parser().parse_args(argv)
    from tierbook.session import build_session

    session = spark or build_session()
    if args.command == "customer-totals":
        from tierbook.plans.jobs import run_customer_totals_job

        run_customer_totals_job(session, args.input, args.output)
    elif args.command == "tier-report":
        from tierbook.plans.jobs import run_tier_report_job

        run_tier_report_job(session, args.input, args.output)
    else:
        from tierbook.plans.exports import loyalty_segmentation

        for row in loyalty_segmentation(session, args.tables).orderBy("tier").collect():
            print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
