"""Command line for the sales reports over pipe-delimited extract files.

    python -m tillroll stores  K START END SALES OUTPUT
    python -m tillroll items   K START END SALES OUTPUT
    python -m tillroll days    K START END SALES OUTPUT
    python -m tillroll floor   K START END SALES STORES OUTPUT
    python -m tillroll counts  START END SALES OUTPUT
    python -m tillroll ingest  SALES OUTPUT

SALES and STORES are text files or folders of them, one record per line.
OUTPUT must not exist yet; the report file goes to OUTPUT and intermediate
tables to OUTPUT_work under the same parent. Each run prints the number of
rejected lines.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from tillroll.plans import ingest, text_reports
from tillroll.session import build_session
from tillroll.sources.text_files import read_numbered_lines


def _lines(spark, path: str):
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.lit(0).cast("bigint").alias("line_number"), "value")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="report", required=True)
    for name in ("stores", "items", "days"):
        p = sub.add_parser(name)
        p.add_argument("k", type=int)
        p.add_argument("start", type=int)
        p.add_argument("end", type=int)
        p.add_argument("sales")
        p.add_argument("output")
    p = sub.add_parser("floor")
    for a, t in (("k", int), ("start", int), ("end", int), ("sales", str), ("stores", str), ("output", str)):
        p.add_argument(a, type=t)
    p = sub.add_parser("counts")
    for a, t in (("start", int), ("end", int), ("sales", str), ("output", str)):
        p.add_argument(a, type=t)
    p = sub.add_parser("ingest")
    p.add_argument("sales")
    p.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session("tillroll-" + args.report)
    work = args.output.rstrip("/") + "_work"
    if args.report == "ingest":
        numbered = read_numbered_lines(spark, args.sales, work)
        run = ingest.ingest_sales_text(spark, numbered, args.output)
        print(f"accepted {run.accepted.count()} rejected {run.rejected.count()}")
        return 0
    lines = _lines(spark, args.sales)
    if args.report == "stores":
        run = text_reports.store_net_paid_report(spark, lines, args.output, work, args.k, args.start, args.end)
    elif args.report == "items":
        run = text_reports.item_quantity_report(spark, lines, args.output, work, args.k, args.start, args.end)
    elif args.report == "days":
        run = text_reports.day_net_paid_inc_tax_report(spark, lines, args.output, work, args.k, args.start, args.end)
    elif args.report == "floor":
        stores = _lines(spark, args.stores)
        run = text_reports.floor_space_report(spark, lines, stores, args.output, work, args.k, args.start, args.end)
        print(f"skipped store lines {run.skipped_store_lines}")
    else:
        run = text_reports.daily_counts_report(spark, lines, args.output, work, args.start, args.end)
    print(f"rejected lines {run.rejected}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
