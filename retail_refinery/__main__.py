"""Command line: run the cleaning jobs, or one report, over a folder of raw tables.

    python -m retail_refinery clean --tables /data/raw --out /data/clean
    python -m retail_refinery clean --format csv --tables /data/exports --out /data/clean
    python -m retail_refinery report seller_sales --tables /data/raw --out /data/reports

``clean`` runs the four cleaning jobs and prints their run report; it exits with an error if a
table fails its checks. With ``--format csv`` it reads CSV files, writes CSV files and prints what
it wrote. ``report`` writes one report as Parquet to ``<out>/<name>``. Spark settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from retail_refinery.plans import (
    customer_reports,
    delivery_risk,
    feed_reports,
    item_reports,
    jobs,
    order_reports,
    quality_reports,
    sales_reports,
    step_views,
)
from retail_refinery.schemas import RAW_TABLE_NAMES


def _reports() -> dict:
    found = {}
    for module in (customer_reports, delivery_risk, feed_reports, item_reports, order_reports, quality_reports, sales_reports):
        for attr in dir(module):
            if attr.endswith("_report") and callable(getattr(module, attr)):
                found[attr[: -len("_report")]] = getattr(module, attr)
    for attr in dir(step_views):
        if attr.endswith("_view") and callable(getattr(step_views, attr)):
            found[attr[: -len("_view")]] = getattr(step_views, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retail_refinery")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="run the four cleaning jobs")
    clean.add_argument("--tables", required=True, help="folder with the raw tables")
    clean.add_argument("--out", required=True, help="shared folder for the cleaned tables")
    clean.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the raw and the cleaned tables")
    report = sub.add_parser("report", help="write one report")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"retail_refinery {args.command}").getOrCreate()
    if args.command == "clean":
        if args.format == "csv":
            report = jobs.clean_csv_folder(spark, args.tables, args.out)
            all_written = report.select("table_name").distinct().count() == len(RAW_TABLE_NAMES)
        else:
            report = jobs.cleaning_jobs_report(spark, args.tables, args.out)
            all_written = report.where("not gates_passed").isEmpty()
        report.show(100, truncate=False)
        if not all_written:
            raise SystemExit("A table failed its checks and was not written")
    else:
        path = os.path.join(args.out, args.name)
        _reports()[args.name](spark, args.tables).write.mode("overwrite").parquet(path)
        print(path)


if __name__ == "__main__":
    main()
