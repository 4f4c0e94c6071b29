"""Command line: run a store report over delivered pipe-delimited files and
write it as one tab-separated file.

    python -m starledger bottom-stores --k 10 --start 2451146 --end 2452268 \
        --sales 'inbound/store_sales/*' --out reports/bottom_stores

Submit the same module with spark-submit on a cluster; the session comes from
the submit configuration.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starledger.plans import report_jobs
from starledger.session import build_session
from starledger.sources.text import read_delivered_lines

REPORTS = {
    "bottom-stores": "k lowest-revenue stores",
    "least-sold-items": "m least-sold items in each of the n stores selling the most units",
    "top-days": "k days with the highest tax-inclusive revenue",
    "top-stores-floor-space": "k top stores with floor space, every store row joined",
    "top-stores-lookup": "k top stores with one floor space per store, incomplete rows ignored",
    "top-stores-keep-unsold": "k top stores keeping stores without sales at 0.00",
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starledger", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="report", required=True)
    for name, help_text in REPORTS.items():
        r = sub.add_parser(name, help=help_text)
        r.add_argument("--start", type=int, required=True, help="first sale day key (inclusive)")
        r.add_argument("--end", type=int, required=True, help="last sale day key (inclusive)")
        r.add_argument("--sales", required=True, help="delivered sales files (file, folder or glob)")
        r.add_argument("--out", required=True, help="output folder; must not exist")
        if name == "least-sold-items":
            r.add_argument("--m", type=int, required=True)
            r.add_argument("--n", type=int, required=True)
        else:
            r.add_argument("--k", type=int, required=True)
        if name.startswith("top-stores"):
            r.add_argument("--stores", required=True, help="delivered store files (file, folder or glob)")
    return p


def run(argv: Sequence[str] | None = None) -> DataFrame:
    """Run one report job from command-line arguments; return the rows written."""
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"starledger-{args.report}")
    sales = read_delivered_lines(spark, args.sales)
    if args.report == "bottom-stores":
        return report_jobs.bottom_stores_report_job(sales, args.out, args.k, args.start, args.end)
    if args.report == "least-sold-items":
        return report_jobs.least_sold_items_report_job(sales, args.out, args.m, args.n, args.start, args.end)
    if args.report == "top-days":
        return report_jobs.top_days_report_job(sales, args.out, args.k, args.start, args.end)
    stores = read_delivered_lines(spark, args.stores)
    job = {"top-stores-floor-space": report_jobs.top_stores_floor_space_report_job,
           "top-stores-lookup": report_jobs.top_stores_lookup_report_job,
           "top-stores-keep-unsold": report_jobs.top_stores_with_unsold_report_job}[args.report]
    return job(sales, stores, args.out, args.k, args.start, args.end)


def main(argv: Sequence[str] | None = None) -> None:
    for row in run(argv).collect():
        print("\t".join("" if v is None else str(v) for v in row))
