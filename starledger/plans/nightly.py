"""The nightly run: take in the delivered sales files, then write all four store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans import reports
from starledger.plans.loading import dedupe_resent_sales_lines, load_store_sales_from_text
from starledger.session import fresh_path, shared_dir
from starledger.sources import sinks, tables
from starledger.sources.publish import path_exists

# What the four reports read of a sales line.
REPORT_FIELDS = ["ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_quantity", "ss_net_paid", "ss_net_paid_inc_tax"]
# Per report: its label, item, floor space and value columns.
SHAPES = {
    "bottom_stores_by_revenue": ("store", None, None, "net"),
    "least_sold_items_in_top_stores": ("store", "item", None, "quantity"),
    "top_days_by_revenue": ("day", None, None, "tax_sum"),
    "top_stores_with_floor_space": ("ss_store_sk", None, "s_floor_space", "net"),
}


def sales_with_deliveries(sales: DataFrame, sales_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """The report fields of all sales: the history and the first delivery of every delivered row.

    The delivered lines are typed once, into the sales and quarantine tables, and
    what is left of them without repeats is checkpointed, as every report reads it.
    """
    shared_dir(sales.sparkSession)
    loaded = load_store_sales_from_text(sales_lines, table_path, quarantine_path)
    delivered = dedupe_resent_sales_lines(loaded).select(*REPORT_FIELDS).checkpoint()
    return sales.select(*REPORT_FIELDS).unionByName(delivered)


def nightly_sales_reports(sales: DataFrame, sales_lines: DataFrame, stores: DataFrame, table_path: str,
                          quarantine_path: str, report_dir: str) -> DataFrame:
    """Load the delivered lines, write each report to ``<report_dir>/<its name>``, and return all their rows.

    No step starts if a report's path is taken. Rows are numbered in their
    report's order; ``item`` and ``s_floor_space`` are NULL where a report has none.
    """
    spark = sales.sparkSession
    paths = {name: f"{report_dir.rstrip('/')}/{name}" for name in SHAPES}
    taken = [path for path in paths.values() if path_exists(spark, path)]
    if taken:
        raise FileExistsError(f"report paths exist already: {', '.join(taken)}")
    all_sales = sales_with_deliveries(sales, sales_lines, table_path, quarantine_path)
    found = {
        "bottom_stores_by_revenue": reports.bottom_stores_by_revenue(all_sales),
        "least_sold_items_in_top_stores": reports.least_sold_items_in_top_stores(all_sales),
        "top_days_by_revenue": reports.top_days_by_revenue(all_sales),
        "top_stores_with_floor_space": reports.top_stores_with_floor_space(all_sales, stores),
    }
    rows = None
    for name, report in found.items():
        # A report has a few rows: in one partition, their places are their positions.
        numbered = report.coalesce(1).withColumn("position", (F.monotonically_increasing_id() + 1).cast("int")).checkpoint()
        sinks.write_report(numbered.drop("position"), paths[name])
        label, item, floor, value = SHAPES[name]
        part = numbered.select(
            F.lit(name).alias("report"), "position", F.col(label).cast("string").alias("label"),
            (F.col(item) if item else F.lit(None).cast("string")).alias("item"),
            (F.col(floor) if floor else F.lit(None).cast("int")).alias("s_floor_space"),
            F.col(value).cast("decimal(20,2)").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def run_nightly_sales_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "nightly")
    return nightly_sales_reports(tables.store_sales(spark, base_dir), tables.store_sales_text(spark, base_dir),
                                 tables.stores(spark, base_dir), f"{root}/store_sales", f"{root}/quarantine", f"{root}/reports")
