"""End-to-end report jobs: read the delivered files, compute a report, write
it as one tab-separated file, and return what was written.

Each job types only the fields its report reads (by position, with the same
rules as the full schema) so the per-line work stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starledger.plans import defaults as D
from starledger.plans import reports
from starledger.session import fresh_path
from starledger.sources import sinks, tables, text

_SALES = text.SALES_REPORT_FIELDS


def _sales_fields(*names: str) -> dict[str, tuple[int, T.DataType]]:
    return {n: _SALES[n] for n in names}


def _write_and_read(result: DataFrame, out_path: str) -> DataFrame:
    sinks.write_report(result, out_path)
    return sinks.read_report(result.sparkSession, out_path, result.schema)


def bottom_stores_report_job(sales_lines: DataFrame, out_path: str, k: int = D.K,
                             start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    typed = text.scan_sales_positional(sales_lines, _sales_fields("ss_sold_date_sk", "ss_store_sk", "ss_net_paid"))
    return _write_and_read(reports.bottom_stores_by_revenue(typed, k, start, end), out_path)


def least_sold_items_report_job(sales_lines: DataFrame, out_path: str, m: int = D.M, n: int = D.N,
                                start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    typed = text.scan_sales_positional(
        sales_lines, _sales_fields("ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_quantity"))
    return _write_and_read(reports.least_sold_items_in_top_stores(typed, m, n, start, end), out_path)


def top_days_report_job(sales_lines: DataFrame, out_path: str, k: int = D.K,
                        start: int = D.DAYS_START, end: int = D.DAYS_END) -> DataFrame:
    typed = text.scan_sales_positional(sales_lines, _sales_fields("ss_sold_date_sk", "ss_net_paid_inc_tax"))
    return _write_and_read(reports.top_days_by_revenue(typed, k, start, end), out_path)


def _join_inputs(sales_lines: DataFrame, store_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    sales = text.scan_sales_positional(sales_lines, _sales_fields("ss_sold_date_sk", "ss_store_sk", "ss_net_paid"))
    stores = text.scan_store_positional(store_lines)
    return sales, stores


def top_stores_floor_space_report_job(sales_lines: DataFrame, store_lines: DataFrame, out_path: str,
                                      k: int = D.K, start: int = D.REPORT_START,
                                      end: int = D.REPORT_END) -> DataFrame:
    sales, stores = _join_inputs(sales_lines, store_lines)
    return _write_and_read(reports.top_stores_with_floor_space(sales, stores, k, start, end), out_path)


def top_stores_lookup_report_job(sales_lines: DataFrame, store_lines: DataFrame, out_path: str,
                                 k: int = D.K, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    sales, stores = _join_inputs(sales_lines, store_lines)
    return _write_and_read(reports.top_stores_with_floor_lookup(sales, stores, k, start, end), out_path)


def top_stores_with_unsold_report_job(sales_lines: DataFrame, store_lines: DataFrame, out_path: str,
                                      k: int = D.K, start: int = D.REPORT_START,
                                      end: int = D.REPORT_END) -> DataFrame:
    sales, stores = _join_inputs(sales_lines, store_lines)
    return _write_and_read(reports.top_stores_keep_unsold(sales, stores, k, start, end), out_path)


# -- runners over a dataset folder ------------------------------------------

def run_bottom_stores_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_stores_report_job(tables.store_sales_text(spark, base_dir), fresh_path(spark, "bottom_stores"))


def run_least_sold_items_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_sold_items_report_job(tables.store_sales_text(spark, base_dir),
                                       fresh_path(spark, "least_sold_items"))


def run_top_days_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_days_report_job(tables.store_sales_text(spark, base_dir), fresh_path(spark, "top_days"))


def run_top_stores_floor_space_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_floor_space_report_job(tables.store_sales_text(spark, base_dir),
                                             tables.store_text(spark, base_dir), fresh_path(spark, "top_stores"))


def run_top_stores_lookup_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_lookup_report_job(tables.store_sales_text(spark, base_dir),
                                        tables.store_text(spark, base_dir), fresh_path(spark, "top_stores_lookup"))


def run_top_stores_with_unsold_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_with_unsold_report_job(tables.store_sales_text(spark, base_dir),
                                             tables.store_text(spark, base_dir),
                                             fresh_path(spark, "top_stores_unsold"))
