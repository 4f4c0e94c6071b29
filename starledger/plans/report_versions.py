"""Where the three versions of the top-stores report disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.plans import defaults as D
from starledger.plans import reports
from starledger.session import shared_dir
from starledger.sources import tables

STORE, FLOOR = reports.STORE, reports.FLOOR
VERSIONS = ("joined", "lookup", "unsold")


def compare_top_store_report_versions(sales: DataFrame, stores: DataFrame, start: int = D.REPORT_START,
                                      end: int = D.REPORT_END) -> DataFrame:
    """Every store and floor space of any version, with its net paid and place in each, and whether all agree.

    The versions differ in how they treat lines without net paid, store keys on
    several rows and stores without sales. All start from the same totals, one row
    per store, which are checkpointed: a total of lines that all lack net paid is
    NULL, and dropping it equals dropping those lines first. Rows meet by grouping,
    where a NULL floor space is a value like any other.
    """
    shared_dir(sales.sparkSession)
    totals = reports.store_net_totals(sales, start, end).checkpoint()
    complete = totals.where(F.col("net").isNotNull())
    found = zip(VERSIONS, (reports.joined_floor_totals(totals, stores), reports.floor_lookup_totals(complete, stores),
                           reports.all_store_totals(complete, stores)), strict=True)
    # One row per store and floor space, so the numbering needs no partitions.
    place = Window.orderBy(F.col("net").desc_nulls_last(), F.col(FLOOR).desc_nulls_last(), F.col(STORE).asc())
    names = [f"{v}_{c}" for c in ("net", "position") for v in VERSIONS]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.select(STORE, FLOOR, F.col("net").cast("decimal(17,2)").alias(f"{v}_net"), F.row_number().over(place).alias(f"{v}_position"))
                   for v, df in found])
    joined = rows.groupBy(STORE, FLOOR).agg(*[F.max(n).alias(n) for n in names])
    same: Column = (F.col("joined_net") == F.col("lookup_net")) & (F.col("joined_net") == F.col("unsold_net"))
    return joined.select(STORE, FLOOR, *names, F.coalesce(same, F.lit(False)).alias("agree"))


def run_compare_top_store_report_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_top_store_report_versions(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))
