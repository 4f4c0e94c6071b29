"""A stored index of running revenue totals that answers any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.plans import defaults as D
from starledger.session import fresh_path
from starledger.sources import tables

DATE, STORE, NET = "ss_sold_date_sk", "ss_store_sk", "ss_net_paid"
TOTALS = ["net", "paid_lines", "lines"]
LAST_DAY = 2**31 - 1


def write_revenue_index(sales: DataFrame, path: str) -> None:
    """Write, per store and sale day, the totals from the first day up to it.

    Each row says from which day to which its totals hold (``from_day``,
    ``to_day``: the day before the store's next sale day), so that any day finds
    its row by itself. Sales are summed per store and day before the window, which
    then holds one row per sale day of a store. Files are sorted by day.
    """
    days = (sales.where(F.col(DATE).isNotNull()).groupBy(STORE, DATE)
            .agg(F.coalesce(F.sum(NET), F.lit(0)).alias("net"), F.count(NET).alias("paid_lines"), F.count("*").alias("lines")))
    order = Window.partitionBy(STORE).orderBy(DATE)
    (days.select(STORE, F.col(DATE).alias("from_day"),
                 F.coalesce(F.lead(DATE).over(order) - 1, F.lit(LAST_DAY)).alias("to_day"),
                 *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in TOTALS])
     .sortWithinPartitions("from_day").write.parquet(path))


def store_revenue_in_ranges(index: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Net paid and lines per store in each inclusive range of day keys, from the index alone.

    A range's total is that of its last day less that of the day before its first.
    Each index row gives its totals to the range ends that fall within its days, so
    the index is read once for all ranges. Reversed ranges give no rows, and a range
    that is asked for twice is answered once. A NULL store is a store.
    """
    ends = [(first, last, day, sign) for first, last in sorted(set(ranges)) if first <= last for day, sign in ((last, 1), (first - 1, -1))]
    kind = T.ArrayType(T.StructType([T.StructField(n, t) for n, t in (
        ("first_day", T.IntegerType()), ("last_day", T.IntegerType()), ("day", T.LongType()), ("sign", T.IntegerType()))]))
    wanted = F.from_json(F.lit("[" + ",".join(f'{{"first_day":{a},"last_day":{b},"day":{d},"sign":{s}}}' for a, b, d, s in ends) + "]"), kind)
    hit = index.withColumn("end", F.explode(F.filter(wanted, lambda x: x["day"].between(F.col("from_day"), F.col("to_day")))))
    sums = hit.groupBy(F.col("end.first_day").alias("first_day"), F.col("end.last_day").alias("last_day"), STORE).agg(
        *[F.sum(F.col(c) * F.col("end.sign")).alias(c) for c in TOTALS])
    return sums.where("lines > 0").select("first_day", "last_day", STORE,
                                          F.when(F.col("paid_lines") > 0, F.col("net")).cast("decimal(17,2)").alias("net"), "lines")


def run_store_revenue_any_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the index, then answer the reports' ranges from it."""
    path = fresh_path(spark, "revenue_index")
    write_revenue_index(tables.store_sales(spark, base_dir), path)
    return store_revenue_in_ranges(spark.read.parquet(path), D.INDEXED_RANGES)
