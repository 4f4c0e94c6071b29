"""What a store sells and stops selling: stock-outs, slow items and the pull of promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.columns import explode_ranked
from starledger.operators.aggregates import collect_smallest
from starledger.operators.filters import date_range, drop_incomplete
from starledger.operators.joins import sized_broadcast
from starledger.plans import defaults as D
from starledger.session import fresh_path, shared_dir
from starledger.sources import tables

DATE, STORE, ITEM, PROMO, QTY = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_promo_sk", "ss_quantity"


def likely_stockouts_per_store(sales: DataFrame, stores: DataFrame, least_days: int = D.REGULAR_DAYS,
                               factor: int = D.STOCKOUT_GAPS) -> DataFrame:
    """Gaps between two sale days of an item in a store of more than ``factor`` times its usual gap there.

    Stores are business stores, so that a new record version is no gap. Only items
    sold on ``least_days`` days or more have a usual gap: the time from the first to
    the last, shared out evenly. Lines are reduced to distinct days before the
    join; a window then holds at most the sale days of one item in one store.
    """
    days = drop_incomplete(sales, [DATE, STORE, ITEM]).select(STORE, ITEM, DATE).distinct()
    ids = sized_broadcast(stores.where(F.col("s_store_sk").isNotNull() & F.col("s_store_id").isNotNull())
                          .select("s_store_sk", "s_store_id").distinct())
    sold = days.join(ids, F.col(STORE) == F.col("s_store_sk")).select("s_store_id", ITEM, DATE).distinct()
    pair = Window.partitionBy("s_store_id", ITEM)
    n, span = F.col("days") - 1, F.col("last") - F.col("first")
    return (sold.withColumns({"days": F.count("*").over(pair), "first": F.min(DATE).over(pair), "last": F.max(DATE).over(pair),
                              "next_sold": F.lead(DATE).over(pair.orderBy(DATE))})
            .withColumn("gap_days", F.col("next_sold") - F.col(DATE))
            .where((F.col("days") >= least_days) & (F.col("gap_days") * n > factor * span.cast("bigint")))
            .select("s_store_id", ITEM, F.col(DATE).alias("last_sold"), "next_sold", "gap_days",
                    (span / n).cast("double").alias("usual_gap")))


def promotion_unit_uplift(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Units per promotion against what the same items sell per line under other promotions.

    Totals per item and promotion, taken off the item's totals, leave those of its
    other promotions, so no line meets another. Lines of items without any other
    promotion have nothing to be compared with and are left out.
    """
    rows = drop_incomplete(sales.where(date_range(DATE, start, end)), [PROMO, ITEM, QTY])
    per_pair = rows.groupBy(ITEM, PROMO).agg(F.count("*").alias("lines"), F.sum(F.col(QTY).cast("bigint")).alias("units"),
                                             F.sum("ss_net_profit").alias("profit"))
    item = Window.partitionBy(ITEM)
    others = F.sum("lines").over(item) - F.col("lines")
    compared = (per_pair.withColumns({"other_lines": others, "other_units": F.sum("units").over(item) - F.col("units")})
                .where("other_lines > 0")
                .withColumn("expected", F.col("lines") * F.col("other_units").cast("double") / F.col("other_lines")))
    return (compared.groupBy(PROMO)
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("expected").alias("expected_units"),
                 F.sum("profit").cast("decimal(17,2)").alias("profit"))
            .select(PROMO, "lines", "units", "expected_units",
                    F.when(F.col("expected_units") != 0, F.col("units") / F.col("expected_units")).alias("ratio"), "profit"))


def slow_items_across_stores(sales: DataFrame, lists_path: str, m: int = D.SLOW_ITEMS, start: int = D.REPORT_START,
                             end: int = D.REPORT_END) -> DataFrame:
    """Items among the ``m`` least sold of any store, with how many stores list them and how many sell them.

    The stores' lists are written to ``lists_path``, one row per store and listed
    item with its position. Lists and selling stores come from the same totals per
    store and item, which are checkpointed.
    """
    spark = sales.sparkSession
    shared_dir(spark)
    rows = drop_incomplete(sales.where(date_range(DATE, start, end)), [STORE, ITEM, QTY])
    units = rows.groupBy(STORE, ITEM).agg(F.sum(F.col(QTY).cast("bigint")).alias("units")).checkpoint()
    listed = explode_ranked(collect_smallest(units, STORE, ITEM, "units", m), "smallest", "position", "entry").select(
        STORE, F.col("entry.item").alias(ITEM), F.col("entry.units").alias("units"), "position")
    listed.write.parquet(lists_path)
    on_lists = (spark.read.schema(listed.schema).parquet(lists_path).groupBy(ITEM)
                .agg(F.count("*").alias("stores_listed"), F.sum("units").alias("listed_units"), F.min("position").alias("best_position")))
    return (on_lists.join(units.groupBy(ITEM).agg(F.count("*").alias("stores_selling")), ITEM)
            .select(ITEM, "stores_listed", "stores_selling", (F.col("stores_listed") / F.col("stores_selling")).alias("listed_share"),
                    "listed_units", "best_position"))


# -- runners over a dataset folder ------------------------------------------

def run_likely_stockouts_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return likely_stockouts_per_store(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_promotion_unit_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotion_unit_uplift(tables.store_sales(spark, base_dir))


def run_slow_items_across_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return slow_items_across_stores(tables.store_sales(spark, base_dir), fresh_path(spark, "slow_item_lists"))
