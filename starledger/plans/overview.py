"""The business at a glance: every level of place and time at once, and why revenue changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.columns import month_start
from starledger.operators.filters import drop_incomplete
from starledger.operators.joins import business_store_ids, sized_broadcast
from starledger.plans import defaults as D
from starledger.plans.deliveries import FIRST_DATED, LAST_DATED
from starledger.sources import tables

DATE, STORE, ITEM, QTY, NET = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_quantity", "ss_net_paid"
COUNTED = {"tickets": "ss_ticket_number", "customers": "ss_customer_sk"}


def _level(level: str, value: Column, kind: str) -> Column:
    return F.struct(F.lit(level).alias("level"), value.cast(kind).alias("value"))


def sales_report_cube(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, lines, tickets and customers of all stores, each state and each store, by all time, year and month.

    Lines are first reduced per store key and month: to one row of sums, and to one
    row per different ticket and customer. Only these are repeated for each place
    and period they belong to. Grouping by ticket or customer before counting
    spreads the largest place, all stores, over all tasks.
    """
    dated = sales.where(F.col(DATE).between(FIRST_DATED, LAST_DATED)).withColumn("month", month_start(DATE))
    sums = dated.groupBy(STORE, "month").agg(F.sum(NET).alias("net"), F.count("*").alias("lines"))
    keys = (dated.select(STORE, "month", F.explode(F.create_map(*[x for name, c in COUNTED.items() for x in (F.lit(name), F.col(c))]))
                         .alias("counted", "key"))
            .where(F.col("key").isNotNull()).distinct())
    places = sized_broadcast(
        stores.where(F.col("s_store_sk").isNotNull())
        .select("s_store_sk", F.explode(F.array(_level("state", F.col("s_state"), "string"), _level("store", F.col("s_store_id"), "string")))
                .alias("place")).where(F.col("place.value").isNotNull())
        .groupBy("s_store_sk").agg(F.collect_set("place").alias("places")))
    everywhere, always = F.array(_level("all", F.lit(None), "string")), _level("all", F.lit(None), "date")
    periods = F.array(always, _level("year", F.trunc("month", "year"), "date"), _level("month", F.col("month"), "date"))
    levels = (sums.unionByName(keys, allowMissingColumns=True).join(places, F.col(STORE) == F.col("s_store_sk"), "left")
              .withColumn("place", F.explode(F.concat(everywhere, F.coalesce("places", F.slice(everywhere, 1, 0)))))
              .withColumn("period", F.explode(periods)))
    once = levels.groupBy("place", "period", "counted", "key").agg(F.sum("net").alias("net"), F.sum("lines").alias("lines"))
    return (once.groupBy("place", "period")
            .agg(F.sum("net").cast("decimal(17,2)").alias("net"), F.sum("lines").alias("lines"),
                 *[F.count_if(F.col("counted") == name).alias(name) for name in COUNTED])
            .select(F.col("place.level").alias("place_level"), F.col("place.value").alias("place"),
                    F.col("period.level").alias("period_level"), F.col("period.value").alias("period_start"), "net", "lines", *COUNTED))


def store_revenue_change_drivers(sales: DataFrame, stores: DataFrame, before: tuple[int, int] = D.YEAR_BEFORE,
                                 after: tuple[int, int] = D.YEAR_AFTER) -> DataFrame:
    """Each store's change of revenue between two periods, split into new and dropped items, volume and price.

    Items sold in both periods count as volume at the earlier average price, and
    the rest of their change is price. Lines are reduced to totals per store key
    and item before the join, so the result comes from one pass over the sales.
    """
    first, second = F.col(DATE).between(*before), F.col(DATE).between(*after)
    units = F.col(QTY).cast("bigint")
    totals = (drop_incomplete(sales.where(first | second), [STORE, ITEM, QTY, NET]).groupBy(STORE, ITEM)
              .agg(*[F.sum(F.when(when, what).otherwise(0)).alias(name) for name, when, what in (
                  ("u1", first, units), ("n1", first, F.col(NET)), ("u2", second, units), ("n2", second, F.col(NET)))]))
    items = (totals.join(business_store_ids(stores), F.col(STORE) == F.col("s_store_sk")).groupBy("s_store_id", ITEM)
             .agg(*[F.sum(c).alias(c) for c in ("u1", "n1", "u2", "n2")]))
    both = (F.col("u1") > 0) & (F.col("u2") > 0)
    price = F.col("n1").cast("double") / F.when(both, F.col("u1"))

    def total(value: Column, name: str, kind: str = "decimal(17,2)") -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    return items.groupBy("s_store_id").agg(
        total(F.col("n1"), "net_before"), total(F.col("n2"), "net_after"),
        total(F.when(~both, F.col("n2")), "new_items"), total(F.when(~both, -F.col("n1")), "dropped_items"),
        total((F.col("u2") - F.col("u1")) * price, "volume", "double"),
        total(F.col("n2").cast("double") - F.col("u2") * price, "price", "double"))


# -- runners over a dataset folder ------------------------------------------

def run_sales_report_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_report_cube(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_store_revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_revenue_change_drivers(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))
