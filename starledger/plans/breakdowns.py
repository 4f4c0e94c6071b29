"""Totals and breakdowns of the sales table without a top-k cut.

Each is one aggregation on its grouping key (partial in every task, so hot
stores or days are pre-combined before the shuffle). Joins to the store
table happen after the sales are reduced to one row per store key, and the
store side is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.columns import month_start, weekday_name
from starledger.operators.aggregates import collect_smallest
from starledger.operators.filters import check_limit, date_range, drop_incomplete
from starledger.operators.joins import one_attribute_per_key, sized_broadcast
from starledger.operators.ranking import bottom_m_per_group, positions_within_groups
from starledger.plans import defaults as D
from starledger.schema import SALES_NAMES
from starledger.sources import tables

DATE, STORE, ITEM, TICKET = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_ticket_number"
QTY, NET, NET_TAX = "ss_quantity", "ss_net_paid", "ss_net_paid_inc_tax"


def _units() -> F.Column:
    return F.sum(F.col(QTY).cast("bigint"))


def _in_range(sales: DataFrame, start: int, end: int) -> DataFrame:
    return sales.where(date_range(DATE, start, end))


def store_revenue_totals(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Net paid and line count per store (NULL store a row of its own)."""
    return (_in_range(sales, start, end).groupBy(STORE)
            .agg(F.sum(NET).alias("net"), F.count(F.lit(1)).alias("lines")))


def daily_revenue_totals(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Net paid, tax-inclusive net paid and lines per sale day."""
    return (_in_range(sales, start, end).groupBy(DATE)
            .agg(F.sum(NET).alias("net"), F.sum(NET_TAX).alias("tax_sum"), F.count(F.lit(1)).alias("lines")))


def store_item_units(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Units per (store, item), 64-bit, NULL store or item a group of its own."""
    return _in_range(sales, start, end).groupBy(STORE, ITEM).agg(_units().alias("units"))


def store_unit_totals(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Units and distinct items per store."""
    return (_in_range(sales, start, end).groupBy(STORE)
            .agg(_units().alias("units"), F.countDistinct(ITEM).alias("items")))


def _store_net_lines(sales: DataFrame, start: int, end: int) -> DataFrame:
    return (_in_range(sales, start, end).where(F.col(STORE).isNotNull()).groupBy(STORE)
            .agg(F.sum(NET).alias("net"), F.count(F.lit(1)).alias("lines")))


def store_revenue_by_floor_space(sales: DataFrame, stores: DataFrame, start: int = D.REPORT_START,
                                 end: int = D.REPORT_END) -> DataFrame:
    """Net paid and joined lines per (store, floor space) after joining every matching store row.

    Sales are reduced to one row per store before the join; a key on several
    store rows then adds its totals to each row's group, as the line-level
    join would.
    """
    totals = _store_net_lines(sales, start, end)
    dim = sized_broadcast(stores.select("s_store_sk", "s_floor_space"))
    joined = totals.join(dim, totals[STORE] == dim["s_store_sk"], "inner")
    return (joined.groupBy(STORE, "s_floor_space")
            .agg(F.sum("net").cast("decimal(17,2)").alias("net"), F.sum("lines").alias("lines")))


def smallest_items_per_store(sales: DataFrame, m: int = D.M, start: int = D.REPORT_START,
                             end: int = D.REPORT_END) -> DataFrame:
    """Per store: total units and its m least-sold (units, item) pairs in order."""
    if check_limit(m, "m") < 1:
        raise ValueError("m must be >= 1")
    rows = drop_incomplete(_in_range(sales, start, end), [STORE, ITEM, QTY])
    units = rows.groupBy(STORE, ITEM).agg(_units().alias("units"))
    return collect_smallest(units, STORE, ITEM, "units", m, total_alias="total", list_alias="smallest")


def item_rank_within_store(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Every (store, item) numbered from 1 by ascending units (NULL first), then item key.

    Uses distributed positions, so a store with a huge item list is spread
    over many tasks instead of being sorted in one.
    """
    units = store_item_units(sales, start, end)
    ranked = positions_within_groups(units, [STORE], [F.col("units").asc_nulls_first(),
                                                      F.col(ITEM).asc_nulls_first()], alias="item_rank")
    return ranked.select(STORE, ITEM, "units", F.col("item_rank").cast("int").alias("item_rank"))


def bottom_items_per_store(sales: DataFrame, m: int = D.M, start: int = D.REPORT_START,
                           end: int = D.REPORT_END) -> DataFrame:
    """The m least-sold items of every store group (NULL store included)."""
    m = check_limit(m, "m")
    units = store_item_units(sales, start, end)
    return bottom_m_per_group(units, [STORE], [F.col("units").asc_nulls_first(), F.col(ITEM).asc_nulls_first()],
                              m, alias="item_rank")


def sales_joined_to_stores(sales: DataFrame, stores: DataFrame, start: int = D.REPORT_START,
                           end: int = D.REPORT_END) -> DataFrame:
    """Every sale line in range paired with each store row of its key (broadcast store side)."""
    lines = _in_range(sales, start, end).where(F.col(STORE).isNotNull()).select(
        DATE, TICKET, ITEM, STORE, QTY, NET)
    dim = sized_broadcast(stores.select("s_store_sk", "s_store_id", "s_store_name", "s_floor_space", "s_state"))
    joined = lines.join(dim, lines[STORE] == dim["s_store_sk"], "inner")
    return joined.select(DATE, TICKET, ITEM, STORE, QTY, NET, "s_store_id", "s_store_name", "s_floor_space",
                         "s_state")


def store_floor_lookup(stores: DataFrame) -> DataFrame:
    """The largest non-NULL floor space of every store key that has one."""
    return one_attribute_per_key(stores, "s_store_sk", "s_floor_space")


def complete_sales_in_range(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END,
                            required: Iterable[str] = (DATE, STORE, NET)) -> DataFrame:
    """Sale lines in range carrying every ``required`` field, all 23 columns."""
    return drop_incomplete(_in_range(sales, start, end), list(required)).select(*SALES_NAMES)


def hourly_revenue_profile(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Net paid and lines per store and hour of day."""
    rows = _in_range(sales, start, end).where(F.col(STORE).isNotNull() & F.col("ss_sold_time_sk").isNotNull())
    hour = F.floor(F.col("ss_sold_time_sk") / 3600).cast("int").alias("hour")
    return rows.groupBy(STORE, hour).agg(F.sum(NET).alias("net"), F.count(F.lit(1)).alias("lines"))


def weekday_revenue_profile(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Net paid, sale days and average daily net paid per store and day of the week."""
    rows = _in_range(sales, start, end).where(F.col(STORE).isNotNull())
    out = (rows.groupBy(STORE, weekday_name(DATE).alias("weekday"))
           .agg(F.sum(NET).alias("net"), F.countDistinct(DATE).alias("days")))
    return out.withColumn("avg_daily_net", F.col("net").cast("double") / F.col("days"))


def monthly_store_revenue(sales: DataFrame) -> DataFrame:
    """Net paid, tax-inclusive net paid and units per store and calendar month."""
    rows = sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
    return (rows.groupBy(STORE, month_start(DATE).alias("month"))
            .agg(F.sum(NET).alias("net"), F.sum(NET_TAX).alias("tax_sum"), _units().alias("units")))


def store_profit_margins(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Net paid, net profit, margin and loss-making lines per store."""
    rows = drop_incomplete(_in_range(sales, start, end), [STORE, NET, "ss_net_profit"])
    out = rows.groupBy(STORE).agg(
        F.sum(NET).alias("net"), F.sum("ss_net_profit").alias("profit"),
        F.count(F.when(F.col("ss_net_profit") < 0, 1)).alias("loss_lines"))
    margin = F.when(F.col("net") != 0, F.col("profit").cast("double") / F.col("net").cast("double"))
    return out.select(STORE, "net", "profit", margin.alias("margin"), "loss_lines")


def coupon_usage_by_store(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Coupon redemption frequency and amount per store."""
    rows = drop_incomplete(_in_range(sales, start, end), [STORE, "ss_coupon_amt"])
    out = rows.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("ss_coupon_amt") > 0, 1)).alias("coupon_lines"),
        F.sum("ss_coupon_amt").alias("coupon_total"))
    return out.withColumn("coupon_rate", F.col("coupon_lines").cast("double") / F.col("lines"))


def best_selling_items(sales: DataFrame, k: int = D.K, start: int = D.REPORT_START,
                       end: int = D.REPORT_END) -> DataFrame:
    """The k items with the most units across stores, with how many stores sold them."""
    k = check_limit(k, "k")
    rows = _in_range(sales, start, end).where(F.col(ITEM).isNotNull())
    items = (rows.groupBy(ITEM).agg(_units().alias("units"), F.countDistinct(STORE).alias("stores"))
             .where(F.col("units").isNotNull()))
    best = items.orderBy(F.col("units").desc(), F.col(ITEM).asc()).limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col(ITEM).asc()))
    return best.select(ITEM, "units", "stores", rank.cast("int").alias("item_rank"))


def item_store_reach(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Per item: distinct stores, units and distinct tickets."""
    rows = _in_range(sales, start, end).where(F.col(ITEM).isNotNull())
    return rows.groupBy(ITEM).agg(F.countDistinct(STORE).alias("stores"), _units().alias("units"),
                                  F.countDistinct(TICKET).alias("tickets"))


def revenue_by_business_store(sales: DataFrame, stores: DataFrame, start: int = D.REPORT_START,
                              end: int = D.REPORT_END) -> DataFrame:
    """Net paid per business store id, rolling all record versions together."""
    totals = _store_net_lines(sales, start, end)
    ids = sized_broadcast(stores.where(F.col("s_store_sk").isNotNull() & F.col("s_store_id").isNotNull())
                          .select("s_store_sk", "s_store_id").distinct())
    joined = totals.join(ids, totals[STORE] == ids["s_store_sk"], "inner")
    return joined.groupBy("s_store_id").agg(
        F.sum("net").cast("decimal(17,2)").alias("net"), F.sum("lines").alias("lines"),
        F.countDistinct(STORE).alias("versions_sold"))


def revenue_by_state_and_month(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Net paid, lines and selling stores per store state and calendar month."""
    rows = sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
    per_store_month = rows.groupBy(STORE, month_start(DATE).alias("month")).agg(
        F.sum(NET).alias("net"), F.count(F.lit(1)).alias("lines"))
    states = sized_broadcast(stores.where(F.col("s_store_sk").isNotNull())
                             .select("s_store_sk", "s_state").distinct())
    joined = per_store_month.join(states, per_store_month[STORE] == states["s_store_sk"], "inner")
    return joined.groupBy("s_state", "month").agg(
        F.sum("net").cast("decimal(17,2)").alias("net"), F.sum("lines").alias("lines"),
        F.countDistinct(STORE).alias("stores"))


# -- runners over a dataset folder ------------------------------------------

def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.store_sales(spark, base_dir)


def run_store_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_revenue_totals(_sales(spark, base_dir))


def run_daily_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_revenue_totals(_sales(spark, base_dir))


def run_store_item_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_item_units(_sales(spark, base_dir))


def run_store_unit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_unit_totals(_sales(spark, base_dir))


def run_store_revenue_by_floor_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_revenue_by_floor_space(_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_smallest_items_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return smallest_items_per_store(_sales(spark, base_dir))


def run_item_rank_within_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_rank_within_store(_sales(spark, base_dir))


def run_bottom_items_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_items_per_store(_sales(spark, base_dir))


def run_sales_joined_to_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_joined_to_stores(_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_store_floor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_floor_lookup(tables.stores(spark, base_dir))


def run_complete_sales_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_sales_in_range(_sales(spark, base_dir))


def run_hourly_revenue_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_revenue_profile(_sales(spark, base_dir))


def run_weekday_revenue_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekday_revenue_profile(_sales(spark, base_dir))


def run_monthly_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_store_revenue(_sales(spark, base_dir))


def run_store_profit_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_profit_margins(_sales(spark, base_dir))


def run_coupon_usage_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return coupon_usage_by_store(_sales(spark, base_dir))


def run_best_selling_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_selling_items(_sales(spark, base_dir))


def run_item_store_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_store_reach(_sales(spark, base_dir))


def run_revenue_by_business_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_business_store(_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_revenue_by_state_and_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_state_and_month(_sales(spark, base_dir), tables.stores(spark, base_dir))
