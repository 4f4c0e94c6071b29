"""The store-sales reports: lowest-revenue stores, least-sold items in the
busiest stores, highest-revenue days and top stores with floor space.

Semantics follow SQL: NULL measures are ignored by sums, a group whose values
are all NULL has a NULL total, NULL sorts smallest, and ties break on the
numeric key ascending so every run returns the same rows. The
``*_complete_rows`` variants first drop rows missing any field the report
reads. ``k``, ``m`` or ``n`` of 0 give no rows; negative values raise.

Scale: every report aggregates first (partial aggregation in each task, one
shuffle on the group key), and only the aggregated rows, bounded by the
number of stores or days, meet the store table or the final sort. Top-k is a
per-task bounded heap plus one merge (TakeOrderedAndProject).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.columns import explode_ranked, label_key
from starledger.operators.aggregates import collect_smallest
from starledger.operators.filters import check_limit, date_range, drop_incomplete
from starledger.operators.joins import (
    BROADCAST_ROW_LIMIT,
    join_broadcast_lookup,
    join_shuffle_preserving_dim,
    sized_broadcast,
)
from starledger.operators.ranking import bottom_k, bottom_m_per_group, top_k, top_k_multi
from starledger.plans import defaults as D
from starledger.sources import tables

DATE, STORE, ITEM = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk"
QTY, NET, NET_TAX = "ss_quantity", "ss_net_paid", "ss_net_paid_inc_tax"
FLOOR = "s_floor_space"


def store_net_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Net paid per non-NULL store over the inclusive day range."""
    return (sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull())
            .groupBy(STORE).agg(F.sum(NET).alias("net")))


def _check_nulls(nulls: str) -> None:
    if nulls not in ("keep", "drop"):
        raise ValueError(f"nulls must be 'keep' or 'drop', got {nulls!r}")


def bottom_stores_by_revenue(sales: DataFrame, k: int = D.K, start: int = D.REPORT_START,
                             end: int = D.REPORT_END, nulls: str = "keep") -> DataFrame:
    """The k stores with the lowest net paid (NULL first), ties by store key.

    ``nulls="drop"`` first ignores rows missing date, store or net paid.
    """
    _check_nulls(nulls)
    if nulls == "drop":
        sales = drop_incomplete(sales, [DATE, STORE, NET])
    k = check_limit(k, "k")
    totals = store_net_totals(sales, start, end)
    lowest = bottom_k(totals, "net", k, STORE)
    return lowest.select(label_key(STORE).alias("store"), "net")


def bottom_stores_by_revenue_complete_rows(sales: DataFrame, k: int = D.K, start: int = D.REPORT_START,
                                           end: int = D.REPORT_END) -> DataFrame:
    """As ``bottom_stores_by_revenue`` after dropping rows missing date, store or net paid."""
    return bottom_stores_by_revenue(sales, k, start, end, nulls="drop")


def least_sold_items_in_top_stores(sales: DataFrame, m: int = D.M, n: int = D.N, start: int = D.REPORT_START,
                                   end: int = D.REPORT_END, nulls: str = "keep") -> DataFrame:
    """The m least-sold items of each of the n stores selling the most units.

    Store totals are rolled up from the (store, item) unit totals, so the fact
    table is scanned and shuffled once; the n chosen stores are a bounded
    broadcast. A NULL store may take one of the n places and is then dropped.
    ``nulls="drop"`` first ignores rows missing date, store, item or quantity.
    """
    _check_nulls(nulls)
    if nulls == "drop":
        sales = drop_incomplete(sales, [DATE, STORE, ITEM, QTY])
    m, n = check_limit(m, "m"), check_limit(n, "n")
    units = (sales.where(date_range(DATE, start, end))
             .groupBy(STORE, ITEM).agg(F.sum(F.col(QTY).cast("bigint")).alias("units")))
    store_totals = units.groupBy(STORE).agg(F.sum("units").alias("store_total"))
    top = (top_k(store_totals, "store_total", n, STORE)
           .where(F.col(STORE).isNotNull()))
    # A NULL-safe condition keeps Spark from adding an IS NOT NULL filter to the
    # unit totals, so both uses share one scan and one shuffle (exchange reuse).
    top = top.withColumnRenamed(STORE, "__top_store")
    # The chosen stores are at most n rows: replicate them unless n itself is huge.
    top = F.broadcast(top) if n <= BROADCAST_ROW_LIMIT else top
    chosen = (units.join(top, units[STORE].eqNullSafe(top["__top_store"]), "inner")
              .drop("__top_store"))
    kept = bottom_m_per_group(chosen, [STORE], [F.col("units").asc_nulls_first(), F.col(ITEM).asc_nulls_first()],
                              m, alias="item_rank")
    return (kept.orderBy(F.col("store_total").desc_nulls_last(), F.col(STORE).asc(),
                         F.col("units").asc_nulls_first(), F.col(ITEM).asc_nulls_first())
            .select(label_key(STORE).alias("store"), label_key(ITEM).alias("item"),
                    F.col("units").alias("quantity")))


def least_sold_items_in_top_stores_by_lists(sales: DataFrame, m: int = D.M, n: int = D.N,
                                            start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """The same report built from per-store lists: each store's total and its m
    smallest (units, item) pairs in one row, the n largest stores, then one
    row per list entry. Gives the same rows as ``least_sold_items_in_top_stores``.
    """
    m, n = check_limit(m, "m"), check_limit(n, "n")
    units = (sales.where(date_range(DATE, start, end))
             .groupBy(STORE, ITEM).agg(F.sum(F.col(QTY).cast("bigint")).alias("units")))
    if m == 0:
        return least_sold_items_in_top_stores(sales, m, n, start, end)
    lists = collect_smallest(units, STORE, ITEM, "units", m, total_alias="store_total", list_alias="smallest")
    top = top_k(lists, "store_total", n, STORE).where(F.col(STORE).isNotNull())
    rows = explode_ranked(top, "smallest", "item_rank", "entry")
    return (rows.orderBy(F.col("store_total").desc_nulls_last(), F.col(STORE).asc(), F.col("item_rank"))
            .select(label_key(STORE).alias("store"), label_key(ITEM, F.col("entry.item")).alias("item"),
                    F.col("entry.units").alias("quantity")))


def least_sold_items_in_top_stores_complete_rows(sales: DataFrame, m: int = D.M, n: int = D.N,
                                                 start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """As ``least_sold_items_in_top_stores`` after dropping rows missing date, store, item or quantity."""
    return least_sold_items_in_top_stores(sales, m, n, start, end, nulls="drop")


def top_days_by_revenue(sales: DataFrame, k: int = D.K, start: int = D.DAYS_START,
                        end: int = D.DAYS_END, nulls: str = "keep") -> DataFrame:
    """The k days with the highest tax-inclusive net paid (NULL last), ties by day.

    ``nulls="drop"`` first ignores rows missing the tax-inclusive net paid.
    """
    _check_nulls(nulls)
    if nulls == "drop":
        sales = drop_incomplete(sales, [DATE, NET_TAX])
    k = check_limit(k, "k")
    days = (sales.where(date_range(DATE, start, end))
            .groupBy(DATE).agg(F.sum(NET_TAX).alias("tax_sum")))
    best = top_k(days, "tax_sum", k, DATE)
    return best.select(label_key(DATE).alias("day"), "tax_sum")


def joined_floor_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Net per store and floor space, from one row per store joined to every matching store row."""
    dim = sized_broadcast(stores.select(F.col("s_store_sk"), F.col(FLOOR)))
    joined = totals.join(dim, totals[STORE] == dim["s_store_sk"], "inner")
    return joined.groupBy(STORE, FLOOR).agg(F.sum("net").cast("decimal(17,2)").alias("net"))


def floor_lookup_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Net per store with its largest floor space; keys missing on either side drop out."""
    return join_broadcast_lookup(totals, stores, STORE, "s_store_sk", FLOOR).select(STORE, FLOOR, "net")


def all_store_totals(totals: DataFrame, stores: DataFrame) -> DataFrame:
    """Net per store with a floor space, 0.00 for stores without a total."""
    zero = F.lit(Decimal("0.00")).cast("decimal(17,2)")
    return join_shuffle_preserving_dim(totals, stores, STORE, "s_store_sk", FLOOR, "net", zero)


def top_stores_with_floor_space(sales: DataFrame, stores: DataFrame, k: int = D.K,
                                start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Top k (store, floor space) groups by net paid after joining every matching store row.

    Sales are summed per store before the join: a store key on several rows
    then contributes its total to each row's group, which equals summing the
    fanned-out lines, while only one row per store crosses the join.
    """
    k = check_limit(k, "k")
    groups = joined_floor_totals(store_net_totals(sales, start, end), stores)
    return top_k_multi(groups, [F.col("net").desc_nulls_last(), F.col(FLOOR).desc_nulls_last(), F.col(STORE).asc()], k)


def _complete_store_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    complete = drop_incomplete(sales, [DATE, STORE, NET])
    return complete.where(date_range(DATE, start, end)).groupBy(STORE).agg(F.sum(NET).alias("net"))


def top_stores_with_floor_lookup(sales: DataFrame, stores: DataFrame, k: int = D.K,
                                 start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Top k stores by net paid with one floor space per key (the largest non-NULL).

    The lookup is replicated to every task (its size is checked first) and
    joined to per-store totals; keys missing on either side drop out.
    """
    k = check_limit(k, "k")
    joined = floor_lookup_totals(_complete_store_totals(sales, start, end), stores)
    return top_k_multi(joined, [F.col("net").desc(), F.col(FLOOR).desc(), F.col(STORE).asc()], k)


def top_stores_keep_unsold(sales: DataFrame, stores: DataFrame, k: int = D.K,
                           start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Top k stores by net paid keeping every store with a floor space, unsold ones at 0.00.

    A sort-merge join that preserves the store side: totals and lookup are
    both shuffled on the store key, so neither side must fit in memory.
    """
    k = check_limit(k, "k")
    rows = all_store_totals(_complete_store_totals(sales, start, end), stores)
    return top_k_multi(rows, [F.col("net").desc(), F.col(FLOOR).desc(), F.col(STORE).asc()], k)


# -- runners over a dataset folder ------------------------------------------

def run_bottom_stores_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_stores_by_revenue(tables.store_sales(spark, base_dir))


def run_bottom_stores_by_revenue_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return bottom_stores_by_revenue_complete_rows(tables.store_sales(spark, base_dir))


def run_least_sold_items_in_top_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_sold_items_in_top_stores(tables.store_sales(spark, base_dir))


def run_least_sold_items_in_top_stores_complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_sold_items_in_top_stores_complete_rows(tables.store_sales(spark, base_dir))


def run_top_days_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_days_by_revenue(tables.store_sales(spark, base_dir))


def run_top_stores_with_floor_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_with_floor_space(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_top_stores_with_floor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_with_floor_lookup(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_top_stores_keep_unsold(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_keep_unsold(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_least_sold_items_in_top_stores_by_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return least_sold_items_in_top_stores_by_lists(tables.store_sales(spark, base_dir))
