"""Tickets and customers: ticket summaries, basket sizes, best customers per
store, RFM scores and new versus returning shoppers.

Customers and tickets grow with the data, so nothing here orders or groups
all of them in one task: aggregates are keyed by ticket or customer, the
per-store top list uses a window limit applied in every task before the
shuffle, and RFM positions come from the distributed numbering operator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.columns import month_start
from starledger.operators.filters import check_limit, date_range
from starledger.operators.ranking import bottom_m_per_group, positions_within_groups
from starledger.plans import defaults as D
from starledger.sources import tables

DATE, STORE, ITEM, TICKET = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_ticket_number"
CUSTOMER, QTY, NET = "ss_customer_sk", "ss_quantity", "ss_net_paid"


def ticket_summaries(sales: DataFrame) -> DataFrame:
    """One row per ticket: lines, distinct items, units, net paid, first day and store."""
    rows = sales.where(F.col(TICKET).isNotNull())
    return rows.groupBy(TICKET).agg(
        F.min(DATE).alias("sold_date_sk"), F.min(STORE).alias("store_sk"),
        F.count(F.lit(1)).alias("lines"), F.countDistinct(ITEM).alias("items"),
        F.sum(F.col(QTY).cast("bigint")).alias("units"), F.sum(NET).alias("net"))


def basket_size_distribution(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Tickets per number of distinct items, their share and average spend."""
    rows = sales.where(date_range(DATE, start, end) & F.col(TICKET).isNotNull())
    baskets = rows.groupBy(TICKET).agg(F.countDistinct(ITEM).alias("basket_items"), F.sum(NET).alias("net"))
    sizes = baskets.groupBy("basket_items").agg(F.count(F.lit(1)).alias("tickets"),
                                                 F.avg(F.col("net").cast("double")).alias("avg_net"))
    # One row per basket size: the total over all sizes is a tiny window.
    share = F.col("tickets").cast("double") / F.sum("tickets").over(Window.partitionBy())
    return sizes.select("basket_items", "tickets", share.alias("share"), "avg_net")


def top_customers_per_store(sales: DataFrame, k: int = D.K, start: int = D.REPORT_START,
                            end: int = D.REPORT_END) -> DataFrame:
    """The k customers paying the most at each store, numbered by net desc then customer key."""
    k = check_limit(k, "k")
    rows = sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull() & F.col(CUSTOMER).isNotNull())
    pairs = rows.groupBy(STORE, CUSTOMER).agg(F.sum(NET).alias("net")).where(F.col("net").isNotNull())
    top = bottom_m_per_group(pairs, [STORE], [F.col("net").desc(), F.col(CUSTOMER).asc()], k,
                             alias="customer_rank")
    return top.select(STORE, CUSTOMER, "net", F.col("customer_rank").cast("int").alias("customer_rank"))


def customer_rfm_scores(sales: DataFrame, as_of: int = D.AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per customer, by exact quintile positions.

    A customer at 1-based position r of n (worse values first, ties by key)
    scores 1 + floor(5 (r - 1) / n).
    """
    rows = sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull() & (F.col(DATE) <= as_of))
    zero = F.lit(Decimal("0.00")).cast("decimal(17,2)")
    base = rows.groupBy(CUSTOMER).agg(
        (F.lit(as_of) - F.max(DATE)).cast("int").alias("recency"),
        F.countDistinct(TICKET).alias("frequency"),
        F.coalesce(F.sum(NET), zero).alias("monetary"))
    key = F.col(CUSTOMER).asc()

    def score(df: DataFrame, order: F.Column, name: str) -> DataFrame:
        ranked = positions_within_groups(df, [], [order, key], alias="__r", size_alias="__n")
        value = (F.floor(F.lit(5) * (F.col("__r") - 1) / F.col("__n")) + 1).cast("int")
        return ranked.withColumn(name, value).drop("__r", "__n")

    out = score(base, F.col("recency").desc(), "r_score")
    out = score(out, F.col("frequency").asc(), "f_score")
    out = score(out, F.col("monetary").asc(), "m_score")
    return out.select(CUSTOMER, "recency", "frequency", "monetary", "r_score", "f_score", "m_score")


def new_and_returning_customers_by_month(sales: DataFrame) -> DataFrame:
    """Per month: first-time and returning shoppers and what each group paid.

    Sales are first reduced to one row per (customer, month); each customer's
    first month is then a window over at most one row per month of history.
    """
    rows = sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull())
    months = rows.groupBy(CUSTOMER, month_start(DATE).alias("month")).agg(F.sum(NET).alias("net"))
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    flagged = months.withColumn("__new", F.col("month") == first)
    return flagged.groupBy("month").agg(
        F.count(F.when(F.col("__new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("__new"), 1)).alias("returning_customers"),
        F.sum(F.when(F.col("__new"), F.col("net"))).cast("decimal(17,2)").alias("net_new"),
        F.sum(F.when(~F.col("__new"), F.col("net"))).cast("decimal(17,2)").alias("net_returning"))


def rfm_segment(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """Named shopper segment from RFM scores (1..5), first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("champions"))
            .when(f >= 4, F.lit("loyal"))
            .when((r <= 2) & (f >= 3), F.lit("at_risk"))
            .when((r >= 4) & (f <= 2), F.lit("new"))
            .when((r <= 2) & (f <= 2), F.lit("hibernating"))
            .otherwise(F.lit("other")))


def store_sales_by_customer_segment(sales: DataFrame, as_of: int = D.AS_OF) -> DataFrame:
    """Customers, lines and net paid per store and RFM shopper segment.

    Sales are first reduced to one row per (store, customer); the segment of
    each customer is joined on the customer key, so the join carries one row
    per pair, not per line.
    """
    scores = customer_rfm_scores(sales, as_of).select(
        CUSTOMER, rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))
    rows = sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull() & (F.col(DATE) <= as_of)
                       & F.col(STORE).isNotNull())
    pairs = rows.groupBy(STORE, CUSTOMER).agg(F.count(F.lit(1)).alias("lines"), F.sum(NET).alias("net"))
    joined = pairs.join(scores, CUSTOMER, "inner")
    return joined.groupBy(STORE, "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("lines"),
        F.sum("net").cast("decimal(17,2)").alias("net"))


def ticket_gap_days_per_customer(sales: DataFrame, as_of: int = D.AS_OF) -> DataFrame:
    """Per customer with at least two shopping days: the median and longest gap
    in days between consecutive shopping days, and the days since the last one.

    Sales are first reduced to distinct (customer, day) pairs; the per-customer
    window then runs over at most one row per calendar day.
    """
    days = (sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull() & (F.col(DATE) <= as_of))
            .select(CUSTOMER, DATE).distinct())
    gap = F.col(DATE) - F.lag(DATE).over(Window.partitionBy(CUSTOMER).orderBy(DATE))
    gaps = days.withColumn("gap", gap)
    out = gaps.groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("active_days"), F.median("gap").alias("median_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        (F.lit(as_of) - F.max(DATE)).cast("int").alias("days_since_last"))
    return out.where(F.col("active_days") >= 2)


# -- runners over a dataset folder ------------------------------------------

def run_ticket_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_summaries(tables.store_sales(spark, base_dir))


def run_basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_size_distribution(tables.store_sales(spark, base_dir))


def run_top_customers_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_per_store(tables.store_sales(spark, base_dir))


def run_customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rfm_scores(tables.store_sales(spark, base_dir))


def run_new_and_returning_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_and_returning_customers_by_month(tables.store_sales(spark, base_dir))


def run_store_sales_by_customer_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_sales_by_customer_segment(tables.store_sales(spark, base_dir))


def run_ticket_gap_days_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_gap_days_per_customer(tables.store_sales(spark, base_dir))
