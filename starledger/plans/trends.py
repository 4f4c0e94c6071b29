"""Time trends and rankings of store revenue.

Windows here run over per-store daily or yearly totals, whose size per store
is bounded by the calendar (a few thousand days), never by the number of
sale lines. Rankings across stores run over one row per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.columns import calendar_year
from starledger.operators.filters import date_range
from starledger.operators.joins import one_attribute_per_key, sized_broadcast
from starledger.plans import defaults as D
from starledger.sources import tables

DATE, STORE, NET = "ss_sold_date_sk", "ss_store_sk", "ss_net_paid"


def _store_days(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
            .groupBy(STORE, DATE).agg(F.sum(NET).alias("net")))


def rolling_seven_day_store_revenue(sales: DataFrame) -> DataFrame:
    """Each store's daily net paid and the total over the trailing seven calendar days."""
    days = _store_days(sales)
    w = Window.partitionBy(STORE).orderBy(F.col(DATE)).rangeBetween(-6, 0)
    return days.withColumn("net_7d", F.sum("net").over(w).cast("decimal(22,2)"))


def year_over_year_store_revenue(sales: DataFrame) -> DataFrame:
    """Net paid per store and calendar year, the previous year's value and growth."""
    rows = sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
    years = rows.groupBy(STORE, calendar_year(DATE).alias("year")).agg(F.sum(NET).alias("net"))
    prev = years.select(F.col(STORE).alias("__s"), (F.col("year") + 1).alias("__y"), F.col("net").alias("prev_net"))
    joined = years.join(prev, (years[STORE] == prev["__s"]) & (years["year"] == prev["__y"]), "left")
    growth = F.when(F.col("prev_net") != 0,
                    (F.col("net") - F.col("prev_net")).cast("double") / F.col("prev_net").cast("double"))
    return joined.select(STORE, "year", "net", "prev_net", growth.alias("growth"))


def _ranked_stores(sales: DataFrame, start: int, end: int, suffix: str) -> DataFrame:
    totals = (sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull())
              .groupBy(STORE).agg(F.sum(NET).alias("net")).where(F.col("net").isNotNull()))
    # One row per store: the window over all stores is small.
    rank = F.row_number().over(Window.orderBy(F.col("net").desc(), F.col(STORE).asc()))
    return totals.select(STORE, rank.cast("int").alias(f"rank_{suffix}"), F.col("net").alias(f"net_{suffix}"))


def store_rank_change_between_periods(sales: DataFrame, a_start: int = D.REPORT_START, a_end: int = D.REPORT_END,
                                      b_start: int = D.PERIOD_B_START, b_end: int = D.PERIOD_B_END) -> DataFrame:
    """Each store's revenue rank in period A and B and the change (rank_a - rank_b)."""
    a = _ranked_stores(sales, a_start, a_end, "a")
    b = _ranked_stores(sales, b_start, b_end, "b")
    joined = a.join(b, STORE, "full_outer")
    return joined.select(STORE, "rank_a", "rank_b", "net_a", "net_b",
                         (F.col("rank_a") - F.col("rank_b")).cast("int").alias("change"))


def store_daily_revenue_trend(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Least-squares line through each store's daily net paid: slope, intercept and r2."""
    days = (_store_days(sales.where(date_range(DATE, start, end))).where(F.col("net").isNotNull())
            .select(STORE, (F.col(DATE) - F.lit(start)).cast("double").alias("x"),
                    F.col("net").cast("double").alias("y")))
    fit = days.groupBy(STORE).agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"),
        F.var_pop("y").alias("__vy"), F.var_pop("x").alias("__vx"))
    return (fit.where((F.col("days") >= 2) & (F.col("__vx") > 0))
            .select(STORE, "days", "slope", "intercept",
                    F.when(F.col("__vy") > 0, F.col("r2")).alias("r2")))


def store_daily_revenue_anomalies(sales: DataFrame, start: int = D.REPORT_START,
                                  end: int = D.REPORT_END) -> DataFrame:
    """Store days whose net paid lies more than three standard deviations from the store's mean day."""
    days = _store_days(sales.where(date_range(DATE, start, end))).where(F.col("net").isNotNull())
    w = Window.partitionBy(STORE)
    stats = (days.withColumn("mean_net", F.avg(F.col("net").cast("double")).over(w))
             .withColumn("__std", F.stddev_pop(F.col("net").cast("double")).over(w)))
    z = (F.col("net").cast("double") - F.col("mean_net")) / F.col("__std")
    return (stats.where(F.col("__std") > 0).withColumn("z", z).where(F.abs(F.col("z")) > 3)
            .select(STORE, DATE, "net", "mean_net", "z"))


def store_revenue_pareto(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Stores by net paid with the cumulative share of total revenue."""
    totals = (sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull())
              .groupBy(STORE).agg(F.sum(NET).alias("net")).where(F.col("net").isNotNull()))
    order = Window.orderBy(F.col("net").desc(), F.col(STORE).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (totals.withColumn("revenue_rank", F.row_number().over(order).cast("int"))
              .withColumn("cum_net", F.sum("net").over(running).cast("decimal(22,2)"))
              .withColumn("__total", F.sum("net").over(Window.partitionBy())))
    share = F.when(F.col("__total") != 0, F.col("cum_net").cast("double") / F.col("__total").cast("double"))
    return ranked.select(STORE, "revenue_rank", "net", "cum_net", share.alias("cum_share"))


def store_revenue_per_floor_area(sales: DataFrame, stores: DataFrame, start: int = D.REPORT_START,
                                 end: int = D.REPORT_END) -> DataFrame:
    """Net paid per unit of floor space for each store, ranked by that density."""
    totals = (sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull())
              .groupBy(STORE).agg(F.sum(NET).alias("net")))
    floors = sized_broadcast(one_attribute_per_key(stores, "s_store_sk", "s_floor_space")
                             .where(F.col("s_floor_space") != 0))
    joined = totals.join(floors, totals[STORE] == floors["s_store_sk"], "inner")
    density = (F.col("net").cast("double") / F.col("s_floor_space")).alias("density")
    out = joined.select(STORE, "net", "s_floor_space", density)
    rank = F.row_number().over(Window.orderBy(F.col("density").desc_nulls_last(), F.col(STORE).asc()))
    return out.withColumn("density_rank", rank.cast("int"))


# -- runners over a dataset folder ------------------------------------------

def run_rolling_seven_day_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_seven_day_store_revenue(tables.store_sales(spark, base_dir))


def run_year_over_year_store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return year_over_year_store_revenue(tables.store_sales(spark, base_dir))


def run_store_rank_change_between_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_rank_change_between_periods(tables.store_sales(spark, base_dir))


def run_store_daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_daily_revenue_trend(tables.store_sales(spark, base_dir))


def run_store_daily_revenue_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_daily_revenue_anomalies(tables.store_sales(spark, base_dir))


def run_store_revenue_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_revenue_pareto(tables.store_sales(spark, base_dir))


def run_store_revenue_per_floor_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_revenue_per_floor_area(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))
