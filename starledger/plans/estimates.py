"""Quantiles, distinct counts, frequent items and sample-based estimates.

Exact quantiles use the distributed numbering operator, so a store with a
third of all tickets is still spread over many tasks. The approximate
variants use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles) that are
built per task and merged, with error bounds independent of data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.filters import date_range
from starledger.operators.joins import sized_broadcast
from starledger.operators.ranking import positions_within_groups
from starledger.plans import defaults as D
from starledger.sources import tables

DATE, STORE, ITEM, TICKET = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_ticket_number"
CUSTOMER, NET = "ss_customer_sk", "ss_net_paid"

# Relative standard deviation of the HyperLogLog++ distinct counts (1%).
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Below this many tickets a store's quantiles are taken exactly (one rank exceeds 1% of n).
SKETCH_MIN_TICKETS = 200


def ticket_values(sales: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Net paid per (store, ticket), non-NULL stores, NULL values left out."""
    rows = sales.where(F.col(STORE).isNotNull())
    if start is not None:
        rows = rows.where(date_range(DATE, start, end))
    return (rows.groupBy(STORE, TICKET).agg(F.sum(NET).alias("value"))
            .where(F.col("value").isNotNull()))


def exact_quantiles(values: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Per group: row count and, for each name -> p, the value at 1-based position ceil(p n)."""
    ranked = positions_within_groups(values.select(group, value), [group], [F.col(value).asc()],
                                     alias="__pos", size_alias="__n")
    targets = {name: F.ceil(F.lit(p) * F.col("__n")) for name, p in probs.items()}
    picks = [F.max(F.when(F.col("__pos") == t, F.col(value))).alias(name) for name, t in targets.items()]
    hit = F.lit(False)
    for t in targets.values():
        hit = hit | (F.col("__pos") == t)
    return (ranked.where(hit).groupBy(group)
            .agg(F.first("__n").alias("tickets"), *picks))


def ticket_value_median_per_store(sales: DataFrame, start: int = D.REPORT_START,
                                  end: int = D.REPORT_END) -> DataFrame:
    """Exact median and 90th percentile of ticket value per store."""
    values = ticket_values(sales, start, end)
    return exact_quantiles(values, STORE, "value", {"p50": 0.5, "p90": 0.9}).select(STORE, "tickets", "p50", "p90")


def approx_distinct_items_per_store(sales: DataFrame, start: int = D.REPORT_START,
                                    end: int = D.REPORT_END) -> DataFrame:
    """Estimated distinct items sold per store (HyperLogLog++, 1% standard error)."""
    rows = sales.where(date_range(DATE, start, end) & F.col(STORE).isNotNull())
    return rows.groupBy(STORE).agg(F.approx_count_distinct(ITEM, DISTINCT_RSD).alias("items"))


def approx_distinct_customers_per_day(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact lines per sale day."""
    rows = sales.where(F.col(DATE).isNotNull())
    return rows.groupBy(DATE).agg(F.approx_count_distinct(CUSTOMER, DISTINCT_RSD).alias("customers"),
                                  F.count(F.lit(1)).alias("lines"))


def approx_ticket_value_quantiles_per_store(sales: DataFrame,
                                            probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ticket value per store, exact ticket counts.

    The returned value's rank is within 1% of n of p * n. Stores with many
    tickets use the mergeable quantile sketch (rank error below
    n / QUANTILE_ACCURACY plus one); stores with fewer than
    SKETCH_MIN_TICKETS tickets, where one rank is more than 1% of n, take the
    exact nearest rank from a window over at most that many rows.
    """
    names = [f"q{round(p * 100)}" for p in probs]
    values = ticket_values(sales).withColumn("value", F.col("value").cast("double"))
    # One row per store: replicated, so ticket values are never shuffled by store.
    counts = sized_broadcast(values.groupBy(STORE).agg(F.count(F.lit(1)).alias("tickets")))
    sized = values.join(counts, STORE)
    big = sized.where(F.col("tickets") >= SKETCH_MIN_TICKETS)
    q = F.percentile_approx("value", list(probs), QUANTILE_ACCURACY)
    sketched = big.groupBy(STORE).agg(F.first("tickets").alias("tickets"), q.alias("__q")).select(
        STORE, "tickets", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    small = sized.where(F.col("tickets") < SKETCH_MIN_TICKETS)
    ranked = small.withColumn("__r", F.row_number().over(Window.partitionBy(STORE).orderBy("value")))
    nearest = [F.least(F.greatest(F.floor(F.lit(p) * F.col("tickets") + 0.5), F.lit(1)), F.col("tickets"))
               for p in probs]
    exact = ranked.groupBy(STORE).agg(F.first("tickets").alias("tickets"), *[
        F.max(F.when(F.col("__r") == r, F.col("value"))).alias(n) for r, n in zip(nearest, names)])
    return sketched.unionByName(exact)


def heavy_hitter_items(sales: DataFrame, phi: float = D.PHI) -> DataFrame:
    """Items on at least a fraction ``phi`` of all sale lines with an item, with their line counts.

    Line counts per item are exact (partial aggregation per task); the
    threshold needs the total line count, computed first as one number.
    """
    rows = sales.where(F.col(ITEM).isNotNull())
    total = rows.count()
    counts = rows.groupBy(ITEM).agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(phi * total))


def sampled_store_revenue_estimate(sales: DataFrame, fraction: float = D.SAMPLE_FRACTION,
                                   seed: int = D.SAMPLE_SEED) -> DataFrame:
    """Per-store net paid estimated from a Bernoulli sample of lines.

    ``sales`` is read from files: a line is drawn by a hash of the seed, its
    file and its place in it, so the same seed draws the same lines however
    the files are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sales = sales.withColumn("__draw", F.pmod(place, F.lit(1 << 30)) / F.lit(float(1 << 30)))
    rows = sales.where(F.col(STORE).isNotNull() & F.col(NET).isNotNull())
    kept = rows.where(F.col("__draw") < F.lit(fraction))
    return kept.groupBy(STORE).agg((F.sum(NET).cast("double") / F.lit(fraction)).alias("est_net"),
                                   F.count(F.lit(1)).alias("sampled_lines"))


# -- runners over a dataset folder ------------------------------------------

def run_ticket_value_median_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_value_median_per_store(tables.store_sales(spark, base_dir))


def run_approx_distinct_items_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_items_per_store(tables.store_sales(spark, base_dir))


def run_approx_distinct_customers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers_per_day(tables.store_sales(spark, base_dir))


def run_approx_ticket_value_quantiles_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ticket_value_quantiles_per_store(tables.store_sales(spark, base_dir))


def run_heavy_hitter_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_items(tables.store_sales(spark, base_dir))


def run_sampled_store_revenue_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampled_store_revenue_estimate(tables.store_sales(spark, base_dir))
