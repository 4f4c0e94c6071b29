"""Data-quality checks: duplicate lines, broken money arithmetic, sales
outside their store version's validity, unknown store keys, and the open
version of each business store.

Checks against the store table join per-store aggregates or replicate the
(size-checked) store table; duplicate detection is one aggregation on the
full row, which pre-combines copies in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.functions.columns import day_key_to_date
from starledger.operators.joins import sized_broadcast
from starledger.schema import SALES_NAMES
from starledger.sources import tables

DATE, STORE, ITEM, TICKET = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_ticket_number"
NET = "ss_net_paid"


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Sets of identical sale lines (all 23 columns, NULL equal to NULL) with two or more copies."""
    sets = sales.groupBy(*SALES_NAMES).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return sets.select(TICKET, ITEM, DATE, STORE, "ss_quantity", NET, "copies")


# Money rules in checking order: name, then left side = a <op> b.
CONSISTENCY_RULES = [
    ("ext_sales", "ss_ext_sales_price", "ss_quantity", "*", "ss_sales_price"),
    ("ext_wholesale", "ss_ext_wholesale_cost", "ss_quantity", "*", "ss_wholesale_cost"),
    ("ext_list", "ss_ext_list_price", "ss_quantity", "*", "ss_list_price"),
    ("net_paid", "ss_net_paid", "ss_ext_sales_price", "-", "ss_coupon_amt"),
    ("net_paid_inc_tax", "ss_net_paid_inc_tax", "ss_net_paid", "+", "ss_ext_tax"),
    ("net_profit", "ss_net_profit", "ss_net_paid", "-", "ss_ext_wholesale_cost"),
]
_OPS = {"*": lambda a, b: a * b, "-": lambda a, b: a - b, "+": lambda a, b: a + b}


def sales_amount_consistency_check(sales: DataFrame) -> DataFrame:
    """Lines breaking the money arithmetic: the first broken rule and how many break.

    A rule is checked only when all its operands are present, in exact decimals.
    """
    broken = [F.coalesce(F.col(lhs) != _OPS[op](F.col(a), F.col(b)), F.lit(False))
              for _, lhs, a, op, b in CONSISTENCY_RULES]
    first = F.when(broken[0], F.lit(CONSISTENCY_RULES[0][0]))
    for rule, flag in zip(CONSISTENCY_RULES[1:], broken[1:]):
        first = first.when(flag, F.lit(rule[0]))
    count = sum((flag.cast("int") for flag in broken[1:]), broken[0].cast("int"))
    out = sales.select(TICKET, ITEM, first.alias("rule"), count.cast("int").alias("broken"))
    return out.where(F.col("broken") > 0)


def sales_outside_store_validity(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales dated before their store version starts, after it ends, or after the store closed."""
    rows = sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull()).select(TICKET, ITEM, DATE, STORE)
    dim = sized_broadcast(stores.select("s_store_sk", "s_store_id", "s_rec_start_date", "s_rec_end_date",
                                        "s_closed_date_sk"))
    pairs = rows.join(dim, rows[STORE] == dim["s_store_sk"], "inner")
    day = day_key_to_date(DATE)
    reason = (F.when(day < F.col("s_rec_start_date"), F.lit("before_start"))
              .when(day > F.col("s_rec_end_date"), F.lit("after_end"))
              .when(F.col(DATE) > F.col("s_closed_date_sk"), F.lit("after_close")))
    return (pairs.select(TICKET, ITEM, DATE, STORE, "s_store_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def orphan_store_keys(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store keys used by sales with no store row, with their lines, net paid and day span."""
    per_store = (sales.where(F.col(STORE).isNotNull()).groupBy(STORE)
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum(NET).alias("net"),
                      F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day")))
    known = sized_broadcast(stores.where(F.col("s_store_sk").isNotNull()).select("s_store_sk").distinct())
    return per_store.join(known, per_store[STORE] == known["s_store_sk"], "left_anti")


def current_store_versions(stores: DataFrame) -> DataFrame:
    """The open record version of each business store id, with its number of versions.

    Preference: a version with no end date, then the latest start date (NULL
    oldest), then the largest surrogate key.
    """
    rows = stores.where(F.col("s_store_id").isNotNull() & F.col("s_store_sk").isNotNull())
    preference = F.struct(F.col("s_rec_end_date").isNull().alias("open"), F.col("s_rec_start_date"),
                          F.col("s_store_sk"))
    chosen = F.max_by(F.struct("s_store_sk", "s_rec_start_date", "s_store_name", "s_floor_space"), preference)
    out = rows.groupBy("s_store_id").agg(chosen.alias("__v"), F.countDistinct("s_store_sk").alias("versions"))
    return out.select("s_store_id", F.col("__v.s_store_sk").alias("s_store_sk"),
                      F.col("__v.s_rec_start_date").alias("s_rec_start_date"), "versions",
                      F.col("__v.s_store_name").alias("s_store_name"),
                      F.col("__v.s_floor_space").alias("s_floor_space"))


def store_version_revenue_handover(sales: DataFrame, stores: DataFrame, days: int = 28) -> DataFrame:
    """Revenue around each change of record version of a business store.

    For every version that follows an earlier one of the same store id (by
    start date): net paid of the previous version over the ``days`` days
    before the change, of the new version over the ``days`` days from the
    change on, and the ratio after / before (NULL when before is 0 or NULL).

    Sales are reduced to one row per (store key, day) first; the version
    changes are a small dimension and are replicated after a size check.
    """
    versions = (stores.where(F.col("s_store_id").isNotNull() & F.col("s_store_sk").isNotNull()
                             & F.col("s_rec_start_date").isNotNull())
                .select("s_store_id", "s_store_sk", "s_rec_start_date").distinct())
    # One row per store version: ordering the versions of a store is a small window.
    w = Window.partitionBy("s_store_id").orderBy("s_rec_start_date", "s_store_sk")
    changes = (versions.withColumn("old_store_sk", F.lag("s_store_sk").over(w))
               .where(F.col("old_store_sk").isNotNull() & (F.col("old_store_sk") != F.col("s_store_sk")))
               .select("s_store_id", F.col("s_rec_start_date").alias("change_date"), "old_store_sk",
                       F.col("s_store_sk").alias("new_store_sk")))
    changes = sized_broadcast(changes)
    daily = (sales.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
             .groupBy(STORE, DATE).agg(F.sum(NET).alias("net"))
             .withColumn("__day", day_key_to_date(DATE)))
    before = (daily.join(changes, (daily[STORE] == changes["old_store_sk"])
                         & (daily["__day"] >= F.date_sub(changes["change_date"], days))
                         & (daily["__day"] < changes["change_date"]), "inner")
              .groupBy("s_store_id", "change_date").agg(F.sum("net").alias("net_before")))
    after = (daily.join(changes, (daily[STORE] == changes["new_store_sk"])
                        & (daily["__day"] >= changes["change_date"])
                        & (daily["__day"] < F.date_add(changes["change_date"], days)), "inner")
             .groupBy("s_store_id", "change_date").agg(F.sum("net").alias("net_after")))
    out = (changes.join(before, ["s_store_id", "change_date"], "left")
           .join(after, ["s_store_id", "change_date"], "left"))
    ratio = F.when(F.col("net_before") != 0,
                   F.col("net_after").cast("double") / F.col("net_before").cast("double"))
    return out.select("s_store_id", "change_date", "old_store_sk", "new_store_sk",
                      F.col("net_before").cast("decimal(17,2)").alias("net_before"),
                      F.col("net_after").cast("decimal(17,2)").alias("net_after"), ratio.alias("change_ratio"))


# -- runners over a dataset folder ------------------------------------------

def run_duplicate_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_sales_rows(tables.store_sales(spark, base_dir))


def run_sales_amount_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_amount_consistency_check(tables.store_sales(spark, base_dir))


def run_sales_outside_store_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_outside_store_validity(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_orphan_store_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_store_keys(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_current_store_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_store_versions(tables.stores(spark, base_dir))


def run_store_version_revenue_handover(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_version_revenue_handover(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))
