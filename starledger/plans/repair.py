"""Filling missing values of sales lines from what the rest of their ticket and their own amounts say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schema import SALES_NAMES
from starledger.session import fresh_path
from starledger.sources import tables

TICKET = "ss_ticket_number"
# What all lines of a ticket share.
SHARED = ["ss_sold_date_sk", "ss_sold_time_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk", "ss_store_sk"]
AMOUNTS = ["ss_net_paid", "ss_net_paid_inc_tax"]


def _fits(amount: Column) -> Column:
    """The amount if it is one of a sales line, else NULL."""
    return amount.try_cast("decimal(7,2)")


def agreed_ticket_values(sales: DataFrame) -> DataFrame:
    """Per ticket, each shared column's value if all lines that have one agree, else NULL.

    The values agree when the smallest is the largest, so tickets are summed up in
    every task before the shuffle, however many lines they have.
    """
    return (sales.where(F.col(TICKET).isNotNull()).groupBy(TICKET)
            .agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"agreed_{c}") for c in SHARED]))


def repair_sales_from_ticket_lines(sales: DataFrame) -> DataFrame:
    """All sales rows with their gaps filled where that is certain, and ``filled``, the number of filled values.

    Values that are present never change, and repairing the result fills nothing.
    Only lines that have a ticket and miss one of its values meet the tickets;
    all others are repaired where they are read.
    """
    sales = sales.select(*SALES_NAMES)
    wanting = F.col(TICKET).isNotNull() & reduce(Column.__or__, [F.col(c).isNull() for c in SHARED])
    joined = sales.where(wanting).join(agreed_ticket_values(sales), TICKET)
    looked_up = joined.select(
        *[F.coalesce(c, f"agreed_{c}").alias(c) if c in SHARED else F.col(c) for c in SALES_NAMES],
        reduce(Column.__add__, [(F.col(c).isNull() & F.col(f"agreed_{c}").isNotNull()).cast("int") for c in SHARED]).alias("filled"))
    rows = sales.where(~wanting).withColumn("filled", F.lit(0)).unionByName(looked_up)

    from_price = F.col("ss_ext_sales_price") - F.col("ss_coupon_amt")
    from_taxed = F.col("ss_net_paid_inc_tax") - F.col("ss_ext_tax")
    net = F.coalesce("ss_net_paid", _fits(F.when(from_price.isNotNull(), from_price).otherwise(from_taxed)))
    missing = reduce(Column.__add__, [F.col(c).isNull().cast("int") for c in AMOUNTS])
    repaired = (rows.withColumn("before", missing).withColumn("ss_net_paid", net)
                .withColumn("ss_net_paid_inc_tax", F.coalesce("ss_net_paid_inc_tax", _fits(F.col("ss_net_paid") + F.col("ss_ext_tax")))))
    return repaired.select(*SALES_NAMES, (F.col("filled") + F.col("before") - missing).alias("filled"))


def run_repair_sales_from_ticket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired sales table and return its report fields."""
    path = fresh_path(spark, "repaired_sales")
    repaired = repair_sales_from_ticket_lines(tables.store_sales(spark, base_dir))
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path).select(
        TICKET, "ss_item_sk", "ss_sold_date_sk", "ss_store_sk", "ss_customer_sk", "ss_quantity", *AMOUNTS, "filled")
