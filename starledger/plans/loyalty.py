"""Whether customers stay: cohorts, moves after a store closes, and forgetting those who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions.columns import month_start
from starledger.operators.joins import business_store_ids, sized_broadcast
from starledger.plans import defaults as D
from starledger.plans.deliveries import FIRST_DATED, LAST_DATED
from starledger.session import fresh_path, shared_dir
from starledger.sources import tables

DATE, STORE, CUSTOMER, TICKET, NET = "ss_sold_date_sk", "ss_store_sk", "ss_customer_sk", "ss_ticket_number", "ss_net_paid"
PERSONAL = (CUSTOMER, "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk")


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers still buying, still to buy, and their spending.

    Lines are reduced to one row per customer and month first, so a customer's
    window never holds more rows than there are months. A customer remains up to
    their last month, so a running sum from the latest month backwards counts them.
    """
    months = (sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).between(FIRST_DATED, LAST_DATED))
              .groupBy(CUSTOMER, month_start(DATE).alias("month")).agg(F.sum(NET).alias("net")))
    customer = Window.partitionBy(CUSTOMER)
    per_month = (months.withColumns({"cohort": F.min("month").over(customer), "last": F.max("month").over(customer)})
                 .groupBy("cohort", "month")
                 .agg(F.count("*").alias("active"), F.count_if(F.col("month") == F.col("last")).alias("leaving"), F.sum("net").alias("net")))
    cohort = Window.partitionBy("cohort")
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    size = F.sum("leaving").over(cohort)
    return per_month.select(
        "cohort", since.cast("int").alias("months_since"), size.alias("cohort_size"), "active",
        F.sum("leaving").over(cohort.orderBy(F.desc("month"))).alias("remaining"),
        (F.col("active") / size).alias("retention"), F.col("net").cast("decimal(17,2)").alias("net"))


def closed_store_customer_moves(sales: DataFrame, stores: DataFrame, days: int = D.MOVE_DAYS) -> DataFrame:
    """Where the customers of a closed store bought in the ``days`` days up to its closing day, and in those after.

    Lines are reduced to one row per customer, business store and day, which is
    checkpointed: it says both who a closed store's customers are and where they buy.
    """
    shared_dir(sales.sparkSession)
    daily = (sales.where(F.col(CUSTOMER).isNotNull() & F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
             .groupBy(CUSTOMER, STORE, DATE).agg(F.sum(NET).alias("net")))
    sold = (daily.join(business_store_ids(stores), F.col(STORE) == F.col("s_store_sk"))
            .groupBy(CUSTOMER, "s_store_id", DATE).agg(F.coalesce(F.sum("net"), F.lit(0)).alias("net")).checkpoint())
    closings = sized_broadcast(stores.where(F.col("s_store_id").isNotNull() & F.col("s_closed_date_sk").isNotNull())
                               .groupBy(F.col("s_store_id").alias("closed_store_id")).agg(F.max("s_closed_date_sk").alias("closing")))
    since_closing = F.col(DATE) - F.col("closing")
    before, after = since_closing.between(1 - days, 0), since_closing.between(1, days)
    left = (sold.join(closings, F.col("s_store_id") == F.col("closed_store_id")).where(before)
            .select(CUSTOMER, "closed_store_id", "closing").distinct())
    per_customer = (sold.join(left, CUSTOMER).where(before | after).groupBy("closed_store_id", "s_store_id", CUSTOMER)
                    .agg(F.max(before).alias("before"), F.max(after).alias("after"),
                         F.sum(F.when(before, F.col("net")).otherwise(0)).alias("net_before"),
                         F.sum(F.when(after, F.col("net")).otherwise(0)).alias("net_after")))
    return per_customer.groupBy("closed_store_id", "s_store_id").agg(
        F.count_if("before").alias("customers_before"), F.count_if("after").alias("customers_after"),
        F.sum("net_before").cast("decimal(17,2)").alias("net_before"), F.sum("net_after").cast("decimal(17,2)").alias("net_after"))


def anonymise_dormant_customers(sales: DataFrame, path: str, days: int = D.DORMANT_DAYS) -> DataFrame:
    """Write ``sales`` to ``path`` without the personal keys of customers who bought nothing in the last ``days`` days.

    The days count back from the latest sale. Lines without a customer lose their
    keys too if their ticket names dormant customers only. ``cleared`` marks all
    these lines; everything else stays as it is. Without any dated line nobody is
    dormant. Lines without a customer or ticket join by a hash that matches
    nothing, so that they don't meet in one task.
    """
    spark = sales.sparkSession
    latest = sales.agg(F.max(DATE)).first()[0]
    bought = F.coalesce(F.max(DATE) >= F.lit(latest) - days, F.lit(latest is None))
    dormant = (sales.where(F.col(CUSTOMER).isNotNull()).groupBy(F.col(CUSTOMER).alias("customer")).agg(bought.alias("bought"))
               .where(~F.col("bought")).select("customer", F.lit(True).alias("dormant")))
    nameless = sales.where(F.col(CUSTOMER).isNull() & F.col(TICKET).isNotNull()).select(F.col(TICKET).alias("ticket")).distinct()
    named = (sales.where(F.col(CUSTOMER).isNotNull() & F.col(TICKET).isNotNull())
             .select(F.col(TICKET).alias("ticket"), F.col(CUSTOMER).alias("customer")).distinct().join(nameless, "ticket", "left_semi"))
    tickets = (named.join(dormant, "customer", "left").groupBy("ticket").agg(F.count("*").alias("named"), F.count("dormant").alias("gone"))
               .where(F.col("named") == F.col("gone")).select("ticket", F.lit(True).alias("all_dormant")))
    spread = F.xxhash64(*sales.columns)
    no_name = F.col(CUSTOMER).isNull()
    marked = (sales.join(dormant, (F.coalesce(CUSTOMER, spread) == F.col("customer")) & ~no_name, "left")
              .join(tickets, (F.when(no_name, F.col(TICKET)).otherwise(spread) == F.col("ticket")) & no_name, "left"))
    cleared = F.coalesce("dormant", "all_dormant", F.lit(False))
    out = marked.select(*[F.when(~cleared, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in sales.columns], cleared.alias("cleared"))
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


# -- runners over a dataset folder ------------------------------------------

def run_customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohort_retention(tables.store_sales(spark, base_dir))


def run_closed_store_customer_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return closed_store_customer_moves(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))


def run_anonymise_dormant_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    cleared = anonymise_dormant_customers(tables.store_sales(spark, base_dir), fresh_path(spark, "sales_without_dormant"))
    return cleared.select(TICKET, "ss_item_sk", DATE, STORE, *PERSONAL, NET, "cleared")
