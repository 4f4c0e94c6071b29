"""Which items are bought together in one state more than elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.filters import date_range
from starledger.operators.joins import sized_broadcast
from starledger.plans import defaults as D
from starledger.session import shared_dir
from starledger.sources import tables

DATE, STORE, ITEM, TICKET, STATE = "ss_sold_date_sk", "ss_store_sk", "ss_item_sk", "ss_ticket_number", "s_state"


def _pairs(baskets: DataFrame, keys: list[str]) -> DataFrame:
    """Every two items of a basket; its items are those that can still be in a pair that counts."""
    first = baskets.select(*keys, F.col(ITEM).alias("item_a"))
    second = baskets.select(*keys, F.col(ITEM).alias("item_b"))
    return first.join(second, keys).where("item_a < item_b")


def store_basket_affinity_by_state(sales: DataFrame, stores: DataFrame, one_in: int = D.AFFINITY_ONE_IN,
                                   least: int = D.AFFINITY_LEAST, start: int = D.REPORT_START,
                                   end: int = D.REPORT_END) -> DataFrame:
    """Item pairs on at least one in ``one_in`` baskets of a state, and on ``least``, with their share there and overall.

    A basket is the distinct items of a ticket, in a state those from its stores.
    An item that is itself too rare in a state is dropped before pairs are formed,
    and the overall count is taken for the pairs found, among their items alone.
    Baskets are read from the sales once and checkpointed.
    """
    shared_dir(sales.sparkSession)
    rows = sales.where(date_range(DATE, start, end) & F.col(TICKET).isNotNull() & F.col(ITEM).isNotNull())
    bought = rows.select(TICKET, ITEM, STORE).distinct().checkpoint()
    states = sized_broadcast(stores.where(F.col("s_store_sk").isNotNull() & F.col(STATE).isNotNull())
                             .select("s_store_sk", STATE).distinct())
    by_state = bought.join(states, F.col(STORE) == F.col("s_store_sk")).select(STATE, TICKET, ITEM).distinct()
    baskets = F.broadcast(by_state.groupBy(STATE).agg(F.countDistinct(TICKET).alias("baskets")))  # one row per state

    def frequent(counted: DataFrame) -> DataFrame:
        return counted.join(baskets, STATE).where((F.col("support") >= least) & (F.col("support") * one_in >= F.col("baskets")))

    items = sized_broadcast(frequent(by_state.groupBy(STATE, ITEM).agg(F.count("*").alias("support"))).select(STATE, ITEM))
    pairs = frequent(_pairs(by_state.join(items, [STATE, ITEM], "left_semi"), [STATE, TICKET])
                     .groupBy(STATE, "item_a", "item_b").agg(F.count("*").alias("support"))).checkpoint()

    wanted = pairs.select("item_a", "item_b").distinct()
    in_pairs = sized_broadcast(wanted.select(F.explode(F.array("item_a", "item_b")).alias(ITEM)).distinct())
    everywhere = bought.select(TICKET, ITEM).distinct()
    overall = (_pairs(everywhere.join(in_pairs, ITEM, "left_semi"), [TICKET]).join(sized_broadcast(wanted), ["item_a", "item_b"], "left_semi")
               .groupBy("item_a", "item_b").agg(F.count("*").alias("together")))
    tickets = bought.select(F.countDistinct(TICKET)).first()[0]
    return (pairs.join(overall, ["item_a", "item_b"])
            .select(STATE, "item_a", "item_b", "support", "baskets", (F.col("support") / F.col("baskets")).alias("share"),
                    (F.col("together") / F.lit(tickets)).alias("overall_share")))


def run_store_basket_affinity_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_basket_affinity_by_state(tables.store_sales(spark, base_dir), tables.stores(spark, base_dir))
