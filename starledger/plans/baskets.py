"""Market-basket analysis: item pairs bought together, association rules,
frequent item sets of any size, and co-purchase item families.

A basket is the set of distinct items on one ticket. Pair counting first
keeps only items that are themselves on at least ``s`` baskets (no pair can
be more frequent than its rarer item), then pairs items within each basket
by a join on the ticket; a basket is bounded by a till receipt, while the
pruning bounds candidate pairs by the frequent items. Item sets of any size
use Spark ML's parallel FP-Growth. Families are connected components found by
iterative min-label propagation over the pair graph, with lineage cut by
checkpoints in the shared folder at every round.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.filters import date_range
from starledger.operators.joins import sized_broadcast
from starledger.plans import defaults as D
from starledger.session import shared_dir
from starledger.sources import tables

DATE, ITEM, TICKET = "ss_sold_date_sk", "ss_item_sk", "ss_ticket_number"


def basket_items(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Distinct (ticket, item) pairs of the lines in range with both present."""
    rows = sales.where(date_range(DATE, start, end) & F.col(TICKET).isNotNull() & F.col(ITEM).isNotNull())
    return rows.select(TICKET, ITEM).distinct()


def stored_basket_items(sales: DataFrame, start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """``basket_items``, checkpointed: mining reads the baskets several times, and the sales once."""
    shared_dir(sales.sparkSession)
    return basket_items(sales, start, end).checkpoint()


def item_support(baskets: DataFrame) -> DataFrame:
    """Number of baskets holding each item."""
    return baskets.groupBy(ITEM).agg(F.count(F.lit(1)).alias("support"))


# Baskets with more distinct frequent items than this are counted without
# enumerating their pairs (see pair_support).
GIANT_BASKET_ITEMS = 1000


def _pairs_within(kept: DataFrame) -> DataFrame:
    left = kept.select(F.col(TICKET), F.col(ITEM).alias("item_a"))
    right = kept.select(F.col(TICKET).alias("__t"), F.col(ITEM).alias("item_b"))
    return left.join(right, (F.col(TICKET) == F.col("__t")) & (F.col("item_a") < F.col("item_b")), "inner")


def pair_support(baskets: DataFrame, s: int, giant_items: int = GIANT_BASKET_ITEMS) -> DataFrame:
    """(item_a < item_b, support) for every pair on at least ``s`` baskets.

    Only items on at least ``s`` baskets can be in such a pair. Pairs are
    enumerated inside ordinary baskets; a giant basket (more than
    ``giant_items`` such items) would cost the square of its size, so while
    there are fewer than ``s`` giant baskets their contribution is added to
    the candidate pairs from ordinary baskets by membership joins instead: a
    pair seen only in giant baskets is then on fewer than ``s`` baskets.
    """
    if s < 1:
        raise ValueError("s must be >= 1")
    shared_dir(baskets.sparkSession)
    # One row per frequent item, replicated so a hot item is never one join task.
    frequent = sized_broadcast(item_support(baskets).where(F.col("support") >= s).select(ITEM))
    kept = baskets.join(frequent, ITEM, "left_semi")
    sizes = kept.groupBy(TICKET).agg(F.count(F.lit(1)).alias("__n"))
    giant = sizes.where(F.col("__n") > giant_items).select(TICKET).checkpoint(eager=True)
    giants = giant.count()
    if giants == 0 or giants >= s:
        pairs = _pairs_within(kept)
        return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
                .where(F.col("support") >= s))
    giant = F.broadcast(giant)  # fewer than s rows
    ordinary = kept.join(giant, TICKET, "left_anti")
    members = kept.join(giant, TICKET, "left_semi")
    counted = _pairs_within(ordinary).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("__ordinary"))
    in_a = members.select(F.col(TICKET).alias("__g"), F.col(ITEM).alias("item_a"))
    in_b = members.select(F.col(TICKET).alias("__h"), F.col(ITEM).alias("__ib"))
    extra = (counted.join(in_a, "item_a")
             .join(in_b, (F.col("item_b") == F.col("__ib")) & (F.col("__g") == F.col("__h")))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("__giant")))
    total = (counted.join(extra, ["item_a", "item_b"], "left")
             .select("item_a", "item_b", (F.col("__ordinary") + F.coalesce(F.col("__giant"), F.lit(0))).alias("support")))
    return total.where(F.col("support") >= s)


def frequent_item_pairs(sales: DataFrame, s: int = D.MIN_SUPPORT, start: int = D.REPORT_START,
                        end: int = D.REPORT_END) -> DataFrame:
    """Unordered item pairs bought together on at least ``s`` tickets."""
    return pair_support(stored_basket_items(sales, start, end), s)


def item_pair_association_rules(sales: DataFrame, s: int = D.MIN_SUPPORT, c: float = D.MIN_CONFIDENCE,
                                start: int = D.REPORT_START, end: int = D.REPORT_END) -> DataFrame:
    """Rules a => b with pair support >= s and confidence >= c, with their lift."""
    baskets = stored_basket_items(sales, start, end)
    n = baskets.select(TICKET).distinct().count()
    pairs = pair_support(baskets, s)
    both = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"),
                                          "support"))
    shared_dir(baskets.sparkSession)
    single = item_support(baskets).checkpoint(eager=True)
    sup_a = sized_broadcast(single.select(F.col(ITEM).alias("item_a"), F.col("support").alias("sup_a")))
    sup_b = sized_broadcast(single.select(F.col(ITEM).alias("item_b"), F.col("support").alias("sup_b")))
    rules = both.join(sup_a, "item_a").join(sup_b, "item_b")
    confidence = F.col("support").cast("double") / F.col("sup_a")
    lift = confidence / (F.col("sup_b").cast("double") / F.lit(float(n)))
    return (rules.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "support",
                         confidence.alias("confidence"), lift.alias("lift"))
            .where(F.col("confidence") >= F.lit(c)))


# FP-Growth keeps at most a node per item and preceding item of a basket; a
# partition of so many nodes takes about 100 MB.
TREE_NODES = 250_000


def frequent_itemsets(sales: DataFrame, s: int = D.MIN_SUPPORT, start: int = D.REPORT_START,
                      end: int = D.REPORT_END) -> DataFrame:
    """Every item set, of any size, on at least ``s`` tickets (parallel FP-Growth)."""
    if s < 2:
        raise ValueError("s must be >= 2")
    pairs = stored_basket_items(sales, start, end)
    # Only items on at least s baskets can be in a frequent set: each collected
    # basket holds at most the frequent items, not all of a ticket's lines.
    frequent = sized_broadcast(item_support(pairs).where(F.col("support") >= s).select(ITEM))
    baskets = (pairs.join(frequent, ITEM, "left_semi").groupBy(TICKET)
               .agg(F.collect_list(ITEM).alias("items")).checkpoint())
    size = F.size("items").cast("long")
    n, nodes = baskets.agg(F.count(F.lit(1)), F.sum(size * (size + 1) / 2)).first()
    if n < s:
        # No item set can be on more baskets than there are.
        return sales.sparkSession.createDataFrame([], "items array<bigint>, size int, support bigint")
    # FP-Growth keeps sets with count >= ceil(minSupport * n); half a basket below s avoids rounding loss.
    # Each partition grows its own trees in memory, so their number follows the data.
    parts = max(sales.sparkSession.sparkContext.defaultParallelism, math.ceil(nodes / TREE_NODES))
    model = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / n, minConfidence=1.0,
                     numPartitions=parts).fit(baskets.repartition(parts))
    sets = model.freqItemsets.where(F.col("freq") >= s)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("support"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(vertex, component) with component = smallest vertex reachable, for every vertex on an edge.

    Each round every vertex takes the smallest label among itself and its
    neighbours, then jumps to its label's own label (pointer jumping), which
    halves long chains every round, until no label changes. Labels are
    checkpointed so the plan stays one round deep.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    both = (edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
            .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
            .distinct().checkpoint(eager=True))
    labels = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("label")).checkpoint(eager=True)
    changed = 1
    while changed:
        # One label per vertex, replicated so a hub item is never one join task.
        offered = both.join(sized_broadcast(labels.withColumnRenamed("v", "u")), "u").select("v", "label")
        merged = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        parents = merged.select(F.col("v").alias("label"), F.col("label").alias("__parent"))
        updated = (merged.join(parents, "label", "left")
                   .select("v", F.least(F.col("label"), F.coalesce(F.col("__parent"), F.col("label"))).alias("label"))
                   .checkpoint(eager=True))
        changed = (updated.join(labels.withColumnRenamed("label", "__old"), "v")
                   .where(F.col("label") != F.col("__old")).limit(1).count())
        labels = updated
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def item_copurchase_components(sales: DataFrame, s: int = D.MIN_SUPPORT, start: int = D.REPORT_START,
                               end: int = D.REPORT_END) -> DataFrame:
    """Items linked by pairs on at least ``s`` tickets, grouped into connected families."""
    pairs = frequent_item_pairs(sales, s, start, end)
    comps = connected_components(pairs, "item_a", "item_b")
    sizes = sized_broadcast(comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return (comps.join(sizes, "component")
            .select(F.col("vertex").alias(ITEM), "component", "component_size"))


# -- runners over a dataset folder ------------------------------------------

def run_frequent_item_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_item_pairs(tables.store_sales(spark, base_dir))


def run_item_pair_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_pair_association_rules(tables.store_sales(spark, base_dir))


def run_frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_itemsets(tables.store_sales(spark, base_dir))


def run_item_copurchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_copurchase_components(tables.store_sales(spark, base_dir))
