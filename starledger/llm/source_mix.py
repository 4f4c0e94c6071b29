"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents (by a hash of the id) of about
equal words. Its target fixes how many passes over its blocks the mix takes: a
number of whole passes and a part of one more, in a permuted order, filled up
with single documents of the last block. These block quotas are then split
among the output shards by a binary tree: at each node a uniformly random half
of the node's blocks goes left, so the numbers per source follow the
multivariate hypergeometric distribution and add up exactly. Each shard draws
its quota as a run of the source's permuted blocks, disjoint from all other
shards', and orders its documents by a hash.

All steps are DataFrame operations. Tables of blocks and quotas have a size
set by ``shards`` and ``shard_blocks``, not by the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.storage import staged

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
SHARD_LEVELS = 4
SHARD_BLOCKS = 64
BLOCK_DOCUMENTS = 32
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """(source, documents, source_size, target) for ``sizes`` (source, size).

    The sources, by code point and null last, take the weights in turn. They
    share ``total_share`` of all words by weight; a source that would pass
    ``most_passes`` times its size stops there and the others share the rest.
    Sorted by size per weight, the sources that stop come first, so one running
    sum finds the common level of all others.
    """
    per_source = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy("cap_level", F.asc_nulls_last("source"))
    levels = (per_source.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(most_passes))
              .withColumn("cap_level", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * total_share
                                    - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0.0)))
                          / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))))
    shared = F.max(F.when(F.col("level") <= F.col("cap_level"), F.col("level"))).over(everything)
    return levels.select("source", "documents", "source_size",
                         F.least("cap", F.col("weight") * F.coalesce(shared, F.lit(float("inf")))).alias("target"))


def _filled(documents: DataFrame) -> DataFrame:
    """Mark with ``chosen`` documents of each source's last block whose sizes come near ``need``.

    First a run in permuted order that fits, then the largest that still fit,
    at last one document of which at least half is missing.
    """
    source = Window.partitionBy("source")
    out = documents.withColumn("chosen", F.lit(False)).withColumn("gap", F.col("need"))
    orders = [[F.col("order")], *[[F.desc("size"), F.col("order")]] * 3, [F.col("size"), F.col("order")]]
    for step, order in enumerate(orders):
        last = step == len(orders) - 1
        counted = F.col("size") / 2 if last else F.col("size")
        possible = ~F.col("chosen") & (counted <= F.col("gap")) if step else F.lit(True)
        run = source.orderBy(F.desc("possible"), *order, "id")
        before = F.coalesce(F.sum("size").over(run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        out = (out.withColumn("possible", possible)
               .withColumn("now", F.col("possible") & (before + counted <= F.col("gap")))
               .withColumn("gap", F.col("gap") - F.coalesce(F.sum(F.when(F.col("now"), F.col("size"))).over(source),
                                                            F.lit(0)))
               .withColumn("chosen", F.col("chosen") | F.col("now")))
    return out.drop("possible", "now", "gap")


def _shard_quotas(units: DataFrame, levels: int, seed: int) -> DataFrame:
    """(shard, source, quota): the splitting tree over the number of blocks each source gives."""
    quotas = units.groupBy("source").agg(F.count(F.lit(1)).alias("quota")).withColumn("shard", F.lit(0))
    for level in range(levels):
        blocks = quotas.select("shard", "source", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("k"))
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64("source", "k", "shard", F.lit(seed + level)), "source", "k"))
        right = (2 * place > F.count(F.lit(1)).over(node)).cast("int")
        quotas = (blocks.select((2 * F.col("shard") + right).alias("shard"), "source")
                  .groupBy("shard", "source").agg(F.count(F.lit(1)).alias("quota")))
    return quotas


def _row_key(id_col: str, text_col: str, source_col: str) -> Column:
    return F.xxhash64(id_col, text_col, source_col)


def _draws(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_passes: int = MOST_PASSES, shard_levels: int = SHARD_LEVELS,
                   shard_blocks: int = SHARD_BLOCKS, seed: int = 17) -> DataFrame:
    """(id, key, rows, source, size, source_size, target, draws) per group of rows equal in id, text and source.

    Such rows are drawn together, so ``size`` is that of all of them.
    """
    rows = docs.select(_row_key(id_col, text_col, source_col).alias("key"), F.col(id_col).alias("doc"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sizes = staged(rows.groupBy("key", "source").agg(F.first("doc").alias("doc"), F.count(F.lit(1)).alias("rows"),
                                                     F.sum("size").alias("size")).withColumnRenamed("key", "id"), "sizes")
    targets = source_targets(sizes, weights, total_share, most_passes)
    block_words = (F.sum("source_size").over(Window.partitionBy()) * total_share
                   / float(shard_blocks * 2 ** shard_levels))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(
        targets.withColumn("blocks", F.greatest(F.lit(1), F.least(
            F.ceil(F.col("source_size") / F.greatest(block_words, F.lit(1.0))),
            F.floor(F.col("documents") / BLOCK_DOCUMENTS))))
        .withColumn("passes", passes.cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    # One row per source: the table is as small as the list of sources.
    dealt = (sizes.join(targets.drop("documents").withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks"))))
    in_order = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit(seed)), "block")
    blocks = (dealt.groupBy("source", "block")
              .agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
              .withColumn("extra", F.when(F.col("before") + F.col("words") <= F.col("rest"), "whole")
                          .when(F.col("before") < F.col("rest"), "part")))
    blocks = staged(blocks.select(F.col("source").alias("of"), F.col("block").alias("of_block"), "before", "extra",
                                  F.sequence(F.lit(1), F.col("passes") + F.col("extra").isNotNull().cast("int"), F.lit(1))
                                  .alias("taken"), "passes")
                    .withColumn("taken", F.when(F.col("passes") + F.col("extra").isNotNull().cast("int") > 0,
                                                F.col("taken")).otherwise(F.array().cast("array<int>"))), "blocks")

    units = blocks.select(F.col("of").alias("source"), F.col("of_block").alias("block"), F.explode("taken").alias("pass"))
    place = Window.partitionBy("source").orderBy("pass", F.xxhash64("source", "block", "pass", F.lit(seed)), "block")
    placed = units.withColumn("place", F.row_number().over(place))
    runs = _shard_quotas(units, shard_levels, seed)
    to = F.sum("quota").over(Window.partitionBy("source").orderBy(F.xxhash64("shard", F.lit(seed)), "shard"))
    runs = runs.withColumn("to", to).select(F.col("source").alias("for"), "shard", "quota", "to")
    drawn = (placed.join(runs, F.col("source").eqNullSafe(F.col("for")) & (F.col("place") <= F.col("to"))
                         & (F.col("place") > F.col("to") - F.col("quota")))
             .groupBy(F.col("source").alias("of"), F.col("block").alias("of_block"))
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("pass", "shard"))), lambda x: x["shard"])
                  .alias("shards")))
    drawn = staged(blocks.select("of", "of_block", "before", "extra").join(
        drawn.select(F.col("of").alias("o"), F.col("of_block").alias("b"), "shards"),
        F.col("of").eqNullSafe(F.col("o")) & (F.col("of_block") == F.col("b")), "left").drop("o", "b"), "draws")

    found = dealt.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    columns = ["id", "doc", "rows", "source", "size", "source_size", "target"]
    whole = found.where(~F.col("extra").eqNullSafe("part")).select(*columns, shards.alias("draws"))
    part = _filled(found.where(F.col("extra") == "part")
                   .select(*columns, "passes", "shards", (F.col("rest") - F.col("before")).alias("need"),
                           F.xxhash64("id", F.lit(seed + 1)).alias("order")))
    part = part.select(*columns, F.when(F.col("chosen"), F.col("shards"))
                       .otherwise(F.slice("shards", F.lit(1), F.col("passes"))).alias("draws"))
    return whole.unionByName(part).withColumnRenamed("id", "key")


def draw_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   **options) -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target, draws (the shard of each copy taken).

    The mix has 2**``shard_levels`` shards. Null and empty texts have size 0
    and follow their block; a null source is a source. Rows with the same id but
    different texts are different documents; equal rows are drawn alike. The
    same documents, parameters and seed always give the same draws.
    """
    return (_draws(docs, id_col, text_col, source_col, **options)
            .withColumn("__row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.col("doc").alias(id_col), F.col("source").alias(source_col),
                    F.expr("size div rows").alias("size"), "source_size", "target", "draws"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are drawn, shard after shard, shuffled within each.

    The columns are those of ``docs``; the shards are runs of its partitions.
    """
    draws = (_draws(docs, id_col, text_col, source_col, seed=seed, **options)
             .select(F.col("key").alias("__key"), F.posexplode("draws").alias("__copy", "__shard")))
    order = F.xxhash64("__key", "__copy", F.lit(seed + 2))
    out = (docs.withColumn("__of", _row_key(id_col, text_col, source_col)).join(draws, F.col("__of") == F.col("__key"))
           .withColumn("__order", order))
    return (out.repartitionByRange("__shard", "__order").sortWithinPartitions("__shard", "__order")
            .drop("__of", "__key", "__copy", "__shard", "__order"))
