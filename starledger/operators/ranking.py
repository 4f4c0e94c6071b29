"""Ranking, per-group limits, top-k and exact positions.

Two ways to number rows:

* ``rank_within_group`` / ``bottom_m_per_group`` use a window. With a
  ``row_number() <= m`` filter Spark inserts a partial window-group limit in
  every task before the shuffle, so each group ships at most ``m`` rows per
  task; use them when the output per group is small.
* ``positions_within_groups`` numbers *every* row of arbitrarily large groups
  without sending a group to one task: rows are range-partitioned on
  (group, order), sorted inside each partition, and a small table of
  per-(partition, group) counts gives each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators.joins import sized_broadcast
from starledger.session import shared_dir

OrderSpec = Sequence[Column]


def rank_within_group(df: DataFrame, group: Sequence[str], order: OrderSpec, alias: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order``; ties get distinct numbers."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w))


def bottom_m_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec, m: int,
                       alias: str = "rank") -> DataFrame:
    """At most ``m`` first rows per group by ``order``; smaller groups keep all theirs."""
    return rank_within_group(df, group, order, alias).where(F.col(alias) <= F.lit(m))


def first_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: a per-task bounded top-k, then one merge."""
    return df.orderBy(*order).limit(k)


def top_k(df: DataFrame, measure: str, k: int, key: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``key`` ascending."""
    return first_k(df, [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()], k)


def bottom_k(df: DataFrame, measure: str, k: int, key: str) -> DataFrame:
    """The ``k`` rows with the smallest ``measure`` (NULL first), ties by ``key`` ascending."""
    return first_k(df, [F.col(measure).asc_nulls_first(), F.col(key).asc_nulls_first()], k)


def top_k_multi(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """Top ``k`` by several sort keys, e.g. revenue then floor space, then a key."""
    return first_k(df, order, k)


def sort_then_project(df: DataFrame, order: OrderSpec, columns: Sequence[str | Column]) -> DataFrame:
    """Full sort on columns that may be left out of the result."""
    return df.orderBy(*order).select(*columns)


def positions_within_groups(df: DataFrame, group: Sequence[str], order: OrderSpec,
                            alias: str = "pos", size_alias: str | None = None,
                            partitions: int | None = None) -> DataFrame:
    """Exact 1-based position of every row within its group by ``order``.

    Equivalent to ``row_number()`` over ``partitionBy(group).orderBy(order)``
    but a hot group is spread over many tasks. The sorted, tagged rows are
    checkpointed to the shared checkpoint folder so both uses below see the
    same partitioning. With ``size_alias`` the group's row count is added.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # A hash of the whole row as last key lets the range split spread rows
    # tied on every sort key (one hot group with one repeated value) over
    # several partitions; tied rows are interchangeable. The hash is
    # deterministic, so a task re-run after a lost executor places every row
    # exactly where the first attempt did.
    spread = keys + [F.xxhash64(*[F.col(c) for c in df.columns])]
    tagged = (df.repartitionByRange(n, *spread)
              .sortWithinPartitions(*keys)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    blocks = (tagged.groupBy("__pid", *group)
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")))
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if size_alias:
        blocks = blocks.withColumn(size_alias, F.sum("__n").over(Window.partitionBy(*group)))
    # Renamed copies of the group keys keep the self-join unambiguous.
    renamed = [f"__g{i}" for i in range(len(group))]
    blocks = blocks.select("__pid", *[F.col(g).alias(r) for g, r in zip(group, renamed)], "__first", "__offset",
                           *([size_alias] if size_alias else []))
    blocks = sized_broadcast(blocks.withColumnRenamed("__pid", "__bpid"))
    cond = F.col("__pid") == F.col("__bpid")
    for g, r in zip(group, renamed):
        cond = cond & F.col(g).eqNullSafe(F.col(r))
    return (tagged.join(blocks, cond, "inner")
            .select(*df.columns, (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).alias(alias),
                    *([size_alias] if size_alias else [])))
