"""Grouped sums. Spark plans each as partial (map-side) plus final aggregation,
so a hot key is pre-combined in every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sum_by_key(df: DataFrame, key: str | Sequence[str], measure: str, alias: str = "total") -> DataFrame:
    """Sum of ``measure`` per key (NULLs ignored, NULL when all are NULL)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: str, alias: str = "total") -> DataFrame:
    """Integer total per composite key, widened to 64 bits so it never wraps."""
    return df.groupBy(*keys).agg(F.sum(F.col(measure).cast("bigint")).alias(alias))


def reaggregate(totals: DataFrame, key: str, measure: str, alias: str | None = None) -> DataFrame:
    """Roll a finer aggregate up to ``key`` (sums of sums)."""
    return totals.groupBy(key).agg(F.sum(measure).alias(alias or measure))


def sum_with_attribute(joined: DataFrame, key: str, attr: str, measure: str, alias: str = "total") -> DataFrame:
    """Total over a join, grouped by key and a dimension attribute (NULL attribute is a value)."""
    return joined.groupBy(key, attr).agg(F.sum(measure).alias(alias))


def collect_smallest(df: DataFrame, group: str, item: str, measure: str, m: int,
                     total_alias: str = "total", list_alias: str = "smallest") -> DataFrame:
    """One row per group: its total and its ``m`` smallest (measure, item) pairs in order.

    ``df`` holds one row per (group, item) with its ``measure``. The ``m``
    smallest per group are cut with a window limit, which Spark applies
    partially in every task before the shuffle, so no group ever gathers more
    than ``m`` entries however many items it has.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).asc_nulls_first(), F.col(item).asc_nulls_first())
    smallest = (df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= m)
                .groupBy(group)
                .agg(F.sort_array(F.collect_list(F.struct(F.col(measure).alias("units"),
                                                          F.col(item).alias("item")))).alias(list_alias)))
    totals = df.groupBy(group).agg(F.sum(measure).alias(total_alias))
    lists = smallest.withColumnRenamed(group, "__group")
    # NULL-safe: a NULL group is a group like any other.
    joined = totals.join(lists, totals[group].eqNullSafe(lists["__group"]), "inner")
    return joined.select(group, total_alias, list_alias)
