"""Joins between the fact table, its aggregates and the store dimension.

Broadcasting is decided by a bounded row count of the small side, so a
dimension that turns out larger than expected falls back to a shuffle join
instead of exhausting executor memory. Adaptive execution may still convert
a shuffle join to a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be replicated to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_inner(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
               broadcast_dim: bool = True) -> DataFrame:
    """Inner equi-join; NULL and unmatched keys drop, duplicate dimension keys fan out."""
    right = sized_broadcast(dim) if broadcast_dim else dim
    return fact.join(right, fact[fact_key] == right[dim_key], "inner")


def one_attribute_per_key(dim: DataFrame, key: str, attr: str) -> DataFrame:
    """The largest non-NULL ``attr`` per non-NULL ``key``; keys without one are absent."""
    return (dim.where(F.col(key).isNotNull() & F.col(attr).isNotNull())
            .groupBy(key).agg(F.max(attr).alias(attr)))


def join_broadcast_lookup(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                          attr: str) -> DataFrame:
    """Attach one ``attr`` per key from a replicated lookup; unmatched keys drop."""
    lookup = sized_broadcast(one_attribute_per_key(dim, dim_key, attr))
    return (totals.join(lookup, totals[key] == lookup[dim_key], "inner")
            .drop(lookup[dim_key]))


def join_shuffle_preserving_dim(totals: DataFrame, dim: DataFrame, key: str, dim_key: str,
                                attr: str, measure: str, zero) -> DataFrame:
    """Sort-merge join keeping every dimension key: keys without totals get ``zero``."""
    lookup = one_attribute_per_key(dim, dim_key, attr)
    joined = lookup.join(totals.hint("merge"), lookup[dim_key] == totals[key], "left")
    fill = zero if isinstance(zero, Column) else F.lit(zero)
    return joined.select(lookup[dim_key].alias(key), F.coalesce(totals[measure], fill).alias(measure),
                         lookup[attr])


def join_top_groups(detail: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Restrict ``detail`` to the groups in the small ``top`` table, carrying its columns."""
    return detail.join(F.broadcast(top), key, "inner")


def business_store_ids(stores: DataFrame) -> DataFrame:
    """(s_store_sk, s_store_id) of all store versions, each pair once."""
    return sized_broadcast(stores.where(F.col("s_store_sk").isNotNull() & F.col("s_store_id").isNotNull())
                           .select("s_store_sk", "s_store_id").distinct())
