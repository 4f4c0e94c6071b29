"""Projections and row filters. All are narrow and push down into the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Select and rename: ``project(df, store="ss_store_sk")``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def date_range(column: str, start: int, end: int) -> Column:
    """``start <= column <= end``; NULL keys fail, a reversed range matches nothing."""
    return F.col(column).between(F.lit(start), F.lit(end))


def filter_date_range(df: DataFrame, start: int, end: int, column: str = "ss_sold_date_sk") -> DataFrame:
    return df.where(date_range(column, start, end))


def filter_not_null(df: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(key).isNotNull()
    return df.where(cond)


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Remove rows missing any of the ``required`` fields."""
    return filter_not_null(df, *required)


def check_limit(value: int, name: str = "k") -> int:
    """Validate a row-count parameter: 0 gives no rows, negative is an error."""
    if value is None or int(value) < 0:
        raise ValueError(f"{name} must be >= 0, got {value!r}")
    return int(value)
