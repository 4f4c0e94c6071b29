"""Scalar column functions: key labels, money text and the day-key calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.schema import JULIAN_EPOCH_OFFSET


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(column: str, value: str | Column | None = None) -> Column:
    """``<column>_<key>``, e.g. ``ss_store_sk_109``; a NULL key gives NULL."""
    return F.concat(F.lit(column + "_"), _col(value if value is not None else column).cast("string"))


def money_text(c: str | Column) -> Column:
    """Exactly two decimals, no exponent or thousands separator."""
    return _col(c).cast("decimal(38,2)").cast("string")


def format_money(df, column: str):
    """``df`` with ``column`` rendered as money text."""
    return df.withColumn(column, money_text(column))


def explode_ranked(df, array_column: str, pos_alias: str = "pos", value_alias: str = "value"):
    """One row per element of an ordered list, keeping its 1-based position."""
    others = [c for c in df.columns if c != array_column]
    exploded = df.select(*others, F.posexplode(array_column).alias(pos_alias, value_alias))
    return exploded.withColumn(pos_alias, F.col(pos_alias) + 1)


def day_key_to_date(c: str | Column) -> Column:
    """Calendar date of a Julian day key (2440588 is 1970-01-01)."""
    return F.date_from_unix_date(_col(c) - F.lit(JULIAN_EPOCH_OFFSET))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a Julian day key."""
    return F.trunc(day_key_to_date(c), "month")


def weekday_name(c: str | Column) -> Column:
    """English day name ('Monday' ... 'Sunday') of a Julian day key."""
    return F.date_format(day_key_to_date(c), "EEEE")


def calendar_year(c: str | Column) -> Column:
    """Calendar year of a Julian day key."""
    return F.year(day_key_to_date(c))
