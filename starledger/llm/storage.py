"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import fresh_path

BROADCAST_ROWS = 300_000


def sized(small: DataFrame) -> DataFrame:
    """Mark a staged table for broadcast if it has few rows; otherwise Spark chooses the join."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared checkpoint folder and read it back.

    Later uses read the table, so the work above it is done once and a lost
    executor costs only a re-read. The schema is given, so an empty table
    reads back as an empty table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
