"""Readers for the typed Parquet tables of a dataset folder.

A dataset folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reads are lazy; Catalyst pushes filters and the column
selection of each report into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the dataset folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_sales")


def stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stores")


def store_sales_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_sales_text")


def store_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_text")
