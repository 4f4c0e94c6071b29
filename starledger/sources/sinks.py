"""Writers: report files, month-partitioned sales, loaded tables.

Every writer takes its target path as an argument. Report files are small
(bounded by k, m and n) and written as one file; tables are written in
parallel, one file per task and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.columns import money_text, month_start


def write_report(df: DataFrame, path: str) -> None:
    """Write an ordered, bounded result as one headerless tab-separated file.

    Money is written with exactly two decimals; an existing path is an error.
    Only for small results: the rows pass through a single writer task.
    """
    cols = [money_text(f.name).alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).coalesce(1).write.mode("errorifexists")
     .option("sep", "\t").option("header", "false").csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report file written by ``write_report`` back with its schema."""
    return spark.read.schema(schema).option("sep", "\t").option("header", "false").csv(path)


def write_partitioned_by_month(sales: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the sales rows partitioned by ``sold_month`` (first day of the sale month).

    Rows are range-partitioned on (month, day, ticket) before the write, so a
    task writes one or two month folders, a busy month or day is split over
    many tasks, and files are sorted by day for row-group pruning.
    """
    spark = sales.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_month = sales.withColumn("sold_month", month_start("ss_sold_date_sk"))
    (with_month.repartitionByRange(n, "sold_month", "ss_sold_date_sk", "ss_ticket_number")
     .sortWithinPartitions("sold_month", "ss_sold_date_sk")
     .write.mode(mode).partitionBy("sold_month").parquet(path))


def read_sales_months(spark: SparkSession, path: str, start: int | None = None,
                      end: int | None = None) -> DataFrame:
    """Read month-partitioned sales; a day range reads only overlapping month folders."""
    df = spark.read.parquet(path)
    if start is not None and end is not None:
        df = df.where(F.col("sold_month").between(month_start(F.lit(start)), month_start(F.lit(end)))
                      & F.col("ss_sold_date_sk").between(start, end))
    return df
