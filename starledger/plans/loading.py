"""Batch loading of the delivered files: typing, quarantine, de-duplication,
store upserts and the month-partitioned sales layout.

All of it is narrow per-line work plus, for de-duplication and upserts, one
aggregation on the row's identity; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.columns import day_key_to_date
from starledger.schema import SALES_NAMES, STORE_NAMES
from starledger.session import fresh_path
from starledger.sources.publish import child_names, path_exists, write_once
from starledger.sources import sinks, tables, text

LINEAGE = ["file_name", "line_no", "arrived_at"]


def _not_loaded(rows: DataFrame, path: str) -> DataFrame:
    """Rows whose (file, line) is not yet in the table at ``path``, looked up in their arrival days only."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    # The schema is given: a table without rows has no file to infer it from.
    seen = spark.read.schema(rows.schema).parquet(path).select("arrival_day", "file_name", "line_no")
    days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
    return rows.join(seen.where(F.col("arrival_day").isin(days)), ["arrival_day", "file_name", "line_no"], "left_anti") \
        .select(*rows.columns)


def load_store_sales_from_text(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw sales lines into a typed table and a quarantine table; return the loaded rows.

    The lines are typed once, into a staged table, and each of the two tables
    is given those of its lines it does not have yet. So loading the same files
    again changes nothing, a file that comes back longer adds its new lines, and
    a load that stopped halfway is completed by the next one. Nothing is ever
    overwritten. Both tables are partitioned by arrival day; a delivered line
    keeps its arrival time.
    """
    spark = lines.sparkSession
    classified = text.classify_sales_lines(lines).withColumn("arrival_day", F.to_date("arrived_at"))
    staging = fresh_path(spark, "typed_lines")
    classified.withColumn("good", F.col("defect").isNull()).write.partitionBy("good").parquet(staging)
    typed = spark.read.schema(classified.withColumn("good", F.lit(True)).schema).parquet(staging)
    good = typed.where("good").select(*LINEAGE, *SALES_NAMES, "arrival_day")
    bad = typed.where("NOT good").select("file_name", "line_no", "line", F.col("defect").alias("reason"), "arrival_day")
    for rows, path in ((good, table_path), (bad, quarantine_path)):
        _not_loaded(rows, path).write.mode("append").partitionBy("arrival_day").parquet(path)
    return spark.read.schema(good.schema).parquet(table_path).select(*LINEAGE, *SALES_NAMES)


def dedupe_resent_sales_lines(loaded: DataFrame) -> DataFrame:
    """Keep the first delivery (arrival, file, line) of each set of identical sales rows.

    Rows are identical when all 23 typed values match, NULL matching NULL.
    One aggregation on the 23 values: copies are combined in each task before
    the shuffle, so a heavily repeated row costs no more than a single one.
    """
    first = F.min(F.struct(*[F.col(c) for c in LINEAGE])).alias("__first")
    kept = loaded.groupBy(*SALES_NAMES).agg(first)
    return kept.select(*[F.col("__first")[c].alias(c) for c in LINEAGE], *SALES_NAMES)


def merge_store_changes(stores: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Upsert: store rows whose key is not incoming, plus one winner row per incoming key.

    Incoming rows are the good, typed store lines with a key; per key the line
    with the largest (file_name, line_no) wins and replaces every stored row
    with that key.
    """
    incoming = text.good_store_rows(store_lines).where(F.col("s_store_sk").isNotNull())
    winners = (incoming.groupBy("s_store_sk")
               .agg(F.max_by(F.struct(*STORE_NAMES), F.struct("file_name", "line_no")).alias("__w"))
               .select(*[F.col("__w")[c].alias(c) for c in STORE_NAMES]))
    keys = winners.select("s_store_sk")
    # A NULL key never equals an incoming key, so left-anti keeps those rows as they are.
    kept = stores.select(*STORE_NAMES).join(keys, "s_store_sk", "left_anti")
    return kept.unionByName(winners)


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """Number of the newest ``version=<n>`` folder of a versioned table, None if there is none."""
    versions = [int(n.split("=", 1)[1]) for n in child_names(spark, table_root)
                if n.startswith("version=") and n.split("=", 1)[1].isdigit()]
    return max(versions) if versions else None


def read_versioned(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of a versioned table."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no version folder below {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/version={version}")


def merge_store_changes_into(spark: SparkSession, table_root: str, store_lines: DataFrame) -> DataFrame:
    """Apply ``merge_store_changes`` to the versioned store table at ``table_root``.

    The merged rows are published as the next ``version=<n>`` folder, which
    replaces the previous version for readers; older versions stay untouched.
    Re-running with the same lines publishes a version with the same rows.
    """
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no version folder below {table_root}")
    merged = merge_store_changes(read_versioned(spark, table_root), store_lines)
    if not write_once(merged, f"{table_root.rstrip('/')}/version={version + 1}"):
        raise RuntimeError(f"version {version + 1} of {table_root} was published meanwhile; merge again")
    return read_versioned(spark, table_root)


def delivery_quality_by_file(lines: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Per delivered file: what became of its lines.

    lines: physical lines; skipped: blank or header lines; quarantined:
    defective lines; loaded: typed rows kept; late: loaded rows with a sale
    day whose arrival is at or after midnight starting the ``late_after_days``-th
    day after the sale; repeats: loaded rows identical (all 23 values) to a
    row delivered earlier (by arrival, file, line).

    One classification pass, one aggregation on the row identity to find
    first deliveries, and a join on the unique (file, line) lineage.
    """
    totals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"),
                                            F.count(F.lit(1)).alias("lines"))
    classified = text.classify_sales_lines(lines)
    loaded = classified.where(F.col("defect").isNull()).drop("line", "defect")
    firsts = dedupe_resent_sales_lines(loaded).select("file_name", "line_no", F.lit(True).alias("__first"))
    deadline = F.to_timestamp_ntz(F.date_add(day_key_to_date("ss_sold_date_sk"), late_after_days))
    flagged = (loaded.join(firsts, ["file_name", "line_no"], "left")
               .select("file_name", F.col("__first").isNull().alias("__repeat"),
                       (F.col("arrived_at") >= deadline).alias("__late")))
    per_file_loaded = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loaded"), F.count(F.when(F.col("__late"), 1)).alias("late"),
        F.count(F.when(F.col("__repeat"), 1)).alias("repeats"))
    per_file_parsed = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("__parsed"), F.count(F.col("defect")).alias("quarantined"))
    out = (totals.join(per_file_parsed, "file_name", "left").join(per_file_loaded, "file_name", "left")
           .fillna(0, ["__parsed", "quarantined", "loaded", "late", "repeats"]))
    return out.select("file_name", "arrived_at", "lines", (F.col("lines") - F.col("__parsed")).alias("skipped"),
                      "quarantined", "loaded", "late", "repeats")


# -- runners over a dataset folder ------------------------------------------

def run_parse_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.parse_sales_lines(tables.store_sales_text(spark, base_dir))


def run_parse_store_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.parse_store_lines(tables.store_text(spark, base_dir))


def _written(rows: DataFrame, label: str) -> DataFrame:
    """The rows as their own table below the shared folder."""
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_quarantine_bad_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(text.quarantine_bad_sales_lines(tables.store_sales_text(spark, base_dir)), "bad_sales_lines")


def run_quarantine_bad_store_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(text.quarantine_bad_store_lines(tables.store_text(spark, base_dir)), "bad_store_lines")


def run_scan_sales_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.scan_sales_positional(tables.store_sales_text(spark, base_dir))


def run_scan_store_positional(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.scan_store_positional(tables.store_text(spark, base_dir))


def run_load_store_sales_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "sales_load")
    return load_store_sales_from_text(tables.store_sales_text(spark, base_dir),
                                      f"{root}/store_sales", f"{root}/quarantine")


def run_dedupe_resent_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    loaded = text.good_sales_rows(tables.store_sales_text(spark, base_dir))
    return dedupe_resent_sales_lines(loaded)


def run_write_sales_partitioned_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    path = fresh_path(spark, "sales_by_month")
    sinks.write_partitioned_by_month(tables.store_sales(spark, base_dir), path)
    return sinks.read_sales_months(spark, path).select(
        "ss_sold_date_sk", "ss_item_sk", "ss_store_sk", "ss_ticket_number", "ss_quantity",
        "ss_net_paid", "ss_net_paid_inc_tax", "sold_month")


def run_delivery_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_quality_by_file(tables.store_sales_text(spark, base_dir))
