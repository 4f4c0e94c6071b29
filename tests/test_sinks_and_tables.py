"""Report files, month-partitioned sales, SQL tables over files, loads and upserts."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starledger.plans import loading, report_jobs, reports
from starledger.session import fresh_path
from starledger.sources import catalog, sinks, tables, text


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_report_file_is_one_tab_separated_file(spark, sf_small):
    out = fresh_path(spark, "report")
    result = report_jobs.bottom_stores_report_job(tables.store_sales_text(spark, sf_small), out)
    parts = [f for f in os.listdir(local(out)) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(local(out), parts[0])) as fh:
        lines = fh.read().splitlines()
    assert [ln.split("\t")[0] for ln in lines] == [r["store"] for r in result.collect()]
    assert all(len(ln.split("\t")[1].split(".")[1]) == 2 for ln in lines if ln.split("\t")[1])
    with pytest.raises(Exception):
        report_jobs.bottom_stores_report_job(tables.store_sales_text(spark, sf_small), out)


def test_month_partitions_and_pruning(spark, sf_small):
    path = fresh_path(spark, "months")
    sales = tables.store_sales(spark, sf_small)
    sinks.write_partitioned_by_month(sales, path)
    folders = sorted(os.listdir(local(path)))
    assert "sold_month=__HIVE_DEFAULT_PARTITION__" in folders
    assert "sold_month=1998-11-01" in folders
    back = sinks.read_sales_months(spark, path)
    assert back.count() == sales.count()
    ranged = sinks.read_sales_months(spark, path, 2451146, 2451175)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sold_month" in plan
    assert ranged.count() == sales.where(F.col("ss_sold_date_sk").between(2451146, 2451175)).count()


def test_register_table_over_files_replaces_and_keeps_files(spark, sf_small):
    path = fresh_path(spark, "store_files")
    tables.store_text(spark, sf_small).select("line").write.text(path)
    name = f"store_ext_{uuid.uuid4().hex[:6]}"
    first = catalog.register_delimited_table(spark, name, path, "store").count()
    second = catalog.register_delimited_table(spark, name, path, "store").count()
    assert first == second == text.parse_store_lines(tables.store_text(spark, sf_small)).count()
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE s_store_sk IS NOT NULL").first()[0] > 0
    catalog.drop_table(spark, name)
    assert os.listdir(local(path))
    catalog.drop_table(spark, name)  # dropping a missing table is not an error


def test_load_is_idempotent(spark, sf_small):
    root = fresh_path(spark, "load")
    lines = tables.store_sales_text(spark, sf_small)
    once = loading.load_store_sales_from_text(lines, f"{root}/t", f"{root}/q").count()
    twice = loading.load_store_sales_from_text(lines, f"{root}/t", f"{root}/q").count()
    assert once == twice == text.good_sales_rows(lines).count()
    # A later delivery adds only its own file.
    extra = lines.limit(5).withColumn("file_name", F.lit("later.dat"))
    grown = loading.load_store_sales_from_text(extra, f"{root}/t", f"{root}/q").count()
    assert grown == once + text.good_sales_rows(extra).count()
    assert spark.read.parquet(f"{root}/q").count() == text.quarantine_bad_sales_lines(lines).count()


def test_load_of_clean_longer_and_half_loaded_deliveries(spark, sf_small):
    lines = tables.store_sales_text(spark, sf_small)
    clean = lines.join(text.good_sales_rows(lines).select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    root = fresh_path(spark, "load")
    want = clean.count()
    # First a part of each file, then all of it, twice; no line is defective.
    assert loading.load_store_sales_from_text(clean.where("line_no <= 20"), f"{root}/t", f"{root}/q").count() < want
    for _ in range(2):
        assert loading.load_store_sales_from_text(clean, f"{root}/t", f"{root}/q").count() == want
    # A load that wrote the typed table only is completed by the next one.
    loading.load_store_sales_from_text(lines, f"{root}/t2", f"{root}/q2")
    loading.load_store_sales_from_text(lines, f"{root}/t2", f"{root}/q3")
    assert spark.read.parquet(f"{root}/q3").count() == text.quarantine_bad_sales_lines(lines).count()
    assert spark.read.parquet(f"{root}/t2").count() == want


def test_registration_replaces_views_and_tables(spark, sf_small):
    name = f"taken_{uuid.uuid4().hex[:6]}"
    location = f"{sf_small}/store_text.parquet"
    want = text.parse_store_lines(tables.store_text(spark, sf_small)).count()
    for statement in (f"CREATE TABLE {name} USING parquet AS SELECT 1 AS x", f"CREATE OR REPLACE VIEW {name} AS SELECT 1 AS x"):
        spark.sql(statement)
        assert catalog.register_delimited_table(spark, name, location, "store", "line").count() == want
        catalog.drop_table(spark, name)


def test_merge_store_changes_is_idempotent(spark, odd_dir):
    root = fresh_path(spark, "stores")
    tables.stores(spark, odd_dir).write.parquet(f"{root}/version=0")
    lines = tables.store_text(spark, odd_dir)
    first = sorted(map(tuple, loading.merge_store_changes_into(spark, root, lines).collect()), key=repr)
    second = sorted(map(tuple, loading.merge_store_changes_into(spark, root, lines).collect()), key=repr)
    assert first == second
    assert loading.current_version(spark, root) == 2
    assert spark.read.parquet(f"{root}/version=0").count() == tables.stores(spark, odd_dir).count()
    incoming = text.good_store_rows(lines).where(F.col("s_store_sk").isNotNull()).select("s_store_sk").distinct()
    assert loading.read_versioned(spark, root).join(incoming, "s_store_sk").groupBy("s_store_sk").count() \
        .where("count > 1").count() == 0


def test_dedupe_keeps_first_delivery(spark, odd_dir):
    loaded = text.good_sales_rows(tables.store_sales_text(spark, odd_dir))
    kept = loading.dedupe_resent_sales_lines(loaded)
    assert kept.count() == loaded.dropDuplicates([c for c in loaded.columns
                                                  if c not in ("file_name", "line_no", "arrived_at")]).count()
    firsts = kept.where(F.col("file_name").contains("resend")).count()
    assert firsts <= loaded.where(F.col("file_name").contains("resend")).count()


def test_report_job_matches_typed_report(spark, sf_small):
    from_text = report_jobs.top_days_report_job(tables.store_sales_text(spark, sf_small),
                                                fresh_path(spark, "days"))
    typed = reports.top_days_by_revenue(text.parse_sales_lines(tables.store_sales_text(spark, sf_small)))
    assert [tuple(r) for r in from_text.collect()] == [tuple(r) for r in typed.collect()]


def test_scan_delimited_files_round_trip(spark, sf_small):
    lines = tables.store_sales_text(spark, sf_small)
    path = fresh_path(spark, "sales_files")
    lines.select("line").write.text(path)
    scanned = text.scan_delimited(spark, path, "store_sales").drop("file_name")
    parsed = text.parse_sales_lines(lines).drop("file_name", "line_no")
    assert scanned.exceptAll(parsed).count() == 0 and parsed.exceptAll(scanned).count() == 0
    stores = text.scan_delimited(spark, fresh_store_files(spark, sf_small), "store")
    assert stores.count() == text.parse_store_lines(tables.store_text(spark, sf_small)).count()


def fresh_store_files(spark, base):
    path = fresh_path(spark, "store_files")
    tables.store_text(spark, base).select("line").write.text(path)
    return path


def test_sql_over_registered_files_matches_the_report(spark, sf_mid):
    path = fresh_path(spark, "sql_sales_files")
    tables.store_sales_text(spark, sf_mid).select("line").write.text(path)
    name = f"sales_files_{uuid.uuid4().hex[:6]}"
    catalog.register_delimited_table(spark, name, path, "store_sales")
    sql = (f"SELECT concat('ss_store_sk_', ss_store_sk) AS store, sum(ss_net_paid) AS net FROM {name} "
           "WHERE ss_sold_date_sk BETWEEN :start AND :end AND ss_store_sk IS NOT NULL "
           "GROUP BY ss_store_sk ORDER BY net ASC NULLS FIRST, ss_store_sk LIMIT :k")
    got = spark.sql(sql, args={"start": 2451146, "end": 2452268, "k": 10}).collect()
    want = reports.bottom_stores_by_revenue(text.parse_sales_lines(tables.store_sales_text(spark, sf_mid)))
    assert [tuple(r) for r in got] == [tuple(r) for r in want.collect()]
    catalog.drop_table(spark, name)
