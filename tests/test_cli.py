"""The command line runs report jobs over delivered files."""

from __future__ import annotations

from starledger import cli
from starledger.plans import reports
from starledger.session import fresh_path
from starledger.sources import tables, text


def delivered(spark, lines, label):
    path = fresh_path(spark, label)
    lines.select("line").write.text(path)
    return path


def test_cli_reports_match_the_library(spark, sf_small):
    sales = delivered(spark, tables.store_sales_text(spark, sf_small), "cli_sales")
    stores = delivered(spark, tables.store_text(spark, sf_small), "cli_stores")
    got = cli.run(["bottom-stores", "--k", "5", "--start", "2450815", "--end", "2452640",
                   "--sales", sales, "--out", fresh_path(spark, "cli_out")])
    want = reports.bottom_stores_by_revenue(text.parse_sales_lines(tables.store_sales_text(spark, sf_small)), 5,
                                           2450815, 2452640)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    assert got.count() == 5
    got = cli.run(["least-sold-items", "--m", "3", "--n", "2", "--start", "2450815", "--end", "2452640",
                   "--sales", sales, "--out", fresh_path(spark, "cli_out")])
    want = reports.least_sold_items_in_top_stores(text.parse_sales_lines(tables.store_sales_text(spark, sf_small)),
                                                  3, 2, 2450815, 2452640)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()] and got.count() > 0
    got = cli.run(["top-stores-keep-unsold", "--k", "10", "--start", "2450815", "--end", "2452640",
                   "--sales", sales, "--stores", stores, "--out", fresh_path(spark, "cli_out")])
    assert got.columns == ["ss_store_sk", "net", "s_floor_space"] and got.count() == 10
