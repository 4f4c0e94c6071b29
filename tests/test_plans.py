"""Physical plan shapes: pushed filters, pruned columns, no Python in the hot path,
bounded top-k, broadcast of the small store side, per-task window limits."""

from __future__ import annotations

import pytest

from starledger.plans import baskets, breakdowns, customers, reports
from starledger.sources import tables, text


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark, sf_small):
    return tables.store_sales(spark, sf_small)


def test_bottom_stores_plan(sales):
    plan = plan_of(reports.bottom_stores_by_revenue(sales))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(ss_sold_date_sk), GreaterThanOrEqual(ss_sold_date_sk,2451146)" in plan
    assert "ReadSchema: struct<ss_sold_date_sk:int,ss_store_sk:bigint,ss_net_paid:decimal(7,2)>" in plan
    assert "partial_sum" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_join_broadcasts_store_side(spark, sales, sf_small):
    plan = plan_of(reports.top_stores_with_floor_lookup(sales, tables.stores(spark, sf_small)))
    assert "BroadcastHashJoin" in plan


def test_keep_unsold_uses_sort_merge_join(spark, sales, sf_small):
    plan = plan_of(reports.top_stores_keep_unsold(sales, tables.stores(spark, sf_small)))
    assert "SortMergeJoin" in plan


def test_window_limits_apply_before_the_shuffle(sales):
    plan = plan_of(customers.top_customers_per_store(sales))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = plan_of(breakdowns.bottom_items_per_store(sales))
    assert "WindowGroupLimit" in plan


def test_line_typing_runs_in_the_jvm(spark, sf_small):
    lines = tables.store_sales_text(spark, sf_small)
    plan = plan_of(reports.bottom_stores_by_revenue(text.scan_sales_positional(lines)))
    assert "Python" not in plan and "TakeOrderedAndProject" in plan
    plan = plan_of(text.good_sales_rows(lines))
    assert "Python" not in plan


def test_a_date_filter_splits_each_line_once(spark, sf_small):
    lines = tables.store_sales_text(spark, sf_small)
    report = reports.bottom_stores_by_revenue(text.scan_sales_positional(lines))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_least_sold_items_scans_once(sales):
    plan = plan_of(reports.least_sold_items_in_top_stores(sales))
    assert "ReusedExchange" in plan


def test_full_ranking_is_range_partitioned(spark, sales):
    ranked = breakdowns.item_rank_within_store(sales)
    ranked.collect()
    # The numbering reads a checkpoint written after a range split on (store, units, item, row hash).
    lineage = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in lineage or "BroadcastExchange" in lineage
    assert "Window [row_number()" not in lineage


@pytest.mark.parametrize("mined", [baskets.frequent_item_pairs, baskets.item_pair_association_rules])
def test_mining_reads_stored_baskets(sales, mined):
    assert "FileScan" not in plan_of(mined(sales))
