"""Report semantics on hand-built rows: NULL groups, ties, limits, ranges and joins."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starledger.plans import reports
from tests.fixtures import sale, sales_rows, store_rows

D = Decimal


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sales(spark):
    return sales_rows(spark, [
        sale(10, 1, "5.00"), sale(10, 1, "5.00"),          # repeated row counts twice
        sale(11, 9, "10.00"), sale(12, 10, "10.00"),       # tie: 9 before 10 numerically
        sale(12, 2, None), sale(13, 2, None),              # all-NULL net: NULL total leads
        sale(12, None, "1.00"),                            # NULL store is ignored
        sale(None, 3, "1.00"),                             # NULL date drops
        sale(99, 4, "1.00"),                               # outside the range
    ])


def test_bottom_stores_nulls_ties_and_repeats(sales):
    got = rows(reports.bottom_stores_by_revenue(sales, k=10, start=10, end=20))
    assert got == [("ss_store_sk_2", None), ("ss_store_sk_1", D("10.00")),
                   ("ss_store_sk_9", D("10.00")), ("ss_store_sk_10", D("10.00"))]


def test_bottom_stores_limits_and_ranges(sales):
    assert rows(reports.bottom_stores_by_revenue(sales, k=0, start=10, end=20)) == []
    assert rows(reports.bottom_stores_by_revenue(sales, k=5, start=20, end=10)) == []
    assert len(rows(reports.bottom_stores_by_revenue(sales, k=2, start=10, end=20))) == 2
    with pytest.raises(ValueError):
        reports.bottom_stores_by_revenue(sales, k=-1, start=10, end=20)


def test_complete_rows_variant_drops_incomplete(sales):
    got = rows(reports.bottom_stores_by_revenue_complete_rows(sales, k=10, start=10, end=20))
    assert ("ss_store_sk_2", None) not in got
    assert got[0] == ("ss_store_sk_1", D("10.00"))


def test_least_sold_items_null_store_takes_a_slot(spark):
    sales = sales_rows(spark, [
        sale(10, None, "1", item=1, qty=100),              # NULL store sells the most
        sale(10, 7, "1", item=5, qty=10), sale(10, 7, "1", item=6, qty=10),
        sale(10, 7, "1", item=None, qty=3), sale(10, 7, "1", item=8, qty=None),
        sale(10, 8, "1", item=1, qty=5),
    ])
    got = rows(reports.least_sold_items_in_top_stores(sales, m=3, n=2, start=1, end=20))
    # Store 7 is the only non-NULL store among the top two; NULL units and NULL items sort first.
    assert got == [("ss_store_sk_7", "ss_item_sk_8", None), ("ss_store_sk_7", None, 3),
                   ("ss_store_sk_7", "ss_item_sk_5", 10)]
    assert rows(reports.least_sold_items_in_top_stores(sales, m=0, n=2, start=1, end=20)) == []
    complete = rows(reports.least_sold_items_in_top_stores_complete_rows(sales, m=3, n=2, start=1, end=20))
    assert complete == [("ss_store_sk_7", "ss_item_sk_5", 10), ("ss_store_sk_7", "ss_item_sk_6", 10),
                        ("ss_store_sk_8", "ss_item_sk_1", 5)]


def test_top_days_null_last_and_store_agnostic(spark):
    sales = sales_rows(spark, [
        sale(5, None, None, tax="3.00"), sale(6, 1, None, tax=None), sale(7, 2, None, tax="3.00"),
        sale(8, 2, None, tax="9.99"),
    ])
    got = rows(reports.top_days_by_revenue(sales, k=10, start=5, end=8))
    assert got == [("ss_sold_date_sk_8", D("9.99")), ("ss_sold_date_sk_5", D("3.00")),
                   ("ss_sold_date_sk_7", D("3.00")), ("ss_sold_date_sk_6", None)]
    assert len(rows(reports.top_days_by_revenue(sales, k=1, start=6, end=6))) == 1


def test_floor_space_join_fans_out_and_keeps_null_floor(spark):
    sales = sales_rows(spark, [sale(10, 1, "4.00"), sale(10, 2, "3.00"), sale(10, 3, "2.00"), sale(10, 99, "50")])
    stores = store_rows(spark, [
        {"s_store_sk": 1, "s_floor_space": 100}, {"s_store_sk": 1, "s_floor_space": 100},   # identical copies
        {"s_store_sk": 2, "s_floor_space": 300}, {"s_store_sk": 2, "s_floor_space": 200},   # stale copy
        {"s_store_sk": 3, "s_floor_space": None},
    ])
    got = rows(reports.top_stores_with_floor_space(sales, stores, k=10, start=1, end=20))
    assert got == [(1, 100, D("8.00")), (2, 300, D("3.00")), (2, 200, D("3.00")), (3, None, D("2.00"))]


def test_floor_lookup_and_keep_unsold(spark):
    sales = sales_rows(spark, [sale(10, 1, "4.00"), sale(10, 2, "4.00"), sale(10, 2, None), sale(None, 2, "7"),
                               sale(10, 99, "50")])
    stores = store_rows(spark, [
        {"s_store_sk": 1, "s_floor_space": 100}, {"s_store_sk": 2, "s_floor_space": 300},
        {"s_store_sk": 2, "s_floor_space": 200}, {"s_store_sk": 3, "s_floor_space": 50},
        {"s_store_sk": 4, "s_floor_space": None},
    ])
    lookup = rows(reports.top_stores_with_floor_lookup(sales, stores, k=10, start=1, end=20))
    assert lookup == [(2, 300, D("4.00")), (1, 100, D("4.00"))]
    unsold = rows(reports.top_stores_keep_unsold(sales, stores, k=10, start=1, end=20))
    assert unsold == [(2, D("4.00"), 300), (1, D("4.00"), 100), (3, D("0.00"), 50)]
    reversed_range = rows(reports.top_stores_keep_unsold(sales, stores, k=10, start=20, end=1))
    assert reversed_range == [(2, D("0.00"), 300), (1, D("0.00"), 100), (3, D("0.00"), 50)]


def test_both_forms_of_least_sold_items_agree(spark, odd_dir):
    from starledger.sources import tables
    sales = tables.store_sales(spark, odd_dir)
    for m, n in ((3, 2), (1, 5), (4, 1)):
        a = rows(reports.least_sold_items_in_top_stores(sales, m, n, 2451146, 2452268))
        b = rows(reports.least_sold_items_in_top_stores_by_lists(sales, m, n, 2451146, 2452268))
        assert a == b


def test_both_forms_agree_with_null_groups(spark):
    sales = sales_rows(spark, [
        sale(10, None, "1", item=1, qty=100), sale(10, 7, "1", item=5, qty=10), sale(10, 7, "1", item=6, qty=10),
        sale(10, 7, "1", item=None, qty=3), sale(10, 7, "1", item=8, qty=None), sale(10, 8, "1", item=1, qty=5),
    ])
    for m, n in ((3, 2), (2, 3), (5, 1)):
        assert rows(reports.least_sold_items_in_top_stores(sales, m, n, 1, 20)) == \
            rows(reports.least_sold_items_in_top_stores_by_lists(sales, m, n, 1, 20))


def test_nulls_option(spark):
    sales = sales_rows(spark, [sale(10, 1, None), sale(10, 2, "3.00"), sale(10, None, "1.00", tax=None),
                               sale(11, 3, "1.00", tax=None), sale(12, 3, "1.00", tax="2.00")])
    assert rows(reports.bottom_stores_by_revenue(sales, 5, 1, 20, nulls="drop")) == \
        rows(reports.bottom_stores_by_revenue_complete_rows(sales, 5, 1, 20))
    assert ("ss_sold_date_sk_11", None) not in rows(reports.top_days_by_revenue(sales, 5, 1, 20, nulls="drop"))
    with pytest.raises(ValueError):
        reports.top_days_by_revenue(sales, 5, 1, 20, nulls="sometimes")


def test_three_store_joins_agree_on_clean_data(spark):
    # Made-up clean rows: every store sold, one floor per key, no NULLs.
    sales = sales_rows(spark, [sale(10, s, f"{s * 3 % 7}.00") for s in range(1, 8) for _ in range(s)])
    stores = store_rows(spark, [{"s_store_sk": s, "s_floor_space": 1000 + s} for s in range(1, 8)])
    r4 = rows(reports.top_stores_with_floor_space(sales, stores, 5, 1, 20))
    r5 = rows(reports.top_stores_with_floor_lookup(sales, stores, 5, 1, 20))
    r6 = [(s, f, n) for s, n, f in rows(reports.top_stores_keep_unsold(sales, stores, 5, 1, 20))]
    assert r4 == r5 == r6
