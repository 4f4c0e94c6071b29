"""Stock-outs, promotions, slow items, affinities and repairs on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from starledger.plans.affinity import store_basket_affinity_by_state
from starledger.plans.assortment import likely_stockouts_per_store, promotion_unit_uplift, slow_items_across_stores
from starledger.plans.repair import repair_sales_from_ticket_lines
from starledger.plans.report_versions import compare_top_store_report_versions
from starledger.session import fresh_path
from tests.fixtures import sale, sales_rows, store_rows

DAY = 2451200


def test_stockout_spans_store_versions(spark):
    stores = store_rows(spark, [{"s_store_sk": 1, "s_store_id": "A"}, {"s_store_sk": 2, "s_store_id": "A"}, {"s_store_sk": 2, "s_store_id": "A"}, {"s_store_sk": 3}])
    days = [*range(0, 20, 2), 60, 62]
    rows = [sale(DAY + d, 1 if d < 10 else 2, "1.00", item=5) for d in days for _ in range(2)]
    rows += [sale(DAY + d, 1, "1.00", item=6) for d in (0, 1, 90)] + [sale(DAY + d, 3, "1.00", item=5) for d in days]
    got = [tuple(r) for r in likely_stockouts_per_store(sales_rows(spark, rows), stores).collect()]
    assert got == [("A", 5, DAY + 18, DAY + 60, 42, 62 / 11)]


def test_uplift_leaves_out_the_promotion_itself(spark):
    rows = [(1, 10, 4), (1, 10, 6), (1, 20, 1), (1, 30, 3), (2, 10, 9), (3, 20, None), (3, None, 5), (3, 20, 2)]
    sales = sales_rows(spark, [sale(DAY, 1, "1.00", item=i, qty=q, ss_promo_sk=p, ss_net_profit="1.50" if p == 10 else None) for i, p, q in rows])
    got = {r.ss_promo_sk: tuple(r)[1:] for r in promotion_unit_uplift(sales).collect()}
    assert got == {10: (2, 10, 4.0, 2.5, Decimal("3.00")), 20: (1, 1, pytest.approx(13 / 3), pytest.approx(3 / 13), None),
                   30: (1, 3, pytest.approx(11 / 3), pytest.approx(9 / 11), None)}


def test_slow_items_read_back_from_the_written_lists(spark):
    rows = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 9), (2, 2, 1), (2, 3, 1), (None, 4, 1)]
    path = fresh_path(spark, "lists")
    got = slow_items_across_stores(sales_rows(spark, [sale(DAY, s, "1.00", item=i, qty=q) for s, i, q in rows]), path, m=2).collect()
    assert {tuple(r) for r in got} == {(1, 1, 2, 0.5, 1, 1), (2, 2, 2, 1.0, 3, 1), (3, 1, 2, 0.5, 1, 2)}
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1, 1, 1, 1), (1, 2, 2, 2), (2, 2, 1, 1), (2, 3, 1, 2)}


def test_affinity_matches_counting_every_pair(spark):
    rng = random.Random(8)
    states = {1: "TX", 2: "TX", 3: "ON", 4: None}
    stores = store_rows(spark, [{"s_store_sk": k, "s_state": s} for k, s in [*states.items(), (1, "TX")]])
    lines = [(rng.randint(1, 60), rng.choice([1, 2, 3, 4, 5, None]), rng.choice([None, *range(9)])) for _ in range(400)]
    local, overall = defaultdict(set), defaultdict(set)
    for ticket, store, item in lines:
        if item is not None:
            overall[ticket].add(item)
            if states.get(store):
                local[states[store], ticket].add(item)
    baskets, pairs = Counter(s for s, _ in local), Counter((s, *p) for (s, _), items in local.items() for p in combinations(sorted(items), 2))
    everywhere = Counter(p for items in overall.values() for p in combinations(sorted(items), 2))
    want = {(s, a, b, n, baskets[s], n / baskets[s], everywhere[a, b] / len(overall)) for (s, a, b), n in pairs.items() if n >= 2 and 10 * n >= baskets[s]}
    sales = sales_rows(spark, [sale(DAY, s, "1.00", item=i, ticket=t) for t, s, i in lines])
    got = {tuple(r) for r in store_basket_affinity_by_state(sales, stores, one_in=10).collect()}
    assert got == want and len(want) < len(pairs)


def test_repair_fills_only_what_is_certain_and_only_once(spark):
    rows = [
        sale(DAY, 1, None, ticket=1, customer=5, ss_ext_sales_price="9.00", ss_coupon_amt="1.00", ss_ext_tax="0.50"),
        sale(None, None, "2.00", ticket=1, customer=None, tax="2.10"),
        sale(DAY, 2, "3.00", ticket=2, tax="3.00"), sale(DAY, 3, "3.00", ticket=2, tax="3.00"), sale(DAY, None, "3.00", ticket=2, tax="3.00"),
        sale(None, None, None, ticket=None, tax="4.00", ss_ext_tax="1.00"),
        sale(None, 1, None, ticket=None, ss_ext_sales_price="99999.99", ss_coupon_amt="-1.00", tax="4.00", ss_ext_tax="1.00"),
    ]
    once = repair_sales_from_ticket_lines(sales_rows(spark, rows))
    got = Counter((r.ss_sold_date_sk, r.ss_store_sk, r.ss_customer_sk, str(r.ss_net_paid), str(r.ss_net_paid_inc_tax), r.filled) for r in once.collect())
    assert got == Counter([(DAY, 1, 5, "8.00", "8.50", 2), (DAY, 1, 5, "2.00", "2.10", 3), (DAY, 2, None, "3.00", "3.00", 0), (DAY, 3, None, "3.00", "3.00", 0),
                           (DAY, None, None, "3.00", "3.00", 0), (None, None, None, "3.00", "4.00", 1), (None, 1, None, "None", "4.00", 0)])
    assert {r.filled for r in repair_sales_from_ticket_lines(once).collect()} == {0}


def test_lines_without_a_ticket_are_not_shuffled(spark):
    sales = sales_rows(spark, [sale(None, 1, "1.00") for _ in range(50)])
    plan = repair_sales_from_ticket_lines(sales)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.split("Join Inner")[1]
    assert "isnotnull(ss_ticket_number" in joined


def test_report_versions_disagree_on_copies_and_unsold_stores(spark):
    stores = store_rows(spark, [{"s_store_sk": k, "s_floor_space": f} for k, f in ((1, 10), (2, 20), (2, 25), (3, 30), (4, None))])
    sales = sales_rows(spark, [sale(DAY, 1, "5.00"), sale(DAY, 2, "7.00"), sale(DAY, 4, "1.00"), sale(DAY, 4, None), sale(DAY, None, "9.00")])
    got = {tuple(r) for r in compare_top_store_report_versions(sales, stores).collect()}
    five, seven, one, zero = (Decimal(f"{x}.00") for x in (5, 7, 1, 0))
    assert got == {(1, 10, five, five, five, 3, 2, 2, True), (2, 25, seven, seven, seven, 1, 1, 1, True), (2, 20, seven, None, None, 2, None, None, False),
                   (3, 30, None, None, zero, None, None, 3, False), (4, None, one, None, None, 4, None, None, False)}
