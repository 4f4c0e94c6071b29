"""Sketch error bounds against exact answers, and basket mining against brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from starledger.plans import baskets, estimates
from starledger.session import fresh_path
from starledger.sources import tables
from tests.fixtures import sale, sales_rows


@pytest.fixture(scope="module")
def sales(spark, sf_mid):
    return tables.store_sales(spark, sf_mid)


def duck(path: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW store_sales AS SELECT * FROM read_parquet('{path}/store_sales.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_items_within_bounds(sales, sf_mid):
    got = {r[0]: r[1] for r in estimates.approx_distinct_items_per_store(sales, 2451146, 2452268).collect()}
    exact = dict(duck(sf_mid, "SELECT ss_store_sk, COUNT(DISTINCT ss_item_sk) FROM store_sales WHERE "
                              "ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_approx_distinct_customers_within_bounds(sales, sf_mid):
    got = {r[0]: (r[1], r[2]) for r in estimates.approx_distinct_customers_per_day(sales).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(sf_mid, "SELECT ss_sold_date_sk, COUNT(DISTINCT ss_customer_sk), "
                                                      "COUNT(*) FROM store_sales WHERE ss_sold_date_sk IS NOT NULL GROUP BY 1")}
    assert set(got) == set(exact)
    assert all(got[d][1] == exact[d][1] for d in exact)
    assert sum(abs(got[d][0] - e) <= 0.05 * e for d, (e, _) in exact.items()) >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(sales):
    values = estimates.ticket_values(sales).collect()
    by_store = defaultdict(list)
    for r in values:
        by_store[r["ss_store_sk"]].append(float(r["value"]))
    got = {r[0]: r for r in estimates.approx_ticket_value_quantiles_per_store(sales).collect()}
    assert set(got) == set(by_store)
    for store, vals in by_store.items():
        vals.sort()
        n = len(vals)
        assert got[store]["tickets"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            q = got[store][col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "estimate must be one of the values"
            lo, hi = p * n - 0.01 * n, p * n + 0.01 * n
            if math.floor(hi) >= math.ceil(lo):
                assert any(lo - 1e-9 <= r <= hi + 1e-9 for r in ranks)
            else:
                # No integer rank lies in the window (tiny n): the nearest rank is returned.
                assert min(max(math.floor(p * n + 0.5), 1), n) in ranks


def test_heavy_hitters_complete(sales, sf_mid):
    got = {r[0]: r[1] for r in estimates.heavy_hitter_items(sales, 0.001).collect()}
    counts = dict(duck(sf_mid, "SELECT ss_item_sk, COUNT(*) FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY 1"))
    total = sum(counts.values())
    assert {i for i, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[i] >= 0.9 * 0.001 * total and abs(got[i] - counts[i]) <= 0.1 * 0.001 * total for i in got)


def test_sample_is_repeatable_under_any_split_size(spark, sales):
    drawn, usual = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (usual, "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        drawn.append(sorted(map(tuple, estimates.sampled_store_revenue_estimate(sales, 0.05, 11).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert drawn[0] == drawn[1] and drawn[0]


# Made-up baskets for the mining tests: ticket -> items.
BASKETS = {
    1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [1, 2, 4], 4: [2, 3, 4], 5: [1, 2, 3, 4, 5], 6: [5, 6], 7: [5, 6],
    8: [6, 7], 9: [7, 8], 10: [8, 9], 11: [9], 12: [1, 1, 2],
}


@pytest.fixture(scope="module")
def basket_sales(spark):
    rows = [sale(10, 1, "1.00", item=i, qty=1, ticket=t) for t, items in BASKETS.items() for i in items]
    rows.append(sale(10, 1, "1.00", item=None, qty=1, ticket=1))
    rows.append(sale(10, 1, "1.00", item=1, qty=1, ticket=None))
    return sales_rows(spark, rows)


def brute_support(min_support: int):
    sets = [set(v) for v in BASKETS.values()]
    out = {}
    items = sorted(set().union(*sets))
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            s = sum(set(combo) <= b for b in sets)
            if s >= min_support:
                out[combo] = s
                found = True
        if not found:
            break
    return out


def test_frequent_itemsets_brute_force(basket_sales):
    got = {tuple(r["items"]): r["support"] for r in baskets.frequent_itemsets(basket_sales, 2, 1, 20).collect()}
    assert got == brute_support(2)


def test_pairs_and_rules_brute_force(basket_sales):
    want = {k: v for k, v in brute_support(2).items() if len(k) == 2}
    got = {(r[0], r[1]): r[2] for r in baskets.frequent_item_pairs(basket_sales, 2, 1, 20).collect()}
    assert got == want
    sets = [set(v) for v in BASKETS.values()]
    n = len(sets)
    single = Counter(i for b in sets for i in b)
    rules = {(r[0], r[1]): (r[3], r[4]) for r in baskets.item_pair_association_rules(basket_sales, 2, 0.5, 1, 20).collect()}
    expected = {}
    for (a, b), s in want.items():
        for x, y in ((a, b), (b, a)):
            conf = s / single[x]
            if conf >= 0.5:
                expected[(x, y)] = (conf, conf / (single[y] / n))
    assert rules.keys() == expected.keys()
    assert all(math.isclose(rules[k][0], expected[k][0]) and math.isclose(rules[k][1], expected[k][1]) for k in rules)


def test_components_brute_force(basket_sales):
    got = {r[0]: (r[1], r[2]) for r in baskets.item_copurchase_components(basket_sales, 2, 1, 20).collect()}
    # Union-find over the pairs with support >= 2.
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), _ in ((k, v) for k, v in brute_support(2).items() if len(k) == 2):
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_sampled_estimate_within_ten_percent_for_large_stores(spark):
    # Made-up lines: one store with 400,000 lines of varying amounts, one tiny store.
    df = spark.range(0, 400_000).selectExpr(
        "CAST(2451200 AS INT) AS ss_sold_date_sk", "CAST(1 AS BIGINT) AS ss_store_sk",
        "CAST((id % 97) + 0.5 AS DECIMAL(7,2)) AS ss_net_paid")
    path = fresh_path(spark, "sampled_sales")
    df.unionByName(spark.createDataFrame([(2451200, 2, None)], df.schema)).write.parquet(path)
    df = spark.read.parquet(path)
    got = {r[0]: r for r in estimates.sampled_store_revenue_estimate(df, 0.01, 3).collect()}
    exact = float(df.where("ss_store_sk = 1").agg(F.sum("ss_net_paid")).first()[0])
    assert abs(got[1]["est_net"] - exact) <= 0.1 * exact
    assert 2 not in got  # no line with a net paid to sample


def test_components_on_a_long_chain(spark):
    from starledger.plans.baskets import connected_components
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(500, 501)], "a bigint, b bigint")
    got = {r[0]: r[1] for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, n + 1)}, 500: 500, 501: 500}


def test_pairs_with_giant_baskets_brute_force(spark):
    # Made-up baskets: ticket 100 is "giant" for the small threshold below.
    data = {**BASKETS, 100: [1, 2, 3, 4, 5, 6, 7, 8, 9]}
    rows = [sale(10, 1, "1.00", item=i, qty=1, ticket=t) for t, items in data.items() for i in items]
    df = sales_rows(spark, rows)
    sets = [set(v) for v in data.values()]
    for s_min in (2, 3):
        want = {}
        for a, b in itertools.combinations(sorted(set().union(*sets)), 2):
            sup = sum({a, b} <= x for x in sets)
            if sup >= s_min:
                want[(a, b)] = sup
        got = {(r[0], r[1]): r[2] for r in
               baskets.pair_support(baskets.basket_items(df, 1, 20), s_min, giant_items=5).collect()}
        assert got == want


def test_frequent_itemsets_grow_trees_in_partitions_that_follow_the_data(basket_sales, monkeypatch):
    asked, fp_growth = [], baskets.FPGrowth

    def growth(**settings):
        asked.append(settings["numPartitions"])
        return fp_growth(**settings)

    monkeypatch.setattr(baskets, "FPGrowth", growth)
    as_set = lambda df: {(tuple(r["items"]), r["support"]) for r in df.collect()}
    few = as_set(baskets.frequent_itemsets(basket_sales, 2, 1, 20))
    monkeypatch.setattr(baskets, "TREE_NODES", 0.25)
    many = as_set(baskets.frequent_itemsets(basket_sales, 2, 1, 20))
    assert few == many and asked[1] > asked[0]
