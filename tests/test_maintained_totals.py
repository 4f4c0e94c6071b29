"""Stored totals against full recounts, and jobs that must not write twice. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starledger.plans.breakdowns import store_revenue_totals
from starledger.plans.revenue_index import store_revenue_in_ranges, write_revenue_index
from starledger.session import fresh_path
from tests.fixtures import sale, sales_rows

LINES = "file_name string, line_no bigint, arrived_at timestamp_ntz, line string"


def raw(day, store, net, item="7"):
    fields = [""] * 23
    fields[0], fields[2], fields[7], fields[10], fields[20] = str(day), item, str(store), "2", net
    return "|".join(fields) + "|"


def test_any_range_equals_the_totals_from_sales(spark):
    rng = random.Random(3)
    rows = [sale(rng.choice([None, *range(100, 160, 3)]), rng.choice([None, 1, 2, 3]), rng.choice([None, "1.10", "20.05"])) for _ in range(300)]
    sales = sales_rows(spark, rows + rows[:20])
    path = fresh_path(spark, "index")
    write_revenue_index(sales, path)
    ranges = [(90, 200), (101, 101), (100, 100), (0, 99), (120, 110), (158, 10_000), (2**31 - 2, 2**31 - 1)]
    ranges += [tuple(sorted(rng.choices(range(95, 165), k=2))) for _ in range(12)]
    index = spark.read.parquet(path)
    got = defaultdict(set)
    for r in store_revenue_in_ranges(index, ranges).collect():
        got[r.first_day, r.last_day].add((r.ss_store_sk, r.net, r.lines))
    for first, last in ranges:
        want = defaultdict(lambda: [None, 0])
        for r in rows + rows[:20]:
            if r["ss_sold_date_sk"] is not None and first <= r["ss_sold_date_sk"] <= last:
                total = want[r["ss_store_sk"]]
                total[1] += 1
                if r["ss_net_paid"]:
                    total[0] = (total[0] or 0) + Decimal(r["ss_net_paid"])
        assert got[first, last] == {(s, *t) for s, t in want.items()}
        assert got[first, last] == {tuple(r) for r in store_revenue_totals(sales, first, last).collect()}
    assert store_revenue_in_ranges(index, []).count() == 0


def recount(sales, lines):
    """Month totals by hand: equal rows of all deliveries once, the history as it is."""
    out = defaultdict(lambda: [Decimal(0), 0, None])
    first = {}
    for _, _, arrived, line in lines:
        first[line] = min(first.get(line, arrived), arrived)
    rows = [(r["ss_sold_date_sk"], r["ss_store_sk"], r["ss_net_paid"], None) for r in sales]
    rows += [(int(f[0]), int(f[7]), f[20], arrived) for line, arrived in first.items() for f in [line.split("|")]]
    for day, store, net, arrived in rows:
        total = out[store, (dt.date(1970, 1, 1) + dt.timedelta(day - 2440588)).replace(day=1)]
        total[0] += Decimal(net)
        total[1] += 1
        total[2] = max((x for x in (total[2], arrived) if x), default=None)
    return {k: tuple(v) for k, v in out.items()}
