"""Dormant customers, cohorts, the report cube and month-end closing on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from starledger.plans.loyalty import PERSONAL, anonymise_dormant_customers, closed_store_customer_moves, customer_cohort_retention
from starledger.plans.overview import sales_report_cube, store_revenue_change_drivers
from starledger.session import fresh_path
from tests.fixtures import sale, sales_rows, store_rows

DAY = 2451545  # 2000-01-01


def test_dormant_customers_lose_their_keys_once(spark):
    rows = [
        sale(DAY, 1, "1.00", ticket=1, customer=7, ss_addr_sk=70), sale(None, 1, "2.00", ticket=2, customer=8),
        sale(DAY + 2000, 1, "3.00", ticket=3, customer=9, ss_addr_sk=90), sale(DAY, 1, "3.00", ticket=4, customer=9),
        sale(DAY, 1, "1.00", ticket=1, ss_addr_sk=70), sale(DAY, 1, "1.00", ticket=4, ss_addr_sk=90),
        sale(DAY, 1, "1.00", ticket=5, customer=7), sale(DAY, 1, "1.00", ticket=5, customer=9), sale(DAY, 1, "1.00", ticket=5, ss_addr_sk=5),
        *[sale(DAY, 1, "1.00", ss_addr_sk=6)] * 2,
    ]
    sales = sales_rows(spark, rows)
    once = anonymise_dormant_customers(sales, fresh_path(spark, "once"))
    got = sorted((r.ss_ticket_number or 0, r.ss_customer_sk or 0, r.ss_addr_sk or 0, r.cleared) for r in once.collect())
    assert got == sorted([(1, 0, 0, True), (2, 0, 0, True), (3, 9, 90, False), (4, 9, 0, False), (1, 0, 0, True), (4, 0, 90, False),
                          (5, 0, 0, True), (5, 9, 0, False), (5, 0, 5, False), (0, 0, 6, False), (0, 0, 6, False)])
    again = anonymise_dormant_customers(once.drop("cleared"), fresh_path(spark, "again"))
    assert again.drop("cleared").exceptAll(once.drop("cleared")).count() == 0 and again.count() == len(rows)
    undated = anonymise_dormant_customers(sales.withColumn("ss_sold_date_sk", F.lit(None).cast("int")), fresh_path(spark, "undated"))
    assert undated.where("cleared").count() == 0 and undated.select(*PERSONAL).exceptAll(sales.select(*PERSONAL)).count() == 0
    assert anonymise_dormant_customers(sales.limit(0), fresh_path(spark, "none")).count() == 0


def test_cohorts_count_who_is_yet_to_return(spark):
    rows = [sale(DAY, 1, "1.00", customer=1), sale(DAY + 70, 1, "2.00", customer=1), sale(DAY + 1, 1, None, customer=2),
            sale(DAY + 40, 1, "4.00", customer=3), sale(DAY + 40, 1, None, customer=2), sale(DAY, 1, "9.00"), sale(9_999_999, 1, "9.00", customer=1)]
    got = {(r.cohort, r.months_since): tuple(r)[2:] for r in customer_cohort_retention(sales_rows(spark, rows)).collect()}
    first, second = date(2000, 1, 1), date(2000, 2, 1)
    assert got == {(first, 0): (2, 2, 2, 1.0, Decimal("1.00")), (first, 1): (2, 1, 2, 0.5, None), (first, 2): (2, 1, 1, 0.5, Decimal("2.00")),
                   (second, 0): (1, 1, 1, 1.0, Decimal("4.00"))}


def test_customers_move_on_when_a_store_closes(spark):
    stores = store_rows(spark, [{"s_store_sk": 1, "s_store_id": "A", "s_closed_date_sk": DAY}, {"s_store_sk": 2, "s_store_id": "A"},
                                {"s_store_sk": 3, "s_store_id": "B"}, {"s_store_sk": 4, "s_store_id": "C", "s_closed_date_sk": DAY}])
    rows = [sale(DAY - 364, 2, "1.00", customer=1), sale(DAY - 365, 1, "1.00", customer=2), sale(DAY + 365, 3, "5.00", customer=1),
            sale(DAY + 366, 3, "5.00", customer=1), sale(DAY + 1, 3, "7.00", customer=2), sale(DAY, 1, None, customer=3), sale(DAY, 3, None, customer=3)]
    got = {tuple(r) for r in closed_store_customer_moves(sales_rows(spark, rows), stores).collect()}
    assert got == {("A", "A", 2, 0, Decimal("1.00"), Decimal("0.00")), ("A", "B", 1, 1, Decimal("0.00"), Decimal("5.00"))}


def test_cube_counts_a_sale_once_per_place(spark):
    # One key stands for two stores of one state; another has no store row.
    stores = store_rows(spark, [{"s_store_sk": 1, "s_store_id": "A", "s_state": "TN"}, {"s_store_sk": 1, "s_store_id": "B", "s_state": "TN"}])
    rows = [sale(DAY, 1, "1.00", ticket=1, customer=5), sale(DAY + 40, 1, "2.00", ticket=2, customer=5), sale(DAY + 400, 9, None, ticket=2)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_report_cube(sales_rows(spark, rows), stores).collect()}
    assert got["all", None, "all", None] == (Decimal("3.00"), 3, 2, 1)
    assert got["all", None, "year", date(2001, 1, 1)] == (None, 1, 1, 0)
    assert got["state", "TN", "all", None] == got["store", "B", "year", date(2000, 1, 1)] == (Decimal("3.00"), 2, 2, 1)
    assert len(got) == 6 + 3 * 4


def test_drivers_add_up_to_the_change(spark):
    stores = store_rows(spark, [{"s_store_sk": 1, "s_store_id": "A"}, {"s_store_sk": 2, "s_store_id": "A"}])
    rows = [sale(DAY - 1, 1, "10.00", item=1, qty=5), sale(DAY, 2, "24.00", item=1, qty=8), sale(DAY, 1, "3.00", item=2, qty=1),
            sale(DAY - 1, 1, "4.00", item=3, qty=1), sale(DAY - 1, 1, "9.00", item=4, qty=0), sale(DAY, 1, "9.50", item=4, qty=2), sale(DAY, 1, "1.00", item=1)]
    (got,) = store_revenue_change_drivers(sales_rows(spark, rows), stores).collect()
    assert tuple(got) == ("A", Decimal("23.00"), Decimal("36.50"), Decimal("12.50"), Decimal("-13.00"), 6.0, 8.0)
