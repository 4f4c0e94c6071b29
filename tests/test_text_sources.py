"""Typing, quarantine and positional scans of raw delimited lines.

The lines below are made up for the test: one per dirty case the files may
carry (CR endings, missing trailing pipe, headers, blanks, bad numbers).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starledger.schema import SALES_NAMES, SALES_TEXT_SCHEMA, STORE_TEXT_SCHEMA
from starledger.sources import text

GOOD = "2450880|38324|10789|613|1347635|959|217|28|249|50000000001|91|42.52|89.47|58.72|2798.25|5343.52|3869.32|8141.77|0.00|0.00|5343.52|5343.52|1474.20"
HEADER = "|".join(SALES_NAMES)


def fields(line: str) -> list[str]:
    return line.split("|")


def with_field(i: int, value: str) -> str:
    f = fields(GOOD)
    f[i - 1] = value
    return "|".join(f)


SALES_LINES = [
    (1, GOOD + "|"),                         # trailing pipe
    (2, GOOD),                               # no trailing pipe
    (3, GOOD + "|\r"),                       # CR ending
    (4, HEADER + "|"),                       # header: skipped
    (5, ""), (6, "   "), (7, "\r"),          # blank lines: skipped
    (8, with_field(21, "1,204.50") + "|"),   # comma in money
    (9, with_field(22, "12.3O") + "|"),      # letter O
    (10, with_field(11, " 42") + "|"),       # padded integer: valid
    (11, with_field(21, "NaN") + "|"),
    (12, with_field(1, "N/A") + "|"),
    (13, with_field(21, "123456.78") + "|"),  # beyond decimal(7,2)
    (14, with_field(1, "\\N") + "|"),        # NULL marker: valid NULL
    (15, GOOD + "|extra|7|"),                # extra fields
    (16, "2450880|38324|10789"),             # cut short
    (17, with_field(11, "2147483648") + "|"),  # beyond int
    (18, with_field(3, "0x1F") + "|"),
    (19, with_field(21, " 12.00") + "|"),  # non-breaking space is not a space
    (20, with_field(21, "6.5e3") + "|"),
]


@pytest.fixture(scope="module")
def sales_lines(spark):
    arrived = dt.datetime(1998, 3, 8, 2, 0, 0)
    return spark.createDataFrame([("f1.dat", n, arrived, line) for n, line in SALES_LINES], SALES_TEXT_SCHEMA)


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_parse_skips_blanks_and_headers_and_types_fields(sales_lines):
    parsed = by_line(text.parse_sales_lines(sales_lines))
    assert sorted(parsed) == [1, 2, 3] + list(range(8, 21))
    for n in (1, 2, 3):
        assert parsed[n]["ss_net_paid"] == Decimal("5343.52")
        assert parsed[n]["ss_ticket_number"] == 50000000001
    assert parsed[8]["ss_net_paid"] is None
    assert parsed[9]["ss_net_paid_inc_tax"] is None
    assert parsed[10]["ss_quantity"] == 42
    assert parsed[11]["ss_net_paid"] is None and parsed[12]["ss_sold_date_sk"] is None
    assert parsed[13]["ss_net_paid"] is None and parsed[14]["ss_sold_date_sk"] is None
    assert parsed[15]["ss_net_profit"] == Decimal("1474.20")
    assert parsed[16]["ss_item_sk"] == 10789 and parsed[16]["ss_store_sk"] is None
    assert parsed[17]["ss_quantity"] is None and parsed[18]["ss_item_sk"] is None
    assert parsed[19]["ss_net_paid"] is None and parsed[20]["ss_net_paid"] is None


def test_quarantine_reasons(sales_lines):
    bad = {r["line_no"]: r["reason"] for r in text.quarantine_bad_sales_lines(sales_lines).collect()}
    assert bad == {
        8: "bad_value:ss_net_paid", 9: "bad_value:ss_net_paid_inc_tax", 11: "bad_value:ss_net_paid",
        12: "bad_value:ss_sold_date_sk", 13: "bad_value:ss_net_paid", 15: "field_count", 16: "field_count",
        17: "bad_value:ss_quantity", 18: "bad_value:ss_item_sk", 19: "bad_value:ss_net_paid",
        20: "bad_value:ss_net_paid",
    }
    good = {r["line_no"] for r in text.good_sales_rows(sales_lines).collect()}
    assert good == {1, 2, 3, 10, 14}


def test_positional_scan_ignores_other_fields(sales_lines):
    scanned = by_line(text.scan_sales_positional(sales_lines))
    assert scanned[15]["ss_net_paid"] == Decimal("5343.52")
    assert scanned[16]["ss_net_paid"] is None and scanned[16]["ss_item_sk"] == 10789
    assert scanned[12]["ss_store_sk"] == 28 and scanned[12]["ss_sold_date_sk"] is None


STORE_GOOD = ("1|AAAAAAAABAAAAAAA|1995-10-28|2000-10-10|\\N|quin|249|6761455|8AM-8AM   |Ne Rendin|8|Unknown|desc|"
              "Ka Rendin|1|Unknown|1|Unknown|861|Tor Saren|Circle   |Suite 130 |Halfen Falls|Peul County|KY|32369|"
              "United States|-5.00|0.01|")


def store_with(i: int, value: str) -> str:
    f = STORE_GOOD.rstrip("|").split("|")
    f[i - 1] = value
    return "|".join(f) + "|"


STORE_LINES = [
    (1, STORE_GOOD),
    (2, store_with(6, '"goka" outlet')),     # quotes are ordinary text
    (3, store_with(8, "n/a")), (4, store_with(8, "7,250,000")), (5, store_with(8, "6.5e6")),
    (6, store_with(3, "2001-02-30")),          # invalid date
    (7, store_with(6, " ulul  ")),             # padding kept
    (8, ""),                                   # blank
    (9, "1|AAAAAAAABAAAAAAA|1995-10-28|2000-10-10|\\N|"),   # cut after five fields
    (10, STORE_GOOD),                          # repeated line
]


@pytest.fixture(scope="module")
def store_lines(spark):
    return spark.createDataFrame([("s.dat", n, line) for n, line in STORE_LINES], STORE_TEXT_SCHEMA)


def test_parse_store_lines(store_lines):
    parsed = by_line(text.parse_store_lines(store_lines))
    assert sorted(parsed) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert parsed[1]["s_floor_space"] == 6761455 and parsed[1]["s_closed_date_sk"] is None
    assert parsed[1]["s_hours"] == "8AM-8AM   " and parsed[1]["s_gmt_offset"] == Decimal("-5.00")
    assert parsed[2]["s_store_name"] == '"goka" outlet'
    assert all(parsed[n]["s_floor_space"] is None for n in (3, 4, 5))
    assert parsed[6]["s_rec_start_date"] is None
    assert parsed[7]["s_store_name"] == " ulul  "
    assert parsed[9]["s_store_name"] is None and parsed[9]["s_rec_end_date"] == dt.date(2000, 10, 10)


def test_quarantine_store_lines(store_lines):
    bad = {r["line_no"]: r["reason"] for r in text.quarantine_bad_store_lines(store_lines).collect()}
    assert bad == {3: "bad_value:s_floor_space", 4: "bad_value:s_floor_space", 5: "bad_value:s_floor_space",
                   6: "bad_value:s_rec_start_date", 9: "field_count"}


def test_store_positional_scan(store_lines):
    scanned = by_line(text.scan_store_positional(store_lines))
    assert scanned[9]["s_store_sk"] == 1 and scanned[9]["s_floor_space"] is None
    assert scanned[1]["s_floor_space"] == 6761455 and len(scanned) == 9


def test_number_followed_by_a_carriage_return_is_no_number(spark):
    # A made-up line whose last money field but one ends in a carriage return.
    fields = ["2450880", *["1"] * 10, *["1.00"] * 10, "5.25\r", "1.00"]
    lines = spark.createDataFrame([("f", 1, "|".join(fields) + "|")], "file_name string, line_no bigint, line string")
    assert text.parse_sales_lines(lines).first().ss_net_paid_inc_tax is None
    assert [r.reason for r in text.quarantine_bad_sales_lines(lines).collect()] == ["bad_value:ss_net_paid_inc_tax"]
