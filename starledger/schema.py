"""Fixed schemas of the sales fact table and the store dimension.

Schemas are applied on read, never inferred. Column order is the order of the
fields in the delivered pipe-delimited files.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(7, 2)
RATE = T.DecimalType(5, 2)

# store_sales columns in file order, with their types.
SALES_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ss_sold_date_sk", T.IntegerType()),
    ("ss_sold_time_sk", T.IntegerType()),
    ("ss_item_sk", T.LongType()),
    ("ss_customer_sk", T.LongType()),
    ("ss_cdemo_sk", T.LongType()),
    ("ss_hdemo_sk", T.LongType()),
    ("ss_addr_sk", T.LongType()),
    ("ss_store_sk", T.LongType()),
    ("ss_promo_sk", T.LongType()),
    ("ss_ticket_number", T.LongType()),
    ("ss_quantity", T.IntegerType()),
    ("ss_wholesale_cost", MONEY),
    ("ss_list_price", MONEY),
    ("ss_sales_price", MONEY),
    ("ss_ext_discount_amt", MONEY),
    ("ss_ext_sales_price", MONEY),
    ("ss_ext_wholesale_cost", MONEY),
    ("ss_ext_list_price", MONEY),
    ("ss_ext_tax", MONEY),
    ("ss_coupon_amt", MONEY),
    ("ss_net_paid", MONEY),
    ("ss_net_paid_inc_tax", MONEY),
    ("ss_net_profit", MONEY),
]

# store columns in file order, with their types (all names lower case).
STORE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("s_store_sk", T.LongType()),
    ("s_store_id", T.StringType()),
    ("s_rec_start_date", T.DateType()),
    ("s_rec_end_date", T.DateType()),
    ("s_closed_date_sk", T.IntegerType()),
    ("s_store_name", T.StringType()),
    ("s_number_employees", T.IntegerType()),
    ("s_floor_space", T.IntegerType()),
    ("s_hours", T.StringType()),
    ("s_manager", T.StringType()),
    ("s_market_id", T.IntegerType()),
    ("s_geography_class", T.StringType()),
    ("s_market_desc", T.StringType()),
    ("s_market_manager", T.StringType()),
    ("s_division_id", T.IntegerType()),
    ("s_division_name", T.StringType()),
    ("s_company_id", T.IntegerType()),
    ("s_company_name", T.StringType()),
    ("s_street_number", T.StringType()),
    ("s_street_name", T.StringType()),
    ("s_street_type", T.StringType()),
    ("s_suite_number", T.StringType()),
    ("s_city", T.StringType()),
    ("s_county", T.StringType()),
    ("s_state", T.StringType()),
    ("s_zip", T.StringType()),
    ("s_country", T.StringType()),
    ("s_gmt_offset", RATE),
    ("s_tax_percentage", RATE),
]

SALES_NAMES = [name for name, _ in SALES_COLUMNS]
STORE_NAMES = [name for name, _ in STORE_COLUMNS]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SALES_SCHEMA = struct_of(SALES_COLUMNS)
STORE_SCHEMA = struct_of(STORE_COLUMNS)

# Raw line tables: one row per physical line of a delivered file.
SALES_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("arrived_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])
STORE_TEXT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Day keys are Julian day numbers: key = days since 1970-01-01 + this offset.
JULIAN_EPOCH_OFFSET = 2440588
