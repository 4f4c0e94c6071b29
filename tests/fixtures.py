"""Small hand-built tables with NULLs, ties, repeats and unknown keys (made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starledger.schema import SALES_NAMES, SALES_SCHEMA, STORE_NAMES, STORE_SCHEMA


def sales_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A store_sales table: unspecified columns are NULL, money given as str/int."""
    out = []
    for r in rows:
        vals = []
        for name, field in zip(SALES_NAMES, SALES_SCHEMA.fields):
            v = r.get(name)
            if v is not None and field.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, SALES_SCHEMA)


def store_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for r in rows:
        vals = []
        for name, field in zip(STORE_NAMES, STORE_SCHEMA.fields):
            v = r.get(name)
            if v is not None and field.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, STORE_SCHEMA)


def sale(day, store, net, item=None, qty=None, tax=None, ticket=None, customer=None, **extra):
    row = {"ss_sold_date_sk": day, "ss_store_sk": store, "ss_net_paid": net, "ss_item_sk": item,
           "ss_quantity": qty, "ss_net_paid_inc_tax": tax, "ss_ticket_number": ticket,
           "ss_customer_sk": customer}
    row.update(extra)
    return row
