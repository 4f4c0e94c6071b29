"""SQL tables laid over the delivered pipe-delimited files, without copying them.

``register_delimited_table`` creates an external text table over the files
(dropping only removes the catalog entry; the files stay) and a view of the
same name that types each line by the fixed schema, so SQL users query typed
columns while the data stays where it was delivered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.parsing import (
    blank_line_sql,
    field_at_sql,
    fields_sql,
    prepared_line_sql,
    sql_literal,
    typed_field_sql,
)
from starledger.schema import SALES_COLUMNS, STORE_COLUMNS
from starledger.sources.text import SALES_HEADER_FIRST_FIELD

LAYOUTS = {"store_sales": SALES_COLUMNS, "store": STORE_COLUMNS}


def _lines_table(name: str) -> str:
    return f"{name}_lines"


def drop_table(spark: SparkSession, name: str) -> None:
    """Free ``name``, whether it is a view, a table or not taken; files stay.

    A table whose files belong to the catalog would lose them when dropped, so
    it is renamed instead.
    """
    for taken in (name, _lines_table(name)):
        if not spark.catalog.tableExists(taken):
            continue
        kind = spark.catalog.getTable(taken).tableType
        if kind in ("VIEW", "TEMPORARY"):
            spark.sql(f"DROP VIEW {taken}")
        elif kind == "MANAGED":
            spark.sql(f"ALTER TABLE {taken} RENAME TO {taken}_replaced_{uuid.uuid4().hex[:8]}")
        else:
            spark.sql(f"DROP TABLE {taken}")


def typed_view_sql(lines_table: str, layout: str, line: str = "value") -> str:
    """SELECT typing every line of ``lines_table`` (column ``line``) by ``layout``."""
    columns = LAYOUTS[layout]
    fields = "__fields"
    typed = ",\n  ".join(f"{typed_field_sql(field_at_sql(fields, i), t)} AS {n}"
                         for i, (n, t) in enumerate(columns, start=1))
    where = f"NOT {blank_line_sql(line)}"
    inner = f"SELECT {fields_sql(prepared_line_sql(line))} AS {fields} FROM {lines_table} WHERE {where}"
    header = ""
    if layout == "store_sales":
        first = field_at_sql(fields, 1)
        header = f"\nWHERE {first} IS NULL OR {first} <> {sql_literal(SALES_HEADER_FIRST_FIELD)}"
    return f"SELECT\n  {typed}\nFROM ({inner}){header}"


def register_delimited_table(spark: SparkSession, name: str, location: str, layout: str,
                             line_column: str | None = None) -> DataFrame:
    """(Re-)register ``name`` over the delimited files at ``location``; return the typed table.

    ``layout`` is ``"store_sales"`` or ``"store"``. The files are plain text, or
    Parquet with the lines in ``line_column``. An existing registration
    is replaced; a missing one is not an error.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    drop_table(spark, name)
    column = line_column or "value"
    spark.sql(f"CREATE TABLE {_lines_table(name)} ({column} STRING) USING {'parquet' if line_column else 'text'} "
              f"LOCATION {sql_literal(location)}")
    spark.sql(f"CREATE VIEW {name} AS {typed_view_sql(_lines_table(name), layout, column)}")
    return spark.table(name)


# -- runners over a dataset folder, whose line tables are registered where they lie --

def run_register_store_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_delimited_table(spark, "store_sales_ext", f"{base_dir}/store_sales_text.parquet", "store_sales", "line")


def run_register_store_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_delimited_table(spark, "store_ext", f"{base_dir}/store_text.parquet", "store", "line")
