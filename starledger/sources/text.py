"""Typing of raw pipe-delimited lines by the fixed schemas.

The raw tables carry one row per physical line (``file_name``, ``line_no``,
``line`` and, for sales, ``arrived_at``). Parsing is a narrow, per-row
projection evaluated in the JVM, so it scales with the scan: large files are
read in splits (``spark.sql.files.maxPartitionBytes``) and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.parsing import (
    blank_line_sql,
    clean_line_pattern,
    field_at_sql,
    fields_sql,
    prepared_line_sql,
    first_bad_field_sql,
    typed_field_sql,
)
from starledger.schema import SALES_COLUMNS, STORE_COLUMNS

SALES_HEADER_FIRST_FIELD = "ss_sold_date_sk"
_FIELDS = "__fields"
_PREPARED = "__prepared"


def _with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop blank lines and attach the prepared line and its split fields."""
    return (lines
            .where(~F.expr(blank_line_sql(line_col)))
            .withColumn(_PREPARED, F.expr(prepared_line_sql(line_col)))
            .withColumn(_FIELDS, F.expr(fields_sql(_PREPARED))))


def _drop_sales_headers(df: DataFrame) -> DataFrame:
    first = F.substring_index(F.col(_PREPARED), "|", 1)
    return df.where(first != F.lit(SALES_HEADER_FIRST_FIELD))


def prepared_sales_lines(lines: DataFrame) -> DataFrame:
    """Sales lines that take part in parsing: blanks and headers removed, fields split."""
    return _drop_sales_headers(_with_fields(lines))


def prepared_store_lines(lines: DataFrame) -> DataFrame:
    """Store lines that take part in parsing: blanks removed, fields split."""
    return _with_fields(lines)


def _typed_columns(columns: list[tuple[str, T.DataType]]) -> list[Column]:
    return [F.expr(typed_field_sql(field_at_sql(_FIELDS, i), dtype)).alias(name)
            for i, (name, dtype) in enumerate(columns, start=1)]


def _defect_reason(columns: list[tuple[str, T.DataType]]) -> Column:
    """'field_count' for a wrong field count, else 'bad_value:<first bad column>'.

    A field is bad when it is present, neither empty nor the NULL marker, and
    not a valid value of its column's type. Most lines are proven clean by
    one whole-line pattern; only the others get the per-field check.
    """
    names = F.array(*[F.lit(n) for n, _ in columns])
    dtypes = [t for _, t in columns]
    first_bad = F.expr(first_bad_field_sql(_FIELDS, dtypes))
    reason = (F.when(F.size(F.col(_FIELDS)) != len(columns), F.lit("field_count"))
              .when(first_bad > 0, F.concat(F.lit("bad_value:"), F.element_at(names, first_bad.cast("int")))))
    pattern = clean_line_pattern(dtypes)
    if pattern is None:
        return reason
    clean = F.col(_PREPARED).rlike(pattern)
    return F.when(clean, F.lit(None).cast("string")).otherwise(reason)


def _classify(df: DataFrame, columns: list[tuple[str, T.DataType]], keep: tuple[str, ...]) -> DataFrame:
    return df.select(*_lineage(df, keep), "line", _defect_reason(columns).alias("defect"),
                     *_typed_columns(columns))


def _lineage(df: DataFrame, keep: tuple[str, ...]) -> list[str]:
    return [c for c in keep if c in df.columns]


def parse_sales_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed 23-column sales row per parsed line, lineage columns first."""
    df = prepared_sales_lines(lines)
    return df.select(*_lineage(df, keep), *_typed_columns(SALES_COLUMNS))


def parse_store_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed 29-column store row per parsed line, lineage columns first."""
    df = prepared_store_lines(lines)
    return df.select(*_lineage(df, keep), *_typed_columns(STORE_COLUMNS))


def classify_sales_lines(lines: DataFrame,
                         keep: tuple[str, ...] = ("file_name", "line_no", "arrived_at")) -> DataFrame:
    """Parsed sales lines with a ``defect`` column (NULL for good lines) and the raw line."""
    return _classify(prepared_sales_lines(lines), SALES_COLUMNS, keep)


def classify_store_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parsed store lines with a ``defect`` column (NULL for good lines) and the raw line."""
    return _classify(prepared_store_lines(lines), STORE_COLUMNS, keep)


def quarantine_bad_sales_lines(lines: DataFrame) -> DataFrame:
    """Defective sales lines with the reason: wrong field count or first bad value."""
    return (classify_sales_lines(lines, keep=("file_name", "line_no"))
            .where(F.col("defect").isNotNull())
            .select("file_name", "line_no", "line", F.col("defect").alias("reason")))


def quarantine_bad_store_lines(lines: DataFrame) -> DataFrame:
    """Defective store lines with the reason: wrong field count or first bad value."""
    return (classify_store_lines(lines)
            .where(F.col("defect").isNotNull())
            .select("file_name", "line_no", "line", F.col("defect").alias("reason")))


def good_sales_rows(lines: DataFrame,
                    keep: tuple[str, ...] = ("file_name", "line_no", "arrived_at")) -> DataFrame:
    """Typed sales rows of the lines without a defect, lineage carried through."""
    df = classify_sales_lines(lines, keep=keep)
    return df.where(F.col("defect").isNull()).drop("line", "defect")


def good_store_rows(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed store rows of the lines without a defect, lineage carried through."""
    df = classify_store_lines(lines, keep=keep)
    return df.where(F.col("defect").isNull()).drop("line", "defect")


def scan_positional(lines: DataFrame, fields: Mapping[str, tuple[int, T.DataType]],
                    skip_sales_headers: bool = True,
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Chosen fields by 1-based position, typed; other fields are never checked,
    so a bad value elsewhere on the line does not affect the row.

    The fields come out of a generator, which keeps a later filter on them above
    the typing: pushed below, it would split and type every line a second time.
    """
    df = prepared_sales_lines(lines) if skip_sales_headers else prepared_store_lines(lines)
    cols = [F.expr(typed_field_sql(field_at_sql(_FIELDS, pos), dtype)).alias(name)
            for name, (pos, dtype) in fields.items()]
    return df.select(*_lineage(df, keep), F.inline(F.array(F.struct(*cols))))


# The sales fields the store reports read, by position.
SALES_REPORT_FIELDS = {
    "ss_sold_date_sk": (1, T.IntegerType()),
    "ss_item_sk": (3, T.LongType()),
    "ss_store_sk": (8, T.LongType()),
    "ss_quantity": (11, T.IntegerType()),
    "ss_net_paid": (21, T.DecimalType(7, 2)),
    "ss_net_paid_inc_tax": (22, T.DecimalType(7, 2)),
}

# The store fields the join reports read, by position: key and floor space.
STORE_LOOKUP_FIELDS = {
    "s_store_sk": (1, T.LongType()),
    "s_floor_space": (8, T.IntegerType()),
}


def scan_sales_positional(lines: DataFrame,
                          fields: Mapping[str, tuple[int, T.DataType]] | None = None) -> DataFrame:
    return scan_positional(lines, fields or SALES_REPORT_FIELDS, skip_sales_headers=True)


def scan_store_positional(lines: DataFrame,
                          fields: Mapping[str, tuple[int, T.DataType]] | None = None) -> DataFrame:
    return scan_positional(lines, fields or STORE_LOOKUP_FIELDS, skip_sales_headers=False)


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered text files (a file, folder or glob): ``file_name`` and ``line``.

    Text files carry no line numbers; the file path is taken from the scan's
    file metadata.
    """
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def scan_delimited(spark: SparkSession, path: str, layout: str = "store_sales") -> DataFrame:
    """Delivered pipe-delimited files typed by the fixed ``store_sales`` or ``store`` schema."""
    lines = read_delivered_lines(spark, path)
    if layout == "store_sales":
        return parse_sales_lines(lines, keep=("file_name",))
    if layout == "store":
        return parse_store_lines(lines, keep=("file_name",))
    raise ValueError(f"unknown layout {layout!r}")
