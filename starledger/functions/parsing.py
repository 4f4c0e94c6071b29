"""Typing rules for the raw pipe-delimited files, as Spark SQL expressions.

Each rule is SQL text so the same definition serves DataFrame code (through
``F.expr``) and SQL views registered over the files. Everything runs in the
JVM inside whole-stage codegen; no Python touches a row.

Line preparation: drop one trailing carriage return, then one trailing ``|``,
then split on ``|`` keeping empty fields. A line that is empty or only spaces
once the carriage return is gone is skipped.

Field rules (after the field is taken by position; a missing field is NULL):
  * empty or ``\\N``                    -> NULL
  * integer  ``-?digits`` in range      -> the number, else NULL
  * money    ``-?d{1,5}(.d{1,2})?``     -> decimal(7,2), else NULL
  * rate     ``-?d{1,3}(.d{1,2})?``     -> decimal(5,2), else NULL
  * date     ``yyyy-mm-dd``, valid      -> date, else NULL
  * text     kept exactly, padding and quotes included
Numbers are checked after trimming spaces; dates and text are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import types as T

NULL_MARKER = "\\N"

# Plain-number shapes accepted for each numeric type (checked after trimming spaces).
# They end with \z, as $ would also match before a line end.
INTEGER_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]{1,5}(\.[0-9]{1,2})?\z"
RATE_PATTERN = r"^-?[0-9]{1,3}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _without_cr_sql(line: str) -> str:
    return (f"(CASE WHEN endswith({line}, chr(13)) "
            f"THEN substr({line}, 1, length({line}) - 1) ELSE {line} END)")


def prepared_line_sql(line: str = "line") -> str:
    """The line without one trailing CR and then one trailing pipe."""
    no_cr = _without_cr_sql(line)
    return f"(CASE WHEN endswith({no_cr}, '|') THEN substr({no_cr}, 1, length({no_cr}) - 1) ELSE {no_cr} END)"


def blank_line_sql(line: str = "line") -> str:
    """True for a line that is empty or spaces only once a trailing CR is dropped."""
    return f"(trim({_without_cr_sql(line)}) = '')"


def fields_sql(prepared: str) -> str:
    """All fields of a prepared line, trailing empty ones kept."""
    return f"split({prepared}, {sql_literal(chr(92) + '|')}, -1)"


def _shape(dtype: T.DataType) -> tuple[str, str] | None:
    """(pattern, SQL type) for numeric types; None for text and dates."""
    if isinstance(dtype, T.IntegerType):
        return INTEGER_PATTERN, "INT"
    if isinstance(dtype, T.LongType):
        return INTEGER_PATTERN, "BIGINT"
    if isinstance(dtype, T.DecimalType):
        pattern = MONEY_PATTERN if dtype.precision - dtype.scale == 5 else RATE_PATTERN
        return pattern, f"DECIMAL({dtype.precision},{dtype.scale})"
    return None


def typed_field_sql(raw: str, dtype: T.DataType) -> str:
    """SQL typing one raw field (a string expression, NULL when missing)."""
    shape = _shape(dtype)
    if shape is not None:
        pattern, sql_type = shape
        return (f"(CASE WHEN regexp_like(trim({raw}), {sql_literal(pattern)}) "
                f"THEN try_cast(trim({raw}) AS {sql_type}) END)")
    if isinstance(dtype, T.DateType):
        return (f"(CASE WHEN regexp_like({raw}, {sql_literal(DATE_PATTERN)}) "
                f"THEN try_cast({raw} AS DATE) END)")
    return f"(CASE WHEN {raw} = '' OR {raw} = {sql_literal(NULL_MARKER)} THEN NULL ELSE {raw} END)"


def present_field_sql(raw: str) -> str:
    """True when a field exists and is neither empty nor the NULL marker."""
    return f"({raw} IS NOT NULL AND {raw} <> '' AND {raw} <> {sql_literal(NULL_MARKER)})"


def field_at_sql(fields: str, position: int) -> str:
    """The field at a 1-based position, NULL beyond the last one."""
    return f"try_element_at({fields}, {int(position)})"


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.DecimalType):
        return "money" if dtype.precision - dtype.scale == 5 else "rate"
    if isinstance(dtype, T.DateType):
        return "date"
    return "text"


def first_bad_field_sql(fields: str, dtypes: list[T.DataType]) -> str:
    """1-based position of the first present field that fails its type, 0 if none.

    One compact higher-order expression instead of one branch per column keeps
    the generated code small for wide schemas.
    """
    kinds = "array(" + ", ".join(sql_literal(_kind(t)) for t in dtypes) + ")"
    f = f"try_element_at({fields}, i)"
    tf = f"trim({f})"
    checks = {
        "int": f"regexp_like({tf}, {sql_literal(INTEGER_PATTERN)}) AND try_cast({tf} AS INT) IS NOT NULL",
        "bigint": f"regexp_like({tf}, {sql_literal(INTEGER_PATTERN)}) AND try_cast({tf} AS BIGINT) IS NOT NULL",
        "money": f"regexp_like({tf}, {sql_literal(MONEY_PATTERN)})",
        "rate": f"regexp_like({tf}, {sql_literal(RATE_PATTERN)})",
        "date": f"regexp_like({f}, {sql_literal(DATE_PATTERN)}) AND try_cast({f} AS DATE) IS NOT NULL",
    }
    valid = f"CASE try_element_at({kinds}, i) " + " ".join(
        f"WHEN {sql_literal(k)} THEN ({v})" for k, v in checks.items()) + " ELSE true END"
    bad = f"({present_field_sql(f)} AND NOT coalesce({valid}, false))"
    return f"array_position(transform(sequence(1, {len(dtypes)}), i -> {bad}), true)"


# Shapes a field may take on a line that certainly has no defect. Integers
# are limited to lengths that always fit their type, so longer ones take the
# exact per-field check.
_CLEAN_FIELD = {
    "int": r"(?:|\\N| *-?[0-9]{1,9} *)",
    "bigint": r"(?:|\\N| *-?[0-9]{1,18} *)",
    "money": r"(?:|\\N| *-?[0-9]{1,5}(?:\.[0-9]{1,2})? *)",
    "rate": r"(?:|\\N| *-?[0-9]{1,3}(?:\.[0-9]{1,2})? *)",
    "text": r"[^|]*",
}


def clean_line_pattern(dtypes: list[T.DataType]) -> str | None:
    """One regex matching prepared lines whose every field is valid, or None
    when the layout has fields a regex cannot prove valid (dates)."""
    kinds = [_kind(t) for t in dtypes]
    if any(k not in _CLEAN_FIELD for k in kinds):
        return None
    return r"\A" + r"\|".join(_CLEAN_FIELD[k] for k in kinds) + r"\z"
