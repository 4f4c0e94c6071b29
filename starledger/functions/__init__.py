"""Column expressions shared by readers, operators and reports."""

from starledger.functions.columns import (
    day_key_to_date,
    label_key,
    money_text,
    month_start,
    weekday_name,
)
