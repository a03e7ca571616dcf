"""Scalar Column expressions used across the operators."""

from starloom.functions.scalar import (
    blank_to_null,
    fold_case,
    indicator,
    load_timestamp,
    month_abbrev,
    month_number,
    parse_date,
    parse_date_attempts,
    percent,
    quarter_number,
    round_to_integer,
    strip_whitespace,
    to_day,
    year_number,
)

__all__ = [
    "blank_to_null",
    "fold_case",
    "indicator",
    "load_timestamp",
    "month_abbrev",
    "month_number",
    "parse_date",
    "parse_date_attempts",
    "percent",
    "quarter_number",
    "round_to_integer",
    "strip_whitespace",
    "to_day",
    "year_number",
]
