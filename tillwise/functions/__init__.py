"""Column-level functions: parsing, elapsed time and special functions."""

from tillwise.functions.parsing import (
    parse_decimal_comma,
    parse_receipt_timestamp,
    parse_retail_timestamp,
)
from tillwise.functions.timing import elapsed_days, elapsed_weeks, line_total

__all__ = [
    "elapsed_days",
    "elapsed_weeks",
    "line_total",
    "parse_decimal_comma",
    "parse_receipt_timestamp",
    "parse_retail_timestamp",
]
