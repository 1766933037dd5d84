"""Elapsed-time and line-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    This is not ``datediff``, which counts midnights crossed: 42 hours 50 minutes is
    one day here. Both sides are zone-free local times, so no daylight-saving shift
    enters the difference.
    """
    seconds = F.timestamp_diff("SECOND", _as_column(start), _as_column(end))
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def elapsed_weeks(start: Column | str, end: Column | str) -> Column:
    """Whole days between the two instants divided by seven, fraction kept."""
    return elapsed_days(start, end) / F.lit(7.0)


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price of one line."""
    return _as_column(quantity) * _as_column(unit_price)
