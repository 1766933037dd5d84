"""Parsing of the raw text columns into typed values.

All parsers are native Spark expressions built on Spark's own datetime parser, so
they stay inside whole-stage code generation. Each comes in a lenient form, which
yields null for text it cannot read (used by ingestion to route rows to a
quarantine), and a strict form, which fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retail invoice time: month/day/two-digit-year hour:minute, fields padded or not.
RETAIL_TS_FORMAT = "M/d/yy H:mm"
# Spark reads two-digit years as 2000-2099; from this year on they mean 1969-1999
# (the POSIX convention: 00-68 are 20xx, 69-99 are 19xx).
TWO_DIGIT_YEAR_ROLLBACK = 2069

# Receipt time formats, tried in this order; no text matches two of them.
RECEIPT_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd.MM.yyyy HH:mm")


# What counts as a number once the comma is a point; a plain cast also takes '12d' or 'Infinity'.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_local(c: Column, fmt: str) -> Column:
    """``c`` read with ``fmt`` as a zone-free local time, or null if it does not match.

    ``try_to_timestamp`` decides whether the whole text matches; the value comes
    from ``to_timestamp_ntz``, so no session time zone or daylight-saving rule
    touches it.
    """
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """Null stays null; non-null text that did not parse raises an error.

    The parsed value comes first and unconditionally, so Spark evaluates the parse
    once per row and shares it between its uses.
    """
    failure = F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw)))
    return F.coalesce(parsed, failure)


def try_parse_retail_timestamp(c: Column | str) -> Column:
    """``M/d/yy H:mm`` text to ``timestamp_ntz``; null when the text does not parse."""
    ts = _try_local(_as_column(c), RETAIL_TS_FORMAT)
    years_back = (F.year(ts) >= F.lit(TWO_DIGIT_YEAR_ROLLBACK)).cast("int") * F.lit(100)
    return ts - F.make_ym_interval(years_back, F.lit(0))


def parse_retail_timestamp(c: Column | str) -> Column:
    """Strict form of :func:`try_parse_retail_timestamp`: unparseable text fails the job."""
    c = _as_column(c)
    return _strict(try_parse_retail_timestamp(c), c, "retail invoice time")


def try_parse_receipt_timestamp(c: Column | str) -> Column:
    """Receipt time text in any accepted format to ``timestamp_ntz``, else null."""
    c = _as_column(c)
    return F.coalesce(*[_try_local(c, fmt) for fmt in RECEIPT_TS_FORMATS])


def parse_receipt_timestamp(c: Column | str) -> Column:
    """Strict form of :func:`try_parse_receipt_timestamp`: unknown formats fail the job."""
    c = _as_column(c)
    return _strict(try_parse_receipt_timestamp(c), c, "receipt time")


def try_parse_decimal_comma(c: Column | str) -> Column:
    """Decimal-comma text ('12,70', '12', '0,00') to double; null when not a number."""
    text = F.translate(_as_column(c), ",", ".")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Strict form of :func:`try_parse_decimal_comma`: non-numeric text fails the job."""
    c = _as_column(c)
    return _strict(try_parse_decimal_comma(c), c, "decimal-comma amount")
