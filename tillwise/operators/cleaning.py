"""Row filters, outlier fences and the two cleaning pipelines.

``clean_retail`` prepares invoice lines for RFM segmentation and basket analysis;
``clean_sales`` prepares receipt lines for lifetime-value work. Both are narrow
transformations (no shuffle) apart from the one global aggregate that finds the
outlier fences; the fences travel to the executors as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import (
    parse_decimal_comma,
    parse_receipt_timestamp,
    parse_retail_timestamp,
    try_parse_decimal_comma,
    try_parse_receipt_timestamp,
)
from tillwise.operators.quantiles import quantiles_of, value_counts

CLEAN_RETAIL_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
]
CLEAN_SALES_COLUMNS = ["invoice_id", "invoice_ts", "customer_id", "quantity", "unit_price"]
RECEIPT_INPUT_COLUMNS = ["invoice_id", "invoice_date", "customer_id", "quantity", "amount"]


def not_nan(c: Column | str) -> Column:
    """The column with NaN replaced by null, so NaN fails every comparison."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def drop_missing_keys(lines: DataFrame, cols: tuple[str, ...] = ("customer_id", "description")) -> DataFrame:
    """Drop lines lacking any of the key columns; blank text is a value and stays."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return lines.where(cond)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with quantity >= 0 (zero stays) and unit_price > 0; null or NaN drops."""
    return lines.where((not_nan("quantity") >= 0) & (not_nan("unit_price") > 0))


def drop_incomplete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (default: every column)."""
    return df.dropna(how="any", subset=cols)


def _unreadable() -> dict[str, Column]:
    """Whether a receipt line's amount or date has text that can't be read."""
    return {
        "amount": F.col("amount").isNotNull() & try_parse_decimal_comma("amount").isNull(),
        "invoice_date": F.col("invoice_date").isNotNull() & try_parse_receipt_timestamp("invoice_date").isNull(),
    }


def _refuse(found: dict[str, int]) -> None:
    for name, rows in found.items():
        if rows:
            raise ValueError(f"{rows} rows have an unreadable {name}")


def require_readable(receipts: DataFrame) -> None:
    """Fail if any amount, whatever else its row holds, has text that can't be read.

    A parser inside a query sees only the rows that the query happens to need.
    """
    _refuse({"amount": receipts.where(_unreadable()["amount"]).count()})


def with_unit_price(receipts: DataFrame) -> DataFrame:
    """Receipt lines plus ``unit_price`` read from the decimal-comma ``amount``."""
    return receipts.withColumn("unit_price", parse_decimal_comma("amount"))


def drop_cancellations(sales: DataFrame, prefix: str = "C", id_col: str = "invoice_id") -> DataFrame:
    """Keep positive purchases: quantity > 0, unit_price > 0 and no cancellation prefix.

    The prefix test is case-sensitive, so a lower-case 'c' is not a cancellation.
    Rows with a null id, quantity or price are dropped; other nulls stay.
    """
    return sales.where(positive_purchase(prefix, id_col))


def positive_purchase(prefix: str = "C", id_col: str = "invoice_id") -> Column:
    """Whether a priced sales line is a purchase; see :func:`drop_cancellations`."""
    return (
        F.col(id_col).isNotNull()
        & (not_nan("quantity") > 0)
        & (not_nan("unit_price") > 0)
        & ~F.startswith(F.col(id_col), F.lit(prefix))
    )


def outlier_fences(
    df: DataFrame, cols: list[str], low: float = 0.01, high: float = 0.99, k: float = 1.5
) -> dict[str, dict[str, float | None]]:
    """Tukey-style fences from the ``low`` and ``high`` percentiles of each column.

    With spread = P_high - P_low: lower = P_low - k * spread, upper = P_high + k * spread.
    One scan counts the values; only the numbers reach the driver.
    """
    return fences_of(value_counts(df, cols), cols, low, high, k)


def fences_of(
    counts: DataFrame, cols: list[str], low: float = 0.01, high: float = 0.99, k: float = 1.5
) -> dict[str, dict[str, float | None]]:
    """:func:`outlier_fences` from a table of value counts."""
    q = quantiles_of(counts, cols, [low, high])
    out = {}
    for c in cols:
        p_lo, p_hi = q[c]
        if p_lo is None:
            out[c] = {"p01": None, "p99": None, "lower_fence": None, "upper_fence": None}
            continue
        spread = p_hi - p_lo
        out[c] = {
            "p01": p_lo,
            "p99": p_hi,
            "lower_fence": p_lo - k * spread,
            "upper_fence": p_hi + k * spread,
        }
    return out


def fences_table(counts: DataFrame, cols: list[str], low: float = 0.01, high: float = 0.99, k: float = 1.5) -> DataFrame:
    """Fences from a table of value counts as a DataFrame, one row per column."""
    fences = fences_of(counts, cols, low, high, k)
    rows = [(c, f["p01"], f["p99"], f["lower_fence"], f["upper_fence"]) for c, f in fences.items()]
    return counts.sparkSession.createDataFrame(
        rows, "column_name string, p01 double, p99 double, lower_fence double, upper_fence double"
    )


def cap_outliers(df: DataFrame, cols: list[str], fences: dict | None = None) -> DataFrame:
    """Lower values above each column's upper fence to the fence; no row is dropped.

    Nulls stay null and low values are never changed. Fences are computed from
    ``df`` unless given.
    """
    fences = fences or outlier_fences(df, cols)
    capped = {}
    for c in cols:
        upper = fences[c]["upper_fence"]
        if upper is None:
            continue
        capped[c] = F.when(F.col(c) > F.lit(upper), F.lit(upper)).otherwise(F.col(c))
    return df.withColumns(capped) if capped else df


def valid_retail_lines(raw_lines: DataFrame) -> DataFrame:
    """The lines that :func:`clean_retail` keeps, as they are."""
    return filter_valid_lines(drop_missing_keys(raw_lines))


def clean_retail(raw_lines: DataFrame) -> DataFrame:
    """Raw invoice lines to typed, valid purchase lines.

    Keeps lines with a customer and a description, quantity >= 0 and unit_price > 0;
    the cancellation prefix itself is not tested and repeats are kept. Text columns
    are copied byte for byte and the invoice time is parsed as ``M/d/yy H:mm``.
    """
    return valid_retail_lines(raw_lines).select(
        "invoice_no",
        "stock_code",
        "description",
        not_nan("quantity").alias("quantity"),
        parse_retail_timestamp("invoice_date").alias("invoice_ts"),
        not_nan("unit_price").alias("unit_price"),
        "customer_id",
        "country",
    )


def valid_sales(raw_receipts: DataFrame) -> DataFrame:
    """Receipt lines that are positive, complete purchases, before outlier capping."""
    kept = drop_incomplete_rows(drop_cancellations(with_unit_price(raw_receipts)), RECEIPT_INPUT_COLUMNS)
    return kept.select(
        "invoice_id",
        parse_receipt_timestamp("invoice_date").alias("invoice_ts"),
        "customer_id",
        "quantity",
        "unit_price",
    )


def sales_value_counts(raw_receipts: DataFrame) -> DataFrame:
    """Value counts of quantity and unit price over the valid receipt lines.

    The same scan looks at the text of every row and fails if an amount or a date can't
    be read, whether or not the row is valid.
    """
    priced = raw_receipts.withColumn("unit_price", try_parse_decimal_comma("amount"))
    complete = F.lit(True)
    for c in RECEIPT_INPUT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    valid = complete & positive_purchase()
    bad = _unreadable()
    counts = value_counts(
        priced.select(
            *[F.when(valid, F.col(c)).alias(c) for c in ("quantity", "unit_price")],
            *[F.when(test, F.lit(1.0)).alias(f"unreadable {name}") for name, test in bad.items()],
        ),
        ["quantity", "unit_price", *[f"unreadable {name}" for name in bad]],
    )
    flagged = counts.where(F.startswith("name", F.lit("unreadable "))).collect()
    _refuse({r["name"].removeprefix("unreadable "): r["n"] for r in flagged})
    return counts


def clean_sales(raw_receipts: DataFrame, cap_cols: tuple[str, ...] = ("quantity", "unit_price")) -> DataFrame:
    """Raw receipt lines to valid purchase lines with high outliers capped.

    Fences come from the kept rows (1st and 99th percentiles, k = 1.5); every kept
    row stays. One scan checks the text and counts the values; the capping is a
    projection with the fences as literals.
    """
    fences = fences_of(sales_value_counts(raw_receipts), list(cap_cols))
    return cap_outliers(valid_sales(raw_receipts), list(cap_cols), fences)
