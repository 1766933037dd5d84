"""Standing reports over the valid retail lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.timing import line_total

UNCATALOGUED = "uncatalogued"


def sales_report(lines: DataFrame) -> DataFrame:
    """Sales by month, country and category with all subtotals and the grand total.

    ``lines`` has a category, null for products outside the catalogue. A column that a row
    sums over is null. Distinct invoices and customers are counted anew for each row, as they
    don't add up: each invoice and customer first gathers the rows it belongs to, once each, so
    no task holds every line eight times.
    """
    keys = ["month", "country", "category"]
    named = lines.withColumns(
        {"month": F.date_format("invoice_ts", "yyyy-MM"), "category": F.coalesce("category", F.lit(UNCATALOGUED))}
    )
    sums = named.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue")
    )
    parts = sums.cube(*keys).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    for name, column in (("invoices", "invoice_no"), ("customers", "customer_id")):
        parts = parts.unionByName(_holders(named, column, keys).withColumnRenamed("holders", name), allowMissingColumns=True)
    return parts.groupBy("level", *keys).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
    ).drop("level")


def _holders(lines: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """How many values of ``column`` each combination of ``keys`` and each subtotal has.

    ``level`` tells subtotals from keys that are null, as ``grouping_id`` does.
    """

    def row(level: int) -> Column:
        summed = [level >> (len(keys) - 1 - i) & 1 for i in range(len(keys))]
        return F.struct(F.lit(level).alias("level"), *[(F.lit(None).cast("string") if s else F.col(k)).alias(k) for k, s in zip(keys, summed)])

    rows = [F.collect_set(row(level)) for level in range(2 ** len(keys))]
    held = lines.where(F.col(column).isNotNull()).select(column, *keys).distinct().groupBy(column).agg(F.concat(*rows).alias("rows"))
    return held.select(F.inline("rows")).groupBy("level", *keys).agg(F.count(F.lit(1)).alias("holders"))
