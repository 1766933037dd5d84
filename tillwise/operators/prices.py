"""Prices over time: changes since a product's last earlier price, and how units react to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_changes(lines: DataFrame) -> DataFrame:
    """Each line with the time and price at which its product was last sold before.

    ``previous_ts`` is the product's latest time strictly before the line's own, whoever
    bought; ``previous_price`` is the lowest price at that time and ``change`` the relative
    difference. All three are null at a product's first time, and without a stock_code.

    Lines are dealt by product and day, so a product that makes up much of the table is
    spread over as many groups as it has days. The last earlier price of the day comes from
    a running maximum, that of earlier days from a table with a row per product and day.
    """
    lines = lines.select(
        "invoice_no", "stock_code", "customer_id", "invoice_ts", "unit_price", F.to_date("invoice_ts").alias("_day")
    )
    sale = F.struct(F.col("invoice_ts").alias("ts"), (-F.col("unit_price")).alias("negative_price"))
    closing = lines.groupBy("stock_code", "_day").agg(F.max(sale).alias("_closing"))
    by_day = Window.partitionBy("stock_code").orderBy("_day")
    opening = closing.select("stock_code", "_day", F.lag("_closing").over(by_day).alias("_opening"))

    moment = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), F.col("invoice_ts"))
    before = Window.partitionBy("stock_code", "_day").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    previous = F.when(F.col("stock_code").isNotNull(), F.coalesce(F.max(sale).over(before), F.col("_opening")))
    found = lines.join(opening, ["stock_code", "_day"], "left").withColumn("_previous", previous)
    price = -F.col("_previous.negative_price")
    return found.select(
        "invoice_no", "stock_code", "customer_id", "invoice_ts", "unit_price",
        F.col("_previous.ts").alias("previous_ts"), price.alias("previous_price"),
        (F.col("unit_price") / price - 1).alias("change"),
    )


def price_response(lines: DataFrame) -> DataFrame:
    """Price elasticity of the units on a line, per category.

    ``lines`` has category, stock_code, quantity and unit_price, both above 0. The slope of
    ln(quantity) on ln(unit_price) is fitted with a constant for each product, so only price
    differences within a product count. ``elasticity`` and ``std_error`` are null where no
    product has two prices; ``std_error`` also where nothing is left to estimate it from.

    Squares and cross products are summed per product around its own means, then added up,
    so the fit is one aggregation whatever the number of products.
    """
    price, units = F.ln("unit_price"), F.ln("quantity")
    products = lines.groupBy("category", "stock_code").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("unit_price") < F.max("unit_price")).alias("moved"),
        (F.count(F.lit(1)) * F.var_pop(price)).alias("xx"),
        (F.count(F.lit(1)) * F.covar_pop(price, units)).alias("xy"),
        (F.count(F.lit(1)) * F.var_pop(units)).alias("yy"),
    )
    sums = products.groupBy("category").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("products"),
        F.sum(F.when(F.col("moved"), F.col("xx"))).alias("xx"), F.sum(F.when(F.col("moved"), F.col("xy"))).alias("xy"),
        F.sum("yy").alias("yy"),
    )
    slope, freedom = F.col("xy") / F.col("xx"), F.col("lines") - F.col("products") - 1
    residual = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select(
        "category", "lines", "products", slope.alias("elasticity"),
        F.when(freedom > 0, F.sqrt(residual / freedom / F.col("xx"))).alias("std_error"),
    )
