"""Returned units taken off the purchases they belong to, the latest purchase first.

The purchases of one product by one customer form a stack: a purchase puts its units on top,
a return takes units from the top. What a return finds missing matches no purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_retail_timestamp
from tillwise.operators.cleaning import clean_retail, not_nan
from tillwise.session import cut_lineage


def purchases_and_returns(raw_lines: DataFrame) -> DataFrame:
    """What happened to a customer's stock of a product, from raw retail lines.

    A purchase is the valid lines of one customer, product and invoice with units, at their
    earliest time. A return is the lines of one customer, product and time with a negative
    quantity on an invoice that starts with C; its units are negative, and its invoice_no and
    value are null. Repeated lines count as often as they occur.
    """
    bought = clean_retail(raw_lines).where("quantity > 0")
    bought = bought.groupBy("customer_id", "stock_code", "invoice_no").agg(
        F.min("invoice_ts").alias("ts"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("value"),
    )
    returned = raw_lines.where(
        F.col("customer_id").isNotNull() & (not_nan("quantity") < 0) & F.col("invoice_no").startswith("C")
    )
    returned = returned.groupBy("customer_id", "stock_code", parse_retail_timestamp("invoice_date").alias("ts")).agg(
        F.sum("quantity").alias("units")
    )
    return bought.unionByName(returned, allowMissingColumns=True)


def match_returns(events: DataFrame) -> DataFrame:
    """``events`` as :func:`purchases_and_returns` gives them, with ``matched``: the units of a
    purchase that were returned, or those of a return that a purchase was found for.

    At one time purchases come before returns, and those with a smaller invoice_no before
    others. Nothing is matched without a stock_code.

    The height of the stack after each event tells both: a return takes what the height falls
    by, and a purchase keeps what lies below the lowest height that follows. Heights come from
    running sums and minima within a day and over the days, so no group holds more than one
    day's events of a customer and product, or one row for each of their days.
    """
    product, day = ["customer_id", "stock_code"], ["customer_id", "stock_code", "_day"]
    order = [F.col("ts"), F.col("units") < 0, F.col("invoice_no")]
    forward = Window.partitionBy(*day).orderBy(*order)
    so_far = forward.rowsBetween(Window.unboundedPreceding, 0)
    rest_of_day = Window.partitionBy(*day).orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(*product).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days_after = Window.partitionBy(*product).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)

    events = events.withColumn("_day", F.to_date("ts")).withColumn("_sum", F.sum("units").over(so_far))
    events = cut_lineage(events.withColumn("_low", F.min("_sum").over(so_far)))
    days = events.groupBy(*day).agg(F.sum("units").alias("total"), F.min("_sum").alias("low"))
    days = days.withColumn("before", F.coalesce(F.sum("total").over(days_before), F.lit(0.0)))
    missed = F.least(F.lit(0.0), F.min(F.col("before") + F.col("low")).over(days_before))
    days = days.withColumn("_opening", F.col("before") - missed)
    lowest = F.greatest(F.lit(0.0), F.col("_opening") + F.col("low"))
    days = days.select(*day, "_opening", F.min(lowest).over(days_after).alias("_later_days"))

    height = F.greatest(F.col("_opening") + F.col("_sum"), F.col("_sum") - F.col("_low"))
    found = events.join(days, day, "left").withColumn("_height", height)
    found = found.withColumn("_previous", F.coalesce(F.lag("_height").over(forward), "_opening"))
    found = found.withColumn("_lowest", F.least("_height", F.min("_height").over(rest_of_day), "_later_days"))
    taken = F.when(F.col("units") < 0, F.col("_previous") - F.col("_height")).otherwise(
        F.col("_height") - F.greatest("_previous", "_lowest")
    )
    taken = F.when(F.col("stock_code").isNotNull(), taken).otherwise(0.0)
    matched = F.greatest(F.lit(0.0), F.least(F.abs("units"), taken))
    return found.select(*product, "invoice_no", "ts", "units", "value", matched.alias("matched"))


def net_purchases(matched: DataFrame) -> DataFrame:
    """Each purchase with the units returned of it and the value of those kept."""
    kept_share = 1 - F.col("matched") / F.col("units")
    return matched.where("units > 0").select(
        "customer_id", "stock_code", "invoice_no", "units", "value",
        F.col("matched").alias("returned_units"), (F.col("value") * kept_share).alias("net_value"),
    )


def unmatched_returns(matched: DataFrame) -> DataFrame:
    """Returned units that no purchase was found for, by customer, product and time."""
    missing = -F.col("units") - F.col("matched")
    return matched.where((F.col("units") < 0) & (missing > 0)).select(
        "customer_id", "stock_code", "ts", missing.alias("unmatched_units")
    )
