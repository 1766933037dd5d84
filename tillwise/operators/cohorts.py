"""Cohorts of customers by their first purchase: retention by month, and waits until the next one.

Customers are grouped by the calendar month of their first valid purchase. For each
cohort and each later month the retention report counts the cohort's customers who bought
in that month, and their share of the cohort. The survival report follows each customer
until the second purchase, those who have not made one yet included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.timing import elapsed_days
from tillwise.operators.rfm import days_after
from tillwise.session import cut_lineage


def _months_apart(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * F.lit(12) + F.month(later) - F.month(earlier)


def cohort_retention(clean: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """Per first-purchase month and months since it: active customers and their share.

    Each customer's set of active months is collected in one grouping by customer;
    the set is bounded by the calendar and combines map-side, so an account with a
    very large share of all lines still yields one short row. The cohort is the
    set's earliest month; exploding the set gives one row per active month, and a
    grouped count (also combined map-side) gives the report.
    """
    months = clean.where(F.col("customer_id").isNotNull() & F.col(ts_col).isNotNull()).groupBy("customer_id").agg(
        F.collect_set(F.trunc(F.to_date(ts_col), "month")).alias("months")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy(
        "cohort_month", _months_apart(F.col("month"), F.col("cohort_month")).cast("int").alias("months_since_first")
    ).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
        (F.col("customers") / F.col("cohort_customers")).alias("retention_share"),
    )


def repurchase_survival(sales: DataFrame, offset_days: int = 2) -> DataFrame:
    """Share of new customers still waiting for their second purchase, by days waited.

    ``sales`` has customer_id, invoice_id and invoice_ts. A wait runs from a customer's
    first invoice to the second one, in whole 24-hour periods; with a single invoice it
    stays open and ends at the latest time in ``sales`` plus ``offset_days``. Per quarter
    of the first invoice and each length at which a wait ended with a purchase:
    ``at_risk`` waits were at least that long, ``returned`` of them ended then, and
    ``waiting_share`` is the product-limit estimate of the share that waits longer.

    Only the two earliest invoices of a customer are ranked, and Spark keeps no more than
    those per task before the shuffle, so a very busy account costs no more than others.
    The running counts go over lengths of waits, of which the calendar bounds the number.
    """
    invoices = cut_lineage(sales.groupBy("customer_id", "invoice_id").agg(F.min("invoice_ts").alias("ts"), F.max("invoice_ts").alias("last_ts")))
    end = invoices.agg(days_after(F.max("last_ts"), offset_days)).scalar()
    in_order = Window.partitionBy("customer_id").orderBy("ts", "invoice_id")
    earliest = invoices.withColumn("position", F.row_number().over(in_order)).where("position <= 2")
    waits = earliest.groupBy("customer_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("second"), (F.count(F.lit(1)) > 1).alias("closed")
    )
    lengths = waits.groupBy(
        F.to_date(F.date_trunc("quarter", "first")).alias("first_quarter"),
        elapsed_days("first", F.when(F.col("closed"), F.col("second")).otherwise(end)).alias("days"),
    ).agg(F.count(F.lit(1)).alias("waits"), F.count_if("closed").alias("returned"))

    quarter = Window.partitionBy("first_quarter")
    at_risk = F.sum("waits").over(quarter.orderBy(F.desc("days")))
    steps = lengths.withColumn("at_risk", at_risk).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(quarter.orderBy("days"))
    return steps.select("first_quarter", "days", "at_risk", "returned", share.alias("waiting_share"))
