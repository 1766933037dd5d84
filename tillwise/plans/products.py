"""Jobs about products over the valid retail lines: prices, demand, spellings and sales.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import demand, prices, reports, returned_units, spellings
from tillwise.operators.baskets import category_lines
from tillwise.plans.retail import CLEAN_RETAIL_SQL, clean_retail_job
from tillwise.session import new_work_folder, stored
from tillwise.sources.tables import read_retail_lines, read_stock_catalog

log = logging.getLogger(__name__)

PRICE_CHANGES_SQL = f"""
WITH c AS ({CLEAN_RETAIL_SQL}), p AS (SELECT stock_code, invoice_ts, min(unit_price) AS price FROM c GROUP BY ALL),
e AS (SELECT *, lag(invoice_ts) OVER w AS previous_ts, lag(price) OVER w AS previous_price
      FROM p WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_ts))
SELECT c.invoice_no, c.stock_code, c.customer_id, c.invoice_ts, c.unit_price, e.previous_ts, e.previous_price,
       c.unit_price / e.previous_price - 1 AS change
FROM c JOIN e USING (stock_code, invoice_ts)
"""

PRICE_RESPONSE_SQL = f"""
WITH x AS (SELECT s.category, c.stock_code, c.unit_price, ln(c.unit_price) AS p, ln(c.quantity) AS q
           FROM ({CLEAN_RETAIL_SQL}) c JOIN stock_catalog s USING (stock_code) WHERE c.quantity > 0),
d AS (SELECT *, p - avg(p) OVER w AS dp, q - avg(q) OVER w AS dq,
             min(unit_price) OVER w < max(unit_price) OVER w AS moved FROM x WINDOW w AS (PARTITION BY stock_code)),
b AS (SELECT category, count(*) AS lines, count(DISTINCT stock_code) AS products,
             sum(dp * dp) FILTER (WHERE moved) AS xx, sum(dp * dq) FILTER (WHERE moved) / sum(dp * dp) FILTER (WHERE moved) AS slope
      FROM d GROUP BY category),
r AS (SELECT d.category, sum((dq - slope * CASE WHEN moved THEN dp ELSE 0 END) ** 2) AS rest FROM d JOIN b USING (category) GROUP BY d.category)
SELECT category, lines, products, slope AS elasticity,
       CASE WHEN lines - products - 1 > 0 THEN sqrt(rest / (lines - products - 1) / xx) END AS std_error
FROM b JOIN r USING (category)
"""

SALES_REPORT_SQL = f"""
SELECT month, country, category, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, sum(quantity) AS units, sum(quantity * unit_price) AS revenue
FROM (SELECT c.*, strftime(invoice_ts, '%Y-%m') AS month, coalesce(s.category, 'uncatalogued') AS category
      FROM ({CLEAN_RETAIL_SQL}) c LEFT JOIN stock_catalog s USING (stock_code)) l
GROUP BY CUBE (month, country, category)
"""

NET_PURCHASES_SQL = f"""
WITH e AS (SELECT customer_id, stock_code, invoice_no, min(invoice_ts) AS ts, sum(quantity) AS units, sum(quantity * unit_price) AS value
           FROM ({CLEAN_RETAIL_SQL}) WHERE quantity > 0 GROUP BY ALL
           UNION ALL
           SELECT customer_id, stock_code, NULL, strptime(invoice_date, '%m/%d/%y %H:%M') AS ts, sum(quantity), NULL
           FROM retail_lines WHERE customer_id IS NOT NULL AND quantity < 0 AND invoice_no LIKE 'C%' GROUP BY ALL),
s AS (SELECT *, sum(units) OVER w AS total FROM e WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY ts, units < 0, invoice_no ROWS UNBOUNDED PRECEDING)),
h AS (SELECT *, total - least(0, min(total) OVER w) AS height FROM s WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY ts, units < 0, invoice_no ROWS UNBOUNDED PRECEDING)),
k AS (SELECT *, min(height) OVER (PARTITION BY customer_id, stock_code ORDER BY ts, units < 0, invoice_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest FROM h),
r AS (SELECT *, least(units, height - lowest) AS returned_units FROM k WHERE units > 0)
SELECT customer_id, stock_code, invoice_no, units, value, returned_units, value * (1 - returned_units / units) AS net_value FROM r
"""


def price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the last earlier price of its product."""
    return prices.price_changes(clean_retail_job(spark, tables_dir))


def price_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price elasticity of the units on a line, per product group."""
    lines = clean_retail_job(spark, tables_dir).where("quantity > 0")
    return prices.price_response(category_lines(lines, read_stock_catalog(spark, tables_dir)))


def weekly_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product to expect per week, and how far off such forecasts were lately."""
    return demand.weekly_demand_forecast(clean_retail_job(spark, tables_dir))


def description_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of descriptions that are probably spellings of one product."""
    return spellings.description_variants(clean_retail_job(spark, tables_dir))


def sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales by country and product group with every subtotal."""
    lines = clean_retail_job(spark, tables_dir)
    return reports.sales_report(category_lines(lines, read_stock_catalog(spark, tables_dir), keep_others=True))


def net_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase less the units returned later.

    Returned units that match no purchase are written to a table of their own, which the log names.
    """
    matched = stored(returned_units.match_returns(returned_units.purchases_and_returns(read_retail_lines(spark, tables_dir))))
    report = new_work_folder(spark, "unmatched-returns")
    returned_units.unmatched_returns(matched).write.parquet(report)
    returns, units = spark.read.parquet(report).agg(F.count("*"), F.sum("unmatched_units")).first()
    log.warning("%d returns hold %g units that match no purchase, listed in %s", returns, units or 0, report)
    return returned_units.net_purchases(matched)
