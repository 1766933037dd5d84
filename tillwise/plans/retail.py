"""Jobs over the raw retail invoice lines: cleaning, parsing, RFM and profiling.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame. The SQL constants state the same results for DuckDB over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_retail_timestamp
from tillwise.operators import cleaning, cohorts, period_customers, profiling, rfm
from tillwise.operators.cleaning import CLEAN_RETAIL_COLUMNS
from tillwise.session import cut_lineage, new_work_folder
from tillwise.sources.tables import read_receipt_lines, read_retail_lines

# ------------------------------------------------------------------ SQL statements

CLEAN_RETAIL_SQL = """
SELECT invoice_no, stock_code, description, quantity,
       strptime(invoice_date, '%m/%d/%y %H:%M') AS invoice_ts,
       unit_price, customer_id, country
FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL
  AND quantity >= 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)
"""

DROP_MISSING_KEYS_SQL = """
SELECT * FROM retail_lines WHERE customer_id IS NOT NULL AND description IS NOT NULL
"""

FILTER_VALID_LINES_SQL = """
SELECT * FROM retail_lines
WHERE quantity >= 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)
"""

PARSE_RETAIL_TIMESTAMP_SQL = """
SELECT DISTINCT invoice_date, strptime(invoice_date, '%m/%d/%y %H:%M') AS invoice_ts
FROM retail_lines WHERE invoice_date IS NOT NULL
"""

_CLEAN = f"({CLEAN_RETAIL_SQL})"

CUSTOMER_RECENCY_SQL = f"""
WITH c AS {_CLEAN}, ref AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS t FROM c)
SELECT customer_id, max(invoice_ts) AS last_purchase_ts,
       CAST(floor(date_diff('second', max(invoice_ts), (SELECT t FROM ref)) / 86400) AS BIGINT) AS recency_days
FROM c GROUP BY customer_id
"""

CUSTOMER_FREQUENCY_SQL = f"""
SELECT customer_id, count(DISTINCT invoice_no) AS frequency FROM {_CLEAN} c GROUP BY customer_id
"""

CUSTOMER_MONETARY_SQL = f"""
SELECT customer_id, sum(quantity * unit_price) AS monetary FROM {_CLEAN} c GROUP BY customer_id
"""

RFM_TABLE_SQL = f"""
WITH c AS {_CLEAN}, ref AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS t FROM c)
SELECT customer_id,
       CAST(floor(date_diff('second', max(invoice_ts), (SELECT t FROM ref)) / 86400) AS BIGINT) AS recency_days,
       count(DISTINCT invoice_no) AS frequency,
       sum(quantity * unit_price) AS monetary
FROM c GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH r AS ({RFM_TABLE_SQL}),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS qr,
             quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS qf,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS qm FROM r),
s AS (
  SELECT customer_id, recency_days, frequency, monetary,
         6 - (1 + (recency_days > qr[1])::INT + (recency_days > qr[2])::INT
                + (recency_days > qr[3])::INT + (recency_days > qr[4])::INT) AS r_score,
         1 + (frequency > qf[1])::INT + (frequency > qf[2])::INT
           + (frequency > qf[3])::INT + (frequency > qf[4])::INT AS f_score,
         1 + (monetary > qm[1])::INT + (monetary > qm[2])::INT
           + (monetary > qm[3])::INT + (monetary > qm[4])::INT AS m_score
  FROM r, q)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS m FROM {_CLEAN} c),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
x AS (SELECT f.cohort, (year(a.m) - year(f.cohort)) * 12 + month(a.m) - month(f.cohort) AS k
      FROM a JOIN f USING (customer_id)),
g AS (SELECT cohort, k, count(*) AS customers FROM x GROUP BY cohort, k)
SELECT g.cohort AS cohort_month, CAST(g.k AS INTEGER) AS months_since_first, g.customers,
       s.customers AS cohort_customers, g.customers / s.customers AS retention_share
FROM g JOIN g s ON s.cohort = g.cohort AND s.k = 0
"""

PURCHASE_INTERVALS_SQL = f"""
WITH inv AS (SELECT customer_id, invoice_no, min(invoice_ts) AS t FROM {_CLEAN} c GROUP BY customer_id, invoice_no),
ref AS (SELECT max(t) + INTERVAL 1 DAY AS r FROM inv),
o AS (SELECT customer_id, t, row_number() OVER (PARTITION BY customer_id ORDER BY t DESC) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS n, min(t) OVER (PARTITION BY customer_id) AS f FROM inv),
g AS (SELECT a.customer_id, a.n, a.f, a.t AS l, b.t AS p FROM o a JOIN o b
      ON a.customer_id = b.customer_id AND a.rn = 1 AND b.rn = 2)
SELECT customer_id, n AS invoices, f AS first_invoice_ts, l AS last_invoice_ts,
       date_diff('second', f, l) / 86400.0 / (n - 1) AS mean_gap_days,
       date_diff('second', p, l) / 86400.0 AS last_gap_days,
       date_diff('second', l, (SELECT r FROM ref)) / 86400.0 AS days_since_last,
       CASE WHEN date_diff('second', f, l) > 0
            THEN date_diff('second', l, (SELECT r FROM ref)) / 86400.0 / (date_diff('second', f, l) / 86400.0 / (n - 1))
       END AS overdue_ratio
FROM g
"""

COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
       count(*) AS lines, sum(quantity) AS units, sum(quantity * unit_price) AS revenue,
       sum(quantity * unit_price) / count(DISTINCT invoice_no) AS average_order_value
FROM {_CLEAN} c GROUP BY country
"""

CUSTOMER_ACTIVE_SPAN_SQL = f"""
SELECT customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       CAST(floor(date_diff('second', min(invoice_ts), max(invoice_ts)) / 86400) AS BIGINT) AS span_days,
       floor(date_diff('second', min(invoice_ts), max(invoice_ts)) / 86400) / 7.0 AS span_weeks
FROM {_CLEAN} c GROUP BY customer_id
"""

LOG_FEATURES_SQL = f"""
SELECT customer_id, ln(1 + recency_days) AS log_recency, ln(1 + frequency) AS log_frequency,
       ln(1 + monetary) AS log_monetary
FROM ({RFM_TABLE_SQL}) r
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH l AS ({LOG_FEATURES_SQL}),
s AS (SELECT avg(log_recency) mr, stddev_pop(log_recency) sr, avg(log_frequency) mf,
             stddev_pop(log_frequency) sf, avg(log_monetary) mm, stddev_pop(log_monetary) sm FROM l)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (log_recency - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (log_frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0.0 ELSE (log_monetary - mm) / sm END AS monetary_z
FROM l, s
"""

TREND_LINES_SQL = f"""
WITH r AS ({RFM_TABLE_SQL})
SELECT 'recency_days' AS x_column, 'raw' AS scale, regr_count(monetary, recency_days) AS points,
       regr_slope(monetary, recency_days) AS slope, regr_intercept(monetary, recency_days) AS intercept FROM r
UNION ALL
SELECT 'recency_days', 'log1p', regr_count(ln(1 + monetary), ln(1 + recency_days)),
       regr_slope(ln(1 + monetary), ln(1 + recency_days)), regr_intercept(ln(1 + monetary), ln(1 + recency_days)) FROM r
UNION ALL
SELECT 'frequency', 'raw', regr_count(monetary, frequency),
       regr_slope(monetary, frequency), regr_intercept(monetary, frequency) FROM r
UNION ALL
SELECT 'frequency', 'log1p', regr_count(ln(1 + monetary), ln(1 + frequency)),
       regr_slope(ln(1 + monetary), ln(1 + frequency)), regr_intercept(ln(1 + monetary), ln(1 + frequency)) FROM r
"""

TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM retail_lines
"""

COLUMN_INFO_SQL = """
SELECT 1 AS position, 'invoice_no' AS column_name, 'string' AS data_type, count(invoice_no) AS non_null_count FROM retail_lines
UNION ALL SELECT 2, 'stock_code', 'string', count(stock_code) FROM retail_lines
UNION ALL SELECT 3, 'description', 'string', count(description) FROM retail_lines
UNION ALL SELECT 4, 'quantity', 'double', count(quantity) FILTER (WHERE NOT isnan(quantity)) FROM retail_lines
UNION ALL SELECT 5, 'invoice_date', 'string', count(invoice_date) FROM retail_lines
UNION ALL SELECT 6, 'unit_price', 'double', count(unit_price) FILTER (WHERE NOT isnan(unit_price)) FROM retail_lines
UNION ALL SELECT 7, 'customer_id', 'bigint', count(customer_id) FROM retail_lines
UNION ALL SELECT 8, 'country', 'string', count(country) FROM retail_lines
UNION ALL SELECT 9, 'ingested_at', 'timestamp', count(ingested_at) FROM retail_lines
"""

PREVIEW_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
         description NULLS FIRST, quantity NULLS FIRST, invoice_date NULLS FIRST, unit_price NULLS FIRST,
         customer_id NULLS FIRST, country NULLS FIRST) AS INTEGER) AS position,
       invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, ingested_at
FROM retail_lines
ORDER BY position LIMIT 5
"""

ANALYSIS_DATE_SQL = f"""
SELECT (SELECT max(invoice_ts) FROM {_CLEAN} c) + INTERVAL 1 DAY AS rfm_reference_ts,
       (SELECT max(coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                            try_strptime(invoice_date, '%Y-%m-%d'),
                            try_strptime(invoice_date, '%d.%m.%Y %H:%M')))
        FROM receipt_lines
        WHERE quantity > 0 AND NOT isnan(quantity) AND invoice_id NOT LIKE 'C%'
          AND CAST(replace(amount, ',', '.') AS DOUBLE) > 0
          AND invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
          AND amount IS NOT NULL) + INTERVAL 2 DAY AS clv_reference_ts
"""

# ------------------------------------------------------------------ jobs


def clean_retail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid retail purchase lines (the input of segmentation and baskets)."""
    return cleaning.clean_retail(read_retail_lines(spark, tables_dir))


def drop_missing_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_missing_keys(read_retail_lines(spark, tables_dir))


def filter_valid_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_valid_lines(read_retail_lines(spark, tables_dir))


def parse_retail_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice time text with its parsed timestamp; bad text fails the job."""
    texts = read_retail_lines(spark, tables_dir).select("invoice_date").where(F.col("invoice_date").isNotNull())
    return texts.distinct().select("invoice_date", parse_retail_timestamp("invoice_date").alias("invoice_ts"))


def analysis_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference instants of segmentation (latest valid line + 1 day) and CLV (+ 2 days)."""
    retail = clean_retail_job(spark, tables_dir)
    sales = cleaning.valid_sales(read_receipt_lines(spark, tables_dir))
    return spark.range(1).select(
        rfm.reference_instant(retail, 1).alias("rfm_reference_ts"),
        rfm.reference_instant(sales, 2).alias("clv_reference_ts"),
    )


def customer_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_recency(clean_retail_job(spark, tables_dir))


def customer_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_frequency(clean_retail_job(spark, tables_dir))


def customer_monetary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_monetary(clean_retail_job(spark, tables_dir))


def rfm_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer from the valid retail lines."""
    return rfm.rfm_table(clean_retail_job(spark, tables_dir))


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quintile scores 1 to 5 for recency, frequency and monetary value, and their code."""
    return rfm.rfm_scores(rfm_table_job(spark, tables_dir))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers buying again in each later month."""
    return cohorts.cohort_retention(clean_retail_job(spark, tables_dir))


def customers_in_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the 1, 7, 30 and 90 days up to each date, answered from stored daily summaries."""
    folder = new_work_folder(spark, "daily-customers")
    period_customers.add_lines(clean_retail_job(spark, tables_dir), folder)
    summaries = cut_lineage(period_customers.daily_summaries(spark, folder))
    return period_customers.customers_in_periods(summaries, period_customers.trailing_periods(summaries, [1, 7, 30, 90]))


def purchase_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and last gap between a repeat customer's invoices, and how overdue the next one is."""
    return rfm.purchase_intervals(clean_retail_job(spark, tables_dir))


def country_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, invoices, units, revenue and average order value per country."""
    return rfm.country_summary(clean_retail_job(spark, tables_dir))


def customer_active_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_active_span(clean_retail_job(spark, tables_dir))


def log_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.log_features(rfm_table_job(spark, tables_dir))


def standardize_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.standardize_features(log_features_job(spark, tables_dir))


def trend_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.trend_lines(rfm_table_job(spark, tables_dir))


def column_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_info(read_retail_lines(spark, tables_dir))


def table_shape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_shape(read_retail_lines(spark, tables_dir))


def approx_distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(read_retail_lines(spark, tables_dir))


def preview_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw lines by arrival time, ties ordered by the other columns."""
    lines = read_retail_lines(spark, tables_dir)
    order = ["ingested_at"] + [c for c in lines.columns if c != "ingested_at"]
    return profiling.preview(lines, 5, order)


def duplicate_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(
        {"receipt_lines": read_receipt_lines(spark, tables_dir), "retail_lines": read_retail_lines(spark, tables_dir)}
    )


def cap_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid retail lines with quantity and unit price capped at their upper fences."""
    clean = clean_retail_job(spark, tables_dir)
    return cleaning.cap_outliers(clean, ["quantity", "unit_price"]).select(*CLEAN_RETAIL_COLUMNS)
