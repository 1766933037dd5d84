"""Jobs over the raw receipt lines: parsing, cleaning, historic value and purchase models.

Each job takes the Spark session and the folder holding the input tables. The SQL
constants state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_decimal_comma, parse_receipt_timestamp
from tillwise.operators import cleaning, cohorts, profiling, purchase_models as pm, value
from tillwise.operators.quantiles import in_ranges
from tillwise.operators.rfm import summary_and_reference
from tillwise.sources.tables import read_model_params, read_receipt_lines, read_retail_lines
from tillwise.session import cut_lineage

# ------------------------------------------------------------------ SQL statements

_TS = """coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), try_strptime(invoice_date, '%Y-%m-%d'),
                 try_strptime(invoice_date, '%d.%m.%Y %H:%M'))"""

PARSE_DECIMAL_COMMA_SQL = """
SELECT invoice_id, amount, CAST(replace(amount, ',', '.') AS DOUBLE) AS unit_price FROM receipt_lines
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT DISTINCT invoice_date, {_TS} AS invoice_ts FROM receipt_lines WHERE invoice_date IS NOT NULL
"""

DROP_CANCELLATIONS_SQL = """
SELECT * FROM (
  SELECT invoice_id, invoice_date, customer_id, quantity, amount,
         CAST(replace(amount, ',', '.') AS DOUBLE) AS unit_price
  FROM receipt_lines)
WHERE invoice_id IS NOT NULL AND quantity > 0 AND NOT isnan(quantity)
  AND unit_price > 0 AND NOT isnan(unit_price) AND NOT starts_with(invoice_id, 'C')
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM receipt_lines
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
  AND quantity IS NOT NULL AND NOT isnan(quantity) AND amount IS NOT NULL
"""

DISTINCT_COUNTS_SQL = """
SELECT 'invoice_id' AS column_name, count(DISTINCT invoice_id) AS distinct_count FROM receipt_lines
UNION ALL SELECT 'invoice_date', count(DISTINCT invoice_date) FROM receipt_lines
UNION ALL SELECT 'customer_id', count(DISTINCT customer_id) FROM receipt_lines
UNION ALL SELECT 'quantity', count(DISTINCT quantity) FILTER (WHERE NOT isnan(quantity)) FROM receipt_lines
UNION ALL SELECT 'amount', count(DISTINCT amount) FROM receipt_lines
"""

NULL_COUNTS_SQL = """
SELECT 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS null_count FROM receipt_lines
UNION ALL SELECT 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM receipt_lines
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM receipt_lines
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) FROM receipt_lines
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM receipt_lines
"""

VALID_SALES_SQL = f"""
SELECT invoice_id, {_TS} AS invoice_ts, customer_id, quantity, CAST(replace(amount, ',', '.') AS DOUBLE) AS unit_price
FROM receipt_lines
WHERE invoice_id IS NOT NULL AND NOT starts_with(invoice_id, 'C') AND quantity > 0 AND NOT isnan(quantity)
  AND CAST(replace(amount, ',', '.') AS DOUBLE) > 0
  AND invoice_date IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
"""

OUTLIER_FENCES_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
q AS (SELECT quantile_cont(quantity, 0.01) AS q01, quantile_cont(quantity, 0.99) AS q99,
             quantile_cont(unit_price, 0.01) AS p01, quantile_cont(unit_price, 0.99) AS p99 FROM v)
SELECT 'quantity' AS column_name, q01 AS p01, q99 AS p99,
       q01 - 1.5 * (q99 - q01) AS lower_fence, q99 + 1.5 * (q99 - q01) AS upper_fence FROM q
UNION ALL
SELECT 'unit_price', p01, p99, p01 - 1.5 * (p99 - p01), p99 + 1.5 * (p99 - p01) FROM q
"""

CLEAN_SALES_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
f AS (SELECT quantile_cont(quantity, 0.99) + 1.5 * (quantile_cont(quantity, 0.99) - quantile_cont(quantity, 0.01)) AS uq,
             quantile_cont(unit_price, 0.99) + 1.5 * (quantile_cont(unit_price, 0.99) - quantile_cont(unit_price, 0.01)) AS up
      FROM v)
SELECT invoice_id, invoice_ts, customer_id,
       CASE WHEN quantity > uq THEN uq ELSE quantity END AS quantity,
       CASE WHEN unit_price > up THEN up ELSE unit_price END AS unit_price
FROM v, f
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT 'customer_id' AS column_name, count(customer_id) AS count, avg(customer_id) AS mean,
       stddev_samp(customer_id) AS std, CAST(min(customer_id) AS DOUBLE) AS min,
       quantile_cont(customer_id, 0.25) AS q25, quantile_cont(customer_id, 0.5) AS q50,
       quantile_cont(customer_id, 0.75) AS q75, CAST(max(customer_id) AS DOUBLE) AS max FROM c
UNION ALL
SELECT 'quantity', count(quantity), avg(quantity), stddev_samp(quantity), min(quantity),
       quantile_cont(quantity, 0.25), quantile_cont(quantity, 0.5), quantile_cont(quantity, 0.75), max(quantity) FROM c
UNION ALL
SELECT 'unit_price', count(unit_price), avg(unit_price), stddev_samp(unit_price), min(unit_price),
       quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.5), quantile_cont(unit_price, 0.75),
       max(unit_price) FROM c
"""

CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(DISTINCT invoice_id) AS total_transactions_num, sum(quantity) AS total_quantity,
       sum(quantity * unit_price) AS total_income
FROM ({CLEAN_SALES_SQL}) c GROUP BY customer_id
"""

REPEAT_AND_CHURN_RATE_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE total_transactions_num > 1) AS repeat_customers,
       (count(*) FILTER (WHERE total_transactions_num > 1)) / count(*) AS repeat_rate,
       1 - (count(*) FILTER (WHERE total_transactions_num > 1)) / count(*) AS churn_rate
FROM ({CUSTOMER_TOTALS_SQL}) t
"""

CUSTOMER_VALUE_METRICS_SQL = f"""
WITH t AS ({CUSTOMER_TOTALS_SQL}), n AS (SELECT count(*) AS n FROM t)
SELECT customer_id, total_transactions_num, total_quantity, total_income,
       total_income / total_transactions_num AS average_order_value,
       total_transactions_num / n AS purchase_frequency,
       total_income / 3 AS profit_margin,
       (total_income / total_transactions_num) * (total_transactions_num / n) AS customer_value
FROM t, n
"""

HISTORIC_CLV_SQL = f"""
WITH m AS ({CUSTOMER_VALUE_METRICS_SQL}), ch AS ({REPEAT_AND_CHURN_RATE_SQL}),
s AS (SELECT m.*, CASE WHEN ch.churn_rate = 0 THEN NULL
                       ELSE customer_value / ch.churn_rate * profit_margin END AS customer_lifetime_value
      FROM m, ch),
e AS (SELECT quantile_cont(customer_lifetime_value, 0.25) AS e1, quantile_cont(customer_lifetime_value, 0.5) AS e2,
             quantile_cont(customer_lifetime_value, 0.75) AS e3 FROM s)
SELECT s.*, CASE WHEN customer_lifetime_value IS NULL THEN NULL
                 WHEN customer_lifetime_value <= e1 THEN 'D' WHEN customer_lifetime_value <= e2 THEN 'C'
                 WHEN customer_lifetime_value <= e3 THEN 'B' ELSE 'A' END AS class
FROM s, e
"""

VALUE_CLASSES_SQL = f"""
SELECT customer_id, customer_lifetime_value, class FROM ({HISTORIC_CLV_SQL}) h
"""

CLASS_SUMMARY_SQL = f"""
WITH h AS ({HISTORIC_CLV_SQL}), labels(class) AS (VALUES ('D'), ('C'), ('B'), ('A'))
SELECT l.class, count(h.customer_id) AS customers,
       coalesce(sum(total_transactions_num), 0) AS sum_total_transactions_num,
       coalesce(sum(total_quantity), 0) AS sum_total_quantity,
       coalesce(sum(total_income), 0) AS sum_total_income,
       coalesce(sum(average_order_value), 0) AS sum_average_order_value,
       coalesce(sum(purchase_frequency), 0) AS sum_purchase_frequency,
       coalesce(sum(profit_margin), 0) AS sum_profit_margin,
       coalesce(sum(customer_value), 0) AS sum_customer_value,
       coalesce(sum(customer_lifetime_value), 0) AS sum_customer_lifetime_value,
       avg(total_transactions_num) AS mean_total_transactions_num, avg(total_quantity) AS mean_total_quantity,
       avg(total_income) AS mean_total_income, avg(average_order_value) AS mean_average_order_value,
       avg(purchase_frequency) AS mean_purchase_frequency, avg(profit_margin) AS mean_profit_margin,
       avg(customer_value) AS mean_customer_value, avg(customer_lifetime_value) AS mean_customer_lifetime_value
FROM labels l LEFT JOIN h ON h.class = l.class
GROUP BY l.class
"""

TOP_HISTORIC_CLV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_lifetime_value DESC, customer_id) AS INTEGER) AS position,
       customer_id, total_income, customer_lifetime_value, class
FROM ({HISTORIC_CLV_SQL}) h WHERE customer_lifetime_value IS NOT NULL
ORDER BY position LIMIT 5
"""

REPEAT_CUSTOMER_LINES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT * FROM c WHERE customer_id IN
  (SELECT customer_id FROM c GROUP BY customer_id HAVING count(DISTINCT invoice_id) >= 2)
"""

PURCHASE_HISTORY_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}), ref AS (SELECT max(invoice_ts) + INTERVAL 2 DAY AS t FROM c)
SELECT customer_id,
       floor(date_diff('second', min(invoice_ts), max(invoice_ts)) / 86400) / 7.0 AS active_weeks,
       floor(date_diff('second', min(invoice_ts), (SELECT t FROM ref)) / 86400) / 7.0 AS tenure_weeks,
       count(DISTINCT invoice_id) AS frequency,
       sum(quantity * unit_price) / count(DISTINCT invoice_id) AS monetary
FROM c GROUP BY customer_id HAVING count(DISTINCT invoice_id) >= 2
"""

PURCHASE_MODEL_LIKELIHOOD_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL})
SELECT param_set, count(*) AS customers,
       sum(lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + frequency) - lgamma(b)
           - lgamma(a + b + frequency)
           + ln(pow(alpha + tenure_weeks, -(r + frequency))
                + CASE WHEN frequency > 0 THEN a / (b + frequency - 1) * pow(alpha + active_weeks, -(r + frequency))
                       ELSE 0 END)) AS log_likelihood
FROM h, model_params GROUP BY param_set
"""

SPEND_MODEL_LIKELIHOOD_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_SQL})
SELECT param_set, count(*) AS customers,
       sum(lgamma(p * frequency + q) - lgamma(p * frequency) - lgamma(q) + q * ln(v)
           + (p * frequency - 1) * ln(monetary) + p * frequency * ln(frequency)
           - (p * frequency + q) * ln(v + frequency * monetary)) AS log_likelihood
FROM h, model_params GROUP BY param_set
"""

EXPECTED_ORDER_VALUE_SQL = f"""
SELECT param_set, customer_id, p * (v + frequency * monetary) / (p * frequency + q - 1) AS expected_order_value
FROM ({PURCHASE_HISTORY_SQL}) h, model_params
"""

CUSTOMER_ALIVE_PROBABILITY_SQL = f"""
SELECT param_set, customer_id,
       1.0 / (1.0 + a / (b + frequency - 1)
                    * pow((alpha + tenure_weeks) / (alpha + active_weeks), r + frequency)) AS alive_probability
FROM ({PURCHASE_HISTORY_SQL}) h, model_params
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH i AS (SELECT customer_id, invoice_id, min(invoice_ts) AS ts FROM ({CLEAN_SALES_SQL}) s GROUP BY ALL),
e AS (SELECT max(invoice_ts) + INTERVAL 2 DAY AS t FROM ({CLEAN_SALES_SQL}) s),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts) AS n FROM i),
w AS (SELECT date_trunc('quarter', a.ts)::DATE AS first_quarter, b.ts IS NOT NULL AS closed,
             CAST(floor(date_diff('second', a.ts, coalesce(b.ts, e.t)) / 86400) AS BIGINT) AS days
      FROM o a CROSS JOIN e LEFT JOIN o b ON a.customer_id = b.customer_id AND b.n = 2 WHERE a.n = 1),
d AS (SELECT first_quarter, days, count(*) FILTER (WHERE closed) AS returned FROM w GROUP BY ALL HAVING returned > 0),
r AS (SELECT d.first_quarter, d.days, count(*) AS at_risk, any_value(d.returned) AS returned
      FROM d JOIN w ON w.first_quarter = d.first_quarter AND w.days >= d.days GROUP BY ALL)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY first_quarter ORDER BY days) AS waiting_share FROM r
"""

# ------------------------------------------------------------------ jobs


def raw_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_receipt_lines(spark, tables_dir)


def parse_decimal_comma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt amounts read with the comma as decimal point; bad text fails the job."""
    return raw_receipts(spark, tables_dir).select(
        "invoice_id", "amount", parse_decimal_comma("amount").alias("unit_price")
    )


def parse_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct receipt time text with its parsed timestamp; unknown formats fail."""
    texts = raw_receipts(spark, tables_dir).select("invoice_date").where(F.col("invoice_date").isNotNull())
    return texts.distinct().select("invoice_date", parse_receipt_timestamp("invoice_date").alias("invoice_ts"))


def drop_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    receipts = raw_receipts(spark, tables_dir)
    cleaning.require_readable(receipts)
    return cleaning.drop_cancellations(cleaning.with_unit_price(receipts))


def drop_incomplete_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(raw_receipts(spark, tables_dir))


def distinct_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_counts(raw_receipts(spark, tables_dir))


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(raw_receipts(spark, tables_dir))


def profile_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of both raw lines tables, a row per table and column."""
    return profiling.profile_tables(
        {"receipt_lines": raw_receipts(spark, tables_dir), "retail_lines": read_retail_lines(spark, tables_dir)}
    )


def outlier_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = cleaning.sales_value_counts(raw_receipts(spark, tables_dir))
    return cleaning.fences_table(counts, ["quantity", "unit_price"])


def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid receipt lines with high quantity and price outliers capped."""
    return cleaning.clean_sales(raw_receipts(spark, tables_dir))


def describe_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(clean_sales_job(spark, tables_dir), ["customer_id", "quantity", "unit_price"])


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of quantity and unit price before and after capping."""
    cols = ["quantity", "unit_price"]
    counts = cleaning.sales_value_counts(raw_receipts(spark, tables_dir))
    fences = cleaning.fences_of(counts, cols)
    upper = F.create_map(*[F.lit(x) for c in cols for x in (c, fences[c]["upper_fence"])])
    capped = in_ranges(counts.withColumn("value", F.least("value", upper[F.col("name")])))
    return profiling.box_stats(counts, cols, "before_cap").unionByName(profiling.box_stats(capped, cols, "after_cap"))


def customer_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.customer_totals(clean_sales_job(spark, tables_dir))


def repeat_and_churn_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.repeat_and_churn_rate(customer_totals_job(spark, tables_dir))


def customer_value_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.customer_value_metrics(customer_totals_job(spark, tables_dir))


def historic_clv_table(sales: DataFrame, approx_classes: bool = False) -> DataFrame:
    """Historic value and class per customer from cleaned sales lines.

    The per-customer totals are checkpointed once: the customer count, the churn
    rate and every quantile pass then read that table instead of aggregating the
    lines again.
    """
    return historic_clv_of(cut_lineage(value.customer_totals(sales)), approx_classes)


def historic_clv_of(totals: DataFrame, approx_classes: bool = False) -> DataFrame:
    """Historic value and class from stored per-customer totals."""
    return value.historic_clv(
        value.customer_value_metrics(totals), value.repeat_and_churn_rate(totals), approx_classes=approx_classes
    )


def historic_clv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historic lifetime value score and quartile class of every sales customer."""
    return historic_clv_table(clean_sales_job(spark, tables_dir))


def value_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return historic_clv_job(spark, tables_dir).select("customer_id", "customer_lifetime_value", "class")


def value_classes_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value classes from approximate quartiles, for very many customers."""
    classed = historic_clv_table(clean_sales_job(spark, tables_dir), approx_classes=True)
    return classed.select("customer_id", "customer_lifetime_value", "class")


def class_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value.class_summary(historic_clv_job(spark, tables_dir))


def top_historic_clv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = value.top_by(historic_clv_job(spark, tables_dir), "customer_lifetime_value", 5)
    return top.select("position", "customer_id", "total_income", "customer_lifetime_value", "class")


def repurchase_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long new customers take to buy again, by quarter of their first purchase."""
    receipts = raw_receipts(spark, tables_dir)
    cleaning.require_readable(receipts)
    return cohorts.repurchase_survival(cleaning.valid_sales(receipts))


def repeat_customer_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.repeat_customer_lines(clean_sales_job(spark, tables_dir))


def purchase_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeat customer: active and tenure weeks, invoices and mean income per invoice."""
    return pm.purchase_history(clean_sales_job(spark, tables_dir))


def purchase_model_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.purchase_model_likelihood(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def spend_model_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.spend_model_likelihood(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def fit_bgnbd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalised maximum-likelihood BG/NBD parameters with a convergence flag."""
    return pm.bgnbd_fit_table(spark, pm.fit_bgnbd(purchase_history_job(spark, tables_dir)))


def fit_gamma_gamma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalised maximum-likelihood Gamma-Gamma parameters, convergence and q > 1."""
    return pm.gamma_gamma_fit_table(spark, pm.fit_gamma_gamma(purchase_history_job(spark, tables_dir)))


def expected_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.expected_purchases(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def customer_alive_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter set, the chance that each repeat customer is still buying."""
    return pm.alive_probability(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def expected_order_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.expected_order_value(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def predicted_clv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.predicted_clv(purchase_history_job(spark, tables_dir), read_model_params(spark, tables_dir))


def top_predicted_clv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parameter set, the ten customers with the highest predicted value."""
    top = value.top_by(predicted_clv_job(spark, tables_dir), "clv", 10, partition="param_set")
    return top.select("param_set", "position", "customer_id", "clv")


def attach_clv_job(spark: SparkSession, tables_dir: str, param_set: str = "baseline") -> DataFrame:
    """Every sales customer's historic value and class, plus predicted value if a repeat buyer."""
    summary, ref = summary_and_reference(clean_sales_job(spark, tables_dir), 2, invoice_col="invoice_id")
    historic = historic_clv_of(value.totals_of(summary)).select("customer_id", "customer_lifetime_value", "class")
    params = read_model_params(spark, tables_dir).where(F.col("param_set") == F.lit(param_set))
    predicted = pm.predicted_clv(pm.history_of(summary, ref), params).select("customer_id", "clv")
    return historic.join(predicted, "customer_id", "left")
