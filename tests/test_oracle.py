"""Every job with a SQL statement gives the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the copy with nulls, repeats and odd keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from tillwise.plans import baskets, pipelines, products, retail, sales, segmentation
from tillwise.streaming import revenue_stream

CASES = [
    (retail.clean_retail_job, retail.CLEAN_RETAIL_SQL),
    (retail.drop_missing_keys_job, retail.DROP_MISSING_KEYS_SQL),
    (retail.filter_valid_lines_job, retail.FILTER_VALID_LINES_SQL),
    (retail.parse_retail_timestamp_job, retail.PARSE_RETAIL_TIMESTAMP_SQL),
    (retail.customer_recency_job, retail.CUSTOMER_RECENCY_SQL),
    (retail.customer_frequency_job, retail.CUSTOMER_FREQUENCY_SQL),
    (retail.customer_monetary_job, retail.CUSTOMER_MONETARY_SQL),
    (retail.rfm_table_job, retail.RFM_TABLE_SQL),
    (retail.rfm_scores_job, retail.RFM_SCORES_SQL),
    (retail.cohort_retention_job, retail.COHORT_RETENTION_SQL),
    (retail.purchase_intervals_job, retail.PURCHASE_INTERVALS_SQL),
    (retail.country_summary_job, retail.COUNTRY_SUMMARY_SQL),
    (retail.customer_active_span_job, retail.CUSTOMER_ACTIVE_SPAN_SQL),
    (retail.log_features_job, retail.LOG_FEATURES_SQL),
    (retail.standardize_features_job, retail.STANDARDIZE_FEATURES_SQL),
    (retail.trend_lines_job, retail.TREND_LINES_SQL),
    (retail.table_shape_job, retail.TABLE_SHAPE_SQL),
    (retail.column_info_job, retail.COLUMN_INFO_SQL),
    (retail.preview_lines_job, retail.PREVIEW_LINES_SQL),
    (retail.analysis_date_job, retail.ANALYSIS_DATE_SQL),
    (sales.parse_decimal_comma_job, sales.PARSE_DECIMAL_COMMA_SQL),
    (sales.parse_timestamp_job, sales.PARSE_TIMESTAMP_SQL),
    (sales.drop_cancellations_job, sales.DROP_CANCELLATIONS_SQL),
    (sales.drop_incomplete_rows_job, sales.DROP_INCOMPLETE_ROWS_SQL),
    (sales.distinct_counts_job, sales.DISTINCT_COUNTS_SQL),
    (sales.null_counts_job, sales.NULL_COUNTS_SQL),
    (sales.outlier_fences_job, sales.OUTLIER_FENCES_SQL),
    (sales.clean_sales_job, sales.CLEAN_SALES_SQL),
    (sales.describe_numeric_job, sales.DESCRIBE_NUMERIC_SQL),
    (sales.customer_totals_job, sales.CUSTOMER_TOTALS_SQL),
    (sales.repeat_and_churn_rate_job, sales.REPEAT_AND_CHURN_RATE_SQL),
    (sales.customer_value_metrics_job, sales.CUSTOMER_VALUE_METRICS_SQL),
    (sales.historic_clv_job, sales.HISTORIC_CLV_SQL),
    (sales.value_classes_job, sales.VALUE_CLASSES_SQL),
    (sales.class_summary_job, sales.CLASS_SUMMARY_SQL),
    (sales.top_historic_clv_job, sales.TOP_HISTORIC_CLV_SQL),
    (sales.repeat_customer_lines_job, sales.REPEAT_CUSTOMER_LINES_SQL),
    (sales.purchase_history_job, sales.PURCHASE_HISTORY_SQL),
    (sales.purchase_model_likelihood_job, sales.PURCHASE_MODEL_LIKELIHOOD_SQL),
    (sales.spend_model_likelihood_job, sales.SPEND_MODEL_LIKELIHOOD_SQL),
    (sales.expected_order_value_job, sales.EXPECTED_ORDER_VALUE_SQL),
    (sales.customer_alive_probability_job, sales.CUSTOMER_ALIVE_PROBABILITY_SQL),
    (segmentation.assign_segments_job, segmentation.ASSIGN_SEGMENTS_SQL),
    (segmentation.cluster_profile_job, segmentation.CLUSTER_PROFILE_SQL),
    (baskets.item_catalog_job, baskets.ITEM_CATALOG_SQL),
    (baskets.baskets_job, baskets.BASKETS_SQL),
    (baskets.basket_incidence_job, baskets.BASKET_INCIDENCE_SQL),
    (baskets.basket_matrix_job, baskets.BASKET_MATRIX_SQL),
    (pipelines.write_rfm_snapshot_job, retail.RFM_TABLE_SQL),
    (pipelines.upsert_rfm_snapshot_job, retail.RFM_TABLE_SQL),
    (pipelines.write_segments_job, segmentation.ASSIGN_SEGMENTS_SQL),
    (pipelines.historic_value_report_job, sales.HISTORIC_CLV_SQL),
    (sales.repurchase_survival_job, sales.REPURCHASE_SURVIVAL_SQL),
    (products.price_changes_job, products.PRICE_CHANGES_SQL),
    (products.price_response_job, products.PRICE_RESPONSE_SQL),
    (products.sales_report_job, products.SALES_REPORT_SQL),
    (products.net_purchases_job, products.NET_PURCHASES_SQL),
    (revenue_stream.revenue_by_day_job, revenue_stream.REVENUE_BY_DAY_SQL),
]


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(d) for d in _folders(data_root)}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, connections, job, sql):
    for folder, con in connections.items():
        got = job(spark, folder).collect()
        assert_same_rows(got, con.execute(sql).fetchall())
