"""Jobs from end to end on small made-up tables, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.plans import baskets, pipelines, retail, sales, segmentation
from tillwise.sources.tables import (
    MODEL_PARAMS_SCHEMA, RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA, STOCK_CATALOG_SCHEMA,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Receipts of 40 customers, customer c spending c on each of 1 + c % 4 days, and
    invoices of two product groups."""
    folder = str(tmp_path_factory.mktemp("tables"))
    receipts = [
        (f"{c}-{k}", f"2021-0{1 + k}-{1 + c % 28:02d}", c, 1.0, f"{c},0") for c in range(1, 41) for k in range(1 + c % 4)
    ]
    receipts += [receipts[0], ("C9", "2021-01-01", 1, -1.0, "3"), ("9", None, 2, 1.0, "3")]
    when = dt.datetime(2021, 1, 1)
    invoices = [(f"{i}", code, None if i == 0 else code.lower(), 1.0, "1/2/21 9:00", 2.0, i % 5, "FR", when)
                for i in range(10) for code in (["A1", "B1"] if i < 4 else ["A2"])]
    catalog = [("A1", "x", "kitchen", 1.0), ("A2", "y", "kitchen", 1.0), ("B1", "z", "party", 1.0)]
    params = [("one", 0.5, 6.0, 0.8, 2.5, 2.0, 3.0, 15.0), ("two", 1.5, 9.0, 1.2, 3.0, 2.0, 4.0, 10.0)]
    for name, rows, schema in (
        ("receipt_lines", receipts, RECEIPT_LINES_SCHEMA), ("retail_lines", invoices + invoices[-1:] * 2, RETAIL_LINES_SCHEMA),
        ("stock_catalog", catalog, STOCK_CATALOG_SCHEMA), ("model_params", params, MODEL_PARAMS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_repeated_rows_are_counted_per_table(spark, tables):
    found = {r["table_name"]: r["duplicate_rows"] for r in retail.duplicate_row_count_job(spark, tables).collect()}
    assert found == {"receipt_lines": 1, "retail_lines": 2}


def test_approximate_counts_are_close(spark, tables):
    found = {r[0]: r[1] for r in retail.approx_distinct_counts_job(spark, tables).collect()}
    assert found["stock_code"] == 3 and found["invoice_no"] == pytest.approx(10, abs=1)


def test_box_numbers_before_and_after_capping(spark, tables):
    rows = {(r["stage"], r["column_name"]): r for r in sales.box_stats_job(spark, tables).collect()}
    prices = sorted([float(c) for c in range(1, 41) for _ in range(1 + c % 4)] + [1.0])
    place = lambda p: prices[int(p * (len(prices) - 1))] + (p * (len(prices) - 1) % 1) * (
        prices[int(p * (len(prices) - 1)) + 1] - prices[int(p * (len(prices) - 1))])
    for stage in ("before_cap", "after_cap"):
        price, units = rows[stage, "unit_price"], rows[stage, "quantity"]
        assert (price["q1"], price["q3"]) == pytest.approx((place(0.25), place(0.75)))
        assert (price["lower_whisker"], price["upper_whisker"], price["outlier_count"]) == (1.0, 40.0, 0)
        assert (units["q1"], units["iqr"], units["outlier_count"]) == (1.0, 0.0, 0)


def test_category_rules_by_hand(spark, tables):
    # Invoice 0 has no description and drops out: 9 with kitchen, 3 of them with party.
    rules = {tuple(r["antecedents"]): r for r in baskets.category_rules_job(spark, tables).collect()}
    assert rules["party",]["confidence"] == 1.0 and rules["kitchen",]["confidence"] == pytest.approx(1 / 3)
    assert all(r["lift"] == pytest.approx(1.0) and r["support"] == pytest.approx(1 / 3) for r in rules.values())


def test_predicted_value_is_attached_to_repeat_buyers(spark, tables):
    attached = sales.attach_clv_job(spark, tables, "one").collect()
    assert {r["customer_id"] for r in attached if r["clv"] is None} == {c for c in range(1, 41) if c % 4 == 0}
    assert len(attached) == 40
    best = sales.top_predicted_clv_job(spark, tables).collect()
    every = sales.predicted_clv_job(spark, tables).collect()
    for name in ("one", "two"):
        values = sorted((r["clv"] for r in every if r["param_set"] == name), reverse=True)[:10]
        assert [r["clv"] for r in sorted(best, key=lambda r: r["position"]) if r["param_set"] == name] == values


def test_value_classes_split_customers_in_quarters(spark, tables):
    exact = {r["customer_id"]: r["class"] for r in sales.value_classes_job(spark, tables).collect()}
    assert sorted(exact.values()).count("A") == 10 and sorted(exact.values()).count("D") == 10
    approximate = {r["customer_id"]: r["class"] for r in sales.value_classes_approx_job(spark, tables).collect()}
    assert sum(exact[c] != approximate[c] for c in exact) <= 3


def test_reports_and_restart(spark, tables, tiny):
    report = pipelines.lifetime_value_report_job(spark, tables)
    assert {r["customer_id"] for r in report.collect()} == {c for c in range(1, 41) if c % 4}
    segments = pipelines.segment_customers_job(spark, tiny)
    again = pipelines.resume_segmentation_from_snapshot_job(spark, tiny)
    count = lambda df: sorted(map(tuple, df.groupBy("segment_name").agg(F.count("*")).collect()))
    assert count(segments) == count(again) and len(count(segments)) == 4
    chosen = segmentation.choose_segment_count_job(spark, tiny).collect()
    assert {r["criterion"] for r in chosen} == {"inertia", "distortion"} and all(1 < r["chosen_k"] < 9 for r in chosen)
