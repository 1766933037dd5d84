"""Forecasts for one-time buyers, and forecasts held against what happened."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tillwise.plans import pipelines
from tillwise.sources.tables import read_receipt_lines


def expected_without_repeats(t, tenure, r, alpha, a, b):
    """The published formula for a customer without repeat purchases."""
    z = t / (alpha + tenure + t)
    term, total = 1.0, 1.0
    for j in range(2000):
        term *= (r + j) * (b + j) * z / ((a + b - 1 + j) * (j + 1))
        total += term
    return (a + b - 1) / (a - 1) * (1 - ((alpha + tenure) / (alpha + tenure + t)) ** r * total)


def test_backtest_counts_every_repeat_customer(spark, tiny, scratch):
    sales = pipelines.clean_sales(read_receipt_lines(spark, tiny))
    result = pipelines.purchase_forecast_backtest(sales, scratch).toPandas()
    lines = sales.toPandas()
    cut = lines.invoice_ts.max() - dt.timedelta(days=84)
    before = lines[lines.invoice_ts < cut].groupby("customer_id").invoice_id.nunique()
    after = lines[lines.invoice_ts >= cut].groupby("customer_id").invoice_id.nunique()
    before = before[before >= 2]
    actual = after.reindex(before.index).fillna(0).groupby(before).sum()
    assert dict(zip(result.frequency, result.customers)) == before.value_counts().to_dict()
    assert dict(zip(result.frequency, result.actual_purchases)) == actual.to_dict()
    assert (result.expected_purchases > 0).all()
