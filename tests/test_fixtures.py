"""Small hand-built inputs with known answers: cleaning, RFM, value, quantiles, scoring."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import cleaning, quantiles, rfm
from tillwise.operators.baskets import baskets
from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA

ARRIVED = dt.datetime(2011, 1, 1)


@pytest.fixture()
def retail_small(spark):
    # Made-up invoice lines: one repeated row, a zero quantity, a cancellation,
    # an anonymous line, a missing description and a zero price.
    rows = [
        ("1001", "MUG", 2.0, "12/1/10 8:26", 2.5, 1),
        ("1001", "PLATE ", 1.0, "12/1/10 8:26", 4.0, 1),
        ("1001", "MUG", 2.0, "12/1/10 8:26", 2.5, 1),
        ("1002", "MUG", 4.0, "12/8/10 18:00", 2.5, 1),
        ("1003", "PLATE", 3.0, "12/5/10 9:00", 4.0, 2),
        ("1003", "CAFÉ SET", 0.0, "12/5/10 9:00", 9.0, 2),
        ("1004", "MUG", 10.0, "12/9/10 12:50", 2.5, 3),
        ("C1005", "MUG", -1.0, "12/10/10 10:00", 2.5, 3),
        ("1006", "MUG", 1.0, "12/11/10 10:00", 2.5, None),
        ("1007", None, 1.0, "12/2/10 10:00", 2.5, 4),
        ("1008", "MUG", 1.0, "12/2/10 10:00", 0.0, 4),
    ]
    full = [(i, "X1", d, q, ts, p, c, "UK", ARRIVED) for i, d, q, ts, p, c in rows]
    return spark.createDataFrame(full, RETAIL_LINES_SCHEMA)


@pytest.fixture()
def sales_small(spark):
    # Made-up receipts: a cancellation, a zero quantity and an anonymous line.
    rows = [
        ("A1", "2023-01-01", 1, 2.0, "1,50"),
        ("A2", "2023-01-15", 1, 4.0, "1,50"),
        ("A3", "2023-01-08", 2, 1.0, "6,00"),
        ("A4", "2023-01-01", 3, 3.0, "4,00"),
        ("A5", "2023-01-15", 3, 3.0, "4,00"),
        ("A6", "2023-01-22", 3, 2.0, "3,00"),
        ("A7", "2023-01-27", 4, 5.0, "3,00"),
        ("A8", "2023-01-12", 5, 1.0, "3,00"),
        ("C9", "2023-02-01", 5, 1.0, "3,00"),
        ("A10", "2023-02-02", 5, 0.0, "3,00"),
        ("A11", "2023-02-03", None, 1.0, "3,00"),
    ]
    return spark.createDataFrame(rows, RECEIPT_LINES_SCHEMA)


def test_clean_retail_and_rfm(retail_small):
    clean = cleaning.clean_retail(retail_small)
    assert clean.count() == 7
    b = baskets(clean).collect()
    assert len(b) == 4
    assert {i for r in b for i in r["items"]} == {"MUG", "PLATE ", "PLATE", "CAFÉ SET"}
    ref = clean.agg(rfm.days_after(F.max("invoice_ts"), 1)).first()[0]
    assert ref == dt.datetime(2010, 12, 10, 12, 50)
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], r["monetary"])
           for r in rfm.rfm_table(clean).collect()}
    # Customer 1 last bought 42 h 50 min before the reference: one whole day, not two.
    assert got == {1: (1, 2, 24.0), 2: (5, 1, 12.0), 3: (1, 1, 25.0)}


def test_quartiles_deviation_and_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    assert quantiles.exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"] == pytest.approx([1.75, 2.5, 4.75])
    z = rfm.standardize(df, ["v"], ["z"]).collect()
    assert (z[3]["z"] - z[0]["z"]) == pytest.approx(9 / 3.535534, rel=1e-6)
    vals = spark.createDataFrame([(float(v),) for v in list(range(1, 101)) + [10_000]], "v double")
    f = cleaning.outlier_fences(vals, ["v"])["v"]
    assert (f["p01"], f["p99"], f["lower_fence"], f["upper_fence"]) == pytest.approx((2, 100, -145, 247))
    capped = cleaning.cap_outliers(vals, ["v"]).collect()
    assert len(capped) == 101 and sorted(r["v"] for r in capped)[-2:] == [100.0, 247.0]


def test_quantiles_over_many_ranges_match_numpy(spark):
    """Values dealt out in ranges give the same numbers as a sort on one machine."""
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(3, 1.5, 5000), np.full(2000, 42.0)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = quantiles.value_counts(df, ["v"])
        assert counts.select("part").distinct().count() > 4
        got = quantiles.quantiles_of(counts, ["v"], probs)["v"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_strict_parsers_fail_on_bad_text(spark):
    from tillwise.functions.parsing import parse_decimal_comma, parse_receipt_timestamp, parse_retail_timestamp

    df = spark.createDataFrame([("1.234,56", "2020/01/01", "13/45/19 7:09")], "a string, d string, r string")
    for expr in (parse_decimal_comma("a"), parse_receipt_timestamp("d"), parse_retail_timestamp("r")):
        with pytest.raises(Exception):
            df.select(expr).collect()
    ok = spark.createDataFrame([("12,70", "05.01.2020 10:00", "1/2/69 7:09")], "a string, d string, r string")
    row = ok.select(parse_decimal_comma("a"), parse_receipt_timestamp("d"), parse_retail_timestamp("r")).first()
    assert tuple(row) == (12.7, dt.datetime(2020, 1, 5, 10, 0), dt.datetime(1969, 1, 2, 7, 9))
