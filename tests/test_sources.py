"""Streams over tables of several files, receipts that can't be read, CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillwise.operators import cleaning
from tillwise.plans import pipelines, retail, sales
from tillwise.sources import csv_files, ingest
from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA, read_receipt_lines, read_retail_lines
from tillwise.streaming import ingest_stream


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_streams_take_folders_and_resume(spark, odd, scratch):
    for name, read, batch, stream in (
        ("retail_lines", read_retail_lines, ingest.ingest_retail_lines, ingest_stream.stream_retail_ingest_job),
        ("receipt_lines", read_receipt_lines, ingest.ingest_receipt_lines, ingest_stream.stream_receipt_ingest_job),
    ):
        lines = read(spark, odd)
        lines.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        typed, _ = batch(lines)
        for _ in range(2):
            assert same_rows(stream(spark, scratch), typed)
        lines.limit(5).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        assert stream(spark, scratch).count() == typed.count() + batch(lines.limit(5))[0].count()


def test_streams_take_a_lone_file(spark, odd):
    typed, _ = ingest.ingest_receipt_lines(read_receipt_lines(spark, odd))
    assert same_rows(ingest_stream.stream_receipt_ingest_job(spark, odd), typed)


def receipts(spark, *rows):
    """Made-up receipt lines; the others are fine."""
    good = [(f"5{i}", "2020-01-02", i, 1.0 + i, "1,5") for i in range(4)]
    return spark.createDataFrame([*good, *rows], RECEIPT_LINES_SCHEMA)


def test_incomplete_receipts_are_ingested_and_empty_tables_too(spark, scratch):
    rows = receipts(spark, (None, None, None, None, None), ("7", "x", 1, 1.0, "1"), ("8", None, 1, 1.0, "1.234,5"))
    typed, quarantine = ingest.ingest_receipt_lines(rows)
    assert typed.count() == 5
    assert {r["invoice_id"]: r["ingest_reason"] for r in quarantine.collect()} == {
        "7": "unparseable invoice_date", "8": "unparseable amount",
    }
    spark.createDataFrame([], RECEIPT_LINES_SCHEMA).write.parquet(f"{scratch}/receipt_lines.parquet")
    spark.createDataFrame([], RETAIL_LINES_SCHEMA).write.parquet(f"{scratch}/retail_lines.parquet")
    for job in (pipelines.ingest_receipt_lines_job, pipelines.ingest_retail_lines_job,
                ingest_stream.stream_receipt_ingest_job, ingest_stream.stream_retail_ingest_job):
        assert job(spark, scratch).count() == 0


@pytest.mark.parametrize("line", [("1", "2020-01-02", 1, 1.0), ("2", "2020-01-02", 1, -1.0), ("C3", "2020-01-02", 1, 1.0)])
def test_unreadable_amounts_fail_on_any_line(spark, scratch, line):
    receipts(spark, (*line, "1.234,5")).write.parquet(f"{scratch}/receipt_lines.parquet")
    for job in (sales.clean_sales_job, sales.drop_cancellations_job):
        with pytest.raises(ValueError, match="amount"):
            job(spark, scratch).collect()


def test_unreadable_dates_fail_where_no_date_is_used(spark, scratch):
    receipts(spark, ("1", "2. Jan", 1, 1.0, "1")).write.parquet(f"{scratch}/receipt_lines.parquet")
    with pytest.raises(ValueError, match="invoice_date"):
        sales.customer_totals_job(spark, scratch).collect()


def test_csv_files_bring_back_every_line(spark, odd, scratch):
    text = 'a "quoted", \\ text\nin two lines '
    when = dt.datetime(2020, 1, 1)
    rows = [("1", "2", text, 0.1, "1/1/20 1:00", 1e-7, None, "Česko", when), ("NA", "null", "", 3.0, " ", 2.0, 7, "CAFÉ", when)]
    retail_lines = spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)
    csv_files.write_csv(retail_lines, f"{scratch}/csv", csv_files.RETAIL_HEADERS, "ISO-8859-1")
    found = sorted(map(tuple, csv_files.read_retail_csv(spark, f"{scratch}/csv").collect()))
    assert found == [("1", "2", text, 0.1, "1/1/20 1:00", 1e-7, None, "?esko"), ("NA", "null", None, 3.0, " ", 2.0, 7, "CAFÉ")]
    assert same_rows(pipelines.read_sales_csv_job(spark, odd), read_receipt_lines(spark, odd).replace("", None))


def test_large_csv_files_without_line_breaks_are_split(spark, odd, scratch):
    lines = read_receipt_lines(spark, odd)
    csv_files.write_csv(lines.coalesce(1), f"{scratch}/csv", csv_files.SALES_HEADERS, "UTF-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        whole, split = (csv_files.read_sales_csv(spark, f"{scratch}/csv", line_breaks=breaks) for breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert same_rows(split, lines.replace("", None))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_both_lines_tables_are_profiled(spark, tiny):
    report = sales.profile_table_job(spark, tiny).collect()
    assert {(r["table_name"], r["column_name"]) for r in report} == {
        *(("receipt_lines", c) for c in RECEIPT_LINES_SCHEMA.names), *(("retail_lines", c) for c in RETAIL_LINES_SCHEMA.names),
    }
    assert all(r["non_null_count"] + r["null_count"] == r["row_count"] for r in report)


def test_segment_baskets_add_up_to_the_customers(spark, tiny):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    profile = pipelines.segment_basket_profile_job(spark, tiny).collect()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    customers = retail.rfm_table_job(spark, tiny).collect()
    assert sum(r["customers"] for r in profile) == len(customers)
    assert sum(r["invoices"] for r in profile) == sum(r["frequency"] for r in customers)
    total = sum(r["invoices"] * r["mean_invoice_value"] for r in profile)
    assert total == pytest.approx(sum(r["monetary"] for r in customers))


def test_csv_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    lines = spark.range(35).coalesce(1).select(*[F.col("id").cast("string").alias(c) for c in csv_files.RETAIL_HEADERS])
    csv_files.write_csv(lines, f"{scratch}/csv", csv_files.RETAIL_HEADERS, "ISO-8859-1")
    assert len([name for name in os.listdir(f"{scratch}/csv") if name.endswith(".csv")]) == 4
    assert sorted(r["customer_id"] for r in csv_files.read_retail_csv(spark, f"{scratch}/csv").collect()) == list(range(35))


def test_ingest_keeps_both_sides_open_while_it_writes(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with ingest.both_sides_open(spark):
        assert int(spark.conf.get(name)) == 2
    assert spark.conf.get(name) == before
