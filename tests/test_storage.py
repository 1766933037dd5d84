"""Snapshots, ingestion with quarantine, streaming restarts and RFM upserts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.parsing import parse_decimal_comma
from tillwise.operators import rfm_state
from tillwise.operators.cleaning import clean_retail, clean_sales
from tillwise.operators.rfm import rfm_table
from tillwise.plans.pipelines import RULES_SCHEMA, write_rules
from tillwise.sources import ingest
from tillwise.sources.snapshots import SnapshotError, latest_parquet_version, read_snapshot, write_snapshot
from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA, read_retail_lines
from tillwise.streaming import ingest_stream, revenue_stream

# Made-up item texts with spaces, quotes, commas, a line break, accents and empties.
ODD_TEXTS = [" LEADING", "TRAILING ", "DOUBLE  SPACE", 'QUOTE "X"', "COMMA, ITEM", "LINE\nBREAK", "ÉÑËČ", "", None]


def test_snapshot_round_trip_keeps_text(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(i, t, i / 3.0) for i, t in enumerate(ODD_TEXTS)], schema)
    write_snapshot(df, f"{scratch}/snap")
    back = read_snapshot(spark, f"{scratch}/snap", schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_replaced_whole_and_checked(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType())])
    folder = f"{scratch}/snap"
    with pytest.raises(SnapshotError):
        read_snapshot(spark, folder, schema)
    write_snapshot(spark.range(10).withColumnRenamed("id", "k"), folder)
    write_snapshot(spark.range(3).withColumnRenamed("id", "k"), folder)
    assert sorted(r["k"] for r in read_snapshot(spark, folder, schema).collect()) == [0, 1, 2]
    # Losing a data file of the committed version must fail, not return fewer rows.
    parts = [p for p in glob.glob(f"{folder}/data/*/part-*") if os.path.getsize(p) > 2]
    latest = sorted(glob.glob(f"{folder}/data/version=*"))[-1]
    victim = [p for p in parts if p.startswith(latest)][0]
    os.remove(victim)
    with pytest.raises(SnapshotError):
        read_snapshot(spark, folder, schema)


def test_rules_round_trip(spark, scratch):
    rows = [(["A ", 'B "q"'], ["C, D", "É"], 0.1, 0.2, 0.05, 0.5, 2.5), (["X"], ["Y  Z"], 0.3, 0.3, 0.1, 1 / 3, 10 / 9)]
    rules = spark.createDataFrame(rows, RULES_SCHEMA)
    back = write_rules(rules, f"{scratch}/rules").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rules.collect()))


def test_ingest_routes_every_row_once(spark, data_root):
    odd = os.path.join(data_root, "odd")
    raw = read_retail_lines(spark, odd)
    # Made-up broken rows: an unreadable date and a missing stock code.
    extra = spark.createDataFrame(
        [("1", "X", "MUG", 1.0, "31/31/19 7:00", 1.0, 5, "UK", dt.datetime(2020, 1, 1)),
         ("2", None, "MUG", 1.0, "1/3/19 7:00", 1.0, 5, "UK", dt.datetime(2020, 1, 1))], RETAIL_LINES_SCHEMA)
    typed, quarantine = ingest.ingest_retail_lines(raw.unionByName(extra))
    assert typed.count() + quarantine.count() == raw.count() + 2
    reasons = {r["ingest_reason"] for r in quarantine.collect()}
    assert "unparseable invoice_date" in reasons and "missing stock_code" in reasons
    receipts = spark.createDataFrame(
        [("1", "2020-01-01", 1, 1.0, "1,5"), ("2", "2020/01/01", 1, 1.0, "2"), ("3", None, None, 1.0, "1.234,5")],
        RECEIPT_LINES_SCHEMA)
    typed, quarantine = ingest.ingest_receipt_lines(receipts)
    assert [r["unit_price"] for r in typed.collect()] == [1.5]
    assert quarantine.count() == 2


def _write_arrivals(spark, lines, folder, cuts):
    """Write lines to ``folder`` as one file per arrival window, oldest first."""
    bounds = [None] + cuts + [None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = lines
        if lo is not None:
            part = part.where(F.col("ingested_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("ingested_at") < F.lit(hi))
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        for f in glob.glob(f"{folder}/tmp{i}/part-*.parquet"):
            os.rename(f, f"{folder}/arrival-{i:03d}.parquet")


def test_stream_resumes_without_loss_or_repeats(spark, data_root, scratch):
    lines = read_retail_lines(spark, os.path.join(data_root, "odd"))
    b = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    cuts = [b["lo"] + (b["hi"] - b["lo"]) * f for f in (0.3, 0.6)]
    src_all = f"{scratch}/all"
    _write_arrivals(spark, lines, src_all, cuts)
    arrivals = sorted(glob.glob(f"{src_all}/arrival-*.parquet"))
    src = f"{scratch}/landing"
    os.makedirs(src)
    out = f"{scratch}/out"
    os.rename(arrivals[0], f"{src}/arrival-000.parquet")
    ingest_stream.run_to_completion(ingest_stream.start_retail_ingest(spark, src, out))
    for a in arrivals[1:]:
        os.rename(a, f"{src}/{os.path.basename(a)}")
    ingest_stream.run_to_completion(ingest_stream.start_retail_ingest(spark, src, out, max_files_per_trigger=1))
    ingest_stream.run_to_completion(ingest_stream.start_retail_ingest(spark, src, out))
    typed, quarantine = ingest.ingest_retail_lines(lines)
    got = ingest_stream.read_retail(spark, out)
    assert got.count() == typed.count()
    assert got.exceptAll(typed).count() == 0 and typed.exceptAll(got).count() == 0
    assert ingest_stream.read_retail_quarantine(spark, out).count() == quarantine.count()


def test_upsert_equals_full_recompute(spark, data_root, scratch):
    lines = read_retail_lines(spark, os.path.join(data_root, "odd"))
    b = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    expected = sorted(map(tuple, rfm_table(clean_retail(lines)).collect()))
    for frac in (0.2, 0.9):
        cut = b["lo"] + (b["hi"] - b["lo"]) * frac
        folder = f"{scratch}/state-{frac}"
        assert rfm_state.upsert_batch(spark, folder, lines.where(F.col("ingested_at") < F.lit(cut)))
        batch = lines.where(F.col("ingested_at") >= F.lit(cut))
        assert rfm_state.upsert_batch(spark, folder, batch)
        assert not rfm_state.upsert_batch(spark, folder, batch)
        got = sorted(map(tuple, rfm_state.stored_rfm(spark, folder).collect()))
        assert [g[:3] for g in got] == [e[:3] for e in expected]
        assert all(g[3] == pytest.approx(e[3]) for g, e in zip(got, expected))


def test_batches_with_equal_rows_count_by_their_ids(spark, data_root, scratch):
    lines = read_retail_lines(spark, os.path.join(data_root, "odd")).where("customer_id is not null").limit(20)
    folder = f"{scratch}/state"
    assert [rfm_state.upsert_batch(spark, folder, lines, i) for i in ("monday", "tuesday", "monday")] == [True, True, False]
    once = {r["customer_id"]: r["monetary"] for r in rfm_table(clean_retail(lines)).collect()}
    twice = {r["customer_id"]: r["monetary"] for r in rfm_state.stored_rfm(spark, folder).collect()}
    assert twice == pytest.approx({c: 2 * m for c, m in once.items()})


def test_revenue_stream_equals_one_pass_whatever_the_batches(spark, data_root, scratch):
    lines = read_retail_lines(spark, os.path.join(data_root, "odd"))
    # Made up: lines that arrive 45 days after their invoice, a second later, and before it.
    edge = [("1", "X", "MUG", 2.0, "1/1/20 7:00", 3.0, 5, "UK", dt.datetime(2020, 2, 15, 7, 0, s)) for s in (0, 1)]
    edge.append(("1", "X", "MUG", 2.0, "6/1/23 7:00", 3.0, 5, "UK", dt.datetime(2020, 3, 1)))
    lines = lines.unionByName(spark.createDataFrame(edge, RETAIL_LINES_SCHEMA)).checkpoint()
    b = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    _write_arrivals(spark, lines, f"{scratch}/all", [b["lo"] + (b["hi"] - b["lo"]) * f for f in (0.3, 0.6)])
    arrivals, source, out = sorted(glob.glob(f"{scratch}/all/arrival-*.parquet")), f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(source)
    for batch in (arrivals[:1], arrivals[1:], []):
        for path in batch:
            os.rename(path, f"{source}/{os.path.basename(path)}")
        ingest_stream.run_to_completion(revenue_stream.start_revenue_by_day(spark, source, out, max_files_per_trigger=1))
    expected = revenue_stream.revenue_by_day(revenue_stream.valid_arrivals(lines)).where("lines > 0").drop("arrived")
    expected = sorted(map(tuple, expected.collect()))
    got = sorted(map(tuple, revenue_stream.read_revenue(spark, out).collect()))
    assert [r[:2] for r in got] == [r[:2] for r in expected] and got[-1][0] == dt.date(2023, 6, 1)
    assert np.allclose([r[2:] for r in got], [r[2:] for r in expected])
    late = revenue_stream.read_late_lines(spark, out)
    assert late.where("invoice_no = '1' and stock_code = 'X'").count() == 1
    assert late.count() == revenue_stream.valid_arrivals(lines).where("not on_time").count()

    # A batch that runs again changes nothing, and days that no line can change have left the state.
    revenue_stream.merge_batch(lines, 2, f"{out}/days")
    assert sorted(map(tuple, revenue_stream.read_revenue(spark, out).collect())) == got
    version, counts = latest_parquet_version(spark, f"{out}/days")
    assert 0 < counts["open"] < 60 < len(got)


def test_stream_starts_anew_when_the_table_was_rewritten(spark, scratch):
    def put(*rows):
        # Made-up lines: one invoice per row.
        data = [(str(r), "X", "MUG", 1.0, "1/1/20 7:00", 1.0, 5, "UK", dt.datetime(2020, 1, 1)) for r in rows]
        return spark.createDataFrame(data, RETAIL_LINES_SCHEMA).coalesce(1).write

    table = f"{scratch}/retail_lines.parquet"
    put(1, 2, 3).parquet(table)
    assert ingest_stream.stream_retail_ingest_job(spark, scratch).count() == 3
    put(4).mode("append").parquet(table)
    assert ingest_stream.stream_retail_ingest_job(spark, scratch).count() == 4
    assert revenue_stream.revenue_by_day_job(spark, scratch).first()["lines"] == 4
    put(5, 6).mode("overwrite").parquet(table)
    got = ingest_stream.stream_retail_ingest_job(spark, scratch)
    assert sorted(r["invoice_no"] for r in got.collect()) == ["5", "6"]
    assert revenue_stream.revenue_by_day_job(spark, scratch).first()["lines"] == 2


@pytest.mark.parametrize("text", ["12d", "3f", "NaN", "Infinity", "1,2,3", "", "-"])
def test_text_that_is_no_number_is_refused(spark, text):
    receipts = spark.createDataFrame([("1", "2020-01-01", 1, 1.0, "1,5"), ("2", "2020-01-01", 1, 1.0, text)], RECEIPT_LINES_SCHEMA)
    typed, quarantine = ingest.ingest_receipt_lines(receipts)
    assert typed.count() == 1 and quarantine.first()["ingest_reason"] == "unparseable amount"
    with pytest.raises(ValueError):
        clean_sales(receipts)
    with pytest.raises(SparkRuntimeException):
        receipts.select(parse_decimal_comma("amount")).collect()


def test_number_texts(spark):
    texts = {"12,70": 12.7, "12": 12.0, "0,00": 0.0, ",5": 0.5, "7,": 7.0, "-1,5": -1.5, "1e3": 1000.0, " 2,5 ": 2.5}
    rows = spark.createDataFrame([(t,) for t in texts], "amount string")
    assert {r[0]: r[1] for r in rows.select("amount", parse_decimal_comma("amount")).collect()} == texts
