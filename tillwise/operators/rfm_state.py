"""Incrementally maintained RFM table: merge newly arrived lines by customer.

The stored state has one row per (customer, invoice) with the invoice's latest
time and its value, which is exactly what is needed to merge: distinct invoices
stay distinct across batches, values add, and latest times take the maximum. The
RFM table follows from the state by one aggregation, with recency measured from
the reference instant of all lines seen so far, so customers a batch does not touch
still move with it. Each batch is fingerprinted and recorded with the state, which
makes applying the same batch again a no-op. State versions are written with a
commit log (see :mod:`tillwise.sources.snapshots`), never overwritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.timing import elapsed_days, line_total
from tillwise.operators.cleaning import clean_retail
from tillwise.operators.rfm import days_after
from tillwise.sources.snapshots import latest_parquet_version, read_parquet_part, write_parquet_version

STATE_SCHEMA = "customer_id bigint, invoice_no string, last_ts timestamp_ntz, value double"
BATCHES_SCHEMA = "fingerprint string, rows bigint"


def invoice_state(clean: DataFrame) -> DataFrame:
    """Per (customer, invoice): latest time and summed value of the valid lines."""
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("last_ts"), F.sum(line_total()).alias("value")
    )


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two states and recombine per (customer, invoice)."""
    return old.unionByName(new).groupBy("customer_id", "invoice_no").agg(
        F.max("last_ts").alias("last_ts"), F.sum("value").alias("value")
    )


def rfm_from_state(state: DataFrame, offset_days: int = 1) -> DataFrame:
    """The RFM table implied by a state: recency, invoice count and value per customer."""
    per_customer = state.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"), F.count(F.lit(1)).alias("frequency"), F.sum("value").alias("monetary")
    )
    ref = per_customer.agg(days_after(F.max("last_ts"), offset_days)).scalar()
    return per_customer.select(
        "customer_id", elapsed_days("last_ts", ref).alias("recency_days"), "frequency", "monetary"
    )


def batch_fingerprint(raw_batch: DataFrame) -> tuple[str, int]:
    """Order-independent fingerprint of a batch of raw rows: row count and summed row hashes."""
    h = F.xxhash64(*[F.col(c) for c in raw_batch.columns]).cast("decimal(38,0)")
    row = raw_batch.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).first()
    return f"{row['n']}:{row['h']}", int(row["n"])


def _load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame] | None:
    found = latest_parquet_version(spark, folder)
    if found is None:
        return None
    version, counts = found
    return (
        read_parquet_part(spark, folder, version, "state", counts["state"]),
        read_parquet_part(spark, folder, version, "batches", counts["batches"]),
    )


def upsert_batch(spark: SparkSession, folder: str, raw_batch: DataFrame, batch_id: str | None = None) -> bool:
    """Merge a batch of raw retail lines into the state at ``folder``.

    Returns False without writing when the same batch was merged before. Batches are told
    apart by ``batch_id``; without one their content decides, so two deliveries with equal
    rows count as one.
    """
    if batch_id is None:
        fingerprint, rows = batch_fingerprint(raw_batch)
    else:
        fingerprint, rows = f"id:{batch_id}", raw_batch.count()
    batch_state = invoice_state(clean_retail(raw_batch))
    loaded = _load(spark, folder)
    if loaded is None:
        state = batch_state
        batches = spark.createDataFrame([(fingerprint, rows)], BATCHES_SCHEMA)
    else:
        old_state, old_batches = loaded
        if old_batches.where(F.col("fingerprint") == F.lit(fingerprint)).limit(1).count():
            return False
        state = merge_states(old_state, batch_state)
        batches = old_batches.unionByName(spark.createDataFrame([(fingerprint, rows)], BATCHES_SCHEMA))
    write_parquet_version({"state": state, "batches": batches}, folder)
    return True


def stored_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table of the latest committed state."""
    loaded = _load(spark, folder)
    if loaded is None:
        raise FileNotFoundError(f"no RFM state at {folder}")
    return rfm_from_state(loaded[0])
