"""Typed ingestion of raw line tables with a quarantine for rows that fail.

Validation adds an ``ingest_reason`` column (null when the row is accepted). The
accepted rows and the quarantine are written in one pass over the input, as one
dataset partitioned by ``ingest_status``; readers of either side touch only their
partition. Output and quarantine together hold every input row once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.parsing import (
    try_parse_decimal_comma,
    try_parse_receipt_timestamp,
    try_parse_retail_timestamp,
)
from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA

RETAIL_TYPED_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_ts",
    "unit_price", "customer_id", "country", "ingested_at",
]
RECEIPT_TYPED_COLUMNS = ["invoice_id", "invoice_ts", "customer_id", "quantity", "unit_price"]
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _missing(c: str, is_float: bool = False) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if is_float else col.isNull()


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Semicolon-joined names of the failed checks, or null when all pass."""
    parts = [F.when(cond, F.lit(text)) for cond, text in checks]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != F.lit(""), joined)


def validate_retail_lines(raw: DataFrame) -> DataFrame:
    """Raw retail lines plus ``invoice_ts`` and ``ingest_reason`` (null if accepted)."""
    ts = try_parse_retail_timestamp("invoice_date")
    checks = [
        (_missing("invoice_no"), "missing invoice_no"),
        (_missing("stock_code"), "missing stock_code"),
        (_missing("quantity", True), "missing quantity"),
        (_missing("unit_price", True), "missing unit_price"),
        (_missing("invoice_date"), "missing invoice_date"),
        (F.col("invoice_date").isNotNull() & ts.isNull(), "unparseable invoice_date"),
    ]
    return raw.select(*[f.name for f in RETAIL_LINES_SCHEMA.fields]).select(
        "*", ts.alias("invoice_ts"), _reasons(checks).alias("ingest_reason")
    )


def validate_receipt_lines(raw: DataFrame) -> DataFrame:
    """Raw receipt lines plus parsed ``invoice_ts``, ``unit_price`` and ``ingest_reason``."""
    ts = try_parse_receipt_timestamp("invoice_date")
    price = try_parse_decimal_comma("amount")
    checks = [
        (F.col("invoice_date").isNotNull() & ts.isNull(), "unparseable invoice_date"),
        (F.col("amount").isNotNull() & price.isNull(), "unparseable amount"),
    ]
    return raw.select(*[f.name for f in RECEIPT_LINES_SCHEMA.fields]).select(
        "*", ts.alias("invoice_ts"), price.alias("unit_price"), _reasons(checks).alias("ingest_reason")
    )


def accepted(validated: DataFrame, typed_columns: list[str]) -> DataFrame:
    return validated.where(F.col("ingest_reason").isNull()).select(*typed_columns)


def quarantined(validated: DataFrame, raw_columns: list[str]) -> DataFrame:
    return validated.where(F.col("ingest_reason").isNotNull()).select(*raw_columns, "ingest_reason")


def ingest_retail_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine) of raw retail lines; no business rule is applied."""
    v = validate_retail_lines(raw)
    return accepted(v, RETAIL_TYPED_COLUMNS), quarantined(v, [f.name for f in RETAIL_LINES_SCHEMA.fields])


def ingest_receipt_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed receipts, quarantine) of raw receipt lines; no business rule is applied."""
    v = validate_receipt_lines(raw)
    return accepted(v, RECEIPT_TYPED_COLUMNS), quarantined(v, [f.name for f in RECEIPT_LINES_SCHEMA.fields])


def with_status(validated: DataFrame) -> DataFrame:
    status = F.when(F.col("ingest_reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    return validated.withColumn("ingest_status", status)


@contextmanager
def both_sides_open(spark: SparkSession) -> Iterator[None]:
    """Writes that begin inside keep a file open for each status.

    Otherwise a task first sorts all its rows by status, and holds them for it.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, 2)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_ingested(validated: DataFrame, folder: str) -> T.StructType:
    """Write accepted rows and quarantine in one pass, partitioned by ``ingest_status``.

    ``folder`` must not exist yet; each run writes to its own folder. Returns the
    schema to read it with.
    """
    rows = with_status(validated)
    with both_sides_open(rows.sparkSession):
        rows.write.partitionBy("ingest_status").parquet(folder)
    return rows.schema


def read_ingested(spark: SparkSession, folder: str, status: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """One side of an ingested dataset; partition pruning reads only that side's files.

    The declared schema makes a dataset without rows, which has no files, readable too.
    """
    df = spark.read.schema(schema).parquet(folder)
    return df.where(F.col("ingest_status") == F.lit(status)).select(*columns)
