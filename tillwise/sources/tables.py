"""Declared schemas of the input tables and readers that select columns by name.

Readers never infer types: each table has a declared ``StructType`` and columns are
picked by name, so a file with extra or reordered columns reads the same. Parquet
scans get the declared read schema, which lets Catalyst prune unused columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RECEIPT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("amount", T.StringType()),
    ]
)

STOCK_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
    ]
)

MODEL_PARAMS_SCHEMA = T.StructType(
    [T.StructField("param_set", T.StringType())]
    + [T.StructField(n, T.DoubleType()) for n in ("r", "alpha", "a", "b", "p", "q", "v")]
)

SEGMENT_CENTRES_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("recency_z", T.DoubleType()),
        T.StructField("frequency_z", T.DoubleType()),
        T.StructField("monetary_z", T.DoubleType()),
        T.StructField("segment_name", T.StringType()),
    ]
)

SCHEMAS = {
    "retail_lines": RETAIL_LINES_SCHEMA,
    "receipt_lines": RECEIPT_LINES_SCHEMA,
    "stock_catalog": STOCK_CATALOG_SCHEMA,
    "model_params": MODEL_PARAMS_SCHEMA,
    "segment_centres": SEGMENT_CENTRES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by column name with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_lines")


def read_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def read_stock_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_catalog")


def read_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_params")


def read_segment_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_centres")
