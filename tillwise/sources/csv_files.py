"""Line tables as headed CSV files: declared types, columns by name, doubled quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA

# The header of each column.
RETAIL_HEADERS = {
    "invoice_no": "InvoiceNo", "stock_code": "StockCode", "description": "Description", "quantity": "Quantity",
    "invoice_date": "InvoiceDate", "unit_price": "UnitPrice", "customer_id": "CustomerID", "country": "Country",
}
SALES_HEADERS = {
    "invoice_id": "invoiceID", "invoice_date": "invoice_date", "customer_id": "customerID",
    "quantity": "quantity", "amount": "amount",
}
# Quotes inside a field are doubled, spaces belong to it, and it may span lines.
FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


#: Rows of one file, at most. A file whose fields may hold line breaks is read by one task.
ROWS_PER_FILE = 500_000


def write_csv(lines: DataFrame, folder: str, headers: dict[str, str], encoding: str) -> None:
    """Store the columns named in ``headers``; characters the encoding lacks become '?'."""
    named = lines.select(*[F.col(c).alias(h) for c, h in headers.items()])
    named.write.options(**FORMAT, encoding=encoding, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(
    spark: SparkSession, path: str, headers: dict[str, str], schema, encoding: str, line_breaks: bool = True
) -> DataFrame:
    """Columns picked by header, whatever their order, with their declared types.

    Fields are read as text and converted, so a value that its type can't hold is an
    error. Empty fields are null; words such as NA stay text.

    Where fields may hold line breaks, only reading a file from its start tells where a line
    begins, so one task reads it all. Without ``line_breaks`` a large file is split among tasks.
    """
    raw = spark.read.options(**FORMAT, encoding=encoding, multiLine=line_breaks).csv(path)
    return raw.select(*[F.nullif(F.col(f"`{h}`"), F.lit("")).cast(schema[c].dataType).alias(c) for c, h in headers.items()])


def read_retail_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", line_breaks: bool = True) -> DataFrame:
    """Retail invoice lines from headed CSV files."""
    return read_csv(spark, path, RETAIL_HEADERS, RETAIL_LINES_SCHEMA, encoding, line_breaks)


def read_sales_csv(spark: SparkSession, path: str, encoding: str = "UTF-8", line_breaks: bool = True) -> DataFrame:
    """Receipt lines from headed CSV files; amounts keep their decimal comma as text."""
    return read_csv(spark, path, SALES_HEADERS, RECEIPT_LINES_SCHEMA, encoding, line_breaks)
