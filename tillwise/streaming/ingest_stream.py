"""Streaming ingestion of raw line files into a typed dataset with its quarantine.

One Structured Streaming query reads the source and appends every row to one dataset,
partitioned by ``ingest_status`` like that of the batch job. The checkpoint and the file
sink's metadata log make every micro-batch land exactly once: after a stop (or a lost
executor or driver), restarting with the same folder resumes from the recorded offsets
without losing or repeating rows. Rows are never deduplicated, so repeats in the source stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import checkpoint_root
from tillwise.sources import ingest
from tillwise.sources.snapshots import path_exists
from tillwise.sources.tables import RECEIPT_LINES_SCHEMA, RETAIL_LINES_SCHEMA, table_path


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of ``source``, a file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(schema)
    if _status(spark, source).isFile():  # streams read folders: take the one file of its folder
        source, _, name = source.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(
    spark: SparkSession, source: str, schema, validate: Callable[[DataFrame], DataFrame], out_folder: str,
    available_now: bool, max_files_per_trigger: int | None,
) -> StreamingQuery:
    lines = read_stream(spark, source, schema, max_files_per_trigger)
    writer = (
        ingest.with_status(validate(lines)).writeStream.format("parquet")
        .partitionBy("ingest_status")
        .option("path", f"{out_folder}/lines")
        .option("checkpointLocation", f"{out_folder}/_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with ingest.both_sides_open(spark):  # a query keeps the settings it started with
        return writer.start()


def _status(spark: SparkSession, source: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)


def start_retail_ingest(
    spark: SparkSession, source: str, out_folder: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting retail lines from ``source``, a file or a folder of part files.

    Files are taken in arrival order (modification time), so lines are ingested in
    the order they arrived; late lines are accepted like any other.
    """
    return _start(spark, source, RETAIL_LINES_SCHEMA, ingest.validate_retail_lines, out_folder, available_now,
                  max_files_per_trigger)


def start_receipt_ingest(
    spark: SparkSession, source: str, out_folder: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting receipt lines from ``source``, a file or a folder of part files."""
    return _start(spark, source, RECEIPT_LINES_SCHEMA, ingest.validate_receipt_lines, out_folder, available_now,
                  max_files_per_trigger)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has read everything; its failure is raised, and so
    is a timeout, after which the query is stopped."""
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the stream had not read its source after {timeout_s} seconds")
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from query.exception()


def read_side(spark: SparkSession, out_folder: str, status: str, columns: list[str], schema, validate) -> DataFrame:
    """The accepted rows or the quarantine of what has been ingested so far."""
    stored = ingest.with_status(validate(spark.createDataFrame([], schema))).schema
    return ingest.read_ingested(spark, f"{out_folder}/lines", status, columns, stored)


def read_retail(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_side(spark, out_folder, ingest.ACCEPTED, ingest.RETAIL_TYPED_COLUMNS, RETAIL_LINES_SCHEMA, ingest.validate_retail_lines)


def read_retail_quarantine(spark: SparkSession, out_folder: str) -> DataFrame:
    columns = [*RETAIL_LINES_SCHEMA.names, "ingest_reason"]
    return read_side(spark, out_folder, ingest.QUARANTINED, columns, RETAIL_LINES_SCHEMA, ingest.validate_retail_lines)


def read_receipts(spark: SparkSession, out_folder: str) -> DataFrame:
    return read_side(spark, out_folder, ingest.ACCEPTED, ingest.RECEIPT_TYPED_COLUMNS, RECEIPT_LINES_SCHEMA, ingest.validate_receipt_lines)


FILES_SCHEMA = "generation int, name string, modified bigint, size bigint"


def _files(spark: SparkSession, source: str) -> set[tuple[str, int, int]]:
    """Name, modification time and length of the files that a stream over ``source`` reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    found, out = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), set()
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            out.add((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    return out


def stream_folder(spark: SparkSession, source: str, purpose: str = "lines") -> str:
    """The folder in which a source's stream keeps its rows and progress, the same in every run.

    New files continue the stream. Once a file that it has seen is gone or changed, the table
    was rewritten: the stream then starts anew in a folder of its own, as rows from the old
    files would otherwise stay in its result.
    """
    root = f"{checkpoint_root(spark)}/tillwise/stream-{hashlib.sha256(f'{purpose} {source}'.encode()).hexdigest()[:16]}"
    seen = [tuple(row) for row in spark.read.schema(FILES_SCHEMA).parquet(f"{root}/files").collect()] if path_exists(spark, f"{root}/files") else []
    generation, files = max([row[0] for row in seen], default=0), _files(spark, source)
    known = {row[1:] for row in seen if row[0] == generation}
    if known - files:
        generation, known = generation + 1, set()
    if files - known:
        rows = [(generation, *file) for file in sorted(files - known)]
        spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{generation}"


def stream_retail_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest what is new in the retail lines table; returns all typed lines so far."""
    source = table_path(tables_dir, "retail_lines")
    out = stream_folder(spark, source)
    run_to_completion(start_retail_ingest(spark, source, out))
    return read_retail(spark, out)


def stream_receipt_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest what is new in the receipt lines table; returns all typed lines so far."""
    source = table_path(tables_dir, "receipt_lines")
    out = stream_folder(spark, source)
    run_to_completion(start_receipt_ingest(spark, source, out))
    return read_receipts(spark, out)
