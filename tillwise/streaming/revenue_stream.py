"""Revenue per day, kept up to date while retail lines arrive as a stream.

A line counts if it arrives at most 45 days after its invoice. So a day is final once a line
has arrived more than 45 days after its end: such days are stored once and leave the state that
each batch rewrites. The latest invoice time would not do as a measure of progress, as a single
line that is dated ahead would close days that lines still arrive for; arrival times decide.

Each batch writes one version of the state and then its commit record. A batch that is run
again after a stop finds its number committed and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.parsing import parse_retail_timestamp
from tillwise.functions.timing import SECONDS_PER_DAY, line_total
from tillwise.operators.cleaning import drop_missing_keys, filter_valid_lines
from tillwise.session import cut_lineage
from tillwise.sources.snapshots import committed_part, latest_parquet_version, read_parquet_part, write_parquet_version
from tillwise.sources.tables import RETAIL_LINES_SCHEMA, table_path
from tillwise.streaming.ingest_stream import read_stream, run_to_completion, stream_folder

REVENUE_BY_DAY_SQL = """
SELECT CAST(ts AS DATE) AS day, count(*) AS lines, sum(quantity) AS units, sum(quantity * unit_price) AS revenue
FROM (SELECT *, strptime(invoice_date, '%m/%d/%y %H:%M') AS ts FROM retail_lines
      WHERE customer_id IS NOT NULL AND description IS NOT NULL
        AND quantity >= 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)) l
WHERE epoch_us(ingested_at) - epoch_us(ts) <= 45 * 86400000000
GROUP BY ALL
"""

DAYS_TO_ARRIVE = 45
DAYS_SCHEMA = "day date, lines bigint, units double, revenue double"
TOTALS = ["lines", "units", "revenue"]


def _micros(local_time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), local_time)


def valid_arrivals(raw_lines: DataFrame) -> DataFrame:
    """Valid purchase lines with ``invoice_ts``, ``arrived`` and whether they are ``on_time``.

    A line without arrival time is not on time.
    """
    lines = filter_valid_lines(drop_missing_keys(raw_lines)).withColumns(
        {"invoice_ts": parse_retail_timestamp("invoice_date"), "arrived": F.unix_micros("ingested_at")}
    )
    wait = F.col("arrived") - _micros(F.col("invoice_ts"))
    return lines.withColumn("on_time", F.coalesce(wait <= DAYS_TO_ARRIVE * SECONDS_PER_DAY * 1_000_000, F.lit(False)))


def revenue_by_day(arrivals: DataFrame) -> DataFrame:
    """Lines, units and revenue of the lines on time per day of their invoice, and the latest arrival."""
    counted = {"lines": F.lit(1), "units": F.col("quantity"), "revenue": line_total()}
    sums = [F.sum(F.when(F.col("on_time"), value)).alias(name) for name, value in counted.items()]
    return arrivals.groupBy(F.to_date("invoice_ts").alias("day")).agg(*sums, F.max("arrived").alias("arrived"))


def merge_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add a batch of raw lines to the state in ``folder``, unless it is in there already."""
    spark, latest = batch.sparkSession, latest_parquet_version(batch.sparkSession, folder)
    arrived, state = None, spark.createDataFrame([], DAYS_SCHEMA)
    if latest:
        done, arrived = read_parquet_part(spark, folder, latest[0], "progress", 1).first()
        if done >= batch_id:
            return
        state = read_parquet_part(spark, folder, latest[0], "open", latest[1]["open"])
    arrivals = valid_arrivals(batch)
    new = cut_lineage(revenue_by_day(arrivals))
    arrived = max(filter(None, [arrived, new.agg(F.max("arrived")).first()[0]]), default=None)
    days = state.unionByName(new.where("lines > 0").select("day", *TOTALS)).groupBy("day")
    days = days.agg(*[F.sum(c).alias(c) for c in TOTALS])
    final = _micros(F.date_add("day", 1 + DAYS_TO_ARRIVE).cast("timestamp_ntz")) < F.lit(arrived)
    final = F.coalesce(final, F.lit(False))
    parts = {
        "open": days.where(~final),
        "final": days.where(final),
        "late": arrivals.where("not on_time").select(*RETAIL_LINES_SCHEMA.names),
        "progress": spark.createDataFrame([(batch_id, arrived)], "batch_id bigint, arrived bigint"),
    }
    write_parquet_version(parts, folder)


def start_revenue_by_day(
    spark: SparkSession, source: str, folder: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start adding the retail lines of ``source`` to the revenue days kept in ``folder``."""
    lines = read_stream(spark, source, RETAIL_LINES_SCHEMA, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, f"{folder}/days"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per day of all lines on time so far."""
    latest = latest_parquet_version(spark, f"{folder}/days")
    if latest is None:
        return spark.createDataFrame([], DAYS_SCHEMA)
    days = committed_part(spark, f"{folder}/days", "final", DAYS_SCHEMA)
    days = days.unionByName(read_parquet_part(spark, f"{folder}/days", latest[0], "open", latest[1]["open"]))
    return days.groupBy("day").agg(*[F.sum(c).alias(c) for c in TOTALS])


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines that arrived too late to count."""
    return committed_part(spark, f"{folder}/days", "late", RETAIL_LINES_SCHEMA)


def revenue_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add what is new in the retail lines table; returns the revenue of every day so far."""
    source = table_path(tables_dir, "retail_lines")
    folder = stream_folder(spark, source, "revenue")
    run_to_completion(start_revenue_by_day(spark, source, folder))
    return read_revenue(spark, folder)
