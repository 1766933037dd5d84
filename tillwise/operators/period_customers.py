"""Distinct customers of any period from stored daily summaries.

Distinct counts of days can't be added up: who buys twice would count twice. A HyperLogLog
sketch per day can be merged instead. Merging a sketch again changes nothing, so a batch of
lines may be added twice, and late lines simply add a further sketch for an old day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: a standard error of 0.8% in at most 16 KB.
LOG_REGISTERS = 14
#: Days that summaries may cover; they are sent to every executor.
MAX_DAYS = 20_000


def add_lines(lines: DataFrame, folder: str) -> None:
    """Add the customers of new lines, of whatever days, to the summaries in ``folder``.

    ``lines`` has customer_id and invoice_ts. Stored summaries and earlier lines are not read.
    """
    daily = lines.where("customer_id is not null and invoice_ts is not null").groupBy(F.to_date("invoice_ts").alias("day"))
    summaries = daily.agg(F.hll_sketch_agg("customer_id", F.lit(LOG_REGISTERS)).alias("customers"))
    summaries.write.mode("append").parquet(folder)


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One merged summary per day."""
    stored = spark.read.schema("day date, customers binary").parquet(folder)
    return stored.groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))


def customers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (last_day, days) with the estimated number of distinct customers in the
    ``days`` days that end with ``last_day``; 0 where none bought.

    There is one summary of at most 16 KB a day, so the summaries travel to the periods,
    which are dealt out before: no sketch is shuffled.
    """
    if summaries.count() > MAX_DAYS:
        raise ValueError(f"summaries of more than {MAX_DAYS} days")
    periods = periods.distinct().repartition("last_day", "days")
    covered = F.sequence(F.date_sub("last_day", F.col("days") - 1), F.col("last_day"))
    found = periods.withColumn("day", F.explode(covered)).join(F.broadcast(summaries), "day", "left")
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return found.groupBy("last_day", "days").agg(F.coalesce(merged, F.lit(0)).cast("bigint").alias("customers"))


def trailing_periods(summaries: DataFrame, lengths: list[int]) -> DataFrame:
    """Periods of each length that end on each calendar day from the first summary to the last."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("last_day"))
    return days.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
