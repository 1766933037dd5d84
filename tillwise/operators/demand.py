"""Weekly demand per product by exponential smoothing, with a test on the latest weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.timing import SECONDS_PER_DAY

SMOOTHINGS = [step / 10 for step in range(1, 10)]


def weekly_demand_forecast(lines: DataFrame, backtest_weeks: int = 12) -> DataFrame:
    """Units of each product to expect in the coming weeks, and the error of such forecasts.

    Weeks are whole 7-day periods back from the latest time in ``lines``. A product's level
    starts at the units of its first week and moves towards each later week's by a share of
    the difference, its ``smoothing``: the one with the least squared error before the latest
    ``backtest_weeks`` weeks (the smallest at a tie). ``units_per_week`` is the last level and
    ``backtest_error`` the mean absolute error in the latest weeks, null without any.

    Lines are summed per product and week before anything is collected, so a product's
    series is as long as the calendar has weeks, however often it sells.
    """
    latest = lines.agg(F.max("invoice_ts")).scalar()
    back = F.floor(F.timestamp_diff("SECOND", F.col("invoice_ts"), latest) / (7 * SECONDS_PER_DAY)).cast("int")
    weekly = lines.groupBy("stock_code", back.alias("back")).agg(F.sum("quantity").alias("units"))
    series = weekly.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("back", "units"))).alias("sold"), F.max("back").alias("first")
    )
    weeks = F.transform(
        F.sequence("first", F.lit(0), F.lit(-1)),
        lambda n: F.struct(n.alias("back"), F.coalesce(F.element_at("sold", n), F.lit(0.0)).alias("units")),
    )
    series = series.withColumn("weeks", weeks)
    fits = F.array(*[_smoothed(F.col("weeks"), smoothing, backtest_weeks) for smoothing in SMOOTHINGS])
    tested = F.least("first", F.lit(backtest_weeks))
    return series.withColumn("best", F.array_min(fits)).select(
        "stock_code", "best.smoothing", F.col("best.level").alias("units_per_week"), tested.alias("backtest_weeks"),
        F.when(tested > 0, F.col("best.missed") / tested).alias("backtest_error"),
    )


def _smoothed(weeks: Column, smoothing: float, backtest_weeks: int) -> Column:
    """A series smoothed: squared error before the test weeks, then what belongs to it."""
    start = F.struct(
        F.lit(0.0).alias("squares"), F.lit(smoothing).alias("smoothing"),
        F.element_at(weeks, 1)["units"].alias("level"), F.lit(0.0).alias("missed"),
    )

    def step(state: Column, week: Column) -> Column:
        error, tested = week["units"] - state["level"], week["back"] < backtest_weeks
        return F.struct(
            (state["squares"] + F.when(tested, 0.0).otherwise(error * error)).alias("squares"), state["smoothing"].alias("smoothing"),
            (state["level"] + smoothing * error).alias("level"), (state["missed"] + F.when(tested, F.abs(error)).otherwise(0.0)).alias("missed"),
        )

    return F.aggregate(F.slice(weeks, 2, F.size(weeks)), start, step)
