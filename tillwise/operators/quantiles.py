"""Exact linearly interpolated percentiles from a table of value counts.

The percentile at p is interpolated between order statistics at position
p * (n - 1), counted from 0, as pandas and DuckDB's ``quantile_cont`` do.

One scan counts how often each value of each column occurs. Whatever needs order
statistics then reads that table: values are dealt out in ranges, the ranges' totals
say which of them holds a wanted rank, and only those ranges are summed up value by
value. No step holds more than one range, however many distinct values there are.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``name``, ``value`` and ``n`` for every distinct value of the columns, in one scan.

    Nulls and NaN are left out. The result is stored, and dealt out by ranges of values:
    ``part`` numbers them in ascending order.
    """
    values = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols]
    single = df.select(F.explode(F.array(*values)).alias("v")).select("v.*")
    counts = single.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("name", "value").agg(F.count("*").alias("n"))
    return in_ranges(counts)


def in_ranges(counts: DataFrame) -> DataFrame:
    """Value counts dealt out by ranges of values, and stored."""
    ranged = counts.select("name", "value", "n").repartitionByRange("name", "value")
    return cut_lineage(ranged.withColumn("part", F.spark_partition_id()))


def quantiles_of(counts: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Interpolated percentiles of each column of a table of value counts.

    Returns ``{column: [value per probability]}``; values are None for a column
    without values.
    """
    sizes = counts.groupBy("name", "part").agg(F.sum("n").alias("n")).orderBy("name", "part").collect()
    places, wanted = {}, []
    for c in cols:
        parts = [(r["part"], r["n"]) for r in sizes if r["name"] == c]
        ends = list(accumulate(n for _, n in parts))
        places[c] = [p * (ends[-1] - 1) for p in probs] if ends else []
        for rank in sorted({k for at in places[c] for k in (math.floor(at), math.ceil(at))}):
            i = next(i for i, end in enumerate(ends) if end > rank)
            wanted.append((c, rank, parts[i][0], rank - (ends[i] - parts[i][1])))
    found = {}
    if wanted:
        reached = F.sum("n").over(Window.partitionBy("name", "part").orderBy("value"))
        held = [F.struct(F.lit(c), F.lit(part)) for c, part in {(c, part) for c, _, part, _ in wanted}]
        table = counts.where(F.struct("name", "part").isin(held)).withColumn("reached", reached)
        tests = [(F.col("name") == c) & (F.col("part") == part) & (F.col("reached") > inside) for c, _, part, inside in wanted]
        row = table.agg(*[F.min(F.when(test, F.col("value"))).alias(f"v{i}") for i, test in enumerate(tests)]).first()
        found = {(c, rank): row[i] for i, (c, rank, _, _) in enumerate(wanted)}

    def at(c: str, place: float) -> float:
        low, high = found[c, math.floor(place)], found[c, math.ceil(place)]
        return low + (place - math.floor(place)) * (high - low)

    return {c: [at(c, place) for place in places[c]] or [None] * len(probs) for c in cols}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Interpolated percentiles of each column at each probability, nulls and NaN ignored."""
    return quantiles_of(value_counts(df, cols), cols, probs)
