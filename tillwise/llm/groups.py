"""Comparing the members of groups of any size, and joining links into components.

A group is split into blocks and its pairs of blocks into cells. Each cell is a bounded set
of rows for one task, so a group that holds much of the table is spread over many tasks,
and no pair leaves a task: cells report which members belong together as links to one
member, of which there are fewer than members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: Pairs that are compared at once.
PAIRS_AT_ONCE = 500_000


def into_cells(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """The rows of groups of two or more, once for each cell that they belong to.

    Adds ``_cell`` (long, equal within a cell), ``_part`` (0 or 1) and ``_cross`` (whether
    only members of different parts are to be compared, the others having a cell of their own).
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_blocks")).cast("int")
    return (
        rows.join(sizes, keys)
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_cell", F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("_part", (F.col("_own") > F.col("_other")).cast("int"))
        .withColumn("_cross", F.col("_own") != F.col("_other"))
        .drop("_size", "_blocks", "_own", "_other")
    )


def by_cell(rows: DataFrame) -> DataFrame:
    """The rows with each cell in one task, one cell after another."""
    return rows.repartition("_cell").sortWithinPartitions("_cell")


def whole_cells(batches: Iterator[pa.RecordBatch], key: str = "_cell") -> Iterator[pa.Table]:
    """Tables of complete cells from batches that are sorted by cell."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch[key].to_numpy()
        last = int(np.searchsorted(cells, cells[-1], "left"))
        if last or (waiting and waiting[-1][key][-1].as_py() != cells[0]):
            done = pa.Table.from_batches([*waiting, batch.slice(0, last)]) if last else pa.Table.from_batches(waiting)
            yield done.combine_chunks()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def pairs(cells: np.ndarray, part: np.ndarray, cross: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare, as index arrays of bounded length; cells are sorted."""
    before = np.arange(len(cells)) - np.searchsorted(cells, cells, "left")
    total = np.cumsum(before)
    first = 0
    while first < len(cells):
        done = total[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        counts = before[first:end]
        right = np.repeat(np.arange(first, end), counts)
        left = right - 1 - (np.arange(len(right)) - np.repeat(np.cumsum(counts) - counts, counts))
        wanted = ~cross[right] | (part[left] != part[right])
        yield left[wanted], right[wanted]
        first = end


def merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Joins the components of linked rows in place; each row's label is a row of its own
    component, the same one for all its rows."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node
    that ``links`` (a, b) join to another.

    Nodes move to their smallest neighbour in alternating steps, first the larger
    neighbours, then the smaller ones, until every component is a star. Steps end in a
    checkpoint; links never leave the executors.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = cut_lineage(links.where("a != b").distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        links = cut_lineage(moved.select("e.a", "e.b").where("a != b").distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(roots)
