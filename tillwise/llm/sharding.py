"""Shards of equal size through a fixed number of slots.

Records are hashed into slots once and for all. A small table says which shard holds which
slot; to rebalance, slots are moved in a new version of that table, and all records of the
other slots stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import cut_lineage
from tillwise.sources.snapshots import path_exists

SLOTS = 4096
MAP_SCHEMA = "version int, bucket int, shard int"


def bucket_of(key: str, others: list[str], slots: int = SLOTS):
    """The slot that a record's key belongs to. Records without key, of which there may be
    many, are spread by their ``others`` columns."""
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(key))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def rebalanced(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """The map with slots moved from the fullest to the emptiest shard, each time the one
    that evens them out best, until no move helps. ``shards`` may be more or fewer than before;
    the slots of shards that are gone are dealt out in turn first."""
    shard_of, held = [shard if shard < shards else slot % shards for slot, shard in enumerate(shard_of)], [0] * shards
    slots: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard] += sizes[slot]
        slots[shard].add(slot)
    while True:
        full, empty = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        apart = held[full] - held[empty]
        fitting = [slot for slot in slots[full] if 0 < sizes[slot] < apart]
        if not fitting:
            return shard_of
        slot = min(fitting, key=lambda s: (abs(apart - 2 * sizes[s]), s))
        slots[full].remove(slot)
        slots[empty].add(slot)
        held[full] -= sizes[slot]
        held[empty] += sizes[slot]
        shard_of[slot] = empty


def read_map(spark: SparkSession, folder: str) -> tuple[int, list[int]] | None:
    """The newest version of a stored map and the shard of each slot, or None without a map."""
    if not path_exists(spark, folder):
        return None
    table = spark.read.schema(MAP_SCHEMA).parquet(folder)
    newest = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == newest).orderBy("bucket").collect()
    return (newest, [r["shard"] for r in rows]) if rows else None


def write_map(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> None:
    """Adds a version to a stored map; earlier ones stay."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def shard_records(records: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """``records`` (doc_id, size and others) with ``shard`` and ``slot``, the place in it.

    Shards get near-equal sums of ``size``, which is never null. The map that was used is
    stored in ``map_folder``. Without one there, version 0 deals slots out in turn; a map that is
    there is taken up from its newest version, also by a run after a stop and with another number
    of shards. If the sizes found call for it, a further version evens them out. Places count from
    0 without gaps. Columns named shard or slot are replaced.
    """
    spark = records.sparkSession
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    records = records.select(*columns)
    records = cut_lineage(records.withColumn("_bucket", bucket_of("doc_id", columns, slots)))
    found = records.groupBy("_bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes, counts = [0] * slots, [0] * slots
    for row in found:  # no more than there are slots
        sizes[row["_bucket"]], counts[row["_bucket"]] = row["size"], row["n"]

    if (stored := read_map(spark, map_folder)) is None:
        stored = 0, [slot % shards for slot in range(slots)]
        write_map(spark, map_folder, *stored)
    version, before = stored
    shard_of = rebalanced(before, sizes, shards)
    if shard_of != before:
        write_map(spark, map_folder, version + 1, shard_of)

    filled, rows = [0] * shards, []
    for slot, shard in enumerate(shard_of):
        rows.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    places = spark.createDataFrame(rows, "_bucket int, shard int, _before long")
    order = ", ".join(f"`{c}`" for c in columns)
    ranked = records.selectExpr("*", f"row_number() over (partition by _bucket order by {order}) - 1 as _rank")
    return ranked.join(F.broadcast(places), "_bucket").select(*columns, "shard", (F.col("_rank") + F.col("_before")).alias("slot"))
