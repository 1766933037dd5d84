"""Packing documents into training sequences of a fixed number of tokens.

Only the lengths decide, and there are no more different lengths than a sequence has tokens.
So the plan is made from a histogram: for the longest pieces left, find one, two or three
lengths that fill the gap exactly and use that combination as often as the counts allow.
Where nothing fits exactly, the longest piece that fits goes in. Pieces then take their
places by their rank among those of their length.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bpe import encode_texts
from tillwise.session import cut_lineage

SEQUENCE_TOKENS = 2048


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces of every
    document: its token ids and ``end_id``, cut into pieces of ``capacity`` tokens if there
    are more; the first piece is then what is left over."""

    def cut(ids: np.ndarray, _) -> dict:
        ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
        first = (len(ids) - 1) % capacity + 1
        borders = [0, *range(first, len(ids) + 1, capacity)]
        return {"starts": borders[:-1], "checks": [zlib.crc32(ids[a:b]) for a, b in zip(borders, borders[1:])], "total": len(ids)}

    found = encode_texts(docs, ["doc_id"], tokenizer_path, cut, "starts array<long>, checks array<long>, total long")
    pieces = found.select("doc_id", "total", F.posexplode(F.arrays_zip("starts", "checks")).alias("piece", "p"), "starts")
    end = F.coalesce(F.get("starts", F.col("piece") + 1), "total")
    return pieces.select(
        "doc_id", "piece", F.col("p.starts").alias("start"), (end - F.col("p.starts")).alias("length"), F.col("p.checks").alias("ids_crc32")
    )


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths with pieces left that add up to ``gap``, the longest first."""
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    others = gap - lengths
    pair = lengths[(others > 0) & (others <= lengths) & (left[others] > (others == lengths))]
    if len(pair):
        return [int(pair[0]), gap - int(pair[0])]
    for a in lengths[3 * lengths >= gap].tolist():
        rest = gap - a
        b = lengths[(lengths <= a) & (lengths < rest) & (2 * lengths >= rest)]
        c = rest - b
        enough = (left[c] > 0) & (left[b] > (b == a)) & (left[c] > (c == b).astype(int) + (c == a))
        if enough.any():
            at = int(enough.argmax())
            return [a, int(b[at]), int(c[at])]
    return None


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) for pieces counted by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    made = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                fill = _exact_fill(left, gap)
                if fill is None:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    fill = [int(fitting[-1])]
                for length in fill:
                    left[length] -= 1
                    gap -= length
                lengths += fill
            used = np.bincount(lengths, minlength=capacity + 1)
            more = int((left[used > 0] // used[used > 0]).min())
            left -= more * used
            made.append((1 + more, lengths))
    return made


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (length and any other columns) with ``sequence_id`` and ``offset``.

    Pieces are at least one and at most ``capacity`` tokens long. Sequences are filled from
    offset 0 without gaps. Equal rows are separate pieces.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")

    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for n, lengths in plan(counts, capacity):
        offset = 0
        for length in dict.fromkeys(lengths):
            times = lengths.count(length)
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += length * times
        sequence += n
    places = spark.createDataFrame(rows, "_length long, _from long, _to long, _n long, _sequence long, _offset long")

    # Ranks among the pieces of a length, counted in shares so that no length is one task's.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*columns), F.lit(shares)))
    sizes = shared.groupBy("length", "_share").agg(F.count("*").alias("_size"))
    before = sizes.selectExpr(
        "length", "_share", "sum(_size) over (partition by length order by _share) - _size as _before"
    )
    order = ", ".join(f"`{c}`" for c in columns)
    ranked = shared.selectExpr("*", f"row_number() over (partition by length, _share order by {order}) - 1 as _rank")
    ranked = ranked.join(before, ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    step = F.col("_rank") - F.col("_from")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), here).select(  # at most a few rows for each pair of lengths
        *columns,
        (F.col("_sequence") + step % F.col("_n")).alias("sequence_id"),
        (F.col("_offset") + F.floor(step / F.col("_n")) * F.col("length")).cast("long").alias("offset"),
    )
