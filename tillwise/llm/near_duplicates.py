"""Near-duplicate documents by the Jaccard similarity of their sets of word shingles.

MinHash signatures are cut into bands, and documents that agree in a band are candidates.
Candidates are compared batch by batch of their signatures: a pair is dropped as soon as
the posterior probability that it is similar enough falls below ``MISS``. What survives is
checked on the full shingle sets.

Surviving links make clusters. A large cluster is first compared in blocks that share a few
of its members, which mostly joins it into one group; then whatever is still outside its
largest group is compared with all the rest. Pairs known to be connected need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.groups import by_cell, components, into_cells, merge, pairs, whole_cells
from tillwise.llm.textbytes import lower_ascii, mix, prefix_hashes, span_hashes, text_slices, words
from tillwise.session import cut_lineage

SHINGLE_WORDS = 5
#: A pair at a similarity of 0.85 shares none of 26 bands of 5 once in four million times.
BANDS, BAND_ROWS = 26, 5
HASHES = BANDS * BAND_ROWS
#: Posterior probability of being similar enough at which a candidate pair is given up.
MISS = 1e-6
#: Members of one bucket, and of one cluster, that a task compares with each other at once.
BUCKET_BLOCK, CLUSTER_BLOCK = 2000, 300
#: Members of a cluster that all its blocks share.
PIVOTS = 4
#: Sets up to which those that hold an element are paired one by one.
FREQUENT = 32
#: Bits of the map in which documents are looked up before their texts are shuffled.
BITMAP_SLOTS = 1 << 24

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_PLACES = _random.integers(1, 1 << 63, max(SHINGLE_WORDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles as 44-bit hashes, and the documents' borders in them.

    Words are taken without regard to the case of A-Z. Fewer words than a shingle has count
    as one shingle together.
    """
    n_docs = len(offsets) - 1
    data = lower_ascii(data)
    starts, ends, row = words(data, offsets)
    hashed = span_hashes(prefix_hashes(data), starts, ends)
    count = np.bincount(row, minlength=n_docs)
    first = np.cumsum(count) - count
    whole = np.flatnonzero(row[SHINGLE_WORDS - 1 :] == row[: max(0, len(row) - SHINGLE_WORDS + 1)])
    made = np.zeros(len(whole), np.uint64)
    for place in range(SHINGLE_WORDS):
        made += hashed[whole + place] * _PLACES[place]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    alone = count[short].astype(np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        there = place < count[short]
        alone[there] += hashed[first[short[there]] + place] * _PLACES[place]
    owner = np.concatenate([row[whole], short]).astype(np.uint64)
    made = mix(np.concatenate([made, alone]))
    bits = max(1, int(n_docs).bit_length())
    made = np.sort((owner << np.uint64(64 - bits)) | (made >> np.uint64(bits)))
    made = made[np.concatenate([[True], made[1:] != made[:-1]])] if len(made) else made
    borders = np.searchsorted(made >> np.uint64(64 - bits), np.arange(n_docs + 1, dtype=np.uint64))
    return (made << np.uint64(bits)) >> np.uint64(20), borders


def signatures(sets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row for each non-empty set."""
    values = (sets >> np.uint64(12)).astype(np.uint32)
    starts = borders[:-1][np.diff(borders) > 0]
    out = np.empty((HASHES, len(starts)), np.uint32)
    for k in range(HASHES):
        out[k] = np.minimum.reduceat((values ^ _SHIFTS[k]) * _FACTORS[k], starts) if len(starts) else 0
    return out.T


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a byte matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            sets, borders = shingles(data, offsets)
            size = np.diff(borders)
            filled = np.flatnonzero(size)
            sums = np.zeros((end - first, 2), np.uint64)
            if len(filled):
                for k, salt in enumerate((0, 0x5851F42D4C957F2D)):
                    sums[filled, k] = np.add.reduceat(mix(sets ^ np.uint64(salt)), borders[:-1][filled])
            signature = np.zeros((end - first, HASHES), np.uint32)
            signature[filled] = signatures(sets, borders)
            banded = signature.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2]).copy()
            for k in range(BAND_ROWS):
                keys += banded[:, :, k] * _PLACES[k]
            keys = pa.ListArray.from_arrays(
                pa.array(np.arange(end - first + 1, dtype=np.int32) * BANDS), pa.array(mix(keys).ravel().view(np.int64))
            )
            low = ((signature * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, end - first), pa.array(size.astype(np.int64)), _binary(sums.view(np.uint8)), keys, _binary(low)],
                ["doc_id", "n_shingles", "set_hash", "bands", "signature"],
            )


def least_matches(similarity: float, compared: int, miss: float = MISS) -> int:
    """The fewest equal signature bytes among ``compared`` at which the similarity may still
    reach ``similarity`` with a posterior probability of ``miss`` or more, all similarities
    being equally likely beforehand."""
    s = (np.arange(4000) + 0.5) / 4000
    equal = s + (1 - s) / 256  # bytes of different minima are equal by chance
    for matches in range(compared + 1):
        density = matches * np.log(equal) + (compared - matches) * np.log1p(-equal)
        density = np.exp(density - density.max())
        if density[s >= similarity].sum() >= miss * density.sum():
            return matches
    return compared + 1


def _survivors(similarity: float):
    """Links between candidates that a sequential comparison of signatures leaves."""
    batch = 26
    bounds = [least_matches(similarity, n) for n in range(batch, HASHES + 1, batch)]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids = table["doc_id"].to_numpy()
            packed = table["signature"].combine_chunks()
            signature = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, HASHES)
            label = np.arange(len(ids))
            for left, right in pairs(*(table[c].to_numpy() for c in ("_cell", "_part", "_cross"))):
                apart = label[left] != label[right]
                left, right = left[apart], right[apart]
                equal = np.zeros(len(left), np.int32)
                for k, bound in enumerate(bounds):
                    part = slice(k * batch, (k + 1) * batch)
                    equal += (signature[left, part] == signature[right, part]).sum(1, dtype=np.int32)
                    stay = equal >= bound
                    left, right, equal = left[stay], right[stay], equal[stay]
                merge(label, left, right)
            yield _links(ids, label)

    return link


def _links(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    joined = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of texts, as packed 64-bit integers."""
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            sets, borders = shingles(data, offsets)
            packed = pa.Array.from_buffers(
                pa.binary(), end - first, [None, pa.py_buffer((borders * 8).astype(np.int32)), pa.py_buffer(sets.tobytes())]
            )
            kept = [batch[c].slice(first, end - first) for c in ("doc_id", "cells")]
            yield pa.RecordBatch.from_arrays([*kept, packed], ["doc_id", "cells", "shingles"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common, as a lower triangular matrix.

    Elements of many sets are counted by matrix products, the others pair by pair.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    element = np.cumsum(np.concatenate([[False], values[1:] != values[:-1]]))
    frequent = np.bincount(element) > FREQUENT
    column, chosen = np.cumsum(frequent) - 1, frequent[element]
    column, holder = column[element[chosen]], owner[chosen]
    shared = np.zeros((n, n), np.int64)
    for first in range(0, int(frequent.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        held = np.zeros((n, 4096), np.float32)
        held[holder[part], column[part] - first] = 1
        shared += np.tril(held @ held.T, -1).astype(np.int64)
    element, owner = element[~chosen], owner[~chosen]
    for lag in range(1, FREQUENT):
        same = element[lag:] == element[:-lag]
        if not same.any():
            break
        shared += np.bincount(owner[lag:][same] * n + owner[:-lag][same], minlength=n * n).reshape(n, n)
    return shared


def _verified(percent: int):
    """Links between documents whose full sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids, cells = table["doc_id"].to_numpy(), table["_cell"].to_numpy()
            part, cross = table["_part"].to_numpy(), table["_cross"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            borders = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
            label = np.arange(len(ids))
            for a, b in zip(borders, borders[1:]):
                if b - a < 2:
                    continue
                shared = shared_counts(sets[a:b])
                size = np.array([len(s) for s in sets[a:b]])
                union = size[:, None] + size[None, :] - shared
                left, right = np.nonzero((shared > 0) & (100 * shared >= percent * union))
                wanted = ~cross[a + left] | (part[a + left] != part[a + right])
                merge(label, a + left[wanted], a + right[wanted])
            yield _links(ids, label)

    return link


def _cell(own: Column, other: Column, key: str) -> Column:
    """The cell in which two blocks are compared, from the view of a member of the first."""
    return F.struct(
        F.xxhash64(key, F.least(own, other), F.greatest(own, other)).alias("_cell"),
        (own > other).cast("int").alias("_part"),
        (own != other).alias("_cross"),
    )


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col(blocks)).cast("int")


def cells_of_blocks(clusters: DataFrame) -> DataFrame:
    """``doc_id`` and ``cells`` that compare each block of a cluster (doc_id, cluster) within
    itself and with the members that all blocks share."""
    shared = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(PIVOTS)]
    sizes = clusters.groupBy("cluster").agg(
        F.ceil(F.count("*") / CLUSTER_BLOCK).cast("int").alias("blocks"), F.array(*shared).alias("shared")
    )
    everywhere = F.array_contains("shared", F.col("doc_id"))
    places = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block("blocks")))
    cells = F.transform(places, lambda place: _cell(place, place, "cluster"))
    return clusters.join(sizes, "cluster").select("doc_id", cells.alias("cells"))


def cells_of_the_rest(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id`` and ``cells`` that compare what is outside the largest of the ``groups``
    (node, component) of a cluster with the whole cluster.

    Clusters of one block, and those that are one group, have nothing left to compare.
    """
    grouped = clusters.join(groups, clusters.doc_id == groups.node, "left")
    grouped = grouped.select("doc_id", "cluster", F.coalesce("component", "doc_id").alias("group"))
    sizes = grouped.groupBy("cluster", "group").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("members"))
    rest = F.col("members") - F.col("largest.n")
    sizes = sizes.where((F.col("members") > CLUSTER_BLOCK) & (rest > 0)).select(
        "cluster",
        F.col("largest.group").alias("largest"),
        F.ceil(rest / CLUSTER_BLOCK).cast("int").alias("outer"),
        F.ceil(F.col("largest.n") / CLUSTER_BLOCK).cast("int").alias("inner"),
    )
    inside = F.col("group") == F.col("largest")
    own = F.when(inside, F.col("outer") + _block("inner")).otherwise(_block("outer"))
    others = F.col("outer") + F.when(inside, 0).otherwise(F.col("inner"))
    placed = grouped.join(sizes, "cluster").select("doc_id", "cluster", own.alias("own"), others.alias("others"))
    blocks = F.sequence(F.lit(0), F.col("others") - 1)
    cells = F.transform(blocks, lambda other: _cell(F.col("own"), other, "cluster"))
    return placed.select("doc_id", cells.alias("cells"))


def probably_among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``members``, and a few others.

    Ids are looked up in a bitmap of bounded size that every task gets, so texts that a join
    with the members would drop need not be shuffled for it.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    bits = members.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = docs.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", bit) == 1)
    return found.select(*docs.columns)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Documents are linked when they share at least ``percent`` (80 or more) of all their
    distinct shingles of five words; ``component_id`` is the smallest doc_id that links
    lead to, the document's own included. A document without words has no shingles and no
    links. Rows with one doc_id count as one document. A row without doc_id is linked with
    nothing and has no component.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands are made for similarities of 80 percent or more")
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_hash binary, bands array<long>, signature binary")
    )
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    copies = cut_lineage(filled.select("doc_id", "set_hash").join(copies, "set_hash").select("doc_id", "first_id"))
    first = filled.join(copies.select("first_id").distinct(), F.col("doc_id") == F.col("first_id"), "left_semi")
    keys = first.select("doc_id", F.explode("bands").alias("band"))
    candidates = into_cells(keys, ["band"], "doc_id", BUCKET_BLOCK).drop("band")
    candidates = candidates.join(first.select("doc_id", "signature"), "doc_id")
    survivors = by_cell(candidates).mapInArrow(_survivors(percent / 100), "a long, b long")
    clusters = components(survivors).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    def verified(placed: DataFrame) -> DataFrame:
        cells = "array<struct<_cell: long, _part: int, _cross: boolean>>"
        sets = probably_among(docs, placed).join(placed, "doc_id").mapInArrow(_sets, f"doc_id long, cells {cells}, shingles binary")
        sets = sets.select("doc_id", F.inline("cells"), "shingles")
        return cut_lineage(by_cell(sets).mapInArrow(_verified(percent), "a long, b long"))

    links = verified(cells_of_blocks(clusters))
    large = clusters.groupBy("cluster").count().where(F.col("count") > CLUSTER_BLOCK).select("cluster")
    large = cut_lineage(clusters.join(large, "cluster", "left_semi"))
    if not large.isEmpty():
        known = links.join(large, links.a == large.doc_id, "left_semi")
        links = links.unionByName(verified(cells_of_the_rest(large, components(known))))
    links = links.unionByName(copies.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    found = components(links)
    return sketches.join(found, sketches.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
