"""Near-duplicate vectors through binary codes in a multi-index Hamming table.

Rotations learned by iterative quantisation turn vectors into balanced binary codes. A code
is cut into substrings with a table each; vectors of one label that agree in any substring
are compared with their original components. Two codes that differ in fewer bits than there
are tables always meet in one.

Learned thresholds lie in the middle of the vectors, so they cut through a group of
near-duplicates that holds much of them. Further tables take their bits from random
directions through the origin: there the chance to meet depends on a pair's angle alone.

Substrings get longer with the number of vectors, so that unrelated ones stay rare in a
bucket, and there are as many tables as the wanted similarity then needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.groups import by_cell, components, into_cells, merge, pairs, whole_cells
from tillwise.session import cut_lineage

#: Bits of a table, at least and at most.
TABLE_BITS = 16, 31
#: How often a pair that is just similar enough misses all tables with learned bits, if the
#: vectors lie evenly, and all those with random bits, however they lie.
MISSED, MISSED_AT_RANDOM = 1e-3, 5e-5
#: Vectors that the rotations are learned from, at most; every vector is indexed.
SAMPLE_VECTORS = 20_000
#: Members of one bucket that a task compares with each other at once.
BUCKET_BLOCK = 2000


def learn_rotations(sample: np.ndarray, bits: int, steps: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A projection (dimensions x bits) and a threshold for each bit, from unit vectors.

    Each rotation starts at random on the principal axes and alternates between the nearest
    binary code and the best rotation onto it; as many are learned as the bits need.
    """
    random = np.random.default_rng(seed)
    mean = sample.mean(0)
    _, axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(sample.shape[1], -1))
    onto = (sample - mean) @ axes
    made = []
    for _ in range(-(-bits // sample.shape[1])):
        rotation, _ = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))
        for _ in range(steps):
            left, _, right = np.linalg.svd(onto.T @ np.where(onto @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        made.append(axes @ rotation)
    projection = np.concatenate(made, axis=1)[:, :bits]
    return projection, np.median(sample @ projection, axis=0)


def table_bits(vectors: int) -> int:
    """Bits at which a bucket holds less than one of ``vectors`` unrelated vectors by chance."""
    least, most = TABLE_BITS
    return min(most, max(least, (2 * vectors).bit_length()))


def tables_for(cosine: float, bits: int, missed: float) -> int:
    """Tables of ``bits`` bits in all of which a pair at ``cosine`` differs with a probability
    of ``missed`` at most."""
    meet = (1 - np.arccos(cosine) / np.pi) ** bits
    return int(np.ceil(np.log(missed) / np.log1p(-meet)))


def random_directions(dimensions: int, tables: int, bits: int, seed: int = 17) -> np.ndarray:
    """A projection (dimensions x all bits) whose signs differ between two vectors with a
    probability of their angle over pi.

    Directions of one table are at right angles as far as the dimensions allow, so unrelated
    vectors meet no more often than chance has it.
    """
    random, made = np.random.default_rng(seed), []
    for _ in range(tables):
        for first in range(0, bits, dimensions):
            made.append(np.linalg.qr(random.standard_normal((dimensions, min(dimensions, bits - first))))[0])
    return np.hstack(made)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _coded(projection: np.ndarray, threshold: np.ndarray, bits: int):
    tables = len(threshold) // bits

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            signs = (vectors @ projection > threshold).reshape(-1, bits)
            codes = pa.array((signs @ 2.0 ** np.arange(bits)).astype(np.int32))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables), codes)
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    return code


def _compared(cosine: float):
    """For each vector of a cell the vectors linked to it, and a member it belongs with."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            ids, copies, place = (table[c].to_numpy() for c in ("first_id", "copies", "place"))
            vectors = _matrix(table["vector"])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            label, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for left, right in pairs(*(table[c].to_numpy() for c in ("_cell", "_part", "_cross"))):
                for first in range(0, len(left), 50_000):
                    a, b = left[first : first + 50_000], right[first : first + 50_000]
                    near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
                    a, b = a[near], b[near]
                    merge(label, a, b)
                    once = (codes[a] == codes[b]).argmax(1) == place[a]  # they meet in other tables too
                    linked += np.bincount(a[once], copies[b[once]], len(ids)).astype(np.int64)
                    linked += np.bincount(b[once], copies[a[once]], len(ids)).astype(np.int64)
            found = np.flatnonzero((linked > 0) | (label != np.arange(len(ids))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(ids[label[found]]), pa.array(linked[found])], ["a", "b", "linked"]
            )

    return link


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (vec_id,
    embedding, label).

    Vectors of one length with one label, not null, are linked at a cosine of ``cosine`` or more;
    ``component_id`` is the smallest vec_id that links lead to, the vector's own included.
    Vectors that are null or zero, or hold a null or non-finite component, are linked with
    nothing; so are rows without vec_id, which have no component. Rows with equal vectors
    are links of each other, repeated rows included.
    """
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)  # null or not finite if a component is
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0) & (size < float("inf")))
    distinct = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct)
    labels = distinct.groupBy("label").agg(F.count("*").alias("vectors"), F.max(F.size("vector")).alias("width"))
    most, width = labels.agg(F.max("vectors"), F.max("width")).first()
    if not most:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    # Zeros up to the greatest length change no cosine.
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    equal_length = distinct.select("label", F.size("vector").alias("length"), filled, "first_id", "copies")
    sample = equal_length.select("vector").orderBy(F.xxhash64("first_id")).limit(SAMPLE_VECTORS).toArrow()
    sample = _matrix(sample["vector"])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    bits = table_bits(most)
    projection, threshold = learn_rotations(sample, tables_for(cosine, bits, MISSED) * bits)
    directions = random_directions(width, tables_for(cosine, bits, MISSED_AT_RANDOM), bits)
    projection, threshold = np.hstack([projection, directions]), np.append(threshold, np.zeros(directions.shape[1]))

    coded = equal_length.mapInArrow(
        _coded(projection, threshold, bits),
        "label long, length int, vector array<double>, first_id long, copies long, codes array<int>",
    )
    coded = cut_lineage(coded)
    keys = coded.select("first_id", "label", "length", F.posexplode("codes").alias("place", "code"))
    candidates = into_cells(keys, ["label", "length", "place", "code"], "first_id", BUCKET_BLOCK)
    candidates = candidates.drop("label", "length", "code").join(coded.drop("label", "length"), "first_id")
    links = cut_lineage(by_cell(candidates).mapInArrow(_compared(cosine), "a long, b long, linked long"))

    found = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("linked").alias("linked"))
    groups = distinct.join(counts, "first_id", "left").join(found, "first_id", "left")
    groups = groups.select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")) & F.col("vec_id").isNotNull()
    return vectors.join(groups, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
