"""The best documents for each of many search texts, by the words that they share.

Each document is folded into a sketch: its terms are hashed to a million coordinates, and a
coordinate keeps the largest count among its terms. What a term adds to a score grows with its
count, so the sketch never understates a score. All search texts are looked up in the sketches
at once. The documents with the highest bounds are scored exactly, which gives a score that the
best ones must reach, and then every other document whose bound reaches it. So the result is
exact, though few texts are read again.

A score is a sum of whole numbers over the search text's distinct terms: the weight of the term,
which is higher the fewer documents have it, times a share that rises with its count in the
document and falls with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.textbytes import lower_ascii, prefix_hashes, span_hashes, text_slices, words
from tillwise.session import cut_lineage, new_work_folder

#: Everything but ASCII letters, digits and characters beyond ASCII stands between terms.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
COORDINATES = 1 << 20
#: The largest count that a sketch tells; it stands for all counts from there on.
MOST = 255
#: Search texts that are looked up together.
ITEMS_AT_ONCE = 500
#: Documents that are looked up together.
ROWS_AT_ONCE = 2_000
#: Documents to score exactly, up to which their ids are sent to all executors.
BROADCAST_ROWS = 1_000_000


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of the document and the hash of every term, in order."""
    data = lower_ascii(data)
    starts, ends, rows = words(data, offsets, BETWEEN_TERMS)
    return rows, span_hashes(prefix_hashes(data), starts, ends)


@dataclass
class Lookup:
    """The terms of search texts, sorted by key: a term's number or its coordinate."""

    first: np.ndarray  # where each key's entries begin
    item: np.ndarray
    weight: np.ndarray
    items: int

    @classmethod
    def by_key(cls, key: np.ndarray, keys: int, item: np.ndarray, weight: np.ndarray, items: int) -> Lookup:
        order = np.argsort(key, kind="stable")
        return cls(np.searchsorted(key[order], np.arange(keys + 1)), item[order], weight[order], items)

    def scores(self, rows: int, row: np.ndarray, key: np.ndarray, share: np.ndarray) -> np.ndarray:
        """The sum of weight times share for each of the rows and each search text."""
        first, entries = self.first[key], self.first[key + 1] - self.first[key]
        ends = np.cumsum(entries)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + entries, entries)
        cell = np.repeat(row * self.items, entries) + self.item[entry]
        added = np.repeat(share, entries) * self.weight[entry]
        return np.bincount(cell, added, rows * self.items).astype(np.int64).reshape(rows, self.items)


def shares(count: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term's weight is multiplied with, by its count and its document's length."""
    slowness = 50 + 50 * length.astype(np.int64) * documents // total
    return 1_000_000_000 * count.astype(np.int64) // (1000 * count.astype(np.int64) + 20 * slowness)


def _known(vocabulary: np.ndarray, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and count of the terms that are in the vocabulary, which is sorted."""
    number = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
    found = vocabulary[number] == term
    cells, count = np.unique(row[found] * len(vocabulary) + number[found], return_counts=True)
    return cells // len(vocabulary), cells % len(vocabulary), count


def sketched(docs: DataFrame, folder: str) -> DataFrame:
    """A stored sketch of every document with terms: doc_id, text_hash, length and sketch."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                row, term = terms(data, offsets)
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])][: len(row)])
                count = np.minimum(np.diff(np.r_[new, len(row)]), MOST).astype("<u4")
                cell = ((term[new] % np.uint64(COORDINATES)).astype("<u4") << 8) | count
                ends = np.searchsorted(row[new], np.arange(end - first + 1))
                length = np.bincount(row, minlength=end - first)
                cells = [cell[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(first, end - first) for c in ("doc_id", "text_hash")] + [pa.array(length), pa.array(cells, pa.binary())],
                    ["doc_id", "text_hash", "length", "sketch"],
                )

    found = docs.mapInArrow(fold, "doc_id long, text_hash long, length long, sketch binary").where("length > 0")
    found.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def documents_with(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents have each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                found += np.bincount(_known(vocabulary, *terms(data, offsets))[1], minlength=len(vocabulary))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "documents"])

    out = np.zeros(len(vocabulary), np.int64)
    for term, documents in docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").sum("documents").collect():
        out[term] = documents
    return out


def _bounds(sketches: DataFrame, lookup: Lookup, size: tuple[int, int], top: int, least: np.ndarray | None) -> DataFrame:
    """(item, doc_id, text_hash, bound): each task's ``top`` highest bounds of an item, or all
    that reach ``least``."""

    def look_up(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["length"].to_numpy()
        held = pc.binary_length(batch["sketch"]).to_numpy() // 4
        cell = np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u4")
        coordinate, count = cell >> 8, cell & MOST
        row = np.repeat(np.arange(len(held)), held)
        wanted = lookup.first[coordinate + 1] > lookup.first[coordinate]
        row, coordinate, count = row[wanted], coordinate[wanted], count[wanted]
        share = np.where(count == MOST, 1_000_000, shares(count, lengths[row], *size))
        return lookup.scores(len(held), row, coordinate, share)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((0, lookup.items), np.int64) for _ in range(3)]
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                bound, ids = look_up(part), [part[c].to_numpy() for c in ("doc_id", "text_hash")]
                if least is None:
                    new = [bound, *[np.broadcast_to(i[:, None], bound.shape) for i in ids]]
                    held = [np.concatenate(both) for both in zip(held, new)]
                    if len(held[0]) > top:
                        kept = np.argpartition(-held[0], top - 1, axis=0)[:top]
                        held = [np.take_along_axis(h, kept, 0) for h in held]
                else:
                    row, item = np.nonzero(bound >= least)
                    yield _batch(item, ids[0][row], ids[1][row], bound[row, item])
        row, item = np.nonzero(held[0])
        yield _batch(item, held[1][row, item], held[2][row, item], held[0][row, item])

    def _batch(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "text_hash", "bound"])

    return sketches.mapInArrow(best, "item long, doc_id long, text_hash long, bound long")


def _first(rows: DataFrame, keys: list[str], order: list, top: int) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= top)


def _scored(docs: DataFrame, wanted: DataFrame, vocabulary: np.ndarray, lookup: Lookup, size: tuple[int, int]) -> DataFrame:
    """The exact ``score`` of every wanted pair of item and document (item, doc_id, text_hash)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                row, term = terms(data, offsets)
                length = np.bincount(row, minlength=end - first)
                row, number, count = _known(vocabulary, row, term)
                found = lookup.scores(end - first, row, number, shares(count, length[row], *size))
                items = batch["items"].slice(first, end - first)
                row = np.repeat(np.arange(end - first), items.value_lengths().to_numpy())
                item = items.flatten().to_numpy()
                ids = batch["doc_id"].slice(first, end - first).to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (item, ids, found[row, item])], ["item", "doc_id", "score"])

    wanted = cut_lineage(wanted.groupBy("doc_id", "text_hash").agg(F.collect_set("item").alias("items")))
    small = wanted.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(wanted) if small else wanted, ["doc_id", "text_hash"])
    return texts.select("doc_id", "text", "items").mapInArrow(score, "item long, doc_id long, score long").where("score > 0")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each search text: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id (long) and text, ``items`` has item_id and text; other columns are
    ignored. Scores are above 0, and equal ones are ranked by ascending doc_id. Null and empty
    texts have no terms: such documents are never found and don't count, such items have no
    rows. Documents without doc_id are left out. Repeated documents take a rank each, and
    repeated items are answered each.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = sketched(docs, new_work_folder(docs.sparkSession, "term-sketches"))
    size = sketches.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    id_type, block = dict(items.dtypes)["item_id"], []
    out = [docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    if size[0]:
        for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
            block.append(row)
            if len(block) == ITEMS_AT_ONCE:
                out.append(_answers(docs, sketches, tuple(size), block, id_type, top))
                block = []
        if block:
            out.append(_answers(docs, sketches, tuple(size), block, id_type, top))
    return reduce(DataFrame.unionByName, out)


def _answers(docs: DataFrame, sketches: DataFrame, size: tuple[int, int], block: list, id_type: str, top: int) -> DataFrame:
    """:func:`best_documents` for one block of items."""
    item, term = [], []
    for first, _, data, offsets in text_slices(pa.array([row["text"] for row in block], pa.large_string())):
        row, found = terms(data, offsets)
        item.append(row + first)
        term.append(found)
    vocabulary, number = np.unique(np.concatenate(term), return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    item, number = np.unique([np.concatenate(item), number], axis=1)
    held = documents_with(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * int(n) + 1))) for n in held])[number]
    coordinate = (vocabulary % np.uint64(COORDINATES)).astype(np.int64)[number]
    rough = Lookup.by_key(coordinate, COORDINATES, item, weight, len(block))
    exact = Lookup.by_key(number, len(vocabulary), item, weight, len(block))

    highest = _first(_bounds(sketches, rough, size, top, None), ["item"], [F.desc("bound")], top)
    scores = _first(_scored(docs, highest, vocabulary, exact, size), ["item"], [F.desc("score")], top)
    least = np.ones(len(block), np.int64)
    for row in scores.where(F.col("rank") == top).select("item", "score").collect():
        least[row["item"]] = row["score"]
    reaching = _first(_bounds(sketches, rough, size, top, least), ["item", "text_hash"], ["doc_id"], top)  # equal texts tie
    ranked = _first(_scored(docs, reaching, vocabulary, exact, size), ["item"], [F.desc("score"), "doc_id"], top)
    names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"item long, item_id {id_type}")
    return cut_lineage(ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
