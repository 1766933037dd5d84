"""Removal of long passages that an earlier document already has, byte for byte.

Suffix arrays find the repeats. To bring equal strings together, every string of ``LENGTH``
bytes is represented by its smallest hash of ``ANCHOR`` bytes, so equal strings have equal
anchors. Anchors that a single document has are dropped; the strings around the others are
dealt out by anchor, and each part of them gets a suffix array of its own.

Hashes and strings travel packed, a row for each pair of sender and receiver, which keeps
them at a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.suffix_arrays import END, repeat_groups
from tillwise.llm.textbytes import prefix_hashes, span_hashes, text_slices

LENGTH, ANCHOR = 50, 22
#: Bytes of strings in one suffix array, and of the strings around one anchor, about.
ARRAY_BYTES, ANCHORED_BYTES = 2_500_000, 70
_NO_ID = np.iinfo(np.int64).max

SHARED_SCHEMA = "sender int, part int, keys binary, counts binary, hashes binary"
HASHES_SCHEMA = "part int, keys binary, counts binary, hashes binary"
STRINGS_SCHEMA = "part int, keys binary, ids binary, owner binary, start binary, anchor binary, size binary, strings binary"
SPANS_SCHEMA = "part int, keys binary, starts binary, ends binary"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first start, last start, hash) of each run of neighbouring strings of
    LENGTH bytes with one anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix_hashes(data), places, places + ANCHOR)
    low = np.uint64((1 << 20) - 1)
    ranked = (hashes & ~low) | (places.astype(np.uint64) & low)
    least, span, width = ranked, 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    starts = np.arange(n)
    at = starts + ((least - starts.astype(np.uint64)) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = starts + LENGTH <= offsets[row + 1]
    starts, at, row = starts[inside], at[inside], row[inside]
    if not len(starts):
        return row, starts, starts, np.empty(0, np.uint64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    return row[new], starts[new], starts[np.concatenate([new[1:] - 1, [len(starts) - 1]])], hashes[at[new]]


def _short(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that a hash belongs to, and 32 of its bits that tell it from others there."""
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)


def _rows(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The columns cut up by part, in the order that they had."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    borders = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
    for a, b in zip(borders, borders[1:]):
        yield int(part[a]), {name: values[order[a:b]] for name, values in columns.items()}


def _table(rows: list[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.table({name: pa.array([row[name] for row in rows], kinds[kind]) for name, kind in fields})


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _hashed(parts: int):
    """The anchors of all documents, sent to the parts that they belong to."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner, hashes = batch["_key"].to_numpy(), [], []
            for first, _, data, offsets in text_slices(batch["_text"]):
                row, _, _, found = anchors(data, offsets)
                owner.append(row + first)
                hashes.append(found)
            if not owner:
                continue
            part, short = _short(np.concatenate(hashes), parts)
            rows = []
            for p, c in _rows(part, {"owner": np.concatenate(owner), "hashes": short}):
                first = np.flatnonzero(np.concatenate([[True], c["owner"][1:] != c["owner"][:-1]]))
                counts = np.diff(np.append(first, len(c["owner"]))).astype(np.uint32)
                rows.append({"part": p, "keys": keys[c["owner"][first]].tobytes(), "counts": counts.tobytes(), "hashes": c["hashes"].tobytes()})
            if rows:
                yield from _table(rows, HASHES_SCHEMA).to_batches()

    return send


def _shared(parts: int):
    """Of a part's anchors those that several documents have, sent back to the documents."""

    def send(table: pa.Table) -> pa.Table:
        here = table["part"][0].as_py()
        keys, counts = _numbers(table["keys"], np.int64), _numbers(table["counts"], np.uint32)
        hashes = _numbers(table["hashes"], np.uint32)
        _, same = np.unique(keys, return_inverse=True)
        both = np.sort((hashes.astype(np.uint64) << np.uint64(32)) | np.repeat(same, counts).astype(np.uint64))
        both = both[np.concatenate([[True], both[1:] != both[:-1]])]
        anchor = (both >> np.uint64(32)).astype(np.uint32)
        equal = anchor[1:] == anchor[:-1]
        shared = np.concatenate([equal, [False]]) | np.concatenate([[False], equal])
        anchor, key = anchor[shared], np.unique(keys)[(both[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        order = np.argsort(key)
        rows = []
        for p, c in _rows(key[order] % parts, {"key": key[order], "hashes": anchor[order]}):
            first = np.flatnonzero(np.concatenate([[True], c["key"][1:] != c["key"][:-1]]))
            counts = np.diff(np.append(first, len(c["key"]))).astype(np.uint32)
            rows.append({"sender": here, "part": p, "keys": c["key"][first].tobytes(), "counts": counts.tobytes(), "hashes": c["hashes"].tobytes()})
        return _table(rows, SHARED_SCHEMA)

    return send


def _token(key: np.ndarray, part: np.ndarray, short: np.ndarray) -> np.ndarray:
    """One number for a document's key and an anchor."""
    return key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ ((part.astype(np.uint64) << np.uint64(32)) | short)


def _strings(parts: int):
    """The strings around shared anchors, sent to the anchors' parts."""

    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs) or not len(shared):
            return _table([], STRINGS_SCHEMA)
        counts = _numbers(shared["counts"], np.uint32)
        docs_each = [len(k) // 8 for k in shared["keys"].to_pylist()]
        origin = np.repeat(np.repeat(shared["sender"].to_numpy(), docs_each), counts)
        wanted = _token(np.repeat(_numbers(shared["keys"], np.int64), counts), origin, _numbers(shared["hashes"], np.uint32))
        wanted = np.sort(wanted)
        rows = []
        docs = docs.combine_chunks()
        key, ids = docs["_key"].to_numpy(), docs["_id"].to_numpy()
        for first, _, data, offsets in text_slices(docs["_text"].combine_chunks()):
            row, start, last, found = anchors(data, offsets)
            part, short = _short(found, parts)
            token = _token(key[first + row], part, short)
            hit = wanted[np.minimum(np.searchsorted(wanted, token), len(wanted) - 1)] == token
            row, start, size = row[hit], start[hit], (last - start)[hit] + LENGTH
            for p, c in _rows(part[hit], {"row": row, "start": start, "size": size, "anchor": short[hit]}):
                owners, owner = np.unique(c["row"], return_inverse=True)
                ends = np.cumsum(c["size"])
                places = np.arange(ends[-1]) + np.repeat(c["start"] - ends + c["size"], c["size"])
                rows.append({
                    "part": p, "keys": key[first + owners].tobytes(), "ids": ids[first + owners].tobytes(),
                    "owner": owner.astype(np.uint32).tobytes(), "start": (c["start"] - offsets[c["row"]]).astype(np.uint32).tobytes(),
                    "anchor": c["anchor"].tobytes(), "size": c["size"].astype(np.uint8).tobytes(), "strings": pa.compress(data[places].tobytes(), "zstd", asbytes=True),
                })
        return _table(rows, STRINGS_SCHEMA)

    return send


def _first_owners(strings: list[bytes], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place where LENGTH bytes begin in ``strings``, one after another, the smallest
    id among the documents that have these bytes; and how many places each string has."""
    sizes = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    places = sizes - LENGTH + 1
    wanted = np.ones(len(text), bool)
    ends = begins + sizes
    wanted[(ends[:, None] - np.arange(LENGTH)).ravel()] = False
    wanted[ends - LENGTH] = True
    order, group = repeat_groups(text, wanted, LENGTH)
    owner = np.repeat(np.arange(len(strings)), sizes + 1)[order]
    first = np.full(group[-1] + 1, _NO_ID)
    np.minimum.at(first, group, least[owner])
    at = np.empty(len(text), np.int64)
    at[order] = first[group]
    return at[wanted], places


def _found(parts: int):
    """Of a part's strings the spans that an earlier document has, sent to their documents."""

    def send(table: pa.Table) -> pa.Table:
        each = [len(k) // 8 for k in table["keys"].to_pylist()]
        keys, ids = _numbers(table["keys"], np.int64), _numbers(table["ids"], np.int64)
        sizes = table["size"].to_pylist()
        n_strings = [len(s) for s in sizes]
        owner = _numbers(table["owner"], np.uint32) + np.repeat(np.cumsum(each) - each, n_strings)
        start, anchor, size = _numbers(table["start"], np.uint32), _numbers(table["anchor"], np.uint32), _numbers(table["size"], np.uint8)
        packed = zip(table["strings"].to_pylist(), sizes)
        content = b"".join([pa.decompress(s, sum(n), "zstd", asbytes=True) for s, n in packed])
        ends = np.cumsum(size.astype(np.int64))
        begins = ends - size
        order = np.argsort(anchor, kind="stable")
        out_key, out_start, out_end = [], [], []

        def judge(chosen: np.ndarray, pieces: list[bytes], which: np.ndarray, begin: np.ndarray) -> None:
            least = np.full(len(pieces), _NO_ID)
            np.minimum.at(least, which, ids[owner[chosen]])
            first, places = _first_owners(pieces, least)
            base = np.cumsum(places) - places
            for a in range(0, len(chosen), 100_000):
                c, w, b = chosen[a : a + 100_000], which[a : a + 100_000], begin[a : a + 100_000]
                n = places[w]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                member = np.repeat(np.arange(len(c)), n)
                taken = first[base[w][member] + step] < ids[owner[c]][member]
                step, member = step[taken], member[taken]
                if not len(step):
                    continue
                new = np.concatenate([[True], (member[1:] != member[:-1]) | (step[1:] != step[:-1] + 1)])
                last = np.concatenate([new[1:], [True]])
                out_key.append(keys[owner[c[member[new]]]])
                out_start.append(b[member[new]] + step[new])
                out_end.append(b[member[last]] + step[last] + LENGTH)

        def single(chosen: np.ndarray) -> None:
            """One anchor with very many different strings: their LENGTH bytes from each
            place on, in several rounds of those with equal hashes."""
            n = size[chosen].astype(np.int64) - LENGTH + 1
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            member = np.repeat(chosen, n)
            at = begins[member] + step
            hashed = np.array([hash(content[a : a + LENGTH]) for a in at.tolist()])
            rounds = -(-len(at) * (LENGTH + 1) // ARRAY_BYTES)
            for k in range(rounds):
                mine = np.flatnonzero(hashed % rounds == k)
                if len(mine):
                    known: dict[bytes, int] = {}
                    which = [known.setdefault(content[a : a + LENGTH], len(known)) for a in at[mine].tolist()]
                    judge(member[mine], list(known), np.array(which), start[member[mine]] + step[mine])

        def together(chosen: np.ndarray) -> None:
            """The strings of some anchors in one suffix array, equal ones once."""
            known: dict[bytes, int] = {}
            which = [known.setdefault(content[begins[i] : ends[i]], len(known)) for i in chosen.tolist()]
            if len(known) * ANCHORED_BYTES > 4 * ARRAY_BYTES:
                single(chosen)
            elif len(chosen):
                judge(chosen, list(known), np.array(which), start[chosen].astype(np.int64))

        borders = np.flatnonzero(np.concatenate([[True], anchor[order][1:] != anchor[order][:-1], [True]]))
        block = 0
        for a, b in zip(borders.tolist(), borders[1:].tolist()):
            if (b - block) * ANCHORED_BYTES > ARRAY_BYTES:  # this anchor's strings no longer fit
                together(order[block:a])
                block = a
        together(order[block:])
        if not out_key:
            return _table([], SPANS_SCHEMA)
        columns = {"keys": np.concatenate(out_key), "starts": np.concatenate(out_start), "ends": np.concatenate(out_end)}
        rows = [{"part": p} | {n: v.tobytes() for n, v in c.items()} for p, c in _rows(columns["keys"] % parts, columns)]
        return _table(rows, SPANS_SCHEMA)

    return send


def _merged(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans sorted by document and start, those that overlap or touch as one."""
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], ends[order]
    if not len(keys):
        return keys, starts, ends
    new_doc = np.concatenate([[True], keys[1:] != keys[:-1]])
    shift = np.cumsum(new_doc) * (int(ends.max()) + 2)  # a later document's spans lie behind
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], (starts + shift)[1:] > reach[:-1]])
    last = np.flatnonzero(np.concatenate([new[1:], [True]]))
    return keys[new], starts[new], (reach - shift)[last]


def _cut_out(carried: list[str], whole_characters: bool):
    """Documents without their repeated spans."""

    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        key, starts, ends = _merged(*(_numbers(spans[c], np.int64) for c in ("keys", "starts", "ends")))
        rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        texts = docs["_text"].combine_chunks().cast(pa.binary()).to_pylist()
        first, last = (np.searchsorted(key, docs["_key"].to_numpy(), side) for side in ("left", "right"))
        for text, a, b in zip(texts, first.tolist(), last.tolist()):
            kept, at, spans_here, removed = [], 0, 0, 0
            for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist()):
                while whole_characters and s < e and text[s] & 0xC0 == 0x80:
                    s += 1
                while whole_characters and s < e < len(text) and text[e] & 0xC0 == 0x80:
                    e -= 1
                if s < e:
                    kept.append(text[at:s])
                    at, spans_here, removed = e, spans_here + 1, removed + e - s
            kept.append(text[at:])
            for name, value in zip(rows, (len(text), removed, spans_here, b"".join(kept))):
                rows[name].append(value)
        columns = {c: docs[c] for c in carried} | {n: pa.array(v, pa.binary() if n == "kept" else pa.int64()) for n, v in rows.items()}
        return pa.table(columns)

    return cut


def without_repeats(docs: DataFrame, carried: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes that lie in a string of LENGTH
    bytes which also begins in a document with a smaller doc_id.

    Returns ``doc_id``, the columns named in ``carried``, ``n_bytes``, ``n_removed``, ``n_spans``
    (separate removed stretches) and ``kept`` (the other bytes). Texts are UTF-8; a null text is empty. Strings are judged
    as they were given, never across documents. A row without doc_id comes after all others;
    rows with one doc_id never remove each other's bytes. With ``whole_characters``, a
    character that a stretch covers in part is kept.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64("doc_id", text), 1)
    carried = ["doc_id", *carried]
    kinds = dict(docs.dtypes)
    own = {"_id": F.coalesce("doc_id", F.lit(_NO_ID)).cast("long"), "_key": key, "_part": (key % parts).cast("int"), "_text": text}
    docs = docs.select(*carried, *[column.alias(name) for name, column in own.items()])
    hashes = docs.select("_key", "_text").mapInArrow(_hashed(parts), HASHES_SCHEMA)
    shared = hashes.groupBy("part").applyInArrow(_shared(parts), SHARED_SCHEMA)
    dealt = docs.groupBy("_part")
    strings = dealt.cogroup(shared.groupBy("part")).applyInArrow(_strings(parts), STRINGS_SCHEMA)
    spans = strings.groupBy("part").applyInArrow(_found(parts), SPANS_SCHEMA)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in carried)
    return dealt.cogroup(spans.groupBy("part")).applyInArrow(
        _cut_out(carried, whole_characters), f"{schema}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
