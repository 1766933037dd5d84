"""Personal data in texts: by its form, and by the words that usually introduce it.

Mail and network addresses, card and phone numbers are known by their form. Other identifiers,
such as a local phone number, are not, but they stand after the same words: "my number is".
These are learned from the texts themselves. The entities found by form are the seeds. The two
words before them are patterns, and a pattern is trusted as far as what follows it are known
entities. Trusted patterns vouch for the unknown identifiers after them, these for further
patterns, and so on until nothing new is trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textbytes import lower_ascii, mix, prefix_hashes, span_hashes, text_slices, words
from tillwise.session import cut_lineage, new_work_folder

#: Kinds known by their form, in the order in which they are listed at equal places.
KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What an unknown identifier has at least: digits, or an @.
DIGITS = 3
#: Different identifiers that a pattern must introduce to be judged.
INSTANCES = 5
#: The trust from which a pattern or an identifier counts.
TRUSTED = 0.7
#: Rounds of judging patterns and identifiers in turn, at most.
ROUNDS = 5
#: Patterns that are counted in one pass over the texts.
PATTERNS_AT_ONCE = 1_000_000

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
SIGHT = "struct<pattern:long,instance:long,rank:int,start:int,end:int>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the entities with a known form, in characters.

    Each kind's matches are the leftmost ones that don't overlap. Every pattern here takes time
    in proportion to the text, also where long stretches nearly match: mail addresses are looked
    for from their @, the others can't start inside a run that failed.
    """
    spans, end = [], 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > end and text[start - 1] in MAILBOX:
                start -= 1
            if start < match.start():
                end = match.end()
                spans.append((start, 0, end))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() > 13 else ""
        if 14 <= len(digits) <= 19 and _checks_out(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                spans.append((match.start(), 3, match.end()))
    return spans


def _checks_out(digits: str) -> bool:
    """The check sum of card numbers, from the right with every second digit doubled."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def introductions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of all words, their documents, the hash of the two words before each of
    them (0 without) and the prefix hashes of the lower-cased text."""
    hashes = prefix_hashes(lower_ascii(data))
    starts, ends, rows = words(data, offsets)
    word, before = span_hashes(hashes, starts, ends), np.zeros(len(starts), np.uint64)
    if len(word) > 2:
        same = rows[2:] == rows[:-2]
        before[2:][same] = mix(word[:-2] * np.uint64(3) + word[1:-1])[same]
    return starts, ends, rows, before.view(np.int64), hashes


def _sights(data: np.ndarray, offsets: np.ndarray, known: list[list[tuple[int, int, int]]]) -> tuple[np.ndarray, ...]:
    """Row, pattern, instance, rank (-1: unknown), start and end of all identifiers of a slice."""
    starts, ends, rows, before, hashes = introductions(data, offsets)
    characters = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
    first = np.searchsorted(characters, offsets)
    edges = np.append(characters, len(data))
    spans = np.array([(row, first[row] + a, rank, first[row] + b) for row, found in enumerate(known) for a, rank, b in found], np.int64).reshape(-1, 4)
    begin, end = edges[spans[:, 1]], edges[spans[:, 3]]

    digit, at = (data >= 48) & (data <= 57), data == 64
    digits, ats = np.append(0, np.cumsum(digit)), np.append(0, np.cumsum(at))
    covered = np.zeros(len(data) + 1, np.int64)
    np.add.at(covered, begin, 1)
    np.add.at(covered, end, -1)
    covered = np.append(0, np.cumsum(np.cumsum(covered)[:-1] > 0))
    open_ = np.flatnonzero(((digits[ends] - digits[starts] >= DIGITS) | (ats[ends] > ats[starts])) & (covered[ends] == covered[starts]))
    left, right = starts[open_], ends[open_]
    bare = digit | at | ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)  # not punctuation
    kept = np.flatnonzero(bare)
    left, right = kept[np.searchsorted(kept, left)], kept[np.searchsorted(kept, right) - 1] + 1

    word = np.searchsorted(starts, begin, "right") - 1
    row = np.concatenate([spans[:, 0], rows[open_]])
    begin, end = np.concatenate([begin, left]), np.concatenate([end, right])
    found = (
        row, np.concatenate([before[word], before[open_]]), span_hashes(hashes, begin, end).view(np.int64),
        np.concatenate([spans[:, 2], np.full(len(open_), -1)]),
        np.searchsorted(characters, begin) - first[row], np.searchsorted(characters, end) - first[row],
    )
    order = np.argsort(row, kind="stable")
    return tuple(column[order] for column in found)


def sighted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every document with its ``sights``: all identifiers, known or not."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch["text"]):
                part = batch.slice(first, end - first)
                known = [known_spans(text or "") for text in part["text"].to_pylist()]
                row, *found = _sights(data, offsets, known)
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                values = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(found, types)], ["pattern", "instance", "rank", "start", "end"])
                borders = pa.array(np.searchsorted(row, np.arange(end - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([*[part[c] for c in columns], pa.ListArray.from_arrays(borders, values)], [*columns, "sights"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return docs.select(*columns, "text").mapInArrow(look, f"{schema}, sights array<{SIGHT}>")


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern occurs in the texts, whatever follows it (pattern, total)."""

    def counting(wanted: np.ndarray):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted), np.int64)
            for batch in batches:
                for _, _, data, offsets in text_slices(batch["text"]):
                    before = introductions(data, offsets)[3]
                    place = np.minimum(np.searchsorted(wanted, before), len(wanted) - 1)
                    total += np.bincount(place[wanted[place] == before], minlength=len(wanted))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(wanted[held]), pa.array(total[held])], ["pattern", "total"])

        return docs.select("text").mapInArrow(count, "pattern long, total long")

    found, block = [docs.sparkSession.createDataFrame([], "pattern long, total long")], []
    for row in patterns.select("pattern").toLocalIterator():
        block.append(row[0])
        if len(block) == PATTERNS_AT_ONCE:
            found.append(counting(np.sort(np.array(block, np.int64))))
            block = []
    if block:
        found.append(counting(np.sort(np.array(block, np.int64))))
    return reduce(DataFrame.unionByName, found).groupBy("pattern").agg(F.sum("total").alias("total"))


def trusted_patterns(docs: DataFrame, sights: DataFrame) -> DataFrame:
    """The patterns that reliably introduce one kind of entity (pattern, rank).

    ``sights`` has a row for each identifier in ``docs``. A pattern's trust in a kind is the
    share of its occurrences that identifiers follow, times the trust in those identifiers;
    an identifier is trusted as far as any pattern before it. Known entities are certain.
    """
    edges = sights.where("pattern != 0").groupBy("pattern", "instance").agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("n"))
    edges = cut_lineage(edges)
    judged = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances"), F.sum("n").alias("n")).where(F.col("instances") >= INSTANCES)
    judged = cut_lineage(judged)
    judged = judged.join(occurrences(docs, judged), "pattern").where(F.col("n") >= TRUSTED * F.col("total"))
    judged = cut_lineage(judged.select("pattern", (F.col("n") / F.col("total") / (F.col("instances") + 1)).alias("share")))
    edges = cut_lineage(edges.join(judged, "pattern"))

    known = edges.where("rank >= 0").select("instance", "rank", F.lit(1.0).alias("trust")).distinct()
    trust, patterns, before = known, None, None
    for _ in range(ROUNDS):
        scores = edges.select("pattern", "instance", "share").join(trust, "instance").groupBy("pattern", "rank")
        scores = scores.agg((F.sum("trust") * F.first("share")).alias("trust")).where(F.col("trust") >= TRUSTED)
        patterns = cut_lineage(scores.groupBy("pattern").agg(F.max(F.struct("trust", "rank")).alias("best")).select("pattern", "best.*"))
        now = patterns.agg(F.count(F.lit(1)), F.round(F.sum("trust"), 3)).first()
        if now == before:
            break
        before = now
        vouched = edges.where("rank < 0").select("pattern", "instance").join(patterns, "pattern").groupBy("instance", "rank")
        trust = known.unionByName(vouched.agg(F.max("trust").alias("trust")))
    return patterns.select("pattern", "rank")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end, kind; sorted) of every row of ``docs``.

    Spans are in characters, the end excluded. Kinds are those in KINDS and, for identifiers
    known by the words before them only, the same with ``likely_`` in front. A null text has no
    spans. Repeated rows have a result each, and columns besides doc_id and text are ignored.
    """
    folder = new_work_folder(docs.sparkSession, "identifiers")
    sighted(docs, ["doc_id"]).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    single = rows.select("row", F.explode("sights").alias("sight")).select("row", "sight.*")
    patterns = trusted_patterns(docs, single)

    kinds = F.array(*map(F.lit, [*KINDS, *[f"likely_{kind}" for kind in KINDS]]))

    def span(sight, rank):
        return F.struct(sight["start"].alias("start"), rank.cast("int").alias("rank"), sight["end"].alias("end"), kinds[rank].alias("kind"))

    likely = single.where("rank < 0").drop("rank").join(patterns, "pattern")
    likely = likely.groupBy("row").agg(F.collect_list(span({c: F.col(c) for c in ("start", "end")}, F.col("rank") + len(KINDS))).alias("likely"))
    known = F.transform(F.filter("sights", lambda s: s["rank"] >= 0), lambda s: span(s, s["rank"]))
    spans = F.array_sort(F.concat(known, F.coalesce("likely", F.array().cast(f"array<{SPAN}>"))))
    return rows.join(likely, "row", "left").select("doc_id", spans.alias("spans"))
