"""Byte-pair encoding of whole texts, exact for texts of any length.

A text may be cut where white space follows another character: no token of these
vocabularies crosses such a place, so the parts can be encoded alone. What remains are long
unsplit stretches (encoded data, text without spaces). They are encoded as a tree: both
halves separately, then a growing window around the joint until it agrees with both sides.

Very long documents are cut into stretches that are encoded as rows of their own, in
parallel over the cluster, and put together again in order. So are the parts of a long
unsplit stretch, whose joints are then encoded anew in the same way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters with Unicode's White_Space property.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_PARTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Unsplit stretches longer than this many characters are encoded in halves.
LEAF_CHARS = 4096
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Documents longer than this many characters are encoded in stretches by several tasks.
STRETCH_CHARS = 65_536


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The vocabulary's tokenizer without truncation and padding, on one thread: Spark
    already runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary file stands for: printable
    characters stand for themselves, the other bytes in order for those from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_encoding(path: str) -> tiktoken.Encoding:
    """The same byte-level vocabulary for the faster of the two encoders."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte_of = _byte_of_letter()
    ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of whole texts for a byte-level vocabulary, as unsigned 32-bit arrays."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = load_tokenizer(path)
        self.fast = _fast_encoding(path)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars or not self._has_long_part(text):
            return self._short(text)
        out, waiting = [], []
        for part in _PARTS.findall(text):
            if len(part) <= self.leaf_chars:
                waiting.append(part)
                continue
            out += [self._short("".join(waiting)), np.array([t for t, _, _ in self._tree(part)], np.uint32)]
            waiting = []
        return np.concatenate([*out, self._short("".join(waiting))])

    def part_tokens(self, part: str) -> np.ndarray:
        """(id, start, end) of each token of a part of an unsplit text, for ``join_parts``."""
        return np.array(self._tree(part), np.int32).reshape(-1, 3)

    def join_parts(self, parts: list[str], tokens: list[np.ndarray]) -> np.ndarray:
        """Token ids of an unsplit text from the tokens of its parts, neighbours first."""
        text, made, end = "".join(parts), [], 0
        for part, found in zip(parts, tokens):
            made.append((end, end + len(part), list(map(tuple, (found + np.array([0, end, end])).tolist()))))
            end += len(part)
        while len(made) > 1:
            joined = [(a, c, self._join(text, a, c, left, right)) for (a, _, left), (_, c, right) in zip(made[::2], made[1::2])]
            made = joined + made[len(joined) * 2 :]
        return np.array([t for t, _, _ in made[0][2]], np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _short(self, text: str) -> np.ndarray:
        return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    def _has_long_part(self, text: str) -> bool:
        words = text.split(" ")
        return max(map(len, words)) >= self.leaf_chars // 2 or " " * (self.leaf_chars // 2) in text

    def _tokens(self, text: str, shift: int = 0) -> list[tuple[int, int, int]]:
        """(id, start, end) of each token, in characters."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return [(t, a + shift, b + shift) for t, (a, b) in zip(encoding.ids, encoding.offsets)]

    def _tree(self, text: str, start: int = 0, end: int | None = None) -> list[tuple[int, int, int]]:
        """Tokens of text[start:end], joined from its halves."""
        end = len(text) if end is None else end
        if end - start <= self.leaf_chars:
            return self._tokens(text[start:end], start)
        middle = (start + end) // 2
        return self._join(text, start, end, self._tree(text, start, middle), self._tree(text, middle, end))

    def _join(self, text: str, start: int, end: int, left: list, right: list) -> list[tuple[int, int, int]]:
        """Tokens around the joint anew, in a window that grows until its outer tokens are
        those that both halves have at the same places; at the end it is the whole text."""
        reach = 32
        while True:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            while i and left[i - 1][2] > left[i][1]:  # tokens that share a character stay together
                i -= 1
            while j < len(right) and right[j - 1][2] > right[j][1]:
                j += 1
            a, b = (left[i][1] if i else start), (right[j - 1][2] if j < len(right) else end)
            window = self._tokens(text[a:b], a)
            agree = 8
            if (i == 0 or window[:agree] == left[i : i + agree]) and (
                j == len(right) or window[-agree:] == right[j - agree : j]
            ):
                return left[:i] + window + right[j:]
            reach *= 4


def encode_texts(
    docs: DataFrame,
    keys: list[str],
    path: str,
    summary: Callable[[np.ndarray, Encoder], dict],
    schema: str,
    stretch_chars: int = STRETCH_CHARS,
) -> DataFrame:
    """``keys`` of every row of ``docs`` with what ``summary`` makes of its text's token ids.

    Documents of up to ``stretch_chars`` characters are encoded where they are read. Longer
    ones are cut into stretches, at white space where there is some, that are dealt out
    over the cluster; only their tokens meet again in one task, since they end up as one row.
    """
    names = [name.split()[0] for name in schema.split(",")]
    key_types = dict(docs.dtypes)
    out_schema = ", ".join(f"`{k}` {key_types[k]}" for k in keys) + ", " + schema
    text = F.coalesce("text", F.lit(""))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            made = [summary(encoder.encode(t), encoder) for t in _strings(batch["text"])]
            yield _with_keys(batch, keys, names, made)

    short = docs.where(F.length(text) <= stretch_chars).select(*keys, text.alias("text"))
    result = short.mapInArrow(whole, out_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, t in enumerate(_strings(batch["text"])):
                pieces = stretches(t, stretch_chars)
                columns = [pa.array([batch[k][row].as_py()] * len(pieces), batch.schema.field(k).type) for k in keys]
                columns += [pa.array([batch["_row"][row].as_py()] * len(pieces), pa.int64())]
                columns += [pa.array(range(len(pieces)), pa.int32()), pa.array([k for _, k in pieces], pa.int32())]
                columns += [pa.array([t for t, _ in pieces], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*keys, "_row", "_piece", "_part", "text"])

    def pieces_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            texts, parts = _strings(batch["text"]), batch["_part"].to_pylist()
            ids = [(encoder.encode(t) if k is None else encoder.part_tokens(t)).tobytes() for t, k in zip(texts, parts)]
            texts = [None if k is None else t for t, k in zip(texts, parts)]  # joints need their text
            columns = [*[batch[k] for k in [*keys, "_row", "_piece", "_part"]], pa.array(texts, pa.string()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "_row", "_piece", "_part", "text", "_ids"])

    def joined(table: pa.Table) -> pa.Table:
        encoder = joined_encoder(path)
        table = table.sort_by("_piece")
        pieces = table["_piece"].to_numpy()
        copies = int((pieces == 0).sum())  # equal rows have equal pieces, one after another
        parts, texts, ids = (table[c].to_pylist()[::copies] for c in ("_part", "text", "_ids"))
        found, first = [], 0
        while first < len(ids):
            end = first + 1
            if parts[first] is None:
                found.append(np.frombuffer(ids[first], np.uint32))
            else:
                while end < len(ids) and parts[end]:
                    end += 1
                tokens = [np.frombuffer(t, np.int32).reshape(-1, 3) for t in ids[first:end]]
                found.append(encoder.join_parts(texts[first:end], tokens))
            first = end
        made = summary(np.concatenate(found), encoder)
        return pa.Table.from_batches([_with_keys(table.slice(0, copies).combine_chunks().to_batches()[0], keys, names, [made] * copies)])

    key_schema = ", ".join(f"`{k}` {key_types[k]}" for k in keys)
    long = docs.where(F.length(text) > stretch_chars).select(
        *keys, F.xxhash64(*keys, text).alias("_row"), text.alias("text")
    )
    long = (
        long.mapInArrow(cut, f"{key_schema}, _row long, _piece int, _part int, text string")
        .repartition("_row", "_piece")
        .mapInArrow(pieces_ids, f"{key_schema}, _row long, _piece int, _part int, text string, _ids binary")
        .groupBy("_row")
        .applyInArrow(joined, out_schema)
    )
    return result.unionByName(long)


_ENCODERS: dict[str, Encoder] = {}


def joined_encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def stretches(text: str, chars: int) -> list[tuple[str, int | None]]:
    """The text in stretches of up to 2 * ``chars`` characters.

    Those with None can be encoded alone: each but the first begins with white space after
    another character. Where there is no such place for long, the unsplit text comes in
    parts, numbered from 0, whose tokens are to be joined."""
    border = re.compile(f"[^{WHITE}](?=[{WHITE}])")
    cuts = [0]
    while (found := border.search(text, cuts[-1] + chars - 1)) and found.end() < len(text):
        cuts.append(found.end())
    made: list[tuple[str, int | None]] = []
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        if b - a <= 2 * chars:
            made.append((text[a:b], None))
            continue
        start = max((m.end() for m in border.finditer(text, a, a + chars + 1)), default=a)  # of the unsplit text
        made += [(text[a:start], None)] if start > a else []
        made += [(text[k : min(k + chars, b)], n) for n, k in enumerate(range(start, b, chars))]
    return made


def _strings(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def _with_keys(batch: pa.RecordBatch, keys: list[str], names: list[str], made: list[dict]) -> pa.RecordBatch:
    columns = [batch[k] for k in keys] + [pa.array([m[n] for m in made]) for n in names]
    return pa.RecordBatch.from_arrays(columns, [*keys, *names])
