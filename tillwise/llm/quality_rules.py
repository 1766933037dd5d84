"""Readable quality rules learned from labelled documents.

Each document gets counts and shares that describe its text. Sequential covering turns the
labelled ones into an ordered list of rules: a rule grows by the threshold that separates
best, is pruned on rows that it was not grown on, and takes the documents that it rejects
out of the search for the next one. The list is applied as one conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textbytes import mix, prefix_hashes, span_hashes, text_slices, words
from tillwise.session import cut_lineage

#: Labelled rows that the rules are learned from, at most.
LEARNED_ROWS = 20_000
#: Share of a rule's pruning rows that must be of low quality.
LEAST_PRECISION = 0.85
MAX_CONDITIONS, MAX_RULES = 4, 12

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_distinct"]
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "upper_case_share": "n_upper / n_letters",
    "marks_per_word": "n_marks / n_words",
    "distinct_word_share": "n_distinct / n_words",
}


def _class(chars: str | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) if isinstance(c, str) else c for c in chars]] = True
    return table


_SYMBOL, _UPPER, _LOWER, _MARK = _class(SYMBOLS), _class(range(65, 91)), _class(range(97, 123)), _class("!?")


def _repeats(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each item's hash occurs more than once in its document."""
    key = mix(hashes ^ mix(row.astype(np.uint64)))
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(key), bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def _distinct(row: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each document has."""
    key = mix(hashes ^ mix(row.astype(np.uint64)))
    order = np.argsort(key)
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]]) if len(key) else np.zeros(0, bool)
    return np.bincount(row[order[new]], minlength=n)


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each document of a slice."""
    n = len(offsets) - 1
    starts, ends, row = words(data, offsets)
    prefix = prefix_hashes(data)
    hashed = span_hashes(prefix, starts, ends)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0 if len(data) else np.zeros(0, bool)
    adjacent = np.flatnonzero(np.isin(starts[1:], ends[:-1], assume_unique=True)) if len(starts) else []
    inside[starts[np.asarray(adjacent, np.int64) + 1]] = True  # a document that begins where another's word ends

    windows = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    triple = hashed[windows] * np.uint64(3) + hashed[windows + 1] * np.uint64(5) + hashed[windows + 2] * np.uint64(7)
    again = windows[_repeats(row[windows], triple)]
    repeated = np.zeros(len(row), bool)
    for place in range(3):
        repeated[again + place] = True

    line_cut = np.zeros(len(data) + 1, bool)
    line_cut[offsets] = True
    line_starts = np.flatnonzero(line_cut | np.concatenate([[False], data == 10]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10)) if len(data) else line_ends
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    line_hash = span_hashes(prefix, line_starts, line_ends)
    lines = np.bincount(line_row, minlength=n)
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": total(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": lines - _distinct(line_row, line_hash, n),
        "n_repeat_words": np.bincount(row[repeated], minlength=n),
        "n_lines": lines,
        "n_upper": total(_UPPER[data]),
        "n_letters": total(_UPPER[data] | _LOWER[data]),
        "n_marks": total(_MARK[data]),
        "n_distinct": _distinct(row, hashed, n),
    }


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            counts = text_counts(data, offsets)
            columns = [pa.array(counts[name].astype(np.int64)) for name in COUNTS]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *columns], ["doc_id", *COUNTS])


Condition = tuple[int, str, float]  # feature, "<=" or ">=", threshold


def _holds(x: np.ndarray, rule: list[Condition]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, sign, threshold in rule:
        out &= x[:, feature] <= threshold if sign == "<=" else x[:, feature] >= threshold
    return out


def _grow(x: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Adds the condition with the largest information gain until no good row is left."""
    rule: list[Condition] = []
    rows = np.arange(len(x))
    while len(rule) < MAX_CONDITIONS and not bad[rows].all():
        p, n = bad[rows].sum(), len(rows)
        best, chosen = 0.0, None
        for feature in range(x.shape[1]):
            values = x[rows, feature]
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, 65), method="nearest")):
                for sign, inside in (("<=", values <= threshold), (">=", values >= threshold)):
                    positive = bad[rows][inside].sum()
                    gain = positive * (np.log(positive / inside.sum()) - np.log(p / n)) if positive else 0
                    if gain > best + 1e-9:
                        best, chosen = gain, (feature, sign, float(threshold))
        if chosen is None:
            break
        rule.append(chosen)
        rows = rows[_holds(x[rows], [chosen])]
    return rule


def _precision(x: np.ndarray, bad: np.ndarray, rule: list[Condition]) -> tuple[float, int]:
    inside = _holds(x, rule)
    return (bad[inside].mean() if inside.any() else 0.0), int(inside.sum())


def learn_rules(x: np.ndarray, bad: np.ndarray, seed: int = 3) -> list[list[Condition]]:
    """Rules for the rows that are ``bad``, in the order in which they apply."""
    for_growing = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left, rules = np.ones(len(x), bool), []
    while len(rules) < MAX_RULES and bad[left & for_growing].any():
        grow, prune = left & for_growing, left & ~for_growing
        rule = _grow(x[grow], bad[grow])
        if not rule:
            break

        def worth(k: int) -> float:
            inside = _holds(x[prune], rule[:k])
            wrong = (~bad[prune][inside]).sum()
            return (inside.sum() - 2 * wrong) / (inside.sum() + 1)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]
        precision, covered = _precision(x[prune], bad[prune], rule)
        if precision < LEAST_PRECISION or covered < 2:
            break
        rules.append(rule)
        left &= ~_holds(x, rule)
    return rules


def as_expression(rules: list[list[Condition]], names: list[str]) -> Column:
    """The number of the first rule that rejects a row, from 1; null if none does."""
    chain = F
    for number, rule in enumerate(rules, 1):
        tests = [F.col(names[f]) <= t if sign == "<=" else F.col(names[f]) >= t for f, sign, t in rule]
        chain = chain.when(reduce(Column.__and__, tests), number)
    return chain if rules else F.lit(None).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``rule`` and ``kept`` of every row of ``docs``
    (doc_id, text).

    ``labels`` (doc_id, quality) marks good documents with 1 and others with 0. Base limits
    come first: texts of fewer than 50 words, or with more than half of their words in
    repeated groups of three, fail. The others are kept unless a learned rule rejects them.
    A null text has no words. Without labels of both kinds there are no rules.
    """
    counts = cut_lineage(docs.select("doc_id", "text").mapInArrow(_counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)))
    failed = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    features = [F.expr(f"coalesce(try_divide({e.replace(' / ', ', ')}), 0)" if "/" in e else e).cast("double").alias(f) for f, e in FEATURES.items()]
    described = counts.select("*", F.expr(failed).alias("base_failed"), *features)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    learned = described.where("not base_failed").join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(LEARNED_ROWS)
    learned = learned.select(*FEATURES, "quality").toArrow()
    x = np.column_stack([learned[f].to_numpy() for f in FEATURES]) if len(learned) else np.zeros((0, len(FEATURES)))
    rules = learn_rules(x, learned["quality"].to_numpy() == 0) if len(learned) else []
    rule = as_expression(rules, list(FEATURES))
    judged = described.withColumn("rule", F.when(~F.col("base_failed"), rule))
    return judged.select("doc_id", *COUNTS, "base_failed", "rule", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
