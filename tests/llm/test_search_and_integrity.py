"""Lexical search, dataset manifests and personal data against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import lexical_search, manifest, personal_data

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, total, held = len(counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text))
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("items_at_once", [2, 500])
def test_best_documents_equal_plain_ranking(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", items_at_once)
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(200)] + ["Ärger", "ärger", "ÑU", "x_y", "don't", "日本"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(random.choice(vocabulary, random.integers(1, 60), p=weights / weights.sum())) for _ in range(300)]
    texts += [None, "", " .,;", "w0 " * 700, *[texts[0]] * 12]
    docs = list(enumerate(texts)) + [(5, texts[5])]
    items = [(7, texts[0]), (8, "Ärger, w3-W4!"), (9, None), (10, "?"), (11, "unseen"), (12, "w199"), (13, texts[5] + " w0")]
    rows = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(5)
    got = lexical_search.best_documents(rows, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 10)


def test_search_in_no_documents(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    for rows, wanted in [(docs, items), (docs.limit(0), items), (items.select(items.item_id.alias("doc_id"), "text"), items.limit(0))]:
        assert lexical_search.best_documents(rows, wanted).collect() == []


def plain_up(digests):
    """Digests up to the last one, with each leaf's siblings on the way."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    proofs[leaf] += [digests[other] for other in run if other != node]
        groups = [[leaf for node in run for leaf in groups[node]] for run in runs]
        digests = [sha("".join(digests[node] for node in run)) for run in runs]
    return digests[0], proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_tree(spark, levels):
    sizes = {"hot": 700, None: 17, "": 1, "É": 16, **{f"s{i}": 2 for i in range(14)}}
    rows = [(n * 31 + i, source, "en" if i % 3 else None, i, f"Text {i}" if i % 5 else None) for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    found = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    changed = F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text"))
    current = F.struct("doc_id", "source", "lang", "n_chars", changed.alias("text"))
    found = found.repartition(6).withColumn("current", F.when(F.col("doc_id") % 11 > 0, current))
    got = Counter(map(tuple, manifest.check_rows(found, levels).collect()))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], plain_leaf(r))):
        trees.setdefault(row[1], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_up([plain_leaf(r) for r in trees[s]]) for s in sources}
    root, above = plain_up([subroots[s][0] for s in sources])
    expected = Counter()
    for s, siblings in zip(sources, above):
        for row, own in zip(trees[s], subroots[s][1]):
            same = row[4] is None or row[0] % 7 > 0
            expected[row[0], plain_leaf(row), subroots[s][0], root, sha("".join(own + siblings)), row[0] % 11 > 0 and same] += 1
    assert Counter((*row[:5], row[6]) for row in got.elements()) == expected
    assert all((folded == root) == verified for *_, folded, verified in got)
    assert all((folded is None) == (doc_id % 11 == 0) for doc_id, *_, folded, _ in got)


def test_folded_root_is_that_of_the_changed_rows(spark):
    """Folding a changed row gives the root that a manifest with that row would have."""
    rows = [(i, "a" if i < 40 else "b", "en", i, f"text {i}") for i in range(60)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    fields = F.struct(*schema.replace(",", "").split()[::2])
    found = spark.createDataFrame(rows, schema)
    changed = found.withColumn("text", F.when(F.col("doc_id") == 21, "other").otherwise(F.col("text")))
    expected = manifest.check_rows(changed.withColumn("current", fields)).first()["root"]
    current = fields.withField("text", F.when(F.col("doc_id") == 21, "other").otherwise(F.col("text")))
    got = manifest.check_rows(found.withColumn("current", current)).where("doc_id = 21").first()
    assert got["folded_root"] == expected != got["root"] and not got["verified"]


def test_manifest_of_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.check_rows(rows.withColumn("current", F.struct(*rows.columns))).collect() == []


FORMS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and plain_luhn(re.sub(r"\D", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
]


def plain_luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_forms(text):
    return [(m.start(), rank, m.end()) for rank, (_, form, good) in enumerate(FORMS) for m in re.finditer(form, text or "") if good(m[0])]


def test_known_forms_equal_plain_patterns():
    """Made-up texts that often nearly match."""
    random = np.random.default_rng(4)
    pieces = list("ab@..+-- 0123456789()\n") + ["é", "@b.c", "1.2.3.4", "999.1.", "4111 1111 1111 1111", "+1 (555) 010-9999", "x@y-z.org", "000255"]
    for _ in range(20_000):
        text = "".join(random.choice(pieces, random.integers(1, 25)))
        assert sorted(personal_data.known_spans(text)) == sorted(plain_forms(text)), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "1 " * 150_000])
def test_known_forms_take_linear_time(text):
    started = time.process_time()
    personal_data.known_spans(text)
    assert time.process_time() - started < 5


def test_words_before_entities_reveal_unknown_ones(spark):
    """Made-up numbers: local ones have no known form, but the usual introduction."""
    rows = [f"Ünal wrote: my number is +1 (555) 010-{1000 + i} today" for i in range(60)]
    likely = {f"Well, my number is ({i}55-2000), see you": f"{i}55-2000" for i in range(15)}
    # These words are trusted only because they introduce numbers that were themselves revealed.
    likely |= {f"Reach me under {i}55-2000": f"{i}55-2000" for i in range(15)} | {"é reach me under 777-1234!": "777-1234"}
    # These introduce all sorts of things.
    rows += [f"we saw the +1 (555) 010-{3000 + i}" for i in range(8)] + ["we saw the house"] * 30 + ["we saw the 12345"]
    rows += [*likely, None, "", "my number is", "is 777-1234"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)] + [(70, rows[70], "x")], "doc_id long, text string, row string").repartition(4)
    found = [(r["doc_id"], r["spans"]) for r in personal_data.find_personal_data(docs).collect()]
    assert sorted(d for d, _ in found) == sorted([*range(len(rows)), 70])
    for doc_id, spans in found:
        text = rows[doc_id] or ""
        assert [(s["start"], s["rank"], s["end"]) for s in spans if s["kind"] in personal_data.KINDS] == sorted(plain_forms(text))
        others = [(s["kind"], text[s["start"] : s["end"]]) for s in spans if s["kind"] not in personal_data.KINDS]
        assert others == ([("likely_phone", likely[text])] if text in likely else []), text


def test_personal_data_in_no_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
