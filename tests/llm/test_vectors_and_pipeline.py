"""Near-duplicate vectors against all pairs, and the corpus pipeline from end to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillwise.llm import embeddings
from tillwise.session import new_work_folder


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((150, 32))
    vectors = np.concatenate([vectors, vectors[:40] + 0.1 * rng.standard_normal((40, 32)), vectors[:5], vectors[:30] + 0.15 * rng.standard_normal((30, 32))])
    labels = [int(k) for k in rng.integers(0, 2, len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [None, *[1.0] * 31], 1), (903, [float("nan")] * 32, 1), (904, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    result = embeddings.near_vectors(table).collect()
    assert len(result) == len(rows) + len(odd)
    counts = {r["vec_id"]: r["n_links"] for r in result}
    assert sum(counts[i] == linked[i].sum() for i in range(len(rows))) >= 0.99 * len(rows)
    assert all(counts[i] == 0 for i in (900, 901, 902, 903, 904, None))
    assert all(r["component_id"] == min([r["vec_id"], *np.flatnonzero(linked[r["vec_id"]])]) for r in result if r["vec_id"] is not None and r["vec_id"] < 5)
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_half_of_the_vectors_are_near_copies(spark):
    rng = np.random.default_rng(8)
    copies = rng.standard_normal(64) + 0.12 * rng.standard_normal((600, 64))
    vectors = np.concatenate([copies, rng.standard_normal((600, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    result = {r["vec_id"]: r for r in embeddings.near_vectors(table).collect()}
    assert sum(r["n_links"] for r in result.values()) >= 0.999 * linked.sum()
    assert all(result[i]["component_id"] == (0 if linked[i] else i) for i in result)


def test_vectors_of_other_lengths_are_not_linked(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0, 0.0], 1), (3, [2.0, 4.0], 1), (4, [3.0, 6.0, 0.0], 1), (5, [9.0], 1), (5, [9.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("length", F.lit("x"))
    result = sorted(embeddings.near_vectors(table).collect())
    assert [tuple(r) for r in result] == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 2), (5, 1, 5), (5, 1, 5)]


def test_buckets_keep_their_size_as_vectors_grow(spark):
    rng = np.random.default_rng(4)
    compared = []
    for n in (20_000, 80_000):
        bits = embeddings.table_bits(n)
        tables = embeddings.tables_for(0.98, bits, embeddings.MISSED_AT_RANDOM)
        vectors, directions = rng.standard_normal((n, 64)), embeddings.random_directions(64, tables, bits)
        met = 0
        for k in range(tables):
            codes = (vectors @ directions[:, k * bits : (k + 1) * bits] > 0) @ 2 ** np.arange(bits)
            sizes = np.unique(codes, return_counts=True)[1]
            met += (sizes * (sizes - 1) // 2).sum() / n
        near = vectors[:5000] / np.linalg.norm(vectors[:5000], axis=1, keepdims=True)
        aside = rng.standard_normal(near.shape)
        aside -= (aside * near).sum(1, keepdims=True) * near
        near_copies = 0.98 * near + (1 - 0.98**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        same = ((near @ directions > 0) == (near_copies @ directions > 0)).reshape(len(near), tables, bits)
        assert same.all(2).any(1).mean() >= 0.999
        compared.append(met)
    assert compared[1] < 1.3 * compared[0]


def test_near_copies_at_four_fifths_go(spark):
    words = [f"w{k}" for k in range(204)]  # 200 shingles, of which an edit changes 5
    edited = [f"new{k}" if k in (20, 60, 100, 140) else w for k, w in enumerate(words)]  # 180 of 220 shared: 0.818
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_stages_take_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").withColumn("score", F.lit("x"))
    odd = docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(None).cast("string"))
    docs, columns = docs.unionByName(odd), docs.drop("score").columns
    folder, before = new_work_folder(spark, "stages"), docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tiny).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() <= before <= docs.count()
    assert corpus_pipeline.run(spark, tiny).count() > 0
