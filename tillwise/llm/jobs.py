"""Jobs over the tables of a folder: each reads what it needs and applies one operator."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    bpe, credentials, embeddings, lexical_search, near_duplicates, packing, personal_data, quality_rules, repeats, sharding,
    token_counts, toxicity,
)
from tillwise.session import new_work_folder

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
#: Token counts above this are over the limit of one training sequence.
TOKEN_LIMIT = 2048
SHARDS = 24
TOXIC_SCORE = 0.7


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    found = repeats.without_repeats(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether base limits and learned rules keep it."""
    found = quality_rules.judge_quality(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    path = bpe.tokenizer_file(BYTE_VOCABULARY)
    return packing.pack(packing.token_pieces(read_documents(spark, tables_dir), path))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts and a digest of the strong kinds, and all spans."""
    return _spans_report(credentials.find_secrets(read_documents(spark, tables_dir).select("doc_id", "text")), list(credentials.STRONG))


def _spans_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Per document how many spans of the given kinds it has, a digest of these, and all spans."""

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the kinds with a known form, and all spans."""
    return _spans_report(personal_data.find_personal_data(read_documents(spark, tables_dir)), list(personal_data.KINDS))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to find where the benchmark has leaked."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return lexical_search.best_documents(read_documents(spark, tables_dir), items)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates; the first of a group is kept."""
    found = near_duplicates.near_duplicates(read_documents(spark, tables_dir))
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a sequence."""
    path, cache = bpe.tokenizer_file(WORD_VOCABULARY), new_work_folder(spark, "token-counts")
    found = token_counts.count_tokens(read_documents(spark, tables_dir), path, cache)
    return found.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links and its group; the first of a group is kept."""
    found = embeddings.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, the shards having near-equal bytes, and its place there."""
    text = F.coalesce("text", F.lit(""))
    records = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    found = sharding.shard_records(records, SHARDS, new_work_folder(spark, "slot-map"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, as digests."""
    path = bpe.tokenizer_file(BYTE_VOCABULARY)

    def both(ids: np.ndarray, encoder: bpe.Encoder) -> dict:
        return {"ids": ids.astype("<u4", copy=False).tobytes(), "decoded": encoder.decode(ids)}

    found = bpe.encode_texts(read_documents(spark, tables_dir), ["doc_id"], path, both, "ids binary, decoded string")
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id"):
    """The third of the documents that no label is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a toxicity label, without the held-out ones."""
    labels = read_labels(spark, tables_dir).where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id")).limit(toxicity.LEARNED_ROWS)
    return read_documents(spark, tables_dir).select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and the label predicted from it."""
    found = toxicity.score_toxicity(read_documents(spark, tables_dir), labelled_documents(spark, tables_dir))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
