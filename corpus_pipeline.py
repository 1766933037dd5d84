"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before it kept. Its result is stored as
Parquet and read again, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe, credentials, jobs, near_duplicates, packing, repeats, toxicity
from tillwise.session import cut_lineage, new_work_folder


#: The columns of documents, which all stages but the last return.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents that share this much of their shingles are too alike to train on both.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the score from which a text counts as toxic."""
    scored = toxicity.score_toxicity(docs.select(*COLUMNS), jobs.labelled_documents(spark, sf_dir), COLUMNS)
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, once if its row is repeated. Other
    texts under the same doc_id stay, and so do documents without doc_id."""
    found = cut_lineage(near_duplicates.near_duplicates(docs, NEAR_PERCENT))
    others = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.select(*COLUMNS).join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has. Characters stay whole, and
    documents of which nothing but white space is left go."""
    found = repeats.without_repeats(docs.select(*COLUMNS), ("lang", "source"), whole_characters=True)
    found = found.withColumn("text", F.decode("kept", "UTF-8")).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return found.where((F.col("n_removed") == 0) | F.col("text").rlike("\\S")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a placeholder for each secret."""
    masked = credentials.mask_secrets(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, bpe.tokenizer_file(jobs.BYTE_VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one made."""
    docs, folder = jobs.read_documents(spark, sf_dir), new_work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
