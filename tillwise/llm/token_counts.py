"""Token counts of documents, kept in a cache by content so that each text is encoded once.

The cache is a Parquet table of (tokenizer digest, content digest, token count). A run joins
its documents' digests to it, encodes only distinct texts that it lacks, and appends those.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import load_tokenizer, tokenizer_file

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
#: Frequent words whose counts a task remembers.
KNOWN_WORDS = 30_000
#: Python's white space that the vocabularies take for ordinary characters.
_NOT_WHITE = frozenset("\x1c\x1d\x1e\x1f")


class WordCounter:
    """Token counts for a vocabulary that drops white space and never joins words over it,
    so that a text has as many tokens as its words together."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of ``texts``. The most frequent words of the first texts are counted
        once and remembered; the other words of a text are encoded together."""
        if not self.known:
            frequent = Counter(chain.from_iterable(map(str.split, texts))).most_common(KNOWN_WORDS)
            frequent = [word for word, times in frequent if times > 2 and not set(word) & _NOT_WHITE]
            self.known = dict(zip(frequent, self._encoded(frequent)))
        known, totals, rest = self.known, [], []
        for text in texts:
            if any(c in text for c in _NOT_WHITE):
                totals.append(0)
                rest.append(text)
                continue
            counts = list(map(known.get, words := text.split()))
            totals.append(sum(filter(None, counts)))
            rest.append(" ".join([word for word, n in zip(words, counts) if n is None]))
        return [a + b for a, b in zip(totals, self._encoded(rest))]


def tokenizer_digest(path: str) -> str:
    """Identifies a vocabulary by its file's content."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def content_digest(text: str = "text"):
    """Digest of a text with runs of blanks and line feeds as one space, which no vocabulary
    here tells apart."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \n]+", " "), 256))


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored counts; an absent or empty folder is an empty cache."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(folder)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_folder: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (doc_id, text).

    A null text has no bytes and no tokens; repeated rows come back as often as they came in.
    The vocabulary is one that drops white space. Two runs that append at the same time may
    store a count twice, which readers fold.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content_digest().alias("content"))
    stored = read_cache(spark, cache_folder).where(F.col("tokenizer") == version).select("content")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(tokenizer_path)
        for batch in batches:
            texts, counts = batch["text"], []
            for first in range(0, len(texts), 1000):
                counts += counter.count(texts.slice(first, 1000).to_pylist())
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    missing = (
        docs.select(content_digest().alias("content"), text.alias("text"))
        .join(stored, "content", "left_anti")
        .dropDuplicates(["content"])
        .mapInArrow(encode, "content binary, n_tokens long")
    )
    missing.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_folder)
    counts = read_cache(spark, cache_folder).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
