"""Pairs of product descriptions that are probably spellings of one product.

Descriptions are compared by their pieces, the runs of three neighbouring characters. Two sets
that share most of their pieces must also share one of their rarest, so each text is looked up
by a few rare pieces only, and the pairs found are then compared in full.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

PIECE_LENGTH = 3


def comparable(text: Column | str) -> Column:
    """A text in lower case, with single spaces and none at the ends; accents stay."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def pieces(text: Column | str) -> Column:
    """The distinct runs of three characters; a shorter text is its own only piece."""
    text = F.col(text) if isinstance(text, str) else text
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE_LENGTH + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE_LENGTH))))


def description_variants(lines: DataFrame, similarity: str = "0.8") -> DataFrame:
    """Pairs of different descriptions that share at least ``similarity`` of their pieces.

    ``similarity`` of a pair is the number of pieces that both have over those that either
    has; the bound is inclusive and compared on whole numbers. ``same_code`` tells whether
    some product code was sold under both. Lines without description have no part in it.

    Texts that differ only in case or white space are compared once and then expanded, which
    yields a row for each of their pairs, as the result asks for.
    """
    least = Fraction(similarity)
    spelled = lines.where("description is not null").groupBy("description").agg(F.collect_set("stock_code").alias("codes"))
    spelled = cut_lineage(spelled.withColumn("text", comparable("description")))
    texts = cut_lineage(spelled.select("text").distinct().withColumn("pieces", pieces("text")))

    single = texts.select("text", F.explode("pieces").alias("piece"))
    ranked = single.join(single.groupBy("piece").agg(F.count(F.lit(1)).alias("texts")), "piece")
    rarest = ranked.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("texts", "piece"))).alias("rarest"))
    size = F.size("rarest")
    shared = F.ceil(size * least.numerator / F.lit(least.denominator)).cast("int")
    keys = cut_lineage(rarest.select("text", size.alias("size"), F.explode(F.slice("rarest", F.lit(1), size - shared + 1)["piece"]).alias("key")))

    a, b = (keys.select(F.col("text").alias(f"text_{x}"), F.col("size").alias(f"size_{x}"), "key") for x in "ab")
    fits = F.least("size_a", "size_b") * least.denominator >= F.greatest("size_a", "size_b") * least.numerator
    near = a.join(b, "key").where((F.col("text_a") < F.col("text_b")) & fits).select("text_a", "text_b").distinct()
    near = near.unionByName(texts.select(F.col("text").alias("text_a"), F.col("text").alias("text_b")))
    for x in "ab":
        near = near.join(texts.select(F.col("text").alias(f"text_{x}"), F.col("pieces").alias(f"pieces_{x}")), f"text_{x}")
    near = near.withColumn("both", F.size(F.array_intersect("pieces_a", "pieces_b")))
    near = near.withColumn("either", F.size("pieces_a") + F.size("pieces_b") - F.col("both"))
    near = near.where(F.col("both") * least.denominator >= F.col("either") * least.numerator)

    for x in "ab":
        near = near.join(spelled.select(F.col("text").alias(f"text_{x}"), F.struct("description", "codes").alias(x)), f"text_{x}")
    swapped = F.col("a.description") > F.col("b.description")
    apart = (F.col("text_a") != F.col("text_b")) | (F.col("a.description") < F.col("b.description"))
    return near.where(apart).select(
        F.when(swapped, F.col("b.description")).otherwise(F.col("a.description")).alias("description_a"),
        F.when(swapped, F.col("a.description")).otherwise(F.col("b.description")).alias("description_b"),
        (F.col("both") / F.col("either")).alias("similarity"),
        F.arrays_overlap("a.codes", "b.codes").alias("same_code"),
    )
