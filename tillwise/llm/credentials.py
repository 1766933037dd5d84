"""Secrets in texts: strong ones by their form, weak ones by what stands near them.

A string that merely looks like a password, an account or an address is common. It is
reported only when the other parts of a credential stand near it in the same text. All of
it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage

#: Kinds that count by themselves: pattern, group to measure, its least length, role.
STRONG = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8, "secret"),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16, "identifier"),
    "hex": (r"[0-9a-f]{32,}", 0, 32, "secret"),
}
#: Kinds that need their complements near them.
WEAK = {
    "account": (r"(?i)\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", 0, 0, "identifier"),
    "phrase": (r"(?i)\b(?:pwd|pass|key|auth|credential)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{8,}", 0, 0, "secret"),
    "endpoint": (r"(?:https?|postgres|mysql|mongodb|redis|amqp|ftp)://[^\x20\x09-\x0D\"'<>]+", 0, 0, "endpoint"),
}
KINDS = list(STRONG) + list(WEAK)
#: Characters within which parts count as near each other.
SCOPE = 300

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: A match by the characters between it and the one before, and its own length.
PIECE = "struct<rank:int,at:int,gap:int,size:int,good:boolean>"
#: Characters of the pieces that a text is cut into for masking.
CUT = 1024


def matched_pieces(text: str, kind: str) -> Column:
    """A kind's matches in a text, leftmost first and apart, in order (PIECE).

    The stretches between the matches and the matches themselves give the places by their
    lengths."""
    pattern, group, least, _ = (STRONG | WEAK)[kind]
    expression = F.lit(pattern)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, expression, F.lit(group)), F.length).alias("measured"),
    )
    pieces = F.transform(
        parts,
        lambda part, i: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), i.alias("at"), part["gap"].alias("gap"), part["size"].alias("size"),
            (part["measured"] >= least).alias("good"),
        ),
    )
    return F.when(F.regexp_like(text, expression), pieces).otherwise(F.array().cast(f"array<{PIECE}>"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (start, rank, end, kind; sorted) of every row of
    ``docs`` (doc_id, text).

    Spans are in characters, the end excluded. A null text has none, and repeated rows have a
    result each. Weak parts are reported when an identifier and a secret, themselves included,
    lie within SCOPE characters. The places of a text's matches are running sums over its
    matches, so the work grows with their number and not with its square.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    parts = cut_lineage(parts.select("doc_id", "text_hash", F.flatten(F.array(*[matched_pieces("text", kind) for kind in KINDS])).alias("pieces")))

    kind, role = (F.array(*map(F.lit, names)) for names in (KINDS, [role for *_, role in (STRONG | WEAK).values()]))
    pieces = parts.select("doc_id", "text_hash", F.inline("pieces")).distinct()
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "text_hash", "rank").orderBy("at")).cast("int")
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", kind[F.col("rank")].alias("kind"))
    single = pieces.withColumn("end", end).where("good").select("doc_id", "text_hash", span.alias("span"), role[F.col("rank")].alias("role"))
    single = cut_lineage(single)
    weak = single.where(F.col("span.kind").isin(*WEAK))

    def near(rows: DataFrame, wanted: str) -> DataFrame:
        """The rows that have a part of the wanted role within the scope.

        Parts meet in blocks of the text: a row stands in each block that it touches, the
        others also in the blocks beside theirs."""
        others = single.where(F.col("role") == wanted).select(
            F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), F.col("span.start").alias("s"), F.col("span.end").alias("e"),
            F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE) - 1, F.floor(F.col("span.end") / SCOPE) + 1)).alias("b"),
        )
        overlap = (F.col("s") <= F.col("span.end") + SCOPE) & (F.col("e") >= F.col("span.start") - SCOPE)
        same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")) & (F.col("block") == F.col("b"))
        touched = F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE), F.floor(F.col("span.end") / SCOPE)))
        found = rows.where(F.col("role") != wanted).withColumn("block", touched).join(others, same & overlap, "left_semi")
        return rows.where(F.col("role") == wanted).unionByName(found.drop("block").distinct())

    linked = near(near(weak, "identifier"), "secret")
    strong = single.where(F.col("span.kind").isin(*STRONG))
    spans = strong.unionByName(linked).groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
    spans = spans.agg(F.array_sort(F.collect_list("span")).alias("spans"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    found = F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    return parts.drop("pieces").join(spans, same, "left").select("doc_id", "text_hash", found.alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret in ``text``; overlapping ones share a mask.

    Texts without secrets stay as they are, null and empty ones included, and so do repeated rows.
    A text is cut into short pieces first: a place far into a long text is only found by
    counting its characters from the start.
    """
    spans = find_secrets(docs.select("doc_id", "text")).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.explode("spans").alias("span"))
    before = Window.partitionBy("_id", "_hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_from", F.coalesce(F.max("span.end").over(before), F.lit(0)))
    kept = F.when(F.col("span.start") >= F.col("_from"), F.struct("_from", F.col("span.start").alias("_to")))
    spans = spans.groupBy("_id", "_hash").agg(F.array_sort(F.collect_list(kept)).alias("_kept"), F.max("span.end").alias("_last"))

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    found = docs.join(spans, same, "left")
    found = found.withColumn("_cut", F.when(F.col("_last").isNotNull(), F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))))
    stretches = F.transform("_kept", lambda part: _stretch("_cut", part["_from"], part["_to"]))
    rest = _stretch("_cut", F.col("_last"), F.size("_cut") * CUT)
    masked = F.array_join(F.concat(stretches, F.array(rest)), mask)
    return found.withColumn("text", F.when(F.col("_last").isNotNull(), masked).otherwise(F.col("text"))).select(*docs.columns)


def _stretch(cut: str, start: Column, end: Column) -> Column:
    """The characters from start to end of a text that is cut into pieces."""
    first, last = F.floor(start / CUT).cast("int"), F.floor(end / CUT).cast("int")
    head = F.substring(F.get(cut, first), start % CUT + 1, F.when(first == last, end - start).otherwise(F.lit(CUT)))
    between = F.array_join(F.slice(cut, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.when(first < last, F.substring(F.get(cut, last), F.lit(1), end % CUT))
    return F.concat_ws("", head, between, tail)
