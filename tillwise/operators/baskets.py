"""Market basket analysis: baskets, frequent itemsets and association rules.

A basket is the set of distinct item texts of one invoice, compared exactly. Two
miners give the same itemsets: MLlib's parallel FP-Growth, and a level-wise
Apriori written as DataFrame joins over sparse (invoice, itemset) rows. Rules are
derived from the itemsets directly, so consequents may hold several items (MLlib's
own rule generator only emits single-item consequents).

The minimum support is turned into an exact minimum basket count, so no floating
point rounding can drop an itemset that sits exactly on the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import cut_lineage

ITEMSET_COLUMNS = ["items", "size", "basket_count", "support"]
RULE_COLUMNS = [
    "antecedents", "consequents", "antecedent_support", "consequent_support",
    "support", "confidence", "lift", "leverage", "conviction",
]
REPORT_SEPARATOR = " | "
# Whole basket counts behind a rule's supports; thresholds are compared on them.
RULE_COUNTS = ["antecedent_count", "consequent_count", "basket_count", "baskets"]


def min_basket_count(min_support: float, baskets: int) -> int:
    """Smallest whole count c with c >= min_support * baskets, computed exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * baskets))


def basket_items(lines: DataFrame, basket: str = "invoice_no", item: str = "description") -> DataFrame:
    """Distinct (basket, item) membership rows; null keys are dropped."""
    return (
        lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .distinct()
    )


def item_catalog(lines: DataFrame) -> DataFrame:
    """Distinct descriptions, exact text, with the number of invoices holding each."""
    return (
        basket_items(lines).groupBy(F.col("item").alias("description"))
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )


def baskets(lines: DataFrame, basket: str = "invoice_no", item: str = "description") -> DataFrame:
    """Per invoice the sorted set of its distinct items and their number."""
    grouped = (
        lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .groupBy(F.col(basket).alias(basket))
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
    )
    return grouped.select(basket, "items", F.size("items").cast("int").alias("item_count"))


def basket_incidence(lines: DataFrame) -> DataFrame:
    """Sparse invoice-by-product membership with line counts and units."""
    return lines.groupBy("invoice_no", "description").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity")
    )


def _itemset_rows(df: DataFrame, n_baskets: int) -> DataFrame:
    return df.select(
        F.col("items"),
        F.size("items").cast("int").alias("size"),
        F.col("basket_count").cast("bigint").alias("basket_count"),
        (F.col("basket_count") / F.lit(float(n_baskets))).alias("support"),
    )


def itemsets_fpgrowth(baskets_df: DataFrame, min_support: float = 0.01, items_col: str = "items") -> DataFrame:
    """Frequent itemsets of any size by MLlib's parallel FP-Growth.

    MLlib keeps itemsets with count >= ceil(minSupport * baskets); passing the exact
    minimum count less one half makes that ceiling the exact count.
    """
    data = baskets_df.select(F.col(items_col).alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        if n == 0:
            return _empty_itemsets(baskets_df)
        need = min_basket_count(min_support, n)
        model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(data)
        found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("basket_count"))
        result = _itemset_rows(found.where(F.col("basket_count") >= need), n)
        return cut_lineage(result)
    finally:
        data.unpersist()


def _empty_itemsets(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame(
        [], "items array<string>, size int, basket_count bigint, support double"
    )


def itemsets_apriori(
    lines: DataFrame, min_support: float = 0.01, basket: str = "invoice_no", item: str = "description",
    max_size: int | None = None,
) -> DataFrame:
    """Frequent itemsets level by level (Apriori); see :func:`itemsets_with_baskets`."""
    if max_size == 2:
        return items_and_pairs(lines, min_support, basket, item)
    return itemsets_with_baskets(lines, min_support, basket, item, max_size)[0]


def items_and_pairs(lines: DataFrame, min_support: float, basket: str = "invoice_no", item: str = "description") -> DataFrame:
    """Frequent items and frequent pairs of them.

    No further level builds on the pairs that each basket holds, so these are only counted, never
    stored, and items go by short numbers meanwhile. Frequent items are few: at most the mean
    size of a basket divided by ``min_support``.
    """
    held = basket_items(lines, basket, item).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = held.select("basket").distinct().count()
        if n == 0:
            return _empty_itemsets(lines)
        frequent = F.col("basket_count") >= min_basket_count(min_support, n)
        singles = held.groupBy("item").agg(F.count(F.lit(1)).alias("basket_count")).where(frequent)
        singles = cut_lineage(singles.withColumn("number", F.monotonically_increasing_id()))
        numbered = held.join(F.broadcast(singles.select("item", "number")), "item")
        a, b = (numbered.select("basket", F.col("number").alias(end)) for end in "ab")
        found = a.join(b, "basket").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("basket_count")).where(frequent)
        for end in "ab":
            names = singles.select(F.col("number").alias(end), F.col("item").alias(f"item_{end}"))
            found = found.join(F.broadcast(names), end)
        found = cut_lineage(found.select(F.array_sort(F.array("item_a", "item_b")).alias("items"), "basket_count"))
        return _itemset_rows(singles.select(F.array("item").alias("items"), "basket_count").unionByName(found), n)
    finally:
        held.unpersist()


def itemsets_with_baskets(
    lines: DataFrame, min_support: float = 0.01, basket: str = "invoice_no", item: str = "description",
    max_size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets, and a (basket, items) row for each itemset that a basket holds.

    Level k keeps, per basket, the frequent k-itemsets it contains. Level two pairs
    the frequent items of each basket. From there, candidates for level k+1 are
    joins of two frequent k-itemsets sharing their first k-1 items; each basket's
    frequent k-itemsets are extended only by candidates, membership of the added
    item is checked with a semi-join on (basket, item), and the survivors are
    counted. Every level's state is checkpointed, which cuts lineage
    and lets a lost executor recompute from the previous level only.
    """
    pairs = basket_items(lines, basket, item).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pairs.select("basket").distinct().count()
        if n == 0:
            return _empty_itemsets(lines), pairs.select("basket", F.array("item").alias("items"))
        need = min_basket_count(min_support, n)
        singles = cut_lineage(
            pairs.groupBy("item").agg(F.count(F.lit(1)).alias("basket_count")).where(F.col("basket_count") >= need)
        )
        level = singles.select(F.array("item").alias("items"), "basket_count")
        frequent_pairs = cut_lineage(pairs.join(singles.select("item"), "item", "left_semi"))
        levels, held = level, frequent_pairs.select("basket", F.array("item").alias("items"))
        state, k = None, 1
        while max_size is None or k < max_size:
            if state is None:
                extended = _frequent_item_pairs(frequent_pairs)
            else:
                extended = _extend_by_candidates(state, level, frequent_pairs, k)
            extended = extended.persist(StorageLevel.MEMORY_AND_DISK)
            counted = extended.groupBy("items").agg(F.count(F.lit(1)).alias("basket_count"))
            level = cut_lineage(counted.where(F.col("basket_count") >= need))
            if level.isEmpty():
                extended.unpersist()
                break
            state = cut_lineage(extended.join(level.select("items"), "items", "left_semi"))
            extended.unpersist()
            levels, held = levels.unionByName(level), held.unionByName(state)
            k += 1
        return _itemset_rows(levels, n), held
    finally:
        pairs.unpersist()


def itemsets_by_group(
    lines: DataFrame, group: str, min_support: float = 0.01, basket: str = "invoice_no", item: str = "description"
) -> DataFrame:
    """The whole market's frequent itemsets, counted again among each group's baskets.

    ``min_support`` holds for all baskets together, so a small group needs no
    threshold of its own: it shows how the known itemsets fare in it. One row per
    group and itemset found there; ``support`` is the share of the group's baskets.
    """
    keyed = lines.where(F.col(group).isNotNull() & F.col(basket).isNotNull() & F.col(item).isNotNull())
    keyed = keyed.select(F.struct(F.col(group).alias("group"), F.col(basket).alias("id")).alias("basket"), F.col(item).alias("item"))
    _, held = itemsets_with_baskets(keyed, min_support, "basket", "item")
    sizes = keyed.select("basket").distinct().groupBy(F.col("basket.group").alias(group)).agg(F.count(F.lit(1)).alias("n"))
    counted = held.groupBy(F.col("basket.group").alias(group), "items").agg(F.count(F.lit(1)).alias("basket_count"))
    return counted.join(sizes, group).select(
        group, "items", F.size("items").cast("int").alias("size"), "basket_count",
        (F.col("basket_count") / F.col("n").cast("double")).alias("support"),
    )


def _frequent_item_pairs(frequent_pairs: DataFrame) -> DataFrame:
    """Level two: each basket's pairs of frequent items, in sorted order.

    Every frequent item shares the empty prefix, so extending by candidates would
    pair each basket item with every frequent item before the membership test. A
    join on the basket pairs only the items the basket holds; a basket cannot hold
    more distinct frequent items than exist, which bounds even the largest invoice.
    """
    a = frequent_pairs.select("basket", F.col("item").alias("a"))
    b = frequent_pairs.select("basket", F.col("item").alias("b"))
    return (
        a.join(b, "basket").where(F.col("a") < F.col("b"))
        .select("basket", F.array("a", "b").alias("items"))
    )


def _extend_by_candidates(
    state: DataFrame, level: DataFrame, frequent_pairs: DataFrame, k: int
) -> DataFrame:
    """Level k+1 from k >= 2: grow each basket's frequent k-itemsets by candidate items.

    Candidates join two frequent k-itemsets that share their first k-1 items, so an
    itemset meets only the few items that complete a candidate; the semi-join on
    (basket, item) keeps those the basket holds.
    """
    prefix = F.slice("items", 1, k - 1)
    left = level.select(prefix.alias("prefix"), F.element_at("items", -1).alias("a"))
    right = level.select(prefix.alias("prefix"), F.element_at("items", -1).alias("b"))
    candidates = (
        left.join(right, "prefix").where(F.col("a") < F.col("b"))
        .select(F.concat("prefix", F.array("a")).alias("items"), F.col("b").alias("item"))
    )
    return (
        state.join(candidates, "items")
        .join(frequent_pairs, ["basket", "item"], "left_semi")
        .select("basket", F.concat("items", F.array("item")).alias("items"))
    )


def _mask_has(mask: Column, i: Column) -> Column:
    return F.getbit(mask, i) == F.lit(1)


def rule_candidates(itemsets: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Every split of each itemset of two or more items into antecedent and consequent.

    An itemset of n items has 2^n - 2 splits, enumerated as 64-bit masks; both sides
    keep the itemset's sorted order. All subsets of a frequent itemset are rows of
    ``itemsets`` themselves, so the splits are no more in kind than the input.
    """
    splits = F.sequence(F.lit(1).cast("bigint"), F.expr("shiftleft(1L, size) - 2"))
    masks = itemsets.where(F.col("size") >= 2).select(
        *groups, "items", "support", "basket_count", F.explode(splits).alias("mask")
    )
    return masks.select(
        *groups,
        F.filter("items", lambda x, i: _mask_has(F.col("mask"), i)).alias("antecedents"),
        F.filter("items", lambda x, i: ~_mask_has(F.col("mask"), i)).alias("consequents"),
        "support", "basket_count",
    )


def reaches(metric: str, threshold: float, strictly: bool = False) -> Column:
    """Whether a rule's confidence or lift reaches (or exceeds) a threshold, on whole counts.

    Quotients of counts round: 21 of 30 baskets can come out above 0.7 and 5 of 100
    below 0.05. Cross-multiplied counts don't.
    """
    bound = Fraction(str(threshold))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in RULE_COUNTS}
    if metric == "confidence":
        have, most = whole["basket_count"], whole["antecedent_count"]
    elif metric == "lift":
        have = whole["basket_count"] * whole["baskets"]
        most = whole["antecedent_count"] * whole["consequent_count"]
    else:
        return F.col(metric) > threshold if strictly else F.col(metric) >= threshold
    left, right = have * F.lit(bound.denominator), most * F.lit(bound.numerator)
    return left > right if strictly else left >= right


def association_rules(
    itemsets: DataFrame, metric: str = "confidence", min_threshold: float = 0.05, groups: tuple[str, ...] = ()
) -> DataFrame:
    """Rules with support, confidence, lift, leverage and conviction, filtered on one metric.

    Side supports come from two equi-joins against the itemsets (every subset of a
    frequent itemset is itself frequent). ``min_threshold`` is inclusive. With
    ``groups``, itemsets and rules belong to a group and sides are looked up in it.
    The counts in RULE_COUNTS come along for exact filters.
    """
    keys = list(groups)
    sides = itemsets.select(*keys, "items", "support", "basket_count")
    antecedent = {"items": "antecedents", "support": "antecedent_support", "basket_count": "antecedent_count"}
    consequent = {"items": "consequents", "support": "consequent_support", "basket_count": "consequent_count"}
    rules = (
        rule_candidates(itemsets, groups)
        .join(sides.withColumnsRenamed(antecedent), [*keys, "antecedents"])
        .join(sides.withColumnsRenamed(consequent), [*keys, "consequents"])
    )
    conf = F.col("support") / F.col("antecedent_support")
    lift = conf / F.col("consequent_support")
    scored = rules.select(
        *keys, "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        conf.alias("confidence"),
        lift.alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(F.col("basket_count") == F.col("antecedent_count"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - conf))
        .alias("conviction"),
        "antecedent_count", "consequent_count", "basket_count",
        F.round(F.col("basket_count") / F.col("support")).cast("bigint").alias("baskets"),
    )
    return scored.where(reaches(metric, min_threshold))


def strong_rules(rules: DataFrame, min_confidence: float = 0.7, min_lift: float = 3.0) -> DataFrame:
    """Rules strictly above both thresholds."""
    return rules.where(reaches("confidence", min_confidence, True) & reaches("lift", min_lift, True))


def recommend_products(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Products that rules tie to a customer's purchases and that the customer lacks.

    A rule applies to a customer who has bought all its antecedents. One row per
    customer and product, with the highest confidence among the rules that offer it.
    """
    bought = lines.select("customer_id", F.col("description").alias("item")).distinct()
    offers = rules.select("antecedents", F.explode("consequents").alias("offer"), "confidence")
    offers = cut_lineage(offers.groupBy("antecedents", "offer").agg(F.max("confidence").alias("confidence")))
    needed = offers.select("antecedents").distinct().select("antecedents", F.explode("antecedents").alias("item"))
    applies = (
        bought.join(needed, "item").groupBy("customer_id", "antecedents").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == F.size("antecedents"))
    )
    offered = applies.join(offers, "antecedents").groupBy("customer_id", F.col("offer").alias("item"))
    return (
        offered.agg(F.max("confidence").alias("confidence")).join(bought, ["customer_id", "item"], "left_anti")
        .select("customer_id", F.col("item").alias("description"), "confidence")
    )


def basket_matrix(lines: DataFrame, items: list[str], basket: str = "invoice_no", item: str = "description") -> DataFrame:
    """One row per basket with a 0/1 column for each of a short list of items."""
    held = [F.coalesce(F.max((F.col(item) == F.lit(i)).cast("int")), F.lit(0)).alias(i) for i in items]
    return lines.groupBy(basket).agg(*held)


def rule_report(rules: DataFrame, separator: str = REPORT_SEPARATOR) -> DataFrame:
    """Readable rules: each side joined as text plus its smallest item, no extra metrics."""
    return rules.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support", "confidence", "lift",
        F.array_join("antecedents", separator).alias("antecedents_text"),
        F.array_join("consequents", separator).alias("consequents_text"),
        F.array_min("antecedents").alias("antecedent_first"),
        F.array_min("consequents").alias("consequent_first"),
    )


def category_lines(
    lines: DataFrame, catalog: DataFrame, max_catalog_rows: int = 1_000_000, keep_others: bool = False
) -> DataFrame:
    """Lines whose stock code is in the catalogue, with the catalogue's category.

    With ``keep_others`` the other lines stay too, without a category.

    The catalogue is broadcast only when its row count is within ``max_catalog_rows``;
    beyond that the join shuffles both sides.
    """
    cat = catalog.select("stock_code", "category").dropDuplicates(["stock_code"])
    small = cat.limit(max_catalog_rows + 1).count() <= max_catalog_rows
    return lines.join(F.broadcast(cat) if small else cat, "stock_code", "left" if keep_others else "inner")
