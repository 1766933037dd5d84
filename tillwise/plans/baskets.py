"""Jobs for market basket analysis over the valid retail lines.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets as mb
from tillwise.operators.communities import product_communities, product_links
from tillwise.operators.rule_intervals import rule_confidence_intervals
from tillwise.operators.sequences import purchase_sequences
from tillwise.plans.retail import CLEAN_RETAIL_SQL, clean_retail_job
from tillwise.sources.tables import read_stock_catalog

ITEM_CATALOG_SQL = f"""
SELECT description, count(DISTINCT invoice_no) AS basket_count FROM ({CLEAN_RETAIL_SQL}) c GROUP BY description
"""

BASKETS_SQL = f"""
SELECT invoice_no, list_sort(list(DISTINCT description)) AS items,
       CAST(count(DISTINCT description) AS INTEGER) AS item_count
FROM ({CLEAN_RETAIL_SQL}) c GROUP BY invoice_no
"""

BASKET_INCIDENCE_SQL = f"""
SELECT invoice_no, description, count(*) AS line_count, sum(quantity) AS total_quantity
FROM ({CLEAN_RETAIL_SQL}) c GROUP BY invoice_no, description
"""

# The product groups of the catalogue.
CATEGORIES = ["bags", "decor", "garden", "kitchen", "lighting", "party", "stationery", "textiles", "toys"]

BASKET_MATRIX_SQL = f"""
SELECT c.invoice_no, {", ".join(f"CAST(coalesce(max(CAST(s.category = '{c}' AS INTEGER)), 0) AS INTEGER) AS {c}" for c in CATEGORIES)}
FROM ({CLEAN_RETAIL_SQL}) c LEFT JOIN stock_catalog s USING (stock_code) GROUP BY c.invoice_no
"""

RULE_COLUMNS_OUT = [
    "antecedents", "consequents", "antecedent_support", "consequent_support", "support", "confidence", "lift",
]


def item_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.item_catalog(clean_retail_job(spark, tables_dir))


def baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.baskets(clean_retail_job(spark, tables_dir))


def basket_incidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.basket_incidence(clean_retail_job(spark, tables_dir))


def itemsets_fpgrowth_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets on at least 1% of valid invoices, by FP-Growth."""
    return mb.itemsets_fpgrowth(mb.baskets(clean_retail_job(spark, tables_dir)), min_support)


def itemsets_apriori_job(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """The same product sets, found level by level."""
    return mb.itemsets_apriori(clean_retail_job(spark, tables_dir), min_support)


def association_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rules of the frequent product sets with confidence >= 0.05, full metrics."""
    return _product_rules(spark, tables_dir).select(*mb.RULE_COLUMNS)


def _product_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.association_rules(itemsets_fpgrowth_job(spark, tables_dir), "confidence", 0.05)


def strong_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mb.strong_rules(_product_rules(spark, tables_dir)).select(*mb.RULE_COLUMNS)


def recommend_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to offer each customer, by the rules that make buying them more likely."""
    rules = _product_rules(spark, tables_dir).where(mb.reaches("lift", 1.0))
    return mb.recommend_products(clean_retail_job(spark, tables_dir), rules)


def basket_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product groups each valid invoice holds, as 0/1 columns."""
    catalog = read_stock_catalog(spark, tables_dir).select("stock_code", "category").distinct()
    lines = clean_retail_job(spark, tables_dir).select("invoice_no", "stock_code").join(catalog, "stock_code", "left")
    return mb.basket_matrix(lines, CATEGORIES, item="category")


def mine_rules(lines: DataFrame, algorithm: str = "fpgrowth", min_support: float = 0.01) -> DataFrame:
    """Valid lines to strong rules: FP-Growth with confidence >= 0.05, or Apriori with lift >= 1."""
    if algorithm == "fpgrowth":
        rules = mb.association_rules(mb.itemsets_fpgrowth(mb.baskets(lines), min_support), "confidence", 0.05)
    elif algorithm == "apriori":
        rules = mb.association_rules(mb.itemsets_apriori(lines, min_support), "lift", 1.0)
    else:
        raise ValueError(f"unknown miner {algorithm!r}")
    return mb.strong_rules(rules).select(*RULE_COLUMNS_OUT)


def rule_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong rules with each side as text and its alphabetically first item."""
    return mb.rule_report(mine_rules(clean_retail_job(spark, tables_dir)))


def category_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules between catalogue categories bought on the same invoice."""
    lines = mb.category_lines(clean_retail_job(spark, tables_dir), read_stock_catalog(spark, tables_dir))
    cat_baskets = mb.baskets(lines, basket="invoice_no", item="category")
    rules = mb.association_rules(mb.itemsets_fpgrowth(cat_baskets, 0.01), "confidence", 0.05)
    return rules.select(*RULE_COLUMNS_OUT)


def mine_rules_by(lines: DataFrame, group: str, min_support: float = 0.01) -> DataFrame:
    """Strong product rules per value of ``group``, whatever the group's size.

    Itemsets are those on at least ``min_support`` of all invoices; supports,
    confidence and lift are those among the group's own invoices. Rules keep
    confidence >= 0.05, then the strong filter (confidence > 0.7 and lift > 3)
    applies, as for the whole market.
    """
    itemsets = mb.itemsets_by_group(lines, group, min_support)
    rules = mb.association_rules(itemsets, "confidence", 0.05, groups=(group,))
    return mb.strong_rules(rules).select(group, *RULE_COLUMNS_OUT)


def rule_confidence_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product rules with the range in which their lift would lie among other baskets like these."""
    return rule_confidence_intervals(_product_rules(spark, tables_dir))


def product_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products that are bought together, for shelf and catalogue planning."""
    return product_communities(product_links(clean_retail_job(spark, tables_dir)))


def purchase_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least 5% of the customers buy on later invoices after others."""
    return purchase_sequences(clean_retail_job(spark, tables_dir))


def rule_lift_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong product rules of each country's invoices, to compare basket patterns between markets."""
    return mine_rules_by(clean_retail_job(spark, tables_dir), "country")


def seasonal_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strong product rules of each calendar quarter's invoices, to find seasonal combinations."""
    lines = clean_retail_job(spark, tables_dir).withColumn("quarter", F.quarter("invoice_ts"))
    return mine_rules_by(lines, "quarter")
