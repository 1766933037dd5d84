"""Itemset miners and rule derivation against golden counts and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tillwise.operators import baskets as mb
from tillwise.plans.baskets import mine_rules

# Basket contents and counts that reproduce stored supports over 18,532 baskets.
PLAYHOUSE = {"B": "POPPY'S PLAYHOUSE BEDROOM ", "K": "POPPY'S PLAYHOUSE KITCHEN", "L": "POPPY'S PLAYHOUSE LIVINGROOM"}
PLAYHOUSE_COUNTS = {"BKL": 186, "BK": 68, "BL": 19, "KL": 29, "B": 43, "K": 63, "L": 18, "": 18_106}
TEACUP = {"G": "GREEN REGENCY TEACUP AND SAUCER", "P": "PINK REGENCY TEACUP AND SAUCER",
          "R": "ROSES REGENCY TEACUP AND SAUCER"}
TEACUP_COUNTS = {"GPR": 390, "GP": 70, "GR": 151, "PR": 46, "G": 80, "P": 50, "R": 196, "": 17_549}

PLAYHOUSE_RULES = {
    ("K", "B"): (0.7341040462427746, 43.05194995244019),
    ("B", "K"): (0.8037974683544304, 43.05194995244019),
    ("L", "B"): (0.8134920634920635, 47.70770544504722),
    ("L", "K"): (0.8531746031746031, 45.69662354344435),
    ("KL", "B"): (0.8651162790697675, 50.73523697380042),
    ("BL", "K"): (0.9073170731707317, 48.596531791907516),
    ("BK", "L"): (0.732283464566929, 53.85189351331083),
    ("L", "BK"): (0.7380952380952381, 53.851893513310834),
}
TEACUP_RULES = {
    ("G", "R"): (0.7829232995658465, 18.530184658434568),
    ("P", "R"): (0.7841726618705036, 18.55975449525437),
    ("P", "G"): (0.827338129496403, 22.18846630365751),
    ("GR", "P"): (0.7208872458410351, 24.027846114974935),
    ("PR", "G"): (0.8944954128440368, 23.989564386144266),
    ("GP", "R"): (0.8478260869565217, 20.06630018324171),
    ("P", "GR"): (0.7014388489208634, 24.02784611497494),
}


def family_lines(spark, names, counts):
    """One line per item per basket; a filler basket holds one unrelated item."""
    patterns = [(code, [names[c] for c in code] or ["FILLER ITEM"], n) for code, n in counts.items()]
    df = spark.createDataFrame(patterns, "code string, items array<string>, n int")
    numbered = df.select("code", "items", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    return numbered.select(
        F.concat(F.col("code"), F.lit("-"), F.col("k").cast("string")).alias("invoice_no"),
        F.explode("items").alias("description"),
    )


@pytest.mark.parametrize("algorithm", ["fpgrowth", "apriori"])
@pytest.mark.parametrize("names,counts,expected", [(PLAYHOUSE, PLAYHOUSE_COUNTS, PLAYHOUSE_RULES),
                                                   (TEACUP, TEACUP_COUNTS, TEACUP_RULES)])
def test_golden_rules(spark, algorithm, names, counts, expected):
    lines = family_lines(spark, names, counts)
    assert lines.select("invoice_no").distinct().count() == 18_532
    rules = mine_rules(lines, algorithm).collect()
    code = {v: k for k, v in names.items()}
    got = {("".join(sorted(code[i] for i in r["antecedents"])), "".join(sorted(code[i] for i in r["consequents"]))):
           (r["confidence"], r["lift"]) for r in rules}
    assert set(got) == set(expected)
    for key, (conf, lift) in expected.items():
        assert got[key][0] == pytest.approx(conf, rel=1e-12)
        assert got[key][1] == pytest.approx(lift, rel=1e-12)


def brute_force_itemsets(baskets, need):
    counts = {}
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= need}


def test_miners_equal_brute_force(spark):
    rng = random.Random(3)
    # Made-up baskets over a few items, with repeated items and case and space variants.
    items = ["MUG", "mug", "MUG ", "PLATE", "BOWL", "CUP", "É-SPOON"]
    baskets = [[rng.choice(items) for _ in range(rng.randint(1, 6))] for _ in range(120)]
    lines = spark.createDataFrame(
        [(f"inv{i}", it) for i, b in enumerate(baskets) for it in b], "invoice_no string, description string"
    )
    need = mb.min_basket_count(0.05, len(baskets))
    expected = brute_force_itemsets(baskets, need)
    for found in (mb.itemsets_fpgrowth(mb.baskets(lines), 0.05), mb.itemsets_apriori(lines, 0.05)):
        got = {tuple(r["items"]): r["basket_count"] for r in found.collect()}
        assert got == expected


def test_threshold_is_exact(spark):
    # 7 of 100 baskets at support 0.07 must stay frequent.
    rows = [(f"i{i}", "A") for i in range(7)] + [(f"i{i}", "B") for i in range(7, 100)]
    lines = spark.createDataFrame(rows, "invoice_no string, description string")
    got = {tuple(r["items"]): r["basket_count"] for r in mb.itemsets_fpgrowth(mb.baskets(lines), 0.07).collect()}
    assert got[("A",)] == 7
    got = {tuple(r["items"]): r["basket_count"] for r in mb.itemsets_apriori(lines, 0.07).collect()}
    assert got[("A",)] == 7


def test_rule_metrics_and_report(spark):
    lines = family_lines(spark, TEACUP, TEACUP_COUNTS)
    rules = mb.association_rules(mb.itemsets_fpgrowth(mb.baskets(lines), 0.01), "confidence", 0.05)
    for r in rules.collect():
        assert r["leverage"] == pytest.approx(r["support"] - r["antecedent_support"] * r["consequent_support"])
        assert r["conviction"] == pytest.approx((1 - r["consequent_support"]) / (1 - r["confidence"]))
        assert not set(r["antecedents"]) & set(r["consequents"])
    report = mb.rule_report(mb.strong_rules(rules)).collect()
    for r in report:
        assert r["antecedent_first"] == min(r["antecedents"])
        assert r["antecedents_text"].split(mb.REPORT_SEPARATOR) == r["antecedents"]


def test_groups_of_any_size_count_the_known_itemsets(spark):
    rng = random.Random(11)
    items = ["MUG", "mug", "PLATE", "BOWL", "CUP", "JUG"]
    # Made-up invoices in three countries, one of them with five invoices only.
    by_country = {
        "FR": [[rng.choice(items) for _ in range(rng.randint(1, 5))] for _ in range(150)],
        "NO": [["MUG", "PLATE", "BOWL", "MUG"]] * 40,
        "IS": [["CUP", "JUG"]] * 4 + [["MUG"]],
    }
    rows = [(c, f"{c}{i}", it) for c, bs in by_country.items() for i, b in enumerate(bs) for it in b]
    # Odd rows: no description, no country; both are left out of every basket.
    rows += [("FR", "f0", None), (None, "x1", "MUG")]
    lines = spark.createDataFrame(rows, "country string, invoice_no string, description string")
    every = [b for bs in by_country.values() for b in bs]
    known = brute_force_itemsets(every, mb.min_basket_count(0.05, len(every)))
    expected = {}
    for country, bs in by_country.items():
        for combo in known:
            if count := sum(set(combo) <= set(b) for b in bs):
                expected[(country, combo)] = (count, count / len(bs))
    itemsets = mb.itemsets_by_group(lines, "country", 0.05)
    assert {(r["country"], tuple(r["items"])): (r["basket_count"], r["support"]) for r in itemsets.collect()} == expected
    rules = mb.association_rules(itemsets, "confidence", 0.05, groups=("country",)).where("country = 'IS'").collect()
    assert {(tuple(r["antecedents"]), r["confidence"]) for r in rules} == {(("CUP",), 1.0), (("JUG",), 1.0)}


def test_thresholds_hold_on_whole_counts(spark):
    # 145 made-up baskets: A on 30, C with it on 21 (0.7 exactly); D on 100, E with it on 5 (0.05 exactly).
    rows = [(f"i{i}", "A") for i in range(30)] + [(f"i{i}", "C") for i in range(21)]
    rows += [(f"i{i}", "D") for i in range(45, 145)] + [(f"i{i}", "E") for i in range(45, 50)] + [(f"i{i}", "F") for i in range(30, 45)]
    lines = spark.createDataFrame(rows, "invoice_no string, description string")
    rules = mb.association_rules(mb.itemsets_apriori(lines, 0.01), "confidence", 0.05)
    sides = lambda df: {(*r["antecedents"], *r["consequents"]) for r in df.collect()}
    assert ("D", "E") in sides(rules)
    assert ("A", "C") in sides(rules) and ("A", "C") not in sides(mb.strong_rules(rules))
    assert ("C", "A") in sides(mb.strong_rules(rules))


def test_recommendations_equal_brute_force(spark):
    rng = random.Random(8)
    # Made-up purchases of twenty customers.
    rows = [(rng.randint(1, 20), f"i{rng.randint(1, 60)}", rng.choice("ABCDEF")) for _ in range(150)]
    lines = spark.createDataFrame(rows, "customer_id long, invoice_no string, description string")
    rules = mb.association_rules(mb.itemsets_apriori(lines, 0.05), "confidence", 0.05).where(mb.reaches("lift", 1.0))
    bought, expected = {}, {}
    for customer, _, item in rows:
        bought.setdefault(customer, set()).add(item)
    for r in rules.collect():
        for customer, have in bought.items():
            for item in set(r["consequents"]) - have if set(r["antecedents"]) <= have else ():
                expected[customer, item] = max(r["confidence"], expected.get((customer, item), 0))
    assert {(r[0], r[1]): r[2] for r in mb.recommend_products(lines, rules).collect()} == expected
    assert expected


def test_pairs_are_counted_as_the_general_miner_counts_them(spark):
    rows = [(str(i), f"item {j}") for i in range(60) for j in range(1, 9) if i % j == 0] + [("0", None), (None, "item 1")]
    lines = spark.createDataFrame(rows, "invoice_no string, description string")
    pairs = mb.items_and_pairs(lines, 0.1)
    general, _ = mb.itemsets_with_baskets(lines, 0.1, max_size=2)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, general.collect()))
    assert pairs.where("size = 2").count() > 5
    assert mb.items_and_pairs(lines.limit(0), 0.1).count() == 0
