"""Sequences, forecasts, spellings, rule intervals and period counts against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.operators import (
    communities, demand, period_customers, prices, reports, returned_units, rule_intervals, sequences, spellings,
)
from tillwise.plans import baskets, products, retail

LINES = (
    "invoice_no string, stock_code string, description string, quantity double, invoice_ts timestamp_ntz, "
    "unit_price double, customer_id bigint"
)
START = dt.datetime(2020, 1, 1, 9, 30)


def made_up_lines(spark, rows):
    """Lines from (invoice, product, customer, hours since the start[, quantity, price])."""
    full = [(*row, 1.0, 1.0)[: max(6, len(row))] for row in rows]
    return spark.createDataFrame(
        [(i, p, p, float(q), START + dt.timedelta(hours=h), float(price), c) for i, p, c, h, q, price in full], LINES
    )


def follows(invoices, sequence):
    """Whether invoices, (time, products) in order of time, hold a sequence at increasing times."""
    last = None
    for product in sequence:
        times = [t for t, items in invoices if product in items and (last is None or t > last)]
        if not times:
            return False
        last = min(times)
    return True


def plain_sequences(lines, share):
    """Every frequent sequence by trying all continuations of the frequent ones."""
    invoices = defaultdict(lambda: [None, set()])
    for row in lines:
        entry = invoices[row["customer_id"], row["invoice_no"]]
        entry[0] = min(filter(None, [entry[0], row["invoice_ts"]]))
        entry[1].add(row["description"])
    customers = defaultdict(list)
    for (customer, _), entry in invoices.items():
        customers[customer].append(tuple(entry))
    items = sorted({p for entries in customers.values() for _, held in entries for p in held})
    out, level = {}, [()]
    while level:
        counts = {(*s, p): sum(follows(c, (*s, p)) for c in customers.values()) for s in level for p in items}
        level = [s for s, n in counts.items() if n >= Fraction(str(share)) * len(customers)]
        out.update({s: counts[s] for s in level})
    return out, len(customers)


@pytest.mark.parametrize("seed", [1, 2])
def test_purchase_sequences_equal_plain_search(spark, seed):
    random = np.random.default_rng(seed)
    rows = []
    for invoice in range(70):
        customer, hour = int(random.integers(10)), int(random.integers(12))
        rows += [(str(invoice), p, customer, hour + int(random.integers(2))) for p in random.choice(list("ABCDE"), 2)]
    rows += rows[:5]
    lines = made_up_lines(spark, rows)
    expected, everyone = plain_sequences(lines.collect(), 0.3)
    got = {tuple(r["products"]): r for r in sequences.purchase_sequences(lines, 0.3).collect()}
    assert set(got) == {s for s in expected if len(s) > 1} and max(map(len, got)) > 3
    for s, row in got.items():
        assert row["customers"] == expected[s]
        assert row["support"] == expected[s] / everyone
        assert row["confidence"] == expected[s] / expected[s[:-1]]


def test_purchase_sequences_of_no_lines(spark):
    assert sequences.purchase_sequences(made_up_lines(spark, []), 0.05).collect() == []


def test_sequences_of_the_tables_hold_their_law(spark, tiny):
    found = {tuple(r["products"]): r["customers"] for r in baskets.purchase_sequences_job(spark, tiny).collect()}
    assert found
    for s, n in found.items():
        assert all(found[s[:i] + s[i + 1 :]] >= n for i in range(len(s)) if len(s) > 2)


def test_price_changes_take_the_lowest_price_of_the_last_earlier_time(spark):
    rows = [("1", "A", 1, 0, 1, 5.0), ("2", "A", 2, 3, 1, 4.0), ("3", "A", 2, 3, 1, 6.0), ("4", "A", 1, 4, 1, 8.0),
            ("5", "A", 1, 100, 1, 8.0), ("5", "A", 1, 100, 1, 8.0), ("6", "B", 1, 100, 1, 2.0)]
    got = prices.price_changes(made_up_lines(spark, rows)).collect()
    found = sorted((r["invoice_no"], r["previous_price"], r["change"]) for r in got if r["previous_price"])
    assert found == [("2", 5.0, 4 / 5 - 1), ("3", 5.0, 6 / 5 - 1), ("4", 4.0, 1.0), ("5", 8.0, 0.0), ("5", 8.0, 0.0)]
    assert sorted(r["invoice_no"] for r in got if r["previous_price"] is None) == ["1", "6"]


def test_price_response_without_moving_prices_is_null(spark):
    rows = [("1", "A", 1, 0, 2, 5.0), ("2", "A", 1, 1, 3, 5.0), ("3", "B", 1, 1, 8, 1.0), ("4", "B", 1, 1, 2, 2.0)]
    lines = made_up_lines(spark, rows).withColumn("category", F.when(F.col("stock_code") == "A", "fixed").otherwise("moved"))
    fixed, moved = sorted(prices.price_response(lines).collect())
    assert (fixed["lines"], fixed["products"], fixed["elasticity"], fixed["std_error"]) == (2, 1, None, None)
    assert moved["elasticity"] == pytest.approx(-2) and moved["std_error"] is None


def plain_forecast(units, tested):
    best = None
    for smoothing in [k / 10 for k in range(1, 10)]:
        level, squares, missed = units[0], 0.0, []
        for i, sold in enumerate(units[1:], 1):
            error = sold - level
            level += smoothing * error
            if len(units) - 1 - i >= tested:
                squares += error * error
            else:
                missed.append(abs(error))
        if best is None or squares < best[0]:
            best = squares, smoothing, level, len(missed), sum(missed) / len(missed) if missed else None
    return best[1:]


def test_weekly_forecast_equals_plain_smoothing(spark, tiny):
    lines = retail.clean_retail_job(spark, tiny)
    rows = lines.select("stock_code", "quantity", "invoice_ts").collect()
    latest, series = max(r["invoice_ts"] for r in rows), defaultdict(lambda: defaultdict(float))
    for r in rows:
        series[r["stock_code"]][(latest - r["invoice_ts"]) // dt.timedelta(days=7)] += r["quantity"]
    got = {r["stock_code"]: tuple(r)[1:] for r in products.weekly_demand_forecast_job(spark, tiny).collect()}
    assert set(got) == set(series)
    for code, sold in series.items():
        expected = plain_forecast([sold.get(n, 0.0) for n in range(max(sold), -1, -1)], 12)
        assert got[code] == pytest.approx(expected), code


def test_forecast_of_a_single_week_has_no_error(spark):
    row = demand.weekly_demand_forecast(made_up_lines(spark, [("1", "A", 1, 0, 3), ("2", "A", 1, 5, 4)])).first()
    assert tuple(row) == ("A", 0.1, 7.0, 0, None)


def plain_pieces(text):
    text = re.sub(r"\s+", " ", text.lower()).strip(" ")
    return {text[i : i + 3] for i in range(max(1, len(text) - 2))}


def test_description_variants_equal_all_pairs(spark, small):
    # Made-up spellings: case, double and no-break spaces, accents, very short and empty texts.
    odd = ["MUG", "mug ", " Mug ", "MÜG", "AB", "ab", "", " ", "RED RETRO SPOT BAG", "RED  RETROSPOT BAG"]
    lines = retail.clean_retail_job(spark, small).select("description", "stock_code")
    texts = lines.select("description").distinct().orderBy(F.xxhash64("description")).limit(500)
    lines = lines.join(texts, "description").unionByName(spark.createDataFrame([(t, str(i % 3)) for i, t in enumerate(odd)], ["description", "stock_code"]))
    codes = defaultdict(set)
    for r in lines.collect():
        codes[r["description"]].add(r["stock_code"])
    sets, expected = {t: plain_pieces(t) for t in codes}, {}
    for a, b in combinations(sorted(codes, key=str.encode), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if 5 * both >= 4 * either:
            expected[a, b] = both / either, bool(codes[a] & codes[b])
    got = spellings.description_variants(lines).collect()
    assert len(got) == len(expected) > 5
    assert {(r["description_a"], r["description_b"]): (r["similarity"], r["same_code"]) for r in got} == expected


def test_lift_interval_equals_drawing_whole_baskets():
    """Drawing the four counts gives the percentiles that drawing all baskets gives."""
    both, left, right, total = 30, 60, 80, 400
    kinds = np.repeat([0, 1, 2, 3], [both, left - both, right - both, total - left - right + both])
    drawn = kinds[np.random.default_rng(5).integers(total, size=(10_000, total))]
    count = [(drawn == k).sum(axis=1) for k in range(3)]
    expected = np.percentile(count[0] * total / ((count[0] + count[1]) * (count[0] + count[2])), [2.5, 97.5])
    low, high = rule_intervals.lift_interval(both, left, right, total)
    width = expected[1] - expected[0]
    assert abs(low - expected[0]) < 0.08 * width and abs(high - expected[1]) < 0.08 * width


def test_rule_intervals_cover_every_rule(spark, tiny):
    rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"] for r in baskets.association_rules_job(spark, tiny).collect()}
    got = baskets.rule_confidence_intervals_job(spark, tiny).collect()
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"] for r in got} == rules
    assert all(r["lift_low"] <= r["lift"] <= r["lift_high"] for r in got)


def test_period_counts_are_close_for_any_period(spark, small):
    days = defaultdict(set)
    for r in retail.clean_retail_job(spark, small).select(F.to_date("invoice_ts").alias("day"), "customer_id").distinct().collect():
        days[r["day"]].add(r["customer_id"])
    got = retail.customers_in_any_period_job(spark, small).collect()
    assert len(got) == 4 * ((max(days) - min(days)).days + 1)
    for r in got:
        exact = len(set().union(*[days.get(r["last_day"] - dt.timedelta(days=n), set()) for n in range(r["days"])]))
        assert abs(r["customers"] - exact) <= max(1, 0.05 * exact), r


def test_late_and_repeated_lines_join_the_stored_summaries(spark, scratch):
    folder = f"{scratch}/daily"
    first = made_up_lines(spark, [(str(c), "A", c, 0) for c in range(50)])
    late = made_up_lines(spark, [(str(c), "A", c, 1) for c in range(40, 60)] + [("9", "A", 7, 24)])
    for batch in (first, late, late):
        period_customers.add_lines(batch, folder)
    summaries = period_customers.daily_summaries(spark, folder)
    periods = spark.createDataFrame([(dt.date(2020, 1, 1), 1), (dt.date(2020, 1, 2), 1), (dt.date(2020, 1, 2), 9), (dt.date(2021, 1, 1), 3)], "last_day date, days int")
    got = {(r["last_day"].isoformat(), r["days"]): r["customers"] for r in period_customers.customers_in_periods(summaries, periods).collect()}
    assert got == {("2020-01-01", 1): 60, ("2020-01-02", 1): 1, ("2020-01-02", 9): 60, ("2021-01-01", 3): 0}


def modularity(links, community):
    """Of a split of an undirected graph, {(a, b): weight} with each link in both directions."""
    total, inside, held = sum(links.values()), defaultdict(float), defaultdict(float)
    for (a, b), weight in links.items():
        held[community[a]] += weight
        inside[community[a]] += weight * (community[a] == community[b])
    return sum(inside[c] / total - (held[c] / total) ** 2 for c in held)


def plain_louvain(links, seed):
    """One node at a time moves to its best community; then communities become nodes."""
    random, total, found = np.random.default_rng(seed), sum(links.values()), {a: a for a, _ in links}
    while True:
        near, strength = defaultdict(dict), defaultdict(float)
        for (a, b), weight in links.items():
            strength[a] += weight
            if a != b:
                near[a][b] = weight
        community, held, moved, changed = {a: a for a in strength}, dict(strength), True, False
        while moved:
            moved = False
            for a in random.permutation(np.array(list(strength), object)):
                shared, own = defaultdict(float, {community[a]: 0.0}), community[a]
                for b, weight in near[a].items():
                    shared[community[b]] += weight
                held[own] -= strength[a]
                best = max(shared, key=lambda c: (shared[c] - strength[a] * held[c] / total, c == own))
                held[best] += strength[a]
                community[a] = best
                moved |= best != own
            changed |= moved
        if not changed:
            return found
        found, merged = {a: community[c] for a, c in found.items()}, defaultdict(float)
        for (a, b), weight in links.items():
            merged[community[a], community[b]] += weight
        if len(merged) == len(links):
            return found
        links = merged


def test_communities_are_as_good_as_sequential_ones(spark, small):
    links = communities.product_links(retail.clean_retail_job(spark, small)).checkpoint()
    graph = {(r["a"], r["b"]): r["weight"] for r in links.collect()}
    assert all(graph[b, a] == weight for (a, b), weight in graph.items())
    got = communities.product_communities(links).collect()
    found = {r["description"]: r["community"] for r in got}
    assert len(got) == len(found) and set(found) == {a for a, _ in graph}
    members = defaultdict(list)
    for r in got:
        members[r["community"], r["products"]].append(r["description"])
    assert all(name == min(held, key=str.encode) and n == len(held) for (name, n), held in members.items())
    best = max(modularity(graph, plain_louvain(graph, seed)) for seed in range(3))
    assert modularity(graph, found) >= 0.95 * best, (modularity(graph, found), best)


def test_communities_of_no_links(spark):
    assert communities.product_communities(spark.createDataFrame([], "a string, b string, weight double")).collect() == []


def plain_returns(events):
    """Units returned of each purchase, and units matched by each return, one return after another."""
    left, matched = {}, {}
    for customer, product, invoice, ts, units in sorted(events, key=lambda e: (e[3], e[4] < 0, e[2] or "")):
        stack = left.setdefault((customer, product), [])
        if units > 0:
            stack.append([invoice, units])
            matched[customer, product, invoice] = 0.0
            continue
        wanted = -units
        for entry in reversed(stack):
            taken = min(wanted, entry[1])
            entry[1] -= taken
            wanted -= taken
            matched[customer, product, entry[0]] += taken
        matched[customer, product, ts] = -units - wanted
    return matched


@pytest.mark.parametrize("seed", [3, 4])
def test_returns_take_units_from_the_latest_purchases(spark, seed):
    random = np.random.default_rng(seed)
    events, returns = [], set()
    for invoice in range(400):
        customer, product, hour = int(random.integers(3)), str(random.integers(3)), int(random.integers(150))
        ts, units = START + dt.timedelta(hours=hour), float(random.integers(1, 9))
        if random.random() < 0.45 and (customer, product, ts) not in returns:
            returns.add((customer, product, ts))
            events.append((customer, product, None, ts, -units))
        else:
            events.append((customer, product, str(invoice), ts, units))
    schema = "customer_id long, stock_code string, invoice_no string, ts timestamp_ntz, units double"
    table = spark.createDataFrame(events, schema).withColumn("value", F.col("units") * 2)
    found = returned_units.match_returns(table)
    got = {(r["customer_id"], r["stock_code"], r["invoice_no"] or r["ts"]): r["matched"] for r in found.collect()}
    expected = plain_returns(events)
    assert got == expected and len(got) == len(events)
    missing = sum(r["unmatched_units"] for r in returned_units.unmatched_returns(found).collect())
    assert missing == sum(-e[4] - expected[e[0], e[1], e[3]] for e in events if e[4] < 0) > 0
    for r in returned_units.net_purchases(found).collect():
        assert r["net_value"] == pytest.approx(2 * (r["units"] - r["returned_units"]))


def test_returns_without_product_or_purchase(spark):
    schema = "customer_id long, stock_code string, invoice_no string, ts timestamp_ntz, units double, value double"
    rows = [(1, None, "1", START, 3.0, 3.0), (1, None, None, START, -2.0, None), (2, "A", None, START, -2.0, None)]
    found = returned_units.match_returns(spark.createDataFrame(rows, schema))
    assert [r["returned_units"] for r in returned_units.net_purchases(found).collect()] == [0.0]
    assert returned_units.unmatched_returns(found).count() == 2
    assert returned_units.match_returns(spark.createDataFrame([], schema)).collect() == []


def test_sales_report_counts_each_holder_once_per_row(spark):
    """Keys that are missing have rows of their own beside the subtotals."""
    lines = spark.sql("""
        select timestamp_ntz'2011-01-05 00:00:00' as invoice_ts, country, category, invoice_no, customer_id, 2D as quantity, 3D as unit_price
        from values ('A', 'x', '1', 7L), ('A', 'y', '1', 7L), ('A', 'y', '2', 7L), (null, 'x', '3', 8L), (null, 'x', null, null)
        as t(country, category, invoice_no, customer_id)""")
    rows = [tuple(r)[1:] for r in reports.sales_report(lines).where("month is null").collect()]
    assert (None, None, 5, 3, 2, 10.0, 30.0) in rows
    assert (None, None, 2, 1, 1, 4.0, 12.0) in rows
    assert ("A", None, 3, 2, 1, 6.0, 18.0) in rows
    assert ("A", "y", 2, 2, 1, 4.0, 12.0) in rows


def test_frequent_sequences_are_stored_as_tables(spark):
    """Spark knows the size of a stored table, so joins can send it to the customers."""
    lines = made_up_lines(spark, [("1", "A", 1, 1), ("2", "B", 1, 2)])
    found = sequences.purchase_sequences(lines, 0.5)
    assert [r["products"] for r in found.collect()] == [["A", "B"]]
    assert found.inputFiles()
