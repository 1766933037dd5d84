"""Purchase-model likelihoods, gradients and fits; k-means segmentation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.operators import segmentation as seg
from tillwise.operators.cleaning import clean_retail, clean_sales
from tillwise.operators.rfm import Z_COLUMNS, rfm_from_untyped, rfm_table
from tillwise.plans import retail
from tillwise.sources.tables import read_retail_lines


@pytest.fixture(scope="module")
def features(spark, tiny):
    return seg.customer_features(rfm_table(clean_retail(read_retail_lines(spark, tiny)))).persist()


def test_k1_inertia_is_three_per_customer(features):
    curves = {r["k"]: r for r in seg.elbow_curves(features, ks=range(1, 4), n_init=2).collect()}
    n = features.count()
    assert curves[1]["inertia"] == pytest.approx(3 * n, rel=1e-9)
    assert curves[2]["inertia"] <= curves[1]["inertia"] and curves[3]["inertia"] <= curves[2]["inertia"] * 1.01


def test_fit_segments_is_stable_and_centred(features):
    first = sorted(map(tuple, seg.fit_segments(features, k=4).collect()))
    second = sorted(map(tuple, seg.fit_segments(features, k=4).collect()))
    assert first == second
    assert sum(r[4] for r in first) == features.count()
    centres = [list(r[1:4]) for r in sorted(first)]
    near = seg.nearest_centre(centres)["id"]
    means = features.groupBy(near.alias("id")).agg(*[F.avg(c).alias(c) for c in Z_COLUMNS]).collect()
    for m in means:
        assert [m[c] for c in Z_COLUMNS] == pytest.approx(centres[m["id"]], abs=1e-9)


def test_segments_are_the_same_when_rerun_from_the_lines(spark, small):
    runs = [
        sorted(map(tuple, seg.fit_segments(retail.standardize_features_job(spark, small), k=4).collect()))
        for _ in range(2)
    ]
    for a, b in zip(*runs):
        assert a == pytest.approx(b, rel=1e-9)


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(5)
    true = np.array([[-3.0, 0.0, 0.0], [3.0, 0.0, 0.0], [0.0, 4.0, 0.0]])
    pts = np.vstack([c + rng.normal(0, 0.3, (200, 3)) for c in true])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)],
                               "customer_id long, recency_z double, frequency_z double, monetary_z double")
    centres, _ = seg.fit_kmeans(seg.stable_points(df).persist(), 3, (1, 2))
    for c in true:
        assert min(np.linalg.norm(np.array(x) - c) for x in centres) < 0.1


def test_segment_names_follow_profiles():
    profiles = [
        {"cluster_id": 0, "mean_frequency": 1.0, "mean_recency_days": 300.0, "mean_monetary": 50.0},
        {"cluster_id": 1, "mean_frequency": 9.0, "mean_recency_days": 10.0, "mean_monetary": 900.0},
        {"cluster_id": 2, "mean_frequency": 3.0, "mean_recency_days": 40.0, "mean_monetary": 400.0},
        {"cluster_id": 3, "mean_frequency": 1.5, "mean_recency_days": 20.0, "mean_monetary": 60.0},
    ]
    assert seg.derive_names(profiles) == {1: "Loyal", 0: "AtRisk", 2: "CantLoseThem", 3: "NewCustomer"}


def test_segment_migration_counts_moves(spark):
    # Made-up segment assignments: customer 5 exists only earlier, 6 only later,
    # customer 7 has no name in the later segmentation.
    earlier = spark.createDataFrame(
        [(1, "Loyal"), (2, "Loyal"), (3, "AtRisk"), (4, "AtRisk"), (5, "Loyal"), (7, "NewCustomer")],
        "customer_id long, segment_name string",
    )
    later = spark.createDataFrame(
        [(1, "Loyal"), (2, "AtRisk"), (3, "AtRisk"), (4, "AtRisk"), (6, "Loyal"), (7, None)],
        "customer_id long, segment_name string",
    )
    got = {(r["from_segment"], r["to_segment"]): (r["customers"], r["share_of_from"], r["kept"])
           for r in seg.segment_migration(earlier, later).collect()}
    assert got == {
        ("Loyal", "Loyal"): (1, 0.5, True),
        ("Loyal", "AtRisk"): (1, 0.5, False),
        ("AtRisk", "AtRisk"): (2, 1.0, True),
        ("NewCustomer", None): (1, 1.0, None),
    }


def test_rfm_scores_cut_at_quintiles(spark):
    from tillwise.operators.rfm import rfm_scores

    # Made-up RFM rows: ten customers with distinct values, plus two tied with customer 10.
    rows = [(i, 11 - i, i, float(10 * i)) for i in range(1, 11)] + [(11, 1, 10, 100.0), (12, 1, 10, 100.0)]
    rfm = spark.createDataFrame(rows, "customer_id long, recency_days long, frequency long, monetary double")
    got = {r["customer_id"]: r for r in rfm_scores(rfm).collect()}
    values = sorted(v for _, v, _, _ in rows)
    edges = [np.quantile(values, p) for p in (0.2, 0.4, 0.6, 0.8)]
    for cid, rec, _, _ in rows:
        want_r = 6 - (1 + sum(rec > e for e in edges))
        assert got[cid]["r_score"] == want_r
    assert got[10]["f_score"] == got[11]["f_score"] == got[12]["f_score"] == 5
    assert got[1]["f_score"] == 1 and got[1]["m_score"] == 1
    assert got[12]["r_score"] == 5
    assert got[12]["rfm_code"] == "555"
    assert all(1 <= r[s] <= 5 for r in got.values() for s in ("r_score", "f_score", "m_score"))


def test_value_class_transitions_cover_customers_in_both_periods(spark, tiny):
    from tillwise.plans.pipelines import value_class_transitions_job

    rows = value_class_transitions_job(spark, tiny).collect()
    assert rows
    shares = {}
    for r in rows:
        assert r["from_class"] in ("D", "C", "B", "A")
        assert r["to_class"] in ("D", "C", "B", "A")
        assert r["kept"] == (r["from_class"] == r["to_class"])
        shares[r["from_class"]] = shares.get(r["from_class"], 0.0) + r["share_of_from"]
    assert all(v == pytest.approx(1.0) for v in shares.values())


def test_cohort_retention_counts_months_across_years(spark):
    import datetime as dt

    from tillwise.operators.cohorts import cohort_retention

    def ts(y, m, d):
        return dt.datetime(y, m, d, 10, 30)

    # Made-up purchases: customer 1 from December into the next year (a repeated line in
    # January), customer 2 once in December, customer 3 in January, and a line without a
    # customer that belongs to no cohort.
    rows = [(1, ts(2010, 12, 5)), (1, ts(2011, 1, 9)), (1, ts(2011, 1, 9)), (1, ts(2011, 3, 1)),
            (2, ts(2010, 12, 20)), (3, ts(2011, 1, 2)), (None, ts(2011, 2, 2))]
    clean = spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz")
    got = {(r["cohort_month"], r["months_since_first"]): (r["customers"], r["cohort_customers"], r["retention_share"])
           for r in cohort_retention(clean).collect()}
    dec, jan = dt.date(2010, 12, 1), dt.date(2011, 1, 1)
    assert got == {
        (dec, 0): (2, 2, 1.0),
        (dec, 1): (1, 2, 0.5),
        (dec, 3): (1, 2, 0.5),
        (jan, 0): (1, 1, 1.0),
    }


def test_purchase_intervals_edge_cases(spark):
    import datetime as dt

    from tillwise.operators.rfm import purchase_intervals

    t0 = dt.datetime(2011, 1, 1, 12, 0)
    # Made-up invoices: customer 1 buys on days 0, 10 and 30 (two lines on the first
    # invoice); customer 2 has two invoices at the same moment; customer 3 buys once.
    rows = [(1, "a", t0), (1, "a", t0 + dt.timedelta(hours=1)), (1, "b", t0 + dt.timedelta(days=10)),
            (1, "c", t0 + dt.timedelta(days=30)), (2, "d", t0), (2, "e", t0), (3, "f", t0)]
    clean = spark.createDataFrame(rows, "customer_id long, invoice_no string, invoice_ts timestamp_ntz")
    got = {r["customer_id"]: r for r in purchase_intervals(clean).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert one["invoices"] == 3
    assert one["mean_gap_days"] == pytest.approx(15.0)
    assert one["last_gap_days"] == pytest.approx(20.0)
    assert one["days_since_last"] == pytest.approx(1.0)
    assert one["overdue_ratio"] == pytest.approx(1.0 / 15.0)
    two = got[2]
    assert two["last_gap_days"] == 0.0 and two["mean_gap_days"] == 0.0
    assert two["overdue_ratio"] is None


def best_inertia(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Lowest k-means cost of several runs that start from spread-out points."""
    rng, best = np.random.default_rng(k), math.inf
    for _ in range(runs):
        centres = points[rng.integers(len(points))][None]
        while len(centres) < k:
            nearest = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=nearest / nearest.sum())]])
        cost = math.inf
        while True:
            distance = ((points[:, None] - centres) ** 2).sum(2)
            if distance.min(1).sum() >= cost - 1e-9:
                break
            cost, owner = distance.min(1).sum(), distance.argmin(1)
            centres = np.array([points[owner == c].mean(0) if (owner == c).any() else centres[c] for c in range(k)])
        best = min(best, cost)
    return best


def test_every_elbow_value_is_near_the_best_known(spark, small):
    features = retail.standardize_features_job(spark, small)
    points = np.array(features.select("recency_z", "frequency_z", "monetary_z").collect())
    for r in seg.elbow_curves(features).collect():
        assert r["inertia"] <= 1.01 * best_inertia(points, r["k"]), r["k"]


def test_distortion_is_the_mean_distance_to_the_centres(spark):
    rng = np.random.default_rng(6)
    groups = [np.array(at) + rng.normal(0, 0.2, (60 + 20 * i, 3)) for i, at in enumerate([(-5, 0, 0), (5, 0, 0), (0, 8, 0)])]
    rows = [(i, *map(float, p)) for i, p in enumerate(np.vstack(groups))]
    features = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")
    found = {r["k"]: r["distortion"] for r in seg.elbow_curves(features, ks=range(1, 4)).collect()}
    for k, parts in ((1, [np.vstack(groups)]), (3, groups)):
        distances = np.concatenate([np.linalg.norm(p - p.mean(0), axis=1) for p in parts])
        assert found[k] == pytest.approx(distances.mean(), rel=1e-6)


def jobs_so_far(spark) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def test_elbow_fits_share_their_passes_over_the_customers(spark):
    rng = np.random.default_rng(8)
    rows = [(i, *map(float, p)) for i, p in enumerate(rng.normal(0, 1, (300, 3)))]
    features = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")
    before = jobs_so_far(spark)
    assert [r["k"] for r in seg.elbow_curves(features).collect()] == list(range(1, 10))
    assert jobs_so_far(spark) - before < 330  # at most 300 steps, whatever the number of fits


def test_fits_taken_together_end_where_each_ends_alone(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(0, 1, (400, 3))
    table = spark.createDataFrame([tuple(map(float, p)) for p in points], Z_COLUMNS).repartition(3)
    starts = [points[:k] for k in (2, 3, 5)] + [np.vstack([points[:2], points[:1]])]  # one centre twice
    for start, (centres, cost) in zip(starts, seg.fit_together(table, starts)):
        alone = start
        for _ in range(300):
            owner = ((points[:, None] - alone) ** 2).sum(2).argmin(1)
            alone = np.array([points[owner == c].mean(0) if (owner == c).any() else alone[c] for c in range(len(alone))])
        assert centres == pytest.approx(alone, abs=1e-9)
        assert cost == pytest.approx(((points[:, None] - alone) ** 2).sum(2).min(1).sum())


def four_groups() -> np.ndarray:
    rng = np.random.default_rng(10)
    return np.array([(9, 9, 9), (9, -9, -9), (-9, 9, -9), (-9, -9, 9)])[:, None] + rng.normal(0, 0.1, (4, 20, 3))


def group_features(spark):
    rows = [(i, *map(float, p)) for i, p in enumerate(four_groups().reshape(-1, 3))]
    return spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")


def test_segment_count_is_chosen_in_few_passes(spark):
    features, before = group_features(spark), jobs_so_far(spark)
    chosen = seg.choose_segment_count(seg.elbow_curves(features, ks=range(1, 8))).collect()
    assert {r["criterion"]: r["chosen_k"] for r in chosen}["inertia"] == 4
    assert jobs_so_far(spark) - before < 150


def test_distortion_takes_few_passes(spark):
    features, before = group_features(spark), jobs_so_far(spark)
    found = {r["k"]: r["distortion"] for r in seg.elbow_curves(features, ks=range(3, 7)).collect()}
    groups = four_groups()
    assert found[4] == pytest.approx(np.linalg.norm(groups - groups.mean(1, keepdims=True), axis=2).mean(), rel=1e-6)
    assert jobs_so_far(spark) - before < 150


def test_starts_are_sought_among_cells_that_hold_every_point(spark, monkeypatch):
    points = np.random.default_rng(12).normal(0, 1, (3000, 3))
    table = spark.createDataFrame([tuple(map(float, p)) for p in points], Z_COLUMNS).persist()
    monkeypatch.setattr(seg, "MAX_CELLS", 500)
    means, numbers = seg.in_cells(table)
    assert len(means) <= 500 and numbers.sum() == 3000
    assert (means * numbers[:, None]).sum(0) == pytest.approx(points.sum(0))
    before = jobs_so_far(spark)
    starts = seg.starting_centres(table, [4, 4, 4, 7], 1)
    assert {k: centres.shape for k, centres in starts.items()} == {4: (4, 3), 7: (7, 3)}
    assert jobs_so_far(spark) - before < 20  # whatever the number of steps
    table.unpersist()


def test_only_the_best_fit_of_a_size_passes_over_the_customers(spark, monkeypatch):
    passed, fit_together = [], seg.fit_together
    monkeypatch.setattr(seg, "fit_together", lambda points, starts: passed.extend(map(len, starts)) or fit_together(points, starts))
    found = {r["k"]: r["distortion"] for r in seg.elbow_curves(group_features(spark), ks=range(1, 6)).collect()}
    assert sorted(passed) == [2, 3, 4, 5]
    groups = four_groups()
    assert found[4] == pytest.approx(np.linalg.norm(groups - groups.mean(1, keepdims=True), axis=2).mean(), rel=1e-6)


def test_a_pass_over_the_customers_allows_many_steps(spark):
    points = np.random.default_rng(3).normal(0, 1, (20_000, 3))
    table = spark.createDataFrame([tuple(map(float, p)) for p in points], Z_COLUMNS).repartition(2).persist()
    table.count()
    before = jobs_so_far(spark)
    (centres, cost), = seg.fit_together(table, [points[:5]])
    assert jobs_so_far(spark) - before < 60  # it takes about 160 steps
    distances = ((points[:, None] - centres) ** 2).sum(2)
    owner = distances.argmin(1)
    assert centres == pytest.approx(np.array([points[owner == c].mean(0) for c in range(5)]), abs=1e-9)
    assert cost == pytest.approx(distances.min(1).sum())
    table.unpersist()


def test_invoice_times_are_read_after_adding_up_their_lines(spark):
    # Made-up lines: invoice "a" of customer 1 has two times, and customer 2 has one line.
    lines = [("a", "x", 2.0, "12/1/19 8:07", 1.5, 1), ("a", "x", 2.0, "12/1/19 8:07", 1.5, 1), ("a", "y", 1.0, "12/1/19 10:07", 4.0, 1),
             ("b", "x", 0.0, "1/5/20 9:00", 2.0, 1), ("a", "x", 3.0, "1/7/20 8:59", 1.0, 2)]
    raw = spark.createDataFrame(lines, "invoice_no string, description string, quantity double, invoice_date string, unit_price double, customer_id long")
    found = {tuple(r) for r in rfm_from_untyped(raw).collect()}
    assert found == {(1, 2, 2, 10.0), (2, 1, 1, 3.0)}
