"""Customer segmentation: k-means on standardised log-RFM features.

Fitting uses MLlib's distributed k-means (k-means|| initialisation). Its input is
hash-partitioned on the customer key and sorted within partitions, so a rerun on
the same data sees the same rows in the same order and returns the same centres;
the best of several seeded runs is kept. Centres are few, so they travel to the
executors as literals and the nearest centre of every customer is a plain column
expression, with no join.

The curves for choosing a segment count need about a hundred fits. They start on customers
added up in small cells, a task for each fit. The best fit of each size then takes its steps
over all customers until it settles. Between two steps only customers near a border between
centres can change sides, so one pass sums up the others and allows many steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.rfm import LOG_COLUMNS, Z_COLUMNS, standardize
from tillwise.session import collect_bounded, cut_lineage

SEGMENT_NAMES = ("Loyal", "AtRisk", "CantLoseThem", "NewCustomer")
MAX_CENTRES = 1_000


def customer_features(rfm: DataFrame) -> DataFrame:
    """RFM rows with their standardised log features; the RFM columns are kept."""
    logged = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p("monetary").alias("log_monetary"),
    )
    return standardize(logged, LOG_COLUMNS, Z_COLUMNS)


ROWS_PER_PARTITION = 100_000


def stable_points(features: DataFrame, key: str = "customer_id", rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Feature rows in a layout fixed by the data alone: hash-partitioned and sorted by key.

    The partition count follows the number of customers (``rows_per_partition``
    each), so a small table costs one task per k-means iteration and a large
    one spreads over the cluster. A fixed layout makes reruns see the same rows in
    the same order.
    """
    rows = features.count()
    parts = max(1, math.ceil(rows / rows_per_partition))
    return features.repartition(parts, key).sortWithinPartitions(key)


def squared_distances(centres: list[list[float]], cols: list[str] = Z_COLUMNS) -> list[Column]:
    return [
        sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))
        for centre in centres
    ]


def nearest_centre(centres: list[list[float]], ids: list[int] | None = None, cols: list[str] = Z_COLUMNS) -> Column:
    """Struct (d2, id) of the nearest centre; ties go to the smaller id."""
    ids = ids if ids is not None else list(range(len(centres)))
    if len(centres) == 1:
        return F.struct(squared_distances(centres, cols)[0].alias("d2"), F.lit(ids[0]).alias("id"))
    candidates = [
        F.struct(d.alias("d2"), F.lit(i).alias("id")) for d, i in zip(squared_distances(centres, cols), ids)
    ]
    return F.least(*candidates)


def fit_kmeans(points: DataFrame, k: int, seeds: tuple[int, ...], max_iter: int = 300) -> tuple[list[list[float]], float]:
    """Best of several seeded MLlib k-means fits: (centres, within-cluster sum of squares).

    ``points`` should be cached and stably laid out (see :func:`stable_points`).
    k = 1 needs no search: the centre is the mean.
    """
    if k == 1:
        means = points.agg(*[F.avg(c).alias(c) for c in Z_COLUMNS]).first()
        centre = [float(means[c]) for c in Z_COLUMNS]
        cost = points.agg(F.sum(squared_distances([centre])[0])).first()[0]
        return [centre], float(cost or 0.0)
    assembled = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(points)

    def run(seed: int) -> tuple[list[list[float]], float]:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(assembled)
        return [[float(v) for v in c] for c in model.clusterCenters()], float(model.summary.trainingCost)

    # Each iteration is a short job; seeded runs share the cluster concurrently.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(seeds)))) as pool:
        fits = list(pool.map(run, seeds))
    best = fits[0]
    for fit in fits[1:]:
        if fit[1] < best[1] - 1e-12:
            best = fit
    return best


Batches = Iterator[pa.RecordBatch]
#: Width of the cells in which the search for starting centres adds up customers, in standard
#: deviations, and the cells above which the width is doubled.
CELL_WIDTH, MAX_CELLS = 0.05, 50_000


def _distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances, a row per centre, less each point's squared distance from the origin.

    ``points`` has a column for each point, below a row of ones.
    """
    return np.column_stack([(centres**2).sum(1), -2 * centres]) @ points


def _add_up(points: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each of ``k`` centres the number of its points and the sums of their coordinates."""
    return np.column_stack([np.bincount(nearest, row, k) for row in points])


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The means of the centres' points; a centre without points stays."""
    return np.where(sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centres)


def in_cells(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All points, added up in the cells of a fine grid: the cells' means and numbers of points.

    The grid gets coarser until no more than ``MAX_CELLS`` of its cells hold points.
    """
    width, at = CELL_WIDTH, [f"{c}_cell" for c in Z_COLUMNS]
    while True:
        grid = [F.floor(F.col(c) / width).alias(name) for c, name in zip(Z_COLUMNS, at)]
        cells = points.groupBy(*grid).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in Z_COLUMNS])
        found = cells.limit(MAX_CELLS + 1).toArrow()
        if found.num_rows <= MAX_CELLS:
            found = found.sort_by([(name, "ascending") for name in at])
            return np.column_stack([found[c].to_numpy() for c in Z_COLUMNS]), found["n"].to_numpy()
        width *= 2


def fit_cells(means: np.ndarray, numbers: np.ndarray, k: int, seed: list[int], max_iter: int = 300) -> tuple[np.ndarray, float]:
    """k-means of cells that weigh as much as their points: (centres, sum of squared distances).

    The starting centres are drawn one by one far from each other (k-means++).
    """
    rng, centres = np.random.default_rng(seed), np.empty((0, means.shape[1]))
    points, squares = np.vstack([np.ones(len(means)), means.T]), (means**2).sum(1)
    weighted = points * numbers
    far = np.ones(len(means))
    while len(centres) < k and (reached := (far * numbers).cumsum())[-1] > 0:
        drawn = np.searchsorted(reached, rng.random() * reached[-1], side="right")
        centres = np.vstack([centres, means[min(drawn, len(means) - 1)]])
        far = (_distances(centres, points).min(0) + squares).clip(0)
    for _ in range(max_iter):
        moved = _moved(centres, _add_up(weighted, _distances(centres, points).argmin(0), len(centres)))
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres, float((numbers * (_distances(centres, points).min(0) + squares)).sum())


def starting_centres(points: DataFrame, sizes: list[int], seed: int) -> dict[int, np.ndarray]:
    """For each different size the centres of the best of its fits to the points' cells.

    There are few cells, so one task takes a fit from its first centre to its last step. Fits
    with the most centres take longest and go first.
    """
    if not sizes:
        return {}
    means, numbers = in_cells(points)
    if not len(means):
        return {k: means for k in sizes}

    def fit(batches: Batches) -> Batches:
        for batch in batches:
            for i in batch["id"].to_pylist():
                centres, cost = fit_cells(means, numbers, sizes[i], [seed, i])
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([cost]), pa.array([centres.ravel()])], ["id", "cost", "centres"])

    spark = points.sparkSession
    fits = spark.range(len(sizes) - 1, -1, -1, len(sizes)).mapInArrow(fit, "id long, cost double, centres array<double>")
    best: dict[int, np.ndarray] = {}
    for r in sorted(fits.collect(), key=lambda r: (r["cost"], r["id"])):
        best.setdefault(sizes[r["id"]], np.array(r["centres"]).reshape(-1, len(Z_COLUMNS)))
    return best


#: Points near a border that a fit takes from one pass: at most this share, and this many in all.
BORDER_SHARE, MAX_BORDER_POINTS = 0.1, 100_000


def _split_at_borders(fits: list[np.ndarray], share: float) -> Callable[[Batches], Batches]:
    """Tells a partition's points near a border between two centres from the others, a row per fit.

    ``border`` holds the given share of the points, those nearest to a border. ``sums`` adds up the
    others by nearest centre, and each of them is nearer to it than to any other by ``lead`` or more.
    ``squares`` is the sum of all points' squared distances from the origin.
    """

    def split(batches: Batches) -> Batches:
        blocks = [np.vstack([np.ones(b.num_rows), *(c.to_numpy(zero_copy_only=False) for c in b.columns)]) for b in batches if b.num_rows]
        if not blocks:
            return
        points = np.hstack(blocks)
        squares, near = (points[1:] ** 2).sum(0), int(share * points.shape[1])
        for i, centres in enumerate(fits):
            distances = _distances(centres, points)
            two = np.partition(np.vstack([distances, np.full(len(squares), np.inf)]), 1, axis=0)[:2]
            leads = np.subtract(*np.sqrt((two[::-1] + squares).clip(0)))
            order = np.argpartition(leads, near)
            border, others = order[:near], order[near:]
            sums = _add_up(points[:, others], distances.argmin(0)[others], len(centres))
            found = [i, squares.sum(), leads[others].min(), sums.ravel(), points[1:, border].T.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], ["fit", "squares", "lead", "sums", "border"])

    return split


def _step_near_borders(
    centres: np.ndarray, others: np.ndarray, lead: float, border: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Moves centres while no point but those of ``border`` can change to another centre.

    Returns the centres, the sums of their points, the steps left and whether the fit has ended.
    """
    start, points = centres, np.vstack([np.ones(len(border)), border.T])
    while True:
        sums = others + _add_up(points, _distances(centres, points).argmin(0), len(centres))
        moved = _moved(centres, sums)
        if not steps or np.array_equal(moved, centres):
            return centres, sums, steps, True
        centres, steps = moved, steps - 1
        # Two centres can close a lead by moving half of it each; the rest allows for rounding.
        if 2 * np.sqrt(((centres - start) ** 2).sum(1).max()) + 1e-6 >= lead:
            return centres, sums, steps, False


def fit_together(points: DataFrame, starts: list[np.ndarray], max_iter: int = 300) -> list[tuple[np.ndarray, float]]:
    """k-means from each of several sets of starting centres: (centres, sum of squared distances).

    Every pass over ``points`` serves all fits that haven't settled, each for as many steps as the
    points it found near borders allow, and for one at least. A fit has settled when its centres
    stay where they are; a centre without points stays as well. A task holds a partition of
    ``points`` in memory (see :func:`stable_points`).
    """
    fits, costs, steps = list(starts), [0.0] * len(starts), [max_iter] * len(starts)
    moving = list(range(len(starts))) if (rows := points.count()) else []
    while moving:
        split = _split_at_borders([fits[i] for i in moving], min(BORDER_SHARE, MAX_BORDER_POINTS / rows))
        found = points.select(*Z_COLUMNS).mapInArrow(
            split, "fit long, squares double, lead double, sums array<double>, border array<double>"
        ).toArrow()
        still = []
        for at, i in enumerate(moving):
            own = found.filter(pc.equal(found["fit"], at))
            others = pc.list_flatten(own["sums"]).to_numpy().reshape(-1, len(fits[i]), len(Z_COLUMNS) + 1).sum(0)
            border = pc.list_flatten(own["border"]).to_numpy().reshape(-1, len(Z_COLUMNS))
            fits[i], sums, steps[i], ended = _step_near_borders(fits[i], others, pc.min(own["lead"]).as_py(), border, steps[i])
            if ended:
                to_origin = (fits[i] ** 2).sum(1) @ sums[:, 0] - 2 * (fits[i] * sums[:, 1:]).sum()
                costs[i] = max(0.0, float(pc.sum(own["squares"]).as_py() + to_origin))
            else:
                still.append(i)
        moving = still
    return list(zip(fits, costs))


def elbow_curves(features: DataFrame, ks: range = range(1, 10), n_init: int = 3, seed: int = 42) -> DataFrame:
    """Per k: customers, inertia (sum of squared distances) and distortion (mean distance).

    All k-means runs share one cached, stably laid-out copy of the features and every pass
    over it, and the costs of every k come from a single aggregate against the fitted centres.
    """
    points = stable_points(features.select("customer_id", *Z_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # More centres leave more local optima, so larger k get more starts.
        sizes = [k for k in ks for _ in range(n_init if k <= 3 else n_init * (k - 1)) if k > 1]
        fits = {k: fit_kmeans(points, k, (seed,))[0] for k in ks if k == 1}
        starts = starting_centres(points, sizes, seed)
        for k, (centres, _) in zip(starts, fit_together(points, list(starts.values()))):
            fits[k] = centres.tolist()
        aggs = [F.count(F.lit(1)).alias("customers")]
        for k, centres in fits.items():
            d2 = nearest_centre(centres)["d2"]
            aggs += [F.sum(d2).alias(f"i{k}"), F.avg(F.sqrt(d2)).alias(f"d{k}")]
        row = points.agg(*aggs).first()
    finally:
        points.unpersist()
    rows = [(k, row["customers"], float(row[f"i{k}"] or 0.0), float(row[f"d{k}"] or 0.0)) for k in ks]
    return features.sparkSession.createDataFrame(rows, "k int, customers bigint, inertia double, distortion double")


def elbow_point(values: list[tuple[int, float]]) -> int:
    """The k farthest from the chord joining the first and last point of a falling curve."""
    (k0, v0), (k1, v1) = values[0], values[-1]
    if len(values) < 3 or v0 == v1:
        return k0
    best_k, best_d = k0, -1.0
    for k, v in values:
        x = (k - k0) / (k1 - k0)
        y = (v - v1) / (v0 - v1)
        d = abs((1.0 - x) - y) / math.sqrt(2.0)
        if d > best_d + 1e-12:
            best_k, best_d = k, d
    return best_k


def choose_segment_count(curves: DataFrame) -> DataFrame:
    """The elbow of the inertia and of the distortion curve, one row per criterion."""
    rows = collect_bounded(curves.orderBy("k"), 1_000, "elbow curve")
    out = []
    for crit in ("inertia", "distortion"):
        pts = [(r["k"], r[crit]) for r in rows]
        k = elbow_point(pts)
        out.append((crit, k, dict(pts)[k]))
    return curves.sparkSession.createDataFrame(out, "criterion string, chosen_k int, value double")


def fit_segments(features: DataFrame, k: int = 4, n_init: int = 5, seed: int = 42) -> DataFrame:
    """Fitted k-means centres with the number of customers nearest to each."""
    points = stable_points(features.select("customer_id", *Z_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres, _ = fit_kmeans(points, k, tuple(seed + i for i in range(n_init)))
        near = nearest_centre(centres)["id"]
        counts = points.agg(*[F.count_if(near == F.lit(i)).alias(f"c{i}") for i in range(len(centres))]).first()
    finally:
        points.unpersist()
    rows = [(i, *c, counts[f"c{i}"]) for i, c in enumerate(centres)]
    return features.sparkSession.createDataFrame(
        rows, "cluster_id int, recency_z double, frequency_z double, monetary_z double, customers bigint"
    )


def centres_from(df: DataFrame) -> tuple[list[int], list[list[float]], dict[int, str]]:
    """Bounded collect of a centre table (cluster_id, *_z[, segment_name])."""
    rows = collect_bounded(df, MAX_CENTRES, "segment centres")
    rows = sorted(rows, key=lambda r: r["cluster_id"])
    ids = [int(r["cluster_id"]) for r in rows]
    centres = [[float(r[c]) for c in Z_COLUMNS] for r in rows]
    names = {int(r["cluster_id"]): r["segment_name"] for r in rows if "segment_name" in r.asDict()}
    return ids, centres, names


def assign_clusters(features: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Features plus ``cluster_id`` of the nearest given centre and its ``segment_name``."""
    ids, centres, names = centres_from(centres_df)
    near = nearest_centre(centres, ids)["id"]
    out = features.withColumn("cluster_id", near.cast("int"))
    if names:
        mapping = F.create_map(*[x for i in ids for x in (F.lit(i), F.lit(names[i]))])
        out = out.withColumn("segment_name", F.element_at(mapping, F.col("cluster_id")))
    return out


def assign_segments(rfm: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Each customer's RFM row with the name of the nearest given segment centre."""
    assigned = assign_clusters(customer_features(rfm), centres_df)
    return assigned.select("customer_id", "recency_days", "frequency", "monetary", "segment_name")


def cluster_profile(assigned: DataFrame, by: list[str]) -> DataFrame:
    """Per cluster: customers and mean unscaled recency, frequency and monetary value.

    Rows arrive one per customer, so the count is the number of distinct customers.
    """
    return assigned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.avg(F.col("recency_days").cast("double")).alias("mean_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )


def derive_names(profile_rows: list[dict]) -> dict[int, str]:
    """Name clusters from their profiles.

    Highest mean frequency is Loyal; of the rest, highest mean recency is AtRisk; of
    the remaining, highest mean monetary is CantLoseThem; any other is NewCustomer.
    Ties go to the smaller cluster id and each of the first three names is used once.
    """
    left = sorted(profile_rows, key=lambda r: r["cluster_id"])
    names: dict[int, str] = {}
    for name, key in (("Loyal", "mean_frequency"), ("AtRisk", "mean_recency_days"), ("CantLoseThem", "mean_monetary")):
        if not left:
            break
        pick = max(left, key=lambda r: (r[key], -r["cluster_id"]))
        names[pick["cluster_id"]] = name
        left = [r for r in left if r["cluster_id"] != pick["cluster_id"]]
    for r in left:
        names[r["cluster_id"]] = "NewCustomer"
    return names


def name_clusters(profile: DataFrame) -> dict[int, str]:
    rows = collect_bounded(profile, MAX_CENTRES, "cluster profile")
    return derive_names([r.asDict() for r in rows])


def segment_customers(rfm: DataFrame, k: int = 4, n_init: int = 5, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """k-means segments with derived names: (customers with segment_name, cluster profile).

    The features are checkpointed once for the fit and the assignment.
    """
    features = cut_lineage(stable_points(customer_features(rfm)))
    centres, _ = fit_kmeans(features, k, tuple(seed + i for i in range(n_init)))
    assigned = features.withColumn("cluster_id", nearest_centre(centres)["id"].cast("int"))
    profile = cluster_profile(assigned, ["cluster_id"])
    names = name_clusters(profile)
    mapping = F.create_map(*[x for i, n in sorted(names.items()) for x in (F.lit(i), F.lit(n))])
    named = assigned.withColumn("segment_name", F.element_at(mapping, F.col("cluster_id")))
    segments = named.select("customer_id", "recency_days", "frequency", "monetary", "segment_name")
    profile_named = profile.withColumn("segment_name", F.element_at(mapping, F.col("cluster_id"))).select(
        "cluster_id", "segment_name", "num_customers", "mean_recency_days", "mean_frequency", "mean_monetary"
    )
    return segments, profile_named


def basket_profile(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Per segment its customers and invoices, and the means of distinct products and of
    value over its invoices. An invoice is a pair of customer and invoice number."""
    products = lines.groupBy("customer_id", "invoice_no", "description").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    invoices = products.groupBy("customer_id", "invoice_no").agg(F.count("description").alias("products"), F.sum("value").alias("value"))
    customers = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("products").alias("products"), F.sum("value").alias("value")
    )
    return segments.join(customers, "customer_id").groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("invoices").alias("invoices"),
        (F.sum("products") / F.sum("invoices")).alias("mean_distinct_products"),
        (F.sum("value") / F.sum("invoices")).alias("mean_invoice_value"),
    )


def segment_migration(earlier: DataFrame, later: DataFrame, label: str = "segment_name") -> DataFrame:
    """How customers moved between two labellings of the same customer base.

    ``label`` names the column holding each customer's segment or class. One row per
    (earlier label, later label) pair that occurs, counting customers present in
    both, with their share of the earlier label; the rows where the two agree
    measure how stable each label is. One join on the customer key, then a grouped
    count that combines map-side.
    """
    pairs = earlier.select("customer_id", F.col(label).alias("from_segment")).join(
        later.select("customer_id", F.col(label).alias("to_segment")), "customer_id"
    )
    moved = pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    totals = moved.groupBy("from_segment").agg(F.sum("customers").alias("from_customers"))
    return moved.join(totals, "from_segment").select(
        "from_segment",
        "to_segment",
        F.col("customers").cast("bigint").alias("customers"),
        (F.col("customers") / F.col("from_customers")).alias("share_of_from"),
        (F.col("from_segment") == F.col("to_segment")).alias("kept"),
    )
