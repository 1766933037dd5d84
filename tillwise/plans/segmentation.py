"""Jobs for customer segmentation: given-centre assignment, k-means fits and elbows.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import segmentation as seg
from tillwise.operators.cleaning import valid_retail_lines
from tillwise.operators.rfm import rfm_from_untyped
from tillwise.plans.retail import RFM_TABLE_SQL, STANDARDIZE_FEATURES_SQL, rfm_table_job
from tillwise.sources.tables import read_retail_lines, read_segment_centres

_ASSIGNED_SQL = f"""
WITH r AS ({RFM_TABLE_SQL}), z AS ({STANDARDIZE_FEATURES_SQL}),
d AS (SELECT r.customer_id, r.recency_days, r.frequency, r.monetary, c.cluster_id, c.segment_name,
             row_number() OVER (PARTITION BY r.customer_id
                                ORDER BY (z.recency_z - c.recency_z) ^ 2 + (z.frequency_z - c.frequency_z) ^ 2
                                         + (z.monetary_z - c.monetary_z) ^ 2, c.cluster_id) AS rk
      FROM r JOIN z USING (customer_id), segment_centres c)
SELECT * FROM d WHERE rk = 1
"""


ASSIGN_SEGMENTS_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, segment_name FROM ({_ASSIGNED_SQL}) a
"""

CLUSTER_PROFILE_SQL = f"""
SELECT cluster_id, segment_name, count(DISTINCT customer_id) AS num_customers,
       avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM ({_ASSIGNED_SQL}) a GROUP BY cluster_id, segment_name
"""


def assign_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's RFM row with the name of the nearest given segment centre."""
    return seg.assign_segments(rfm_table_job(spark, tables_dir), read_segment_centres(spark, tables_dir))


def cluster_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean unscaled RFM values per given segment."""
    assigned = seg.assign_clusters(seg.customer_features(rfm_table_job(spark, tables_dir)),
                                   read_segment_centres(spark, tables_dir))
    prof = seg.cluster_profile(assigned, ["cluster_id", "segment_name"])
    return prof.select(
        F.col("cluster_id").cast("int"), "segment_name", "num_customers",
        "mean_recency_days", "mean_frequency", "mean_monetary",
    )


def name_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names derived from the profiles of the clusters of the given centres."""
    assigned = seg.assign_clusters(seg.customer_features(rfm_table_job(spark, tables_dir)),
                                   read_segment_centres(spark, tables_dir))
    names = seg.name_clusters(seg.cluster_profile(assigned, ["cluster_id"]))
    return spark.createDataFrame(sorted(names.items()), "cluster_id int, derived_name string")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seg.customer_features(rfm_from_untyped(valid_retail_lines(read_retail_lines(spark, tables_dir))))


def elbow_inertia_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means within-cluster sum of squares for k = 1..9."""
    return seg.elbow_curves(_features(spark, tables_dir)).select("k", "customers", "inertia")


def elbow_distortion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance of customers to their nearest k-means centre for k = 1..9."""
    return seg.elbow_curves(_features(spark, tables_dir)).select("k", "customers", "distortion")


def choose_segment_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elbow k of the inertia and the distortion curves."""
    return seg.choose_segment_count(seg.elbow_curves(_features(spark, tables_dir)))


def fit_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means centres on the standardised features, with their customer counts."""
    return seg.fit_segments(_features(spark, tables_dir), k=4)
