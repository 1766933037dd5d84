"""End-to-end jobs that write their results: segmentation, value reports, rules, ingest.

Every job writes below a fresh folder in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and returns what it wrote, read back from storage.
The output functions themselves take any folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.parsing import try_parse_receipt_timestamp
from tillwise.operators import baskets as mb
from tillwise.operators import profiling, rfm_state, segmentation as seg, value
from tillwise.operators import purchase_models as pm
from tillwise.operators.cleaning import clean_retail, clean_sales
from tillwise.operators.rfm import rfm_table, summary_and_reference
from tillwise.plans.baskets import mine_rules
from tillwise.plans.sales import historic_clv_of, historic_clv_table
from tillwise.session import cut_lineage, new_work_folder
from tillwise.sources import csv_files, ingest
from tillwise.sources.snapshots import read_snapshot, write_snapshot
from tillwise.sources.tables import read_receipt_lines, read_retail_lines, read_segment_centres

RFM_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)
SEGMENTS_SCHEMA = T.StructType(RFM_SCHEMA.fields + [T.StructField("segment_name", T.StringType())])
RULES_SCHEMA = T.StructType(
    [
        T.StructField("antecedents", T.ArrayType(T.StringType())),
        T.StructField("consequents", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.DoubleType())
       for c in ("antecedent_support", "consequent_support", "support", "confidence", "lift")]
)
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("segment_name", T.StringType()),
        T.StructField("num_customers", T.LongType()),
        T.StructField("mean_recency_days", T.DoubleType()),
        T.StructField("mean_frequency", T.DoubleType()),
        T.StructField("mean_monetary", T.DoubleType()),
    ]
)


# ------------------------------------------------------------------ snapshots


def write_rfm_snapshot(rfm: DataFrame, folder: str) -> DataFrame:
    """Store the RFM table as headed CSV and return it read back with the declared schema."""
    write_snapshot(rfm.select(*RFM_SCHEMA.fieldNames()), folder)
    return read_snapshot(rfm.sparkSession, folder, RFM_SCHEMA)


def write_rfm_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = rfm_table(clean_retail(read_retail_lines(spark, tables_dir)))
    return write_rfm_snapshot(rfm, new_work_folder(spark, "rfm-snapshot"))


def write_segments(segments: DataFrame, folder: str) -> DataFrame:
    """Store customers with RFM values and segment name; returns them read back."""
    write_snapshot(segments.select(*SEGMENTS_SCHEMA.fieldNames()), folder)
    return read_snapshot(segments.sparkSession, folder, SEGMENTS_SCHEMA)


def write_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = rfm_table(clean_retail(read_retail_lines(spark, tables_dir)))
    assigned = seg.assign_segments(rfm, read_segment_centres(spark, tables_dir))
    return write_segments(assigned, new_work_folder(spark, "segments"))


def write_rules(rules: DataFrame, folder: str) -> DataFrame:
    """Store rules as headed CSV, each side one JSON-array text field; returns them read back."""
    write_snapshot(rules.select(*RULES_SCHEMA.fieldNames()), folder)
    back = read_snapshot(rules.sparkSession, folder, RULES_SCHEMA)
    return back.withColumns({"antecedents": F.array_sort("antecedents"), "consequents": F.array_sort("consequents")})


def write_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = mine_rules(clean_retail(read_retail_lines(spark, tables_dir)), "fpgrowth")
    return write_rules(rules, new_work_folder(spark, "rules"))


def write_rule_report(rules: DataFrame, folder: str) -> None:
    """The readable rule report (sides as text, spaces kept) as headed CSV."""
    write_snapshot(mb.rule_report(rules), folder)


# ------------------------------------------------------------------ segmentation


def segment_from_rfm(rfm: DataFrame, out_folder: str, k: int = 4) -> DataFrame:
    """Segment customers from an RFM table; writes the profile and segments, returns segments."""
    segments, profile = seg.segment_customers(rfm, k=k)
    write_snapshot(profile, f"{out_folder}/cluster_profile")
    return write_segments(segments, f"{out_folder}/segments")


def segment_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw retail lines to named k-means segments; writes RFM table, profile and segments."""
    out = new_work_folder(spark, "segmentation")
    rfm = rfm_table(clean_retail(read_retail_lines(spark, tables_dir)))
    stored = write_rfm_snapshot(rfm, f"{out}/rfm")
    return segment_from_rfm(stored, out)


def segment_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment moves between the customer base at the middle of the arrival times and now.

    The earlier segmentation uses the lines that had arrived before the midpoint of
    the arrival times, with its own reference instant; the later one uses all lines.
    Both are fitted and named independently, so a customer keeps a segment when the
    two names agree.
    """
    lines = read_retail_lines(spark, tables_dir)
    bounds = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if bounds["lo"] is None:
        raise ValueError("no retail lines to segment")
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    earlier, _ = seg.segment_customers(rfm_table(clean_retail(lines.where(F.col("ingested_at") < F.lit(cut)))))
    later, _ = seg.segment_customers(rfm_table(clean_retail(lines)))
    return seg.segment_migration(earlier, later)


def value_class_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of sales customers between value classes D to A, half-way through and at the end.

    The earlier classes come from the receipt lines dated before the midpoint of the
    receipt period, cleaned, capped and valued on their own; the later ones from all
    lines. Customers found in both are counted per pair of classes.
    """
    raw = read_receipt_lines(spark, tables_dir)
    sales = clean_sales(raw)
    bounds = sales.agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi")).first()
    if bounds["lo"] is None:
        raise ValueError("no valid receipt lines to value")
    mid = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    # Local wall-clock time, passed as text so no time zone shifts it.
    mid_ts = F.lit(mid.isoformat(sep=" ")).cast("timestamp_ntz")
    dated = raw.where(try_parse_receipt_timestamp("invoice_date") < mid_ts)
    earlier = historic_clv_table(clean_sales(dated))
    later = historic_clv_table(sales)
    moves = seg.segment_migration(earlier, later, label="class")
    return moves.select(
        F.col("from_segment").alias("from_class"), F.col("to_segment").alias("to_class"),
        "customers", "share_of_from", "kept",
    )


def resume_segmentation(spark: SparkSession, snapshot_folder: str, out_folder: str, k: int = 4) -> DataFrame:
    """Continue segmentation from a stored RFM snapshot, without the raw lines.

    A missing or incomplete snapshot raises rather than segmenting fewer customers.
    """
    rfm = read_snapshot(spark, snapshot_folder, RFM_SCHEMA)
    return segment_from_rfm(rfm, out_folder, k=k)


def resume_segmentation_from_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_folder(spark, "segmentation-resume")
    rfm = rfm_table(clean_retail(read_retail_lines(spark, tables_dir)))
    write_snapshot(rfm.select(*RFM_SCHEMA.fieldNames()), f"{work}/rfm")
    return resume_segmentation(spark, f"{work}/rfm", work)


def upsert_rfm_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store RFM state for the lines before a cut, merge the rest twice, return the result.

    The cut is the middle of the arrival times; merging the same batch a second time
    changes nothing, and the result equals the RFM table over all lines.
    """
    lines = read_retail_lines(spark, tables_dir)
    bounds = lines.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    folder = new_work_folder(spark, "rfm-state")
    rfm_state.upsert_batch(spark, folder, lines.where(F.col("ingested_at") < F.lit(cut)))
    batch = lines.where(F.col("ingested_at") >= F.lit(cut))
    rfm_state.upsert_batch(spark, folder, batch)
    rfm_state.upsert_batch(spark, folder, batch)
    return rfm_state.stored_rfm(spark, folder)


# ------------------------------------------------------------------ value reports


def historic_value_report(raw_receipts: DataFrame, out_folder: str) -> DataFrame:
    """Profile the raw table, then write the historic value table, class summary and top five."""
    write_snapshot(profiling.profile_table(raw_receipts), f"{out_folder}/profile")
    historic = historic_clv_table(clean_sales(raw_receipts))
    write_snapshot(historic, f"{out_folder}/historic_clv")
    stored = read_snapshot(raw_receipts.sparkSession, f"{out_folder}/historic_clv", historic.schema)
    write_snapshot(value.class_summary(stored), f"{out_folder}/class_summary")
    top = value.top_by(stored, "customer_lifetime_value", 5)
    write_snapshot(top.select("position", "customer_id", "total_income", "customer_lifetime_value", "class"),
                   f"{out_folder}/top_historic_clv")
    return stored


def historic_value_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return historic_value_report(read_receipt_lines(spark, tables_dir), new_work_folder(spark, "historic-value"))


def lifetime_value_report(raw_receipts: DataFrame, out_folder: str) -> DataFrame:
    """Historic value report, both model fits and the predicted value per repeat customer."""
    spark = raw_receipts.sparkSession
    write_snapshot(profiling.profile_table(raw_receipts), f"{out_folder}/profile")
    summary, ref = summary_and_reference(clean_sales(raw_receipts), 2, invoice_col="invoice_id")
    historic = historic_clv_of(value.totals_of(summary))
    write_snapshot(historic, f"{out_folder}/historic_clv")
    write_snapshot(value.class_summary(historic), f"{out_folder}/class_summary")
    history = pm.history_of(summary, ref)
    bg = pm.fit_bgnbd(history, penalty=0.001)
    gg = pm.fit_gamma_gamma(history, penalty=0.01)
    write_snapshot(pm.bgnbd_fit_table(spark, bg), f"{out_folder}/fit_bgnbd")
    write_snapshot(pm.gamma_gamma_fit_table(spark, gg), f"{out_folder}/fit_gamma_gamma")
    scored = pm.score_customers(history, bg.params, gg.params)
    write_snapshot(scored, f"{out_folder}/predicted_clv")
    return read_snapshot(spark, f"{out_folder}/predicted_clv", scored.schema)


def lifetime_value_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime_value_report(read_receipt_lines(spark, tables_dir), new_work_folder(spark, "lifetime-value"))


def lifetime_value_all_customers(raw_receipts: DataFrame, out_folder: str) -> DataFrame:
    """Both model fits and the predicted value of every customer, one-time buyers included.

    The purchase model counts repeat purchases, as its authors do, so it has something to
    say about a single purchase as well.
    """
    spark = raw_receipts.sparkSession
    summary, ref = summary_and_reference(clean_sales(raw_receipts), 2, invoice_col="invoice_id")
    history = cut_lineage(
        pm.history_of(summary, ref, min_invoices=1).withColumn("repeat_purchases", F.col("frequency") - 1)
    )
    bg = pm.fit_bgnbd(history.withColumn("frequency", F.col("repeat_purchases")))
    gg = pm.fit_gamma_gamma(history, least_q=1.0)
    write_snapshot(pm.bgnbd_fit_table(spark, bg), f"{out_folder}/fit_bgnbd")
    write_snapshot(pm.gamma_gamma_fit_table(spark, gg), f"{out_folder}/fit_gamma_gamma")
    scored = pm.score_all_customers(history, bg.params, gg.params)
    write_snapshot(scored, f"{out_folder}/predicted_clv")
    return read_snapshot(spark, f"{out_folder}/predicted_clv", scored.schema)


def lifetime_value_all_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime_value_all_customers(read_receipt_lines(spark, tables_dir), new_work_folder(spark, "all-customers-value"))


def purchase_forecast_backtest(sales: DataFrame, out_folder: str, weeks: int = 12) -> DataFrame:
    """Expected against actual purchases of the last ``weeks``, by earlier purchase count.

    The purchase model is fitted on what was known before those weeks; its parameters and
    convergence are written to ``out_folder``.
    """
    latest = sales.agg(F.max("invoice_ts")).first()[0]
    if latest is None:
        raise ValueError("no valid receipt lines to forecast from")
    # Local wall-clock time, passed as text so no time zone shifts it.
    cut = F.lit((latest - timedelta(weeks=weeks)).isoformat(sep=" ")).cast("timestamp_ntz")
    history = cut_lineage(pm.history_until(sales, cut))
    fit = pm.fit_bgnbd(history)
    write_snapshot(pm.bgnbd_fit_table(sales.sparkSession, fit), f"{out_folder}/fit_bgnbd")
    x = F.col("frequency").cast("double")
    expected = pm.expected_purchases_expr(weeks, x, F.col("active_weeks"), F.col("tenure_weeks"), **fit.params)
    return history.groupBy("frequency").agg(
        F.count("*").alias("customers"),
        F.sum(expected).alias("expected_purchases"),
        F.sum("actual_purchases").alias("actual_purchases"),
    )


def purchase_forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = clean_sales(read_receipt_lines(spark, tables_dir))
    return purchase_forecast_backtest(sales, new_work_folder(spark, "forecast-backtest"))


# ------------------------------------------------------------------ rules


def mine_rules_job(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    """Raw retail lines to strong rules; writes the readable report and returns the rules."""
    rules = mine_rules(clean_retail(read_retail_lines(spark, tables_dir)), algorithm)
    folder = new_work_folder(spark, f"rules-{algorithm}")
    write_snapshot(rules.select(*RULES_SCHEMA.fieldNames()), f"{folder}/rules")
    stored = read_snapshot(spark, f"{folder}/rules", RULES_SCHEMA)
    write_rule_report(stored, f"{folder}/report")
    return stored


def mine_rules_fpgrowth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mine_rules_job(spark, tables_dir, "fpgrowth")


def mine_rules_apriori_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mine_rules_job(spark, tables_dir, "apriori")


# ------------------------------------------------------------------ ingestion


def ingest_retail_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed retail lines written with their quarantine in one pass; returns the typed table."""
    folder = new_work_folder(spark, "retail-ingest")
    schema = ingest.write_ingested(ingest.validate_retail_lines(read_retail_lines(spark, tables_dir)), folder)
    return ingest.read_ingested(spark, folder, ingest.ACCEPTED, ingest.RETAIL_TYPED_COLUMNS, schema)


def ingest_receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed receipt lines written with their quarantine in one pass; returns the typed table."""
    folder = new_work_folder(spark, "receipt-ingest")
    schema = ingest.write_ingested(ingest.validate_receipt_lines(read_receipt_lines(spark, tables_dir)), folder)
    return ingest.read_ingested(spark, folder, ingest.ACCEPTED, ingest.RECEIPT_TYPED_COLUMNS, schema)


def read_retail_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the retail lines as headed Latin-1 CSV files, as tills export them, and load those."""
    folder = new_work_folder(spark, "retail-csv")
    csv_files.write_csv(read_retail_lines(spark, tables_dir), folder, csv_files.RETAIL_HEADERS, "ISO-8859-1")
    return csv_files.read_retail_csv(spark, folder)


def read_sales_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the receipt lines as headed CSV files with decimal commas, and load those."""
    folder = new_work_folder(spark, "sales-csv")
    csv_files.write_csv(read_receipt_lines(spark, tables_dir), folder, csv_files.SALES_HEADERS, "UTF-8")
    return csv_files.read_sales_csv(spark, folder)


def segment_basket_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each customer segment shops: products and value per invoice."""
    lines = cut_lineage(clean_retail(read_retail_lines(spark, tables_dir)))
    segments, _ = seg.segment_customers(rfm_table(lines))
    return seg.basket_profile(segments, lines)
