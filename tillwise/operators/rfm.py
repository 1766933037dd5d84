"""Recency, frequency and monetary value (RFM) per customer.

All per-customer measures come from one two-level aggregation: lines are first
combined per (customer, invoice), which spreads even the largest account over many
tasks and makes the distinct invoice count a plain count, then per customer. Both
levels combine map-side before their shuffle, so a customer holding a large share
of all lines costs one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_retail_timestamp
from tillwise.functions.timing import elapsed_days, line_total
from tillwise.operators.quantiles import exact_quantiles
from tillwise.session import cut_lineage

RFM_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary"]


def days_after(ts: Column, days: int) -> Column:
    """``ts`` plus an exact number of 24-hour days; the time of day is kept."""
    return ts + F.make_dt_interval(days=F.lit(days))


def reference_instant(lines: DataFrame, offset_days: int, ts_col: str = "invoice_ts") -> Column:
    """Latest time in ``lines`` plus ``offset_days``, as a scalar subquery column."""
    return lines.agg(days_after(F.max(ts_col), offset_days)).scalar()


def invoice_totals(lines: DataFrame, invoice_col: str = "invoice_no") -> DataFrame:
    """First level: one row per (customer, invoice) with its time span, units and value."""
    return lines.groupBy("customer_id", F.col(invoice_col).alias("invoice")).agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_total()).alias("value"),
    )


def untyped_invoice_totals(valid: DataFrame) -> DataFrame:
    """:func:`invoice_totals` of valid retail lines whose time is still text.

    The lines of an invoice share a few times at most. Adding them up by the text first reads
    a time once per invoice, where reading it on every line takes longer than all the rest.
    """
    same_time = valid.groupBy("customer_id", "invoice_no", "invoice_date").agg(
        F.sum("quantity").alias("quantity"), F.sum(line_total()).alias("value")
    )
    typed = same_time.withColumn("invoice_ts", parse_retail_timestamp("invoice_date"))
    return typed.groupBy("customer_id", F.col("invoice_no").alias("invoice")).agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
    )


def customer_summary(lines: DataFrame, invoice_col: str = "invoice_no") -> DataFrame:
    """Per customer: first and last purchase, distinct invoices, units and value."""
    return summary_of_invoices(invoice_totals(lines, invoice_col))


def summary_of_invoices(invoices: DataFrame) -> DataFrame:
    """Second level: :func:`customer_summary` from the totals of the invoices."""
    return invoices.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_purchase_ts"),
        F.max("last_ts").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("value").alias("monetary"),
    )


def summary_and_reference(
    clean: DataFrame, offset_days: int, invoice_col: str = "invoice_no"
) -> tuple[DataFrame, Column]:
    """The per-customer summary, checkpointed, and the reference instant taken from it.

    Every cleaned line has a customer, so the latest line is the latest of the
    customers' last purchases. Reading that from the checkpointed summary scans the
    lines once; a subquery over the lines would scan them a second time.
    """
    return _with_reference(customer_summary(clean, invoice_col), offset_days)


def _with_reference(summary: DataFrame, offset_days: int) -> tuple[DataFrame, Column]:
    summary = cut_lineage(summary)
    return summary, summary.agg(days_after(F.max("last_purchase_ts"), offset_days)).scalar()


def customer_recency(clean: DataFrame, offset_days: int = 1) -> DataFrame:
    """Whole days from each customer's latest purchase to the reference instant."""
    ref = reference_instant(clean, offset_days)
    last = clean.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_purchase_ts"))
    return last.select(
        "customer_id", "last_purchase_ts", elapsed_days("last_purchase_ts", ref).alias("recency_days")
    )


def customer_frequency(clean: DataFrame) -> DataFrame:
    """Distinct invoices per customer, compared exactly as text."""
    return (
        clean.select("customer_id", "invoice_no")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def customer_monetary(clean: DataFrame) -> DataFrame:
    """Sum of quantity times unit price per customer, every row counted."""
    return clean.groupBy("customer_id").agg(F.sum(line_total()).alias("monetary"))


def rfm_table(clean: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row per customer: recency in days, frequency in invoices, monetary value.

    The reference instant is the latest purchase of any customer plus one day.
    """
    return _rfm_of(customer_summary(clean), offset_days)


def rfm_from_untyped(valid: DataFrame, offset_days: int = 1) -> DataFrame:
    """:func:`rfm_table` from valid retail lines whose time is still text."""
    return _rfm_of(summary_of_invoices(untyped_invoice_totals(valid)), offset_days)


def _rfm_of(summary: DataFrame, offset_days: int) -> DataFrame:
    summary, ref = _with_reference(summary, offset_days)
    return summary.select(
        "customer_id",
        elapsed_days("last_purchase_ts", ref).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_active_span(clean: DataFrame) -> DataFrame:
    """Whole 24-hour days and weeks between each customer's first and last purchase."""
    span = clean.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_purchase_ts"), F.max("invoice_ts").alias("last_purchase_ts")
    )
    days = elapsed_days("first_purchase_ts", "last_purchase_ts")
    return span.select(
        "customer_id",
        "first_purchase_ts",
        "last_purchase_ts",
        days.alias("span_days"),
        (days / F.lit(7.0)).alias("span_weeks"),
    )


def log_features(rfm: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary value per customer."""
    return rfm.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p("monetary").alias("log_monetary"),
    )


LOG_COLUMNS = ["log_recency", "log_frequency", "log_monetary"]
Z_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]


def standardize(df: DataFrame, cols: list[str], out_cols: list[str]) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column becomes 0.

    Means and deviations come from one global aggregate and reach the executors as
    literals.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    zs = []
    for i, (c, out) in enumerate(zip(cols, out_cols)):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if sd is None or sd == 0.0:
            zs.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(out))
        else:
            zs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(out))
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *zs)


def standardize_features(logged: DataFrame) -> DataFrame:
    """Z-scores of the three logged RFM features."""
    return standardize(logged, LOG_COLUMNS, Z_COLUMNS)


SCORE_PROBS = [0.2, 0.4, 0.6, 0.8]


def _quintile_score(value: Column, edges: list[float | None]) -> Column:
    """1 plus the number of quintile edges strictly below ``value`` (right-closed bins)."""
    if edges[0] is None:
        return F.lit(None).cast("int")
    score = F.lit(1)
    for edge in edges:
        score = score + (value > F.lit(edge)).cast("int")
    return F.when(value.isNotNull(), score)


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Classic 1-to-5 recency, frequency and monetary scores with the combined RFM code.

    Each measure is cut at its exact, linearly interpolated quintiles into
    right-closed bins, so tied customers share a score. Frequency and monetary score
    5 in the top bin; recency is reversed, so the most recent buyers score 5. The
    quintiles come from one bounded quantile search over the per-customer table and
    reach the executors as literals.
    """
    edges = exact_quantiles(rfm, ["recency_days", "frequency", "monetary"], SCORE_PROBS)
    r = F.lit(6) - _quintile_score(F.col("recency_days"), edges["recency_days"])
    f = _quintile_score(F.col("frequency"), edges["frequency"])
    m = _quintile_score(F.col("monetary"), edges["monetary"])
    scored = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
    )
    return scored.withColumn(
        "rfm_code", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    )


SECONDS_PER_DAY = 86_400.0


def purchase_intervals(clean: DataFrame, offset_days: int = 1) -> DataFrame:
    """Per repeat customer: mean and last gap between invoices, and how overdue they are.

    An invoice's time is its earliest line. The mean gap telescopes to the span from
    first to last invoice over (invoices - 1), so no per-customer ordering is needed;
    the last gap joins each invoice to its customer's latest time and takes the
    latest earlier one (zero when two invoices share the latest time). Days since
    the last invoice run to the reference instant (latest line plus
    ``offset_days``), and the overdue ratio divides them by the mean gap. The
    invoice table is checkpointed once and every step reads it, not the lines; no
    window or single task holds a whole customer.
    """
    invoices = cut_lineage(
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no").agg(F.min("invoice_ts").alias("t"))
    )
    ref = invoices.agg(days_after(F.max("t"), offset_days)).scalar()
    per = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.min("t").alias("first_invoice_ts"), F.max("t").alias("last_invoice_ts")
    ).where(F.col("invoices") >= 2)
    before_last = invoices.join(per.select("customer_id", "last_invoice_ts"), "customer_id").groupBy(
        "customer_id"
    ).agg(
        F.max(F.when(F.col("t") < F.col("last_invoice_ts"), F.col("t"))).alias("previous_ts"),
        F.count_if(F.col("t") == F.col("last_invoice_ts")).alias("at_last"),
    )

    def days(start: Column, end: Column) -> Column:
        return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(SECONDS_PER_DAY)

    mean_gap = days(F.col("first_invoice_ts"), F.col("last_invoice_ts")) / (F.col("invoices") - F.lit(1))
    last_gap = F.when(F.col("at_last") >= 2, F.lit(0.0)).otherwise(
        days(F.col("previous_ts"), F.col("last_invoice_ts"))
    )
    since = days(F.col("last_invoice_ts"), ref)
    return per.join(before_last, "customer_id").select(
        "customer_id",
        F.col("invoices").cast("bigint").alias("invoices"),
        "first_invoice_ts",
        "last_invoice_ts",
        mean_gap.alias("mean_gap_days"),
        last_gap.alias("last_gap_days"),
        since.alias("days_since_last"),
        F.when(mean_gap > 0, since / mean_gap).alias("overdue_ratio"),
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Per country of the lines: customers, invoices, lines, units, revenue and order value.

    One grouped aggregate; the distinct counts are planned by Spark as partial
    aggregates on (country, value), so a country holding most of the lines still
    combines map-side.
    """
    agg = clean.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_total()).alias("revenue"),
    )
    return agg.select(
        "country",
        F.col("customers").cast("bigint"),
        F.col("invoices").cast("bigint"),
        F.col("lines").cast("bigint"),
        "units",
        "revenue",
        F.try_divide(F.col("revenue"), F.col("invoices").cast("double")).alias("average_order_value"),
    )
