"""Analysis jobs over the CRM export and billing feed in a folder.

Each function takes ``(spark, data_dir)`` plus keyword parameters, reads the
raw tables it needs, and returns the result as a DataFrame. Functions that
take an ``output_dir`` also write the table they return, to a new folder of the
output root unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.operators import findings, movements, payback, retention, segments
from cohortlens.plans.inputs import canonical
from cohortlens.session import run_folder
from cohortlens.sources import billing as billing_source
from cohortlens.sources import quarantine, validation
from cohortlens.sources.accounts import account_rejects, load_customers
from cohortlens.sources.sinks import stored, stored_by_key
from cohortlens.sources.tables import read_delivered, read_table


def load_customers_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the customers and, as ``rejected_accounts``, the account rows left out; return the customers."""
    root = run_folder(spark, output_dir)
    accounts = read_table(spark, data_dir, "accounts")
    stored(account_rejects(accounts), root, "rejected_accounts")
    return stored(load_customers(accounts), root, "customers")


def load_revenue_events_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    billing = read_table(spark, data_dir, "billing_months")
    events = billing_source.load_revenue_events(billing, billing_source.merge_partitions(billing))
    return stored(events, run_folder(spark, output_dir), "events")


def validate_inputs_job(
    spark: SparkSession, data_dir: str, strict: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Write and return the violation report; in strict mode fail, after writing it, when it counts any."""
    report = validation.validate_inputs(
        read_delivered(spark, data_dir, "accounts"), read_delivered(spark, data_dir, "billing_months")
    )
    report = stored(report, run_folder(spark, output_dir), "validation")
    return validation.enforce(report) if strict else report


def quarantine_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    rejected = quarantine.quarantine_invalid_rows(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "billing_months")
    )
    return stored(rejected, run_folder(spark, output_dir), "quarantine")


def orphan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = canonical(spark, data_dir)
    return billing_source.orphan_and_presignup_events(data.events, data.customers)


def late_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_source.late_billing_rows(read_table(spark, data_dir, "billing_months"))


def customer_panel_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the panel in buckets of customers, so that jobs over it need no shuffle by customer."""
    return stored_by_key(canonical(spark, data_dir).panel, run_folder(spark, output_dir), "panel", "customer_id", "tenure_month")


def blended_panel_job(
    spark: SparkSession, data_dir: str, reactivation_window: int = defaults.REACTIVATION_WINDOW
) -> DataFrame:
    return canonical(spark, data_dir, "blended", reactivation_window).panel


def segment_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = load_customers(read_table(spark, data_dir, "accounts"))
    return segments.segment_catalog(customers, list(defaults.CUSTOMER_SEGMENT_COLUMNS))


def filter_segments_job(
    spark: SparkSession,
    data_dir: str,
    segment_col: str = defaults.SEGMENT_COLUMN,
    values: tuple[str, ...] = ("paid_search", "paid_social"),
) -> DataFrame:
    return segments.filter_segments(canonical(spark, data_dir).panel, segment_col, values)


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(canonical(spark, data_dir).panel)


def cohort_retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention_matrix(canonical(spark, data_dir).panel)


def cohort_revenue_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_revenue_matrix(canonical(spark, data_dir).panel)


def filtered_cohort_retention_job(
    spark: SparkSession,
    data_dir: str,
    segment_col: str = defaults.SEGMENT_COLUMN,
    values: tuple[str, ...] = ("paid_search", "paid_social"),
) -> DataFrame:
    selected = segments.filter_segments(canonical(spark, data_dir).panel, segment_col, values)
    return retention.cohort_retention(selected)


def pooled_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.pooled_retention(canonical(spark, data_dir).panel)


def pooled_retention_by_segment_job(
    spark: SparkSession, data_dir: str, segment_col: str = defaults.SEGMENT_COLUMN
) -> DataFrame:
    return retention.pooled_retention(canonical(spark, data_dir).panel, segment_col)


def revenue_retention_by_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.revenue_retention(canonical(spark, data_dir).panel, "cohort_month")


def revenue_retention_by_segment_job(
    spark: SparkSession, data_dir: str, segment_col: str = defaults.SEGMENT_COLUMN
) -> DataFrame:
    return retention.revenue_retention(canonical(spark, data_dir).panel, segment_col)


def revenue_retention_observed_base_job(
    spark: SparkSession, data_dir: str, segment_col: str = defaults.SEGMENT_COLUMN
) -> DataFrame:
    """Revenue retention per segment against the starting revenue of the customers observed at each tenure."""
    return retention.revenue_retention(canonical(spark, data_dir).panel, segment_col, observed_base=True)


def revenue_retention_pooled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.revenue_retention(canonical(spark, data_dir).panel, None)


def reactivation_window_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled retention under the blended model for every allowed reactivation window.

    The panel is built once with one per-customer window (the last tenure
    that transacted); each reactivation window is then a comparison, and
    the six curves come out of one aggregation.
    """
    data = canonical(spark, data_dir)
    lo, hi = defaults.REACTIVATION_WINDOW_RANGE
    by_tenure = Window.partitionBy("customer_id").orderBy("tenure_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Active under window w when the last transacting month is less than w months back.
    last_tx = F.max(F.when(F.col("mrr") != 0, F.col("tenure_month"))).over(by_tenure)
    rows = data.panel.select("tenure_month", last_tx.alias("_last_tx"))
    windows = F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("window_months")
    long = rows.select("tenure_month", "_last_tx", windows).withColumn(
        "is_active", F.col("_last_tx").isNotNull() & (F.col("tenure_month") - F.col("_last_tx") < F.col("window_months"))
    )
    counts = long.groupBy("window_months", "tenure_month").agg(
        F.count(F.lit(1)).alias("n_observed"), F.count_if("is_active").alias("n_active")
    )
    start = F.max(F.when(F.col("tenure_month") == 0, F.col("n_observed"))).over(
        Window.partitionBy("window_months")
    )
    covered = counts.withColumn("coverage", F.col("n_observed") / start)
    return covered.filter(F.col("coverage") >= defaults.MIN_COVERAGE).select(
        F.col("window_months").cast("int").alias("window_months"),
        "tenure_month",
        (F.lit(100.0) * F.col("n_active") / F.col("n_observed")).alias("retention_pct"),
        "coverage",
        "n_observed",
        "n_active",
    )


def cumulative_margin_curve_job(
    spark: SparkSession,
    data_dir: str,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
) -> DataFrame:
    defaults.check_range("gross margin", gross_margin, defaults.GROSS_MARGIN_RANGE)
    return payback.cumulative_margin_curve(canonical(spark, data_dir).panel, gross_margin, segment_col)


def payback_curve_job(
    spark: SparkSession,
    data_dir: str,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
) -> DataFrame:
    defaults.check_range("gross margin", gross_margin, defaults.GROSS_MARGIN_RANGE)
    data = canonical(spark, data_dir)
    return payback.payback_curve(data.panel, data.customers, gross_margin, segment_col)


def payback_summary_job(
    spark: SparkSession,
    data_dir: str,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
) -> DataFrame:
    defaults.check_range("gross margin", gross_margin, defaults.GROSS_MARGIN_RANGE)
    data = canonical(spark, data_dir)
    return payback.payback_summary(data.panel, data.customers, gross_margin, segment_col)


def payback_summary_by_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month at which each initial plan earns back its acquisition cost."""
    return payback_summary_job(spark, data_dir, segment_col="initial_plan")


def payback_bridge_job(spark: SparkSession, data_dir: str, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    data = canonical(spark, data_dir)
    return payback.payback_bridge(payback.payback_curve(data.panel, data.customers, segment_col=segment_col))


def payback_by_every_segment_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payback summary for every segment column, from one pass over the panel.

    The running revenue is computed once; each panel row is then unpivoted
    into one (column, value) pair per segment column, and all curves come
    out of one aggregation, so the panel and its per-customer window are not
    rebuilt per column.
    """
    data = canonical(spark, data_dir)
    cols = list(defaults.CUSTOMER_SEGMENT_COLUMNS)

    def pairs(frame: DataFrame, *carry: str) -> DataFrame:
        packed = F.array(*[F.struct(F.lit(c).alias("segment_column"), F.col(c).cast("string").alias("segment"))
                           for c in cols])
        return frame.select(*carry, F.inline(packed)).filter(F.col("segment").isNotNull())

    running = pairs(payback.with_cumulative_revenue(data.panel), "tenure_month", "cum_mrr")
    sums = running.groupBy("segment_column", "segment", "tenure_month").agg(
        F.count(F.lit(1)).alias("n_observed"), F.sum("cum_mrr").alias("_sum_cum")
    )
    start = F.max(F.when(F.col("tenure_month") == 0, F.col("n_observed"))).over(
        Window.partitionBy("segment_column", "segment")
    )
    margin = F.lit(defaults.GROSS_MARGIN) * (F.col("_sum_cum").cast("double") / F.col("n_observed"))
    curve = (
        sums.withColumn("coverage", F.col("n_observed") / start)
        .filter(F.col("coverage") >= defaults.MIN_COVERAGE)
        .select("segment_column", "segment", "tenure_month", margin.alias("avg_cum_margin"))
    )
    cac = pairs(data.customers, "cac").groupBy("segment_column", "segment").agg(F.avg("cac").alias("cac"))
    reached = curve.join(cac, ["segment_column", "segment"]).groupBy("segment_column", "segment").agg(
        F.min(F.when(payback.crossing(F.col("avg_cum_margin"), F.col("cac")), F.col("tenure_month"))).alias("_first"),
        F.max("tenure_month").alias("_last"),
    )
    return cac.join(reached, ["segment_column", "segment"], "left").select(
        "segment_column",
        F.col("segment").alias("segment_value"),
        F.bround("cac", 2).alias("avg_cac"),
        F.when(F.col("cac").isNotNull(), F.col("_first")).cast("int").alias("payback_month"),
        F.coalesce(F.col("_last"), F.lit(0)).cast("int").alias("max_observed_tenure"),
    )


def payback_margin_sweep_job(
    spark: SparkSession, data_dir: str, segment_col: str = defaults.SEGMENT_COLUMN
) -> DataFrame:
    """Payback month per segment for gross margins 0.50, 0.55, ..., 0.95.

    Margin scales the average cumulative revenue, so the curve is aggregated
    once and each margin is a column expression over it.
    """
    data = canonical(spark, data_dir)
    base = payback.cumulative_margin_curve(data.panel, 1.0, segment_col)
    cac = payback.segment_cac(data.customers, segment_col)
    curve = base.join(cac, "segment", "left")
    margins = [round(0.50 + 0.05 * i, 2) for i in range(10)]
    swept = curve.withColumn("gross_margin", F.explode(F.array(*[F.lit(m) for m in margins])))
    swept = swept.withColumn("avg_cum_margin", F.col("gross_margin") * F.col("avg_cum_margin"))
    reached = swept.groupBy("gross_margin", "segment").agg(
        F.min(F.when(payback.crossing(F.col("avg_cum_margin"), F.col("cac")), F.col("tenure_month"))).alias("_first"),
        F.max("tenure_month").alias("_last"),
    )
    grid = cac.withColumn("gross_margin", F.explode(F.array(*[F.lit(m) for m in margins])))
    return grid.join(reached, ["gross_margin", "segment"], "left").select(
        "gross_margin",
        "segment",
        F.bround("cac", 2).alias("avg_cac"),
        F.when(F.col("cac").isNotNull(), F.col("_first")).cast("int").alias("payback_month"),
        F.coalesce(F.col("_last"), F.lit(0)).cast("int").alias("max_observed_tenure"),
    )


def mrr_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in recurring revenue, by cause."""
    return movements.mrr_movements(canonical(spark, data_dir).panel)


def revenue_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each billed month's reported revenue changed after its close."""
    return billing_source.revenue_revisions(read_table(spark, data_dir, "billing_months"))


def portfolio_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = canonical(spark, data_dir)
    return findings.portfolio_kpis(data.customers, data.panel)
