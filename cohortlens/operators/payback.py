"""CAC payback: cumulative gross margin per customer against acquisition cost.

Only per-customer running sums touch the panel; they run inside the panel's
customer partitioning, and everything after is a (segment, tenure)
aggregation whose shuffle carries one partial row per key and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.columns import money, safe_ratio
from cohortlens.operators.segments import with_segment

def _running():
    return Window.partitionBy("customer_id").orderBy("tenure_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_cumulative_revenue(panel: DataFrame) -> DataFrame:
    """Add ``cum_mrr``, the customer's exact running sum of ``mrr`` over tenures 0..t."""
    return panel.withColumn("cum_mrr", F.sum(money("mrr")).over(_running()))


def cumulative_margin_curve(
    panel: DataFrame,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
    min_coverage: float = defaults.MIN_COVERAGE,
) -> DataFrame:
    """Average cumulative gross margin per customer by segment and tenure.

    ``avg_cum_margin`` averages ``gm x`` the running revenue over the
    segment's customers observed at ``t`` (churned ones included);
    ``coverage`` is those customers over the segment's customers at tenure 0.
    Rows below ``min_coverage`` are dropped; null segments are left out.
    """
    rows = with_segment(with_cumulative_revenue(panel), segment_col)
    sums = rows.groupBy("segment", "tenure_month").agg(
        F.count(F.lit(1)).alias("n_observed"),
        F.sum("cum_mrr").alias("_sum_cum"),
    )
    start = F.max(F.when(F.col("tenure_month") == 0, F.col("n_observed"))).over(Window.partitionBy("segment"))
    curve = sums.withColumn("coverage", F.col("n_observed") / start)
    return curve.filter(F.col("coverage") >= min_coverage).select(
        "segment",
        "tenure_month",
        (F.lit(float(gross_margin)) * (F.col("_sum_cum").cast("double") / F.col("n_observed"))).alias(
            "avg_cum_margin"
        ),
        "n_observed",
        "coverage",
    )


def segment_cac(customers: DataFrame, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Mean CAC per non-null segment over all its customers, null CAC skipped, unrounded."""
    return with_segment(customers, segment_col).groupBy("segment").agg(F.avg("cac").alias("cac"))


def payback_curve(
    panel: DataFrame,
    customers: DataFrame,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
    min_coverage: float = defaults.MIN_COVERAGE,
) -> DataFrame:
    """Cumulative margin as a multiple of the segment's mean CAC, by tenure.

    CAC is averaged over the segment's customers, those without panel rows
    included. ``payback_ratio`` is null when that mean is 0 or null.
    """
    curve = cumulative_margin_curve(panel, gross_margin, segment_col, min_coverage)
    return curve.join(segment_cac(customers, segment_col), "segment", "left").select(
        "segment",
        "tenure_month",
        "avg_cum_margin",
        "n_observed",
        "coverage",
        "cac",
        safe_ratio(F.col("avg_cum_margin"), F.col("cac")).alias("payback_ratio"),
    )


def crossing(margin: Column, cost: Column) -> Column:
    """Whether cumulative margin has earned back the cost; a zero cost needs a positive margin."""
    return F.when(cost == 0, margin > 0).otherwise(margin >= cost)


def summarize_curve(curve: DataFrame, segments: DataFrame) -> DataFrame:
    """Payback month and last covered tenure of each segment in ``segments`` (segment, cac)."""
    reached = curve.groupBy("segment").agg(
        F.min(F.when(crossing(F.col("avg_cum_margin"), F.col("cac")), F.col("tenure_month"))).alias("_first"),
        F.max("tenure_month").alias("_last"),
    )
    return segments.join(reached, "segment", "left").select(
        "segment",
        F.bround("cac", 2).alias("avg_cac"),
        F.when(F.col("cac").isNotNull(), F.col("_first")).cast("int").alias("payback_month"),
        F.coalesce(F.col("_last"), F.lit(0)).cast("int").alias("max_observed_tenure"),
    )


def payback_summary(
    panel: DataFrame,
    customers: DataFrame,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
    min_coverage: float = defaults.MIN_COVERAGE,
) -> DataFrame:
    """First tenure month at which each segment's average cumulative margin earns back its mean CAC.

    One row per non-null segment among the customers. The curve may fall
    again later; only the first crossing counts. ``avg_cac`` is rounded half
    to even to cents; the crossing uses the unrounded mean. ``payback_month``
    is null when never reached or when the mean CAC is null.
    """
    curve = payback_curve(panel, customers, gross_margin, segment_col, min_coverage)
    return summarize_curve(curve, segment_cac(customers, segment_col))


def payback_bridge(curve: DataFrame, cac_column: str = "cac") -> DataFrame:
    """Split the payback-ratio gap between every ordered pair of segments.

    At ``reference_month``, the last tenure both curves reach, with margins
    ``m_a, m_b`` and CACs ``cac_a, cac_b``: ``cac_effect = m_b/cac_a -
    m_b/cac_b`` and ``margin_effect = (m_a - m_b)/cac_a``, summing to
    ``total_gap = ratio_a - ratio_b``. Segments without a positive CAC are
    skipped. The pairs are over segment values, not customers.
    """
    ends = (
        curve.groupBy("segment")
        .agg(F.max("tenure_month").alias("last_t"), F.first(cac_column).alias("c"))
        .filter(F.col("c") > 0)
    )
    a = ends.select(F.col("segment").alias("segment_a"), F.col("last_t").alias("last_a"), F.col("c").alias("cac_a"))
    b = ends.select(F.col("segment").alias("segment_b"), F.col("last_t").alias("last_b"), F.col("c").alias("cac_b"))
    pairs = a.join(b, F.col("segment_a") != F.col("segment_b")).withColumn(
        "reference_month", F.least("last_a", "last_b")
    )
    m = curve.select("segment", "tenure_month", "avg_cum_margin")
    ma = m.select(F.col("segment").alias("segment_a"), F.col("tenure_month").alias("reference_month"),
                  F.col("avg_cum_margin").alias("m_a"))
    mb = m.select(F.col("segment").alias("segment_b"), F.col("tenure_month").alias("reference_month"),
                  F.col("avg_cum_margin").alias("m_b"))
    joined = pairs.join(ma, ["segment_a", "reference_month"]).join(mb, ["segment_b", "reference_month"])
    ratio_a = F.col("m_a") / F.col("cac_a")
    ratio_b = F.col("m_b") / F.col("cac_b")
    return joined.select(
        "segment_a",
        "segment_b",
        F.col("reference_month").cast("int").alias("reference_month"),
        ratio_a.alias("ratio_a"),
        ratio_b.alias("ratio_b"),
        (F.col("m_b") / F.col("cac_a") - ratio_b).alias("cac_effect"),
        ((F.col("m_a") - F.col("m_b")) / F.col("cac_a")).alias("margin_effect"),
        (ratio_a - ratio_b).alias("total_gap"),
    )
