"""Expected lifetime, confidence flags, lifetime value and LTV:CAC per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions import survival as S
from cohortlens.functions.columns import safe_ratio
from cohortlens.operators.segments import with_segment


def fit_confidence(durations: DataFrame, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Flag segments with fewer than 30 customers or more than 70 % censored as ``low_confidence``."""
    rows = with_segment(durations, segment_col)
    agg = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(~F.col("event_observed")).alias("_censored"),
    )
    censored = F.col("_censored") / F.col("n_customers")
    low = (F.col("n_customers") < defaults.MIN_FIT_CUSTOMERS) | (censored > defaults.MAX_CENSORED_SHARE)
    return agg.select(
        "segment",
        "n_customers",
        censored.alias("censored_share"),
        F.when(low, F.lit("low_confidence")).otherwise(F.lit("ok")).alias("fit_confidence"),
    )


def max_tenure(panel: DataFrame, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Largest panel tenure per segment, not limited by coverage."""
    return with_segment(panel, segment_col).groupBy("segment").agg(F.max("tenure_month").alias("max_tenure"))


def expected_lifetime(best: DataFrame, tenure: DataFrame) -> DataFrame:
    """Sum of the winning survival curve over t = 0..H, H = min(240, 3 x max(max_tenure, 1)).

    ``best`` holds (segment, survival_model, p1, p2); ``tenure`` holds
    (segment, max_tenure). Also returns the horizon and S(H).
    """
    h = S.horizon(F.col("max_tenure"), defaults.HORIZON_MULTIPLE, defaults.HORIZON_CAP)
    rows = best.join(tenure, "segment").select(
        "segment", "survival_model", "p1", "p2", h.alias("horizon_months"),
        F.explode(F.sequence(F.lit(0), h)).alias("t"),
    )
    s = S.survival(F.col("survival_model"), F.col("p1"), F.col("p2"), F.col("t"))
    return rows.withColumn("_s", s).groupBy("segment", "survival_model", "horizon_months").agg(
        F.sum("_s").alias("expected_active_months"),
        F.max_by("_s", "t").alias("survival_at_horizon"),
    )


def extrapolation_confidence(lifetime: DataFrame) -> DataFrame:
    """Flag segments whose curve is still above 5 % at the horizon as ``low_confidence``."""
    low = F.col("survival_at_horizon") > defaults.MAX_RESIDUAL_SURVIVAL
    return lifetime.select(
        "segment",
        "survival_at_horizon",
        F.when(low, F.lit("low_confidence")).otherwise(F.lit("ok")).alias("extrapolation_confidence"),
    )


def arpa(panel: DataFrame, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Mean amount over the segment's active panel months (dormant zero months count under blended)."""
    rows = with_segment(panel, segment_col).filter(F.col("is_active"))
    return rows.groupBy("segment").agg(F.avg(F.col("mrr").cast("decimal(20,6)")).cast("double").alias("arpa"))


def segment_ltv(
    customers: DataFrame,
    panel: DataFrame,
    lifetime: DataFrame,
    fit_conf: DataFrame,
    gross_margin: float = defaults.GROSS_MARGIN,
    segment_col: str = defaults.SEGMENT_COLUMN,
) -> DataFrame:
    """Bounded lifetime value: expected active months x ARPA x gross margin.

    One row per non-null segment among the customers. Values come from
    unrounded inputs and are rounded half to even to cents at the end. A
    segment without panel rows is ``low_confidence`` with nulls elsewhere.
    """
    segs = with_segment(customers, segment_col).select("segment").distinct()
    ext = extrapolation_confidence(lifetime).select("segment", "extrapolation_confidence")
    joined = (
        segs.join(lifetime, "segment", "left")
        .join(arpa(panel, segment_col), "segment", "left")
        .join(fit_conf.select("segment", "fit_confidence"), "segment", "left")
        .join(ext, "segment", "left")
    )
    ltv = F.col("expected_active_months") * F.col("arpa") * F.lit(float(gross_margin))
    return joined.select(
        "segment",
        F.bround("expected_active_months", 2).alias("expected_active_months"),
        F.col("horizon_months").cast("int").alias("extrapolation_horizon_months"),
        F.bround("arpa", 2).alias("arpa"),
        F.bround(ltv, 2).alias("ltv"),
        "survival_model",
        F.coalesce(F.col("fit_confidence"), F.lit("low_confidence")).alias("fit_confidence"),
        "extrapolation_confidence",
    )


def ltv_to_cac(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """Adds the segment's unrounded mean CAC and ``ltv / avg_cac`` (null when the CAC is 0 or null)."""
    return ltv.join(cac.select("segment", F.col("cac").alias("avg_cac")), "segment").withColumn(
        "ltv_to_cac", safe_ratio(F.col("ltv"), F.col("avg_cac"))
    )
