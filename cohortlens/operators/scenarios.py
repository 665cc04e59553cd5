"""What-if payback: acquisition-cost shocks and retention shifts applied to the payback curve.

Scenarios are joined to the aggregated curve, never to customers: the work is
segments x tenures x scenarios, bounded by the months in the data and the
size of the scenario table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.draws import uniform
from cohortlens.operators.payback import crossing


def draw_scenarios(
    spark,
    n: int = defaults.SCENARIO_COUNT,
    seed: int = defaults.SCENARIO_SEED,
    cac_shock: float = defaults.CAC_SHOCK,
    retention_shift: float = defaults.RETENTION_SHIFT_POINTS,
) -> DataFrame:
    """``n`` scenarios: CAC shock uniform on [-cac_shock, cac_shock] (a fraction) and
    retention shift uniform on [-retention_shift, retention_shift] (points), independent,
    shared by all segments, repeatable for a seed."""
    if not 1 <= int(n):
        raise ValueError("at least one scenario is needed")
    ids = spark.range(1, int(n) + 1).withColumnRenamed("id", "scenario_id")
    sid = F.col("scenario_id")
    return ids.select(
        "scenario_id",
        (F.lit(-cac_shock) + F.lit(2.0 * cac_shock) * uniform(seed, "cac_shock", sid)).alias("cac_shock"),
        (F.lit(-retention_shift) + F.lit(2.0 * retention_shift) * uniform(seed, "retention_shift", sid)).alias(
            "retention_shift"
        ),
    )


def payback_scenarios(
    curve: DataFrame,
    arpa: DataFrame,
    scenarios: DataFrame,
    gross_margin: float = defaults.GROSS_MARGIN,
) -> DataFrame:
    """Payback month of each segment under each scenario.

    ``perturbed(t) = max(0, avg_cum_margin + retention_shift / 100 x t x arpa x gm)``;
    the month is the first covered t with ``perturbed(t) >= cac x (1 + cac_shock)``
    (a zero cost needs a positive margin); null if none or the CAC is null.
    Segments without curve rows or ARPA are left out.
    """
    seg_curve = curve.join(arpa, "segment").filter(F.col("arpa").isNotNull())
    # The curve side is segments x covered tenures, bounded by the months in the data.
    joined = scenarios.select("scenario_id", "cac_shock", "retention_shift").crossJoin(seg_curve)
    lift = F.col("retention_shift") / 100.0 * F.col("tenure_month") * F.col("arpa") * F.lit(float(gross_margin))
    perturbed = F.greatest(F.lit(0.0), F.col("avg_cum_margin") + lift)
    cost = F.col("cac") * (F.lit(1.0) + F.col("cac_shock"))
    hit = F.when(F.col("cac").isNotNull() & crossing(perturbed, cost), F.col("tenure_month"))
    return joined.groupBy("segment", "scenario_id").agg(F.min(hit).cast("int").alias("payback_month"))


def payback_sensitivity(
    runs: DataFrame,
    customers: DataFrame,
    fit_conf: DataFrame,
    segment_col: str = defaults.SEGMENT_COLUMN,
) -> DataFrame:
    """Per segment: share of scenarios paying back and the spread of the payback month.

    One row per non-null segment among the customers; a segment without
    scenario runs gets null share and percentiles. Percentiles interpolate
    linearly over the runs that paid back.
    """
    counts = (
        customers.withColumn("segment", F.col(segment_col).cast("string"))
        .filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    stats = runs.groupBy("segment").agg(
        F.bround(F.count("payback_month") / F.count(F.lit(1)), 3).alias("pct_sims_reached_payback"),
        F.percentile("payback_month", F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9))).alias("_q"),
    )
    return counts.join(stats, "segment", "left").join(
        fit_conf.select("segment", "fit_confidence"), "segment", "left"
    ).select(
        "segment",
        "n_customers",
        "pct_sims_reached_payback",
        F.col("_q")[0].alias("median_payback_month"),
        F.col("_q")[1].alias("p10_payback_month"),
        F.col("_q")[2].alias("p90_payback_month"),
        F.coalesce(F.col("fit_confidence"), F.lit("low_confidence")).alias("fit_confidence"),
    )


def payback_histogram(runs: DataFrame, width: int = 1) -> DataFrame:
    """Scenario counts per segment and payback-month bin; runs that never pay back are left out."""
    w = int(width)
    if w < 1:
        raise ValueError("bin width must be at least 1 month")
    return (
        runs.filter(F.col("payback_month").isNotNull())
        .groupBy("segment", (F.floor(F.col("payback_month") / w) * w).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n_runs"))
    )
