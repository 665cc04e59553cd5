"""Findings over the per-segment results: KPIs, ranking and comparisons.

All inputs here are per-segment tables, so the global orderings below run
over at most one row per segment value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults


def portfolio_kpis(customers: DataFrame, panel: DataFrame) -> DataFrame:
    """Customers, signup cohorts (later ones included), mean CAC and the month the data runs through."""
    through = panel.select(F.max("month")).scalar()
    return customers.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("cohort_month").alias("n_cohorts"),
        F.avg("cac").alias("avg_cac"),
    ).withColumn("data_through", through)


def segment_ranking(
    summary: DataFrame, interval: DataFrame | None = None, fit_conf: DataFrame | None = None
) -> DataFrame:
    """Rank segments by payback month, never-paying last, ties by segment name.

    Bootstrap interval columns are attached by a left match (null when
    absent or when no interval is given); fit confidence defaults to ``ok``.
    """
    order = Window.orderBy(F.col("payback_month").asc_nulls_last(), F.col("segment"))
    ranked = summary.withColumn("rank", F.row_number().over(order).cast("int"))
    if interval is not None:
        ranked = ranked.join(
            interval.select("segment", "payback_ci_lo", "payback_ci_hi", "pct_bootstrap_reached_payback"),
            "segment",
            "left",
        )
    else:
        ranked = ranked.withColumns(
            {c: F.lit(None).cast("double") for c in ("payback_ci_lo", "payback_ci_hi", "pct_bootstrap_reached_payback")}
        )
    if fit_conf is not None:
        ranked = ranked.join(fit_conf.select("segment", "fit_confidence"), "segment", "left")
    else:
        ranked = ranked.withColumn("fit_confidence", F.lit(None).cast("string"))
    return ranked.select(
        "rank",
        "segment",
        "avg_cac",
        "payback_month",
        "payback_ci_lo",
        "payback_ci_hi",
        "pct_bootstrap_reached_payback",
        F.coalesce(F.col("fit_confidence"), F.lit("ok")).alias("fit_confidence"),
    )


def top_two_comparison(ranking: DataFrame) -> DataFrame:
    """Whether the bootstrap intervals of ranks 1 and 2 overlap (touching counts as overlap).

    No row unless both have a payback month and both interval ends.
    """
    one = ranking.filter(F.col("rank") == 1).select(
        F.lit(1).alias("_k"), F.col("segment").alias("leader"), F.col("payback_month").alias("leader_payback_month"),
        F.col("payback_ci_lo").alias("_lo1"), F.col("payback_ci_hi").alias("_hi1"),
    )
    two = ranking.filter(F.col("rank") == 2).select(
        F.lit(1).alias("_k"), F.col("segment").alias("runner_up"),
        F.col("payback_month").alias("runner_up_payback_month"),
        F.col("payback_ci_lo").alias("_lo2"), F.col("payback_ci_hi").alias("_hi2"),
    )
    both = one.join(two, "_k").filter(
        F.col("leader_payback_month").isNotNull() & F.col("runner_up_payback_month").isNotNull()
        & F.col("_lo1").isNotNull() & F.col("_hi1").isNotNull() & F.col("_lo2").isNotNull() & F.col("_hi2").isNotNull()
    )
    apart = (F.col("_hi1") < F.col("_lo2")) | (F.col("_hi2") < F.col("_lo1"))
    return both.select(
        "leader", "runner_up", "leader_payback_month", "runner_up_payback_month", (~apart).alias("intervals_overlap")
    )


def lagging_segments(
    ranking: DataFrame,
    curve: DataFrame,
    summary: DataFrame,
    threshold: int = defaults.LAGGING_PAYBACK_MONTHS,
) -> DataFrame:
    """Bridge each slow or never-paying segment against the leader (rank 1, even if it never paid back).

    The effects are those of ``payback_bridge`` with the leader as the first segment,
    but with the rounded ``avg_cac`` of the summary as both CACs. The driver is
    ``CAC`` when the CAC effect outweighs the retention-and-margin effect. Each
    segment looks the leader's margins up in one map from tenure to margin.
    """
    margins = F.map_from_entries(F.collect_list(F.struct("tenure_month", "avg_cum_margin")))
    curves = curve.groupBy("segment").agg(F.max("tenure_month").alias("last"), margins.alias("margins"))
    curves = curves.join(summary.select("segment", F.col("avg_cac").alias("cac")), "segment").filter(F.col("cac") > 0)
    first = ranking.filter(F.col("rank") == 1).select("segment")
    leader = curves.join(first, "segment").select(F.struct("segment", "last", "margins", "cac")).scalar()
    lagging = ranking.filter(
        (F.col("rank") != 1) & (F.col("payback_month").isNull() | (F.col("payback_month") > threshold))
    ).select("segment", "payback_month")
    rows = curves.join(lagging, "segment").withColumn("leader", leader).filter(F.col("leader").isNotNull())
    rows = rows.withColumn("reference_month", F.least("last", "leader.last").cast("int"))
    own, theirs = (F.try_element_at(F.col(m), F.col("reference_month")) for m in ("margins", "leader.margins"))
    ratio, leader_cac = own / F.col("cac"), F.col("leader.cac")
    effects = rows.select(
        "segment",
        F.col("leader.segment").alias("leader"),
        "payback_month",
        "reference_month",
        (theirs / leader_cac - ratio).alias("total_gap"),
        (own / leader_cac - ratio).alias("cac_effect"),
        ((theirs - own) / leader_cac).alias("margin_effect"),
    ).filter(F.col("total_gap").isNotNull())
    driver = F.when(F.abs("cac_effect") > F.abs("margin_effect"), F.lit("CAC")).otherwise(F.lit("retention/margin"))
    return effects.withColumn("driver", driver)


def resilience_extremes(sensitivity: DataFrame) -> DataFrame:
    """Segments with the highest and lowest share of scenarios paying back (ties: lowest name).

    No row when fewer than two segments have a share or all shares are equal.
    """
    rated = sensitivity.filter(F.col("pct_sims_reached_payback").isNotNull())
    share = F.col("pct_sims_reached_payback")
    agg = rated.agg(
        F.count(F.lit(1)).alias("_k"),
        F.min_by(F.struct(F.col("segment"), share), F.struct(-share, F.col("segment"))).alias("_best"),
        F.min_by(F.struct(F.col("segment"), share), F.struct(share, F.col("segment"))).alias("_worst"),
        F.max(share).alias("_hi"),
        F.min(share).alias("_lo"),
    )
    return agg.filter((F.col("_k") >= 2) & (F.col("_hi") > F.col("_lo"))).select(
        F.col("_best.segment").alias("most_resilient"),
        F.col("_best.pct_sims_reached_payback").alias("resilient_share"),
        F.col("_worst.segment").alias("most_fragile"),
        F.col("_worst.pct_sims_reached_payback").alias("fragile_share"),
    )


def unreached_spotlight(summary: DataFrame, interval: DataFrame, resilience: DataFrame) -> DataFrame:
    """The never-paying segment most worth highlighting.

    Drops the most fragile segment when other candidates exist, then prefers
    a non-zero bootstrap share, then the lower share, then the name.
    """
    share = F.col("pct_bootstrap_reached_payback")
    cands = summary.filter(F.col("payback_month").isNull()).select("segment").join(
        interval.select("segment", "pct_bootstrap_reached_payback"), "segment", "left"
    )
    fragile = resilience.select(F.col("most_fragile").alias("segment"), F.lit(True).alias("_fragile"))
    marked = cands.join(fragile, "segment", "left").withColumn("_fragile", F.coalesce("_fragile", F.lit(False)))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    kept = marked.withColumn("_n", n).filter(~(F.col("_fragile") & (F.col("_n") > 1)))
    order = Window.orderBy(
        F.coalesce(share == 0, F.lit(True)), share.asc_nulls_last(), F.col("segment")
    )
    return kept.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).select(
        "segment", "pct_bootstrap_reached_payback"
    )
