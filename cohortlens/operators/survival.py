"""Customer durations, life tables, Kaplan-Meier curves and parametric projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions import survival as S
from cohortlens.functions.columns import share


def customer_durations(panel: DataFrame, segment_col: str | None = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Each customer's retained duration and whether its churn was observed.

    Active in its last panel month: ``(last_t + 1, censored)``. Otherwise the
    first inactive tenure, observed. So a lapse, return and final activity
    is censored; a lapse, return and second lapse churns at the first lapse.
    The aggregation is by ``customer_id``, which the panel is already
    partitioned by, so it needs no shuffle.
    """
    keys = ["customer_id"] + ([segment_col] if segment_col else [])
    per_customer = panel.groupBy(*keys).agg(
        F.max("tenure_month").alias("_last"),
        F.max_by("is_active", "tenure_month").alias("_active_at_end"),
        F.min(F.when(~F.col("is_active"), F.col("tenure_month"))).alias("_first_lapse"),
    )
    return per_customer.select(
        *keys,
        F.when(F.col("_active_at_end"), F.col("_last") + 1).otherwise(F.col("_first_lapse")).cast("int").alias(
            "duration"
        ),
        (~F.col("_active_at_end")).alias("event_observed"),
    )


def life_table(durations: DataFrame, segment_col: str | None = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Churns and censorings per (segment, duration); without a segment, one pooled table.

    This is the compact input of every survival estimate: its size is
    bounded by segments x durations, whatever the number of customers.
    """
    if segment_col:
        rows = durations.withColumn("segment", F.col(segment_col).cast("string")).filter(
            F.col("segment").isNotNull()
        )
        keys = ["segment"]
    else:
        rows, keys = durations, []
    return rows.groupBy(*keys, "duration").agg(
        F.count_if(F.col("event_observed")).alias("n_events"),
        F.count_if(~F.col("event_observed")).alias("n_censored"),
    )


def kaplan_meier_from_life_table(life: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Kaplan-Meier curve per group from (duration, n_events, n_censored) rows.

    ``n_at_risk`` counts customers with duration >= t (a customer censored at
    t stays at risk at t); rows only at churn times; ``survival_prob`` is the
    running product of ``1 - n_events / n_at_risk``, exact zeros kept. The
    counts may be fractional weights (bootstrap replicates).
    """
    group = group or []
    part = Window.partitionBy(*group)
    at_risk = F.sum(F.col("n_events") + F.col("n_censored")).over(
        part.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_risk = life.withColumn("n_at_risk", at_risk).filter(F.col("n_events") > 0)
    factor = F.lit(1.0) - F.col("n_events").cast("double") / F.col("n_at_risk").cast("double")
    running = part.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_risk.select(
        *group,
        F.col("duration").cast("int").alias("t"),
        F.product(factor).over(running).alias("survival_prob"),
        "n_at_risk",
        "n_events",
    )


def kaplan_meier(durations: DataFrame, segment_col: str | None = None) -> DataFrame:
    """Kaplan-Meier survival of all customers, or per non-null segment value."""
    life = life_table(durations, segment_col)
    group = ["segment"] if segment_col else []
    return kaplan_meier_from_life_table(life, group)


def grid_step(max_duration):
    """Grid spacing: ``max(1, floor(D / 40))``."""
    return F.greatest(F.lit(1), F.floor(max_duration / 40).cast("int"))


def survival_grid(durations: DataFrame) -> DataFrame:
    """Evenly spaced tenure months 0, s, 2s, ... up to the largest duration D, s = max(1, D // 40)."""
    top = durations.agg(F.max("duration").alias("_d"))
    return top.select(F.explode(F.sequence(F.lit(0), F.col("_d"), grid_step(F.col("_d")))).alias("t"))


def step_lookup(curve: DataFrame, grid: DataFrame, group: list[str] | None = None) -> DataFrame:
    """As-of lookup of a step curve: the value at the latest curve t at or before each grid t, else 1.

    The grid and the curve are stacked and forward-filled with ``last(...,
    ignorenulls)`` over t, curve rows first on ties.
    """
    group = group or []
    points = curve.select(*group, "t", "survival_prob", F.lit(0).alias("_grid"))
    asks = grid.select(*group, "t", F.lit(None).cast("double").alias("survival_prob"), F.lit(1).alias("_grid"))
    order = Window.partitionBy(*group).orderBy("t", "_grid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = points.unionByName(asks).withColumn("_s", F.last("survival_prob", ignorenulls=True).over(order))
    return filled.filter(F.col("_grid") == 1).select(
        *group, F.col("t").cast("int").alias("t"), F.coalesce(F.col("_s"), F.lit(1.0)).alias("survival_prob")
    )


def survival_on_grid(km: DataFrame, durations: DataFrame) -> DataFrame:
    """The Kaplan-Meier step function read at the default grid."""
    return step_lookup(km, survival_grid(durations))


def censoring_summary(durations: DataFrame) -> DataFrame:
    """Customers, observed churns and the censored share."""
    agg = durations.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("event_observed")).alias("n_observed_churn"),
    )
    return agg.withColumn(
        "censored_share", F.lit(1.0) - share(F.col("n_observed_churn"), F.col("n_customers"))
    )


def _valid_params(params: DataFrame, model: str) -> DataFrame:
    p1, p2 = ("alpha", "beta") if model == S.SBG else ("shape_k", "scale_lambda")
    return params.filter(
        (F.col("model") == model) & (F.col(p1) > 0) & (F.col(p2) > 0)
    ).select("param_id", "model", F.col(p1).alias("_p1"), F.col(p2).alias("_p2"), "observed_tenure")


def project(params: DataFrame, model: str) -> DataFrame:
    """Survival curve of each valid parameter row over its capped horizon.

    ``H = min(240, 3 x max(observed_tenure, 1))``; one row per (param_id, t)
    for t = 0..H. Rows of the other model, or with a missing or non-positive
    parameter, give nothing. The shifted-beta-geometric curve is the running
    product of its per-month retention factors.
    """
    valid = _valid_params(params, model)
    h = S.horizon(F.coalesce(F.col("observed_tenure"), F.lit(0)), defaults.HORIZON_MULTIPLE, defaults.HORIZON_CAP)
    rows = valid.select("param_id", "_p1", "_p2", F.explode(F.sequence(F.lit(0), h)).alias("t"))
    if model == S.SBG:
        factor = F.when(F.col("t") == 0, F.lit(1.0)).otherwise(
            (F.col("_p1") + F.col("t") - 1.0) / (F.col("_p1") + F.col("_p2") + F.col("t") - 1.0)
        )
        running = Window.partitionBy("param_id").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        prob = F.product(factor).over(running)
    else:
        prob = S.weibull_survival(F.col("_p1"), F.col("_p2"), F.col("t"))
    return rows.select("param_id", F.col("t").cast("int").alias("t"), prob.alias("survival_prob"))


def score_candidates(cands: DataFrame, life: DataFrame, on: list[str], keys: list[str]) -> DataFrame:
    """Log-likelihood of every candidate parameter row against its life table.

    ``cands`` has ``model``, ``p1``, ``p2`` and the ``keys`` identifying a
    candidate; ``life`` has ``duration``, ``n_events``, ``n_censored``. The
    two models are scored separately so each expression stays small, and
    per-candidate constants are computed before the join.
    """
    life_cols = life.select(*on, "duration", "n_events", "n_censored")
    d, ne, nc = F.col("duration"), F.col("n_events"), F.col("n_censored")
    sbg = cands.filter(F.col("model") == S.SBG)
    sbg = sbg.withColumns(S.sbg_constants(F.col("p1"), F.col("p2")))
    sbg_terms = S.sbg_loglik_terms(F.col("p1"), F.col("p2"), d, ne, nc)
    wb = cands.filter(F.col("model") == S.WEIBULL)
    wb_terms = S.weibull_loglik_terms(F.col("p1"), F.col("p2"), d, ne, nc)
    out = []
    for part, terms in ((sbg, sbg_terms), (wb, wb_terms)):
        joined = part.join(life_cols, on) if on else part.crossJoin(life_cols)
        out.append(
            joined.groupBy(*keys).agg(
                F.sum(terms).alias("loglik"),
                F.sum(ne + nc).cast("bigint").alias("n_customers"),
            )
        )
    return out[0].unionByName(out[1])


def survival_loglik(params: DataFrame, durations: DataFrame) -> DataFrame:
    """Discrete log-likelihood of each valid supplied curve against all customers' durations.

    Customers are first reduced to the pooled life table (one row per
    duration, so bounded by the months in the data) and every parameter
    row is scored against it: the work is parameters x durations, not
    parameters x customers. No horizon applies.
    """
    valid = _valid_params(params, S.SBG).unionByName(_valid_params(params, S.WEIBULL))
    cands = valid.select("param_id", "model", F.col("_p1").alias("p1"), F.col("_p2").alias("p2"))
    scored = score_candidates(cands, life_table(durations, None), [], ["param_id", "model"])
    return scored.select("param_id", "model", "n_customers", "loglik")
