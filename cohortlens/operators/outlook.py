"""What the survival models say about today's customers: months ahead, and how well that held in the past.

A customer active for ``d`` months is still active ``k`` months later with
probability S(d + k) / S(d). Customers with the same segment and ``d`` share it, so
both jobs first count them and then work on segments x months only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions import survival as S
from cohortlens.functions.columns import money, months_from
from cohortlens.operators import fitting, survival
from cohortlens.operators.segments import with_segment


def fitted_models(history: DataFrame, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Each segment's better survival model, fitted on the panel rows given."""
    life = survival.life_table(survival.customer_durations(history, segment_col), segment_col)
    return fitting.best_survival_model(fitting.fit_models(life)).select("segment", "survival_model", "p1", "p2")


def still_active(duration: Column, ahead: Column) -> Column:
    """S(d + k) / S(d) of the row's model, 0 where S(d) is 0."""
    model, p1, p2 = F.col("survival_model"), F.col("p1"), F.col("p2")
    now = S.survival(model, p1, p2, duration)
    return F.when(now > 0, S.survival(model, p1, p2, duration + ahead) / now).otherwise(F.lit(0.0))


def _months_ahead(months: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(months))).alias("months_ahead")


def survival_backtest(
    panel: DataFrame, latest: Column, holdout: int = 12, segment_col: str = defaults.SEGMENT_COLUMN
) -> DataFrame:
    """Predicted against actual active customers over the last ``holdout`` months.

    The models see only rows up to the cut-off, ``holdout`` months before
    ``latest``. A segment's base is its customers active in that month; those who
    lapse and return count as active again in ``actual_active``. Segments without a
    base give no rows.
    """
    cutoff = F.add_months(latest, -holdout)
    ahead = months_from(cutoff, "month")
    # One row per customer, so the panel's layout by customer needs no shuffle.
    base = (
        with_segment(panel.where(F.col("month") >= cutoff), segment_col)
        .groupBy("customer_id", "segment")
        .agg(
            F.max(F.when((ahead == 0) & F.col("is_active"), F.col("tenure_month") + 1)).alias("duration"),
            F.collect_set(F.when((ahead > 0) & F.col("is_active"), ahead)).alias("active_in"),
        )
        .where(F.col("duration").isNotNull())
    )
    counted = (
        base.select("segment", "duration", "active_in", _months_ahead(holdout))
        .groupBy("segment", "duration", "months_ahead")
        .agg(F.count("*").alias("n"), F.count_if(F.array_contains("active_in", F.col("months_ahead"))).alias("active"))
    )
    models = fitted_models(panel.where(F.col("month") <= cutoff), segment_col)
    return (
        counted.join(models, "segment")
        .groupBy("segment", "months_ahead", "survival_model")
        .agg(
            F.sum("n").alias("n_customers"),
            F.sum(F.col("n") * still_active(F.col("duration"), F.col("months_ahead"))).alias("predicted_active"),
            F.sum("active").alias("actual_active"),
        )
        .select("segment", "months_ahead", "n_customers", "predicted_active", "actual_active", "survival_model")
    )


def revenue_forecast(panel: DataFrame, months: int = 12, segment_col: str = defaults.SEGMENT_COLUMN) -> DataFrame:
    """Customers and monthly revenue still to be expected from the customers active today.

    Today is the latest month with an active customer: later rows, which a stray
    billing row causes, are ignored. Every customer keeps its current ``mrr``.
    """
    today = panel.where("is_active").select(F.max("month")).scalar()
    history = panel.where(F.col("month") <= today)
    base = (
        with_segment(history.where(F.col("is_active") & (F.col("month") == today)), segment_col)
        .groupBy("segment", "month", (F.col("tenure_month") + 1).alias("duration"))
        .agg(F.count("*").alias("n"), F.sum(money("mrr")).cast("double").alias("mrr"))
    )
    kept = still_active(F.col("duration"), F.col("months_ahead"))
    return (
        base.select("*", _months_ahead(months))
        .join(fitted_models(history, segment_col), "segment")
        .groupBy("segment", "months_ahead", F.add_months("month", F.col("months_ahead")).alias("month"), "survival_model")
        .agg(F.sum(F.col("n") * kept).alias("expected_customers"), F.sum(F.col("mrr") * kept).alias("expected_mrr"))
        .select("segment", "months_ahead", "month", "expected_customers", "expected_mrr", "survival_model")
    )
