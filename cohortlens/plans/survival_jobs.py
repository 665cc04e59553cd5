"""Survival, lifetime value, uncertainty, scenario and findings jobs over a folder of raw exports.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame. The segment column is ``acquisition_channel`` unless
given. Gross margin and scenario count are checked against their allowed ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import defaults
from cohortlens.functions import survival as S
from cohortlens.operators import bootstrap, findings, fitting, lifetime, outlook, payback, scenarios, survival
from cohortlens.plans.inputs import canonical
from cohortlens.sources.tables import read_table

SEG = defaults.SEGMENT_COLUMN


def customer_durations_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return survival.customer_durations(canonical(spark, data_dir).panel, segment_col)


def customer_durations_blended_job(
    spark: SparkSession,
    data_dir: str,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
    segment_col: str = SEG,
) -> DataFrame:
    return survival.customer_durations(canonical(spark, data_dir, "blended", reactivation_window).panel, segment_col)


def survival_life_table_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    durations = survival.customer_durations(canonical(spark, data_dir).panel, segment_col)
    return survival.life_table(durations, segment_col)


def kaplan_meier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.kaplan_meier(survival.customer_durations(canonical(spark, data_dir).panel))


def kaplan_meier_by_segment_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    durations = survival.customer_durations(canonical(spark, data_dir).panel, segment_col)
    return survival.kaplan_meier(durations, segment_col)


def survival_on_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    durations = survival.customer_durations(canonical(spark, data_dir).panel)
    return survival.survival_on_grid(survival.kaplan_meier(durations), durations)


def censoring_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.censoring_summary(survival.customer_durations(canonical(spark, data_dir).panel))


def sbg_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.project(read_table(spark, data_dir, "survival_params"), S.SBG)


def weibull_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.project(read_table(spark, data_dir, "survival_params"), S.WEIBULL)


def survival_loglik_job(spark: SparkSession, data_dir: str) -> DataFrame:
    durations = survival.customer_durations(canonical(spark, data_dir).panel)
    return survival.survival_loglik(read_table(spark, data_dir, "survival_params"), durations)


def _fits(panel: DataFrame, segment_col: str, models: tuple[str, ...] = S.MODELS) -> DataFrame:
    durations = survival.customer_durations(panel, segment_col)
    return fitting.fit_models(survival.life_table(durations, segment_col), models)


def fit_sbg_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return fitting.named(_fits(canonical(spark, data_dir).panel, segment_col, (S.SBG,)), S.SBG)


def fit_weibull_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return fitting.named(_fits(canonical(spark, data_dir).panel, segment_col, (S.WEIBULL,)), S.WEIBULL)


def best_survival_model_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    best = fitting.best_survival_model(_fits(canonical(spark, data_dir).panel, segment_col))
    return best.drop("p1", "p2")


class LifetimeResults:
    """Durations, fits, lifetime and flags of one panel, computed once and shared.

    ``durations`` that the caller already keeps are used as they are.
    """

    def __init__(self, customers: DataFrame, panel: DataFrame, segment_col: str = SEG,
                 gross_margin: float = defaults.GROSS_MARGIN, durations: DataFrame | None = None):
        defaults.check_range("gross margin", gross_margin, defaults.GROSS_MARGIN_RANGE)
        self.durations = survival.customer_durations(panel, segment_col) if durations is None else durations
        self.fit_confidence = lifetime.fit_confidence(self.durations, segment_col)
        self.best = fitting.best_survival_model(
            fitting.fit_models(survival.life_table(self.durations, segment_col))
        )
        self.expected = lifetime.expected_lifetime(self.best, lifetime.max_tenure(panel, segment_col))
        self.ltv = lifetime.segment_ltv(customers, panel, self.expected, self.fit_confidence, gross_margin,
                                        segment_col)
        self.ltv_to_cac = lifetime.ltv_to_cac(self.ltv, payback.segment_cac(customers, segment_col))


def expected_lifetime_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    data = canonical(spark, data_dir)
    res = LifetimeResults(data.customers, data.panel, segment_col)
    return res.expected.select(
        "segment", "survival_model", "horizon_months", "expected_active_months", "survival_at_horizon"
    )


def _fit_confidence(panel: DataFrame, segment_col: str) -> DataFrame:
    return lifetime.fit_confidence(survival.customer_durations(panel, segment_col), segment_col)


def fit_confidence_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return _fit_confidence(canonical(spark, data_dir).panel, segment_col)


def extrapolation_confidence_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    data = canonical(spark, data_dir)
    return lifetime.extrapolation_confidence(LifetimeResults(data.customers, data.panel, segment_col).expected)


def segment_ltv_job(
    spark: SparkSession,
    data_dir: str,
    gross_margin: float = defaults.GROSS_MARGIN,
    revenue_model: str = defaults.REVENUE_MODEL,
    segment_col: str = SEG,
) -> DataFrame:
    """Bounded LTV per segment; under ``blended``, ARPA and durations count dormant months as active."""
    data = canonical(spark, data_dir, revenue_model)
    return LifetimeResults(data.customers, data.panel, segment_col, gross_margin).ltv


def segment_ltv_blended_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    """Bounded LTV per segment where silence shorter than the reactivation window is not churn."""
    return segment_ltv_job(spark, data_dir, revenue_model="blended", segment_col=segment_col)


def ltv_to_cac_job(
    spark: SparkSession,
    data_dir: str,
    gross_margin: float = defaults.GROSS_MARGIN,
    revenue_model: str = defaults.REVENUE_MODEL,
    segment_col: str = SEG,
) -> DataFrame:
    data = canonical(spark, data_dir, revenue_model)
    return LifetimeResults(data.customers, data.panel, segment_col, gross_margin).ltv_to_cac


def survival_backtest_job(spark: SparkSession, data_dir: str, holdout: int = 12, segment_col: str = SEG) -> DataFrame:
    """Active customers that models fitted ``holdout`` months ago predicted, beside the actual ones."""
    data = canonical(spark, data_dir)
    return outlook.survival_backtest(data.panel, data.latest, holdout, segment_col)


def revenue_forecast_job(spark: SparkSession, data_dir: str, months: int = 12, segment_col: str = SEG) -> DataFrame:
    """Monthly revenue still to come from today's customers."""
    return outlook.revenue_forecast(canonical(spark, data_dir).panel, months, segment_col)


def _scenario_runs(spark: SparkSession, data_dir: str, segment_col: str, scenario_table: DataFrame | None = None):
    data = canonical(spark, data_dir)
    curve = payback.payback_curve(data.panel, data.customers, segment_col=segment_col)
    table = scenario_table if scenario_table is not None else read_table(spark, data_dir, "what_if_scenarios")
    runs = scenarios.payback_scenarios(curve, lifetime.arpa(data.panel, segment_col), table)
    return data, runs


def _sensitivity(data, runs: DataFrame, segment_col: str) -> DataFrame:
    return scenarios.payback_sensitivity(runs, data.customers, _fit_confidence(data.panel, segment_col), segment_col)


def payback_scenarios_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return _scenario_runs(spark, data_dir, segment_col)[1]


def payback_sensitivity_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return _sensitivity(*_scenario_runs(spark, data_dir, segment_col), segment_col)


def payback_histogram_job(spark: SparkSession, data_dir: str, width: int = 1, segment_col: str = SEG) -> DataFrame:
    return scenarios.payback_histogram(_scenario_runs(spark, data_dir, segment_col)[1], width)


def default_payback_scenarios_job(
    spark: SparkSession,
    data_dir: str,
    n: int = defaults.SCENARIO_COUNT,
    seed: int = defaults.SCENARIO_SEED,
    segment_col: str = SEG,
) -> DataFrame:
    defaults.check_range("number of scenarios", n, defaults.SCENARIO_COUNT_RANGE)
    drawn = scenarios.draw_scenarios(spark, n, seed)
    return _sensitivity(*_scenario_runs(spark, data_dir, segment_col, drawn), segment_col)


def _replicates(spark: SparkSession, data_dir: str, replicates: int, seed: int, segment_col: str):
    data = canonical(spark, data_dir)
    return data, bootstrap.replicate_curves(data.panel, data.customers, segment_col, replicates, seed)


def payback_interval_job(
    spark: SparkSession,
    data_dir: str,
    replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
    segment_col: str = SEG,
) -> DataFrame:
    data, curves = _replicates(spark, data_dir, replicates, seed, segment_col)
    return bootstrap.payback_interval(curves, replicates, segments=payback.segment_cac(data.customers, segment_col))


def payback_curve_band_job(
    spark: SparkSession,
    data_dir: str,
    replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
    segment_col: str = SEG,
) -> DataFrame:
    return bootstrap.payback_curve_band(_replicates(spark, data_dir, replicates, seed, segment_col)[1])


def kaplan_meier_band_job(
    spark: SparkSession,
    data_dir: str,
    replicates: int = defaults.KM_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
) -> DataFrame:
    durations = survival.customer_durations(canonical(spark, data_dir).panel)
    point = survival.survival_on_grid(survival.kaplan_meier(durations), durations)
    return bootstrap.kaplan_meier_band(durations, point, replicates, seed)


class FindingsInputs:
    """Payback summary, bootstrap interval, fit confidence and scenario sensitivity of one panel.

    A payback ``curve`` and ``durations`` that the caller already keeps are used as they are.
    """

    def __init__(self, customers: DataFrame, panel: DataFrame, scenario_table: DataFrame,
                 replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES, seed: int = defaults.BOOTSTRAP_SEED,
                 segment_col: str = SEG, gross_margin: float = defaults.GROSS_MARGIN,
                 curve: DataFrame | None = None, durations: DataFrame | None = None):
        defaults.check_range("gross margin", gross_margin, defaults.GROSS_MARGIN_RANGE)
        self.curve = payback.payback_curve(panel, customers, gross_margin, segment_col) if curve is None else curve
        self.summary = payback.summarize_curve(self.curve, payback.segment_cac(customers, segment_col))
        self.replicate_curves = bootstrap.replicate_curves(panel, customers, segment_col, replicates, seed,
                                                           gross_margin)
        self.interval = bootstrap.payback_interval(
            self.replicate_curves, replicates, segments=payback.segment_cac(customers, segment_col)
        )
        self.durations = survival.customer_durations(panel, segment_col) if durations is None else durations
        self.fit_confidence = lifetime.fit_confidence(self.durations, segment_col)
        self.ranking = findings.segment_ranking(self.summary, self.interval, self.fit_confidence)
        self.runs = scenarios.payback_scenarios(self.curve, lifetime.arpa(panel, segment_col), scenario_table,
                                                gross_margin)
        self.sensitivity = scenarios.payback_sensitivity(self.runs, customers, self.fit_confidence, segment_col)
        self.resilience = findings.resilience_extremes(self.sensitivity)


def _findings(spark: SparkSession, data_dir: str, segment_col: str) -> FindingsInputs:
    data = canonical(spark, data_dir)
    return FindingsInputs(
        data.customers, data.panel, read_table(spark, data_dir, "what_if_scenarios"), segment_col=segment_col
    )


def segment_ranking_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return _findings(spark, data_dir, segment_col).ranking


def top_two_comparison_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return findings.top_two_comparison(_findings(spark, data_dir, segment_col).ranking)


def lagging_segments_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    data = canonical(spark, data_dir)
    curve = payback.payback_curve(data.panel, data.customers, segment_col=segment_col)
    summary = payback.summarize_curve(curve, payback.segment_cac(data.customers, segment_col))
    # The ranking order rests on the payback summary alone.
    ranking = findings.segment_ranking(summary)
    return findings.lagging_segments(ranking, curve, summary)


def resilience_extremes_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    return findings.resilience_extremes(payback_sensitivity_job(spark, data_dir, segment_col))


def unreached_spotlight_job(spark: SparkSession, data_dir: str, segment_col: str = SEG) -> DataFrame:
    f = _findings(spark, data_dir, segment_col)
    return findings.unreached_spotlight(f.summary, f.interval, f.resilience)
