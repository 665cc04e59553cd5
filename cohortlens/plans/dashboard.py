"""The dashboard refresh: every payback, lifetime, uncertainty, scenario and findings table in one run.

The load job writes the canonical tables; the panel is read back, filtered
to the selected segment values (keeping the full data's latest month) and
persisted, so every result below reuses one materialised panel instead of
rebuilding it. Results are written as tables; the segment ranking is
returned.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlens import defaults
from cohortlens.operators import bootstrap, findings, lifetime, payback, retention, scenarios, segments, survival
from cohortlens.operators.panel import panel_partitions
from cohortlens.plans.load_job import build_dataset, dataset_tables
from cohortlens.plans.survival_jobs import FindingsInputs, LifetimeResults
from cohortlens.session import run_folder
from cohortlens.sources.sinks import read_written, write_table
from cohortlens.sources.tables import read_table
from cohortlens.sources.versions import commit, current_folder, last_commit, new_run


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
    segment_col: str = defaults.SEGMENT_COLUMN,
    values: list[str] | None = None,
    gross_margin: float = defaults.GROSS_MARGIN,
    replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
) -> DataFrame:
    """Run the whole analysis and write every dashboard table under ``output_dir/dashboard``.

    A rerun into the same folder replaces all tables at once when it is complete;
    ``dashboard_table`` reads those of the last complete run.
    ``values`` selects segment values of ``segment_col`` (all by default).
    The same inputs and seed give the same tables.
    """
    output_dir = run_folder(spark, output_dir)
    build_dataset(spark, data_dir, output_dir, revenue_model, reactivation_window)
    tables = dataset_tables(spark, output_dir)
    customers, panel = tables["customers"], tables["panel"]
    if values is not None:
        panel = segments.filter_segments(panel, segment_col, values)
        customers = segments.filter_segments(customers, segment_col, values, check_activity=False)
    panel = _by_customer(panel, segment_col, panel_partitions(tables["customers"])).persist(StorageLevel.MEMORY_AND_DISK)
    dashboard = posixpath.join(output_dir, "dashboard")
    before, run = last_commit(spark, dashboard), new_run()
    out = _Writer(spark, posixpath.join(dashboard, run))

    out.write("cohort_retention", retention.cohort_retention(panel))
    revenue = retention.revenue_sums(panel, *dict.fromkeys(["cohort_month", segment_col])).persist()
    for name, group in (("by_cohort", "cohort_month"), ("by_segment", segment_col), ("pooled", None)):
        out.write(f"revenue_retention_{name}", retention.revenue_retention(revenue, group, summed=True))
    revenue.unpersist()

    curve = out.write("payback_curve", payback.payback_curve(panel, customers, gross_margin, segment_col))
    durations = survival.customer_durations(panel, segment_col).persist(StorageLevel.MEMORY_AND_DISK)
    f = FindingsInputs(customers, panel, read_table(spark, data_dir, "what_if_scenarios"), replicates, seed,
                       segment_col, gross_margin, curve, durations)
    curves = f.replicate_curves.persist(StorageLevel.MEMORY_AND_DISK)
    summary = out.write("payback_summary", f.summary)
    interval = out.write("payback_interval", bootstrap.payback_interval(
        curves, replicates, segments=summary.select("segment")))
    out.write("payback_curve_band", bootstrap.payback_curve_band(curves))
    curves.unpersist()

    ltv = out.write("segment_ltv", LifetimeResults(customers, panel, segment_col, gross_margin, durations).ltv)
    out.write("ltv_to_cac", lifetime.ltv_to_cac(ltv, payback.segment_cac(customers, segment_col)))

    runs = out.write("payback_scenarios", f.runs)
    sensitivity = out.write("payback_sensitivity", scenarios.payback_sensitivity(
        runs, customers, f.fit_confidence, segment_col))
    out.write("payback_histogram", scenarios.payback_histogram(runs))

    out.write("censoring_summary", survival.censoring_summary(durations))
    km = survival.kaplan_meier(durations)
    on_grid = out.write("survival_on_grid", survival.survival_on_grid(km, durations))
    out.write("kaplan_meier", km)
    out.write("kaplan_meier_band", bootstrap.kaplan_meier_band(durations, on_grid, defaults.KM_DASHBOARD_REPLICATES,
                                                               seed))

    ranking = out.write("segment_ranking", findings.segment_ranking(summary, interval, f.fit_confidence))
    resilience = out.write("resilience_extremes", findings.resilience_extremes(sensitivity))
    out.write("portfolio_kpis", findings.portfolio_kpis(customers, panel))
    out.write("top_two_comparison", findings.top_two_comparison(ranking))
    out.write("lagging_segments", findings.lagging_segments(ranking, curve, summary))
    out.write("unreached_spotlight", findings.unreached_spotlight(summary, interval, resilience))
    durations.unpersist()
    panel.unpersist()
    commit(spark, dashboard, before, [run])
    return ranking


def _by_customer(panel: DataFrame, segment_col: str, partitions: int | None) -> DataFrame:
    """The panel columns that the results use, laid out by customer and in order of tenure.

    Results that follow a customer's months then neither shuffle nor sort the panel again.
    """
    used = dict.fromkeys(["customer_id", "cohort_month", "month", "tenure_month", "mrr", "is_active", segment_col])
    rows = panel.select(*used)
    dealt = rows.repartition(partitions, "customer_id") if partitions else rows.repartition("customer_id")
    return dealt.sortWithinPartitions("customer_id", "tenure_month")


def dashboard_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A result table of the last complete refresh into ``output_dir``."""
    return read_written(spark, current_folder(spark, posixpath.join(output_dir, "dashboard")), name)


class _Writer:
    """Writes each result table and hands back the written copy, so later results reuse it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, name: str, df: DataFrame) -> DataFrame:
        write_table(df, self.root, name)
        return read_written(self.spark, self.root, name)
