"""Queries against their reference SQL, run by DuckDB over the same tables (sf0.001 and the odd-rows copy)."""

import math

import duckdb
import pytest

from cohortlens.plans import analysis, load_job, retail, snapshot, survival_jobs
from cohortlens.plans.reference_sql import reference_sql

JOBS = {
    "load_customers": analysis.load_customers_job,
    "load_revenue_events": analysis.load_revenue_events_job,
    "validate_inputs": analysis.validate_inputs_job,
    "orphan_and_presignup_events": analysis.orphan_events_job,
    "late_billing_rows": analysis.late_billing_job,
    "customer_panel": analysis.customer_panel_job,
    "activity_blended": analysis.blended_panel_job,
    "segment_catalog": analysis.segment_catalog_job,
    "filter_segments": analysis.filter_segments_job,
    "cohort_retention": analysis.cohort_retention_job,
    "filtered_cohort_retention": analysis.filtered_cohort_retention_job,
    "pooled_retention": analysis.pooled_retention_job,
    "pooled_retention_by_segment": analysis.pooled_retention_by_segment_job,
    "revenue_retention_by_cohort": analysis.revenue_retention_by_cohort_job,
    "revenue_retention_by_segment": analysis.revenue_retention_by_segment_job,
    "revenue_retention_pooled": analysis.revenue_retention_pooled_job,
    "revenue_retention_observed_base": analysis.revenue_retention_observed_base_job,
    "cumulative_margin_curve": analysis.cumulative_margin_curve_job,
    "payback_curve": analysis.payback_curve_job,
    "payback_summary": analysis.payback_summary_job,
    "payback_bridge": analysis.payback_bridge_job,
    "portfolio_kpis": analysis.portfolio_kpis_job,
    "clean_transactions": retail.clean_transactions_job,
    "customers_from_transactions": retail.customers_from_transactions_job,
    "monthly_revenue": retail.monthly_revenue_job,
    "snapshot_to_billing": snapshot.snapshot_to_billing_job,
    "customer_durations": survival_jobs.customer_durations_job,
    "survival_life_table": survival_jobs.survival_life_table_job,
    "kaplan_meier": survival_jobs.kaplan_meier_job,
    "censoring_summary": survival_jobs.censoring_summary_job,
    "fit_confidence": survival_jobs.fit_confidence_job,
    "weibull_projection": survival_jobs.weibull_projection_job,
    "quarantine_invalid_rows": analysis.quarantine_job,
    "load_dataset": load_job.load_dataset_job,
    "mrr_movements": analysis.mrr_movements_job,
    "revenue_revisions": analysis.revenue_revisions_job,
    "payback_summary_by_plan": analysis.payback_summary_by_plan_job,
    "return_after_silence": retail.return_after_silence_job,
    "reactivation_window_sweep": analysis.reactivation_window_sweep_job,
    "payback_margin_sweep": analysis.payback_margin_sweep_job,
    "payback_by_every_segment_column": analysis.payback_by_every_segment_column_job,
    "kaplan_meier_by_segment": survival_jobs.kaplan_meier_by_segment_job,
    "survival_on_grid": survival_jobs.survival_on_grid_job,
    "customer_durations_blended": survival_jobs.customer_durations_blended_job,
    "sbg_projection": survival_jobs.sbg_projection_job,
    "payback_scenarios": survival_jobs.payback_scenarios_job,
    "payback_sensitivity": survival_jobs.payback_sensitivity_job,
    "payback_histogram": survival_jobs.payback_histogram_job,
    "resilience_extremes": survival_jobs.resilience_extremes_job,
    "lagging_segments": survival_jobs.lagging_segments_job,
    "transaction_diagnostics": retail.transaction_diagnostics_job,
    "snapshot_diagnostics": snapshot.snapshot_diagnostics_job,
    "snapshot_survival": snapshot.snapshot_survival_job,
    "snapshot_censoring_check": snapshot.snapshot_censoring_check_job,
}
RAW = ["accounts", "billing_months", "invoice_lines", "account_snapshots", "channel_assumptions",
       "what_if_scenarios", "survival_params"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=lambda r: repr([round(x, 6) if isinstance(x, float) else x for x in r]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = str(data_root / request.param)
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_every_reference_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, dataset, name):
    folder, con = dataset
    sql = reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    expected = rows(con.execute(sql).fetchall())
    got = rows(JOBS[name](spark, folder).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)
