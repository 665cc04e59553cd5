"""Jobs over a subscription provider's account snapshot.

The snapshot has no dates; billing is rebuilt backwards from the anchor
month under a constant-charge assumption. Cohorts rebuilt this way carry
survivorship bias, so the survival curve is the recommended view.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.operators import snapshots, survival
from cohortlens.operators.panel import customer_panel
from cohortlens.session import run_folder
from cohortlens.sources.sinks import read_written, write_table
from cohortlens.sources.tables import read_table


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_snapshots")


def snapshot_to_billing_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the rebuilt events, customers and diagnostics; return the events."""
    return snapshot_tables(spark, data_dir, output_dir)[2]


def snapshot_customers_job(spark: SparkSession, data_dir: str, seed: int = defaults.ASSUMED_ECONOMICS_SEED) -> DataFrame:
    return snapshots.snapshot_customers(_snapshot(spark, data_dir), read_table(spark, data_dir, "channel_assumptions"), seed)


def snapshot_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snapshot(spark, data_dir)
    return snapshots.snapshot_diagnostics(snap, snapshots.snapshot_to_billing(snap))


def snapshot_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    seed: int = defaults.ASSUMED_ECONOMICS_SEED):
    """Write the rebuilt events, customers and diagnostics; return customers, events and the subscription panel.

    The panel's latest month is the snapshot's anchor month.
    """
    root = posixpath.join(run_folder(spark, output_dir), "snapshot")
    snap = _snapshot(spark, data_dir)
    events = snapshots.snapshot_to_billing(snap)
    customers = snapshots.snapshot_customers(snap, read_table(spark, data_dir, "channel_assumptions"), seed)
    write_table(events, root, "events")
    write_table(customers, root, "customers")
    write_table(snapshots.snapshot_diagnostics(snap, events), root, "diagnostics")
    events = read_written(spark, root, "events")
    customers = read_written(spark, root, "customers").withColumn("cohort_month", F.col("signup_date"))
    anchor = F.lit(defaults.SNAPSHOT_ANCHOR).cast("date")
    panel = customer_panel(customers, events, "subscription", latest=anchor)
    return root, customers, events, panel


def snapshot_survival_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Account snapshot to the Kaplan-Meier curve of all accounts."""
    root, _, _, panel = snapshot_tables(spark, data_dir, output_dir)
    curve = survival.kaplan_meier(survival.customer_durations(panel, None))
    write_table(curve, root, "survival_curve")
    return read_written(spark, root, "survival_curve")


def snapshot_censoring_check_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check that rebuilt durations censor exactly the accounts that had not churned, plus tenure-0 churners."""
    _, _, _, panel = snapshot_tables(spark, data_dir, output_dir)
    durations = survival.customer_durations(panel, None)
    snap = _snapshot(spark, data_dir)
    censored = durations.select(F.count_if(~F.col("event_observed"))).scalar()
    agg = snap.agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.col("churn") == "No").alias("_not_churned"),
        F.count_if((F.col("tenure") == 0) & ~F.col("churn").eqNullSafe(F.lit("No"))).alias("n_tenure0_churned"),
    )
    return agg.select(
        "n_accounts",
        (F.col("_not_churned") / F.col("n_accounts")).alias("not_churned_share"),
        (censored / F.col("n_accounts")).alias("censored_share"),
        "n_tenure0_churned",
    )


def snapshot_ltv_by_contract_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gross_margin: float = defaults.GROSS_MARGIN,
) -> DataFrame:
    """Account snapshot to bounded lifetime value per contract type (held in ``initial_plan``)."""
    from cohortlens.plans.survival_jobs import LifetimeResults

    root, customers, _, panel = snapshot_tables(spark, data_dir, output_dir)
    ltv = LifetimeResults(customers, panel, "initial_plan", gross_margin).ltv
    write_table(ltv, root, "lifetime_value")
    return read_written(spark, root, "lifetime_value")
