"""Jobs over a retailer's raw invoice log: cleaning, customers, monthly revenue and payback.

Each function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; jobs that write tables put them under ``output_dir``
(by default the session's output root, see ``cohortlens.session``).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.operators import movements, payback, retention, transactions
from cohortlens.operators.panel import customer_panel, latest_month
from cohortlens.session import run_folder
from cohortlens.sources.sinks import read_written, write_table
from cohortlens.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "invoice_lines")
    return lines, transactions.clean_transactions(lines)


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)[1]


def customers_from_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.customers_from_transactions(_clean(spark, data_dir)[1])


def monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.monthly_revenue(_clean(spark, data_dir)[1])


def return_after_silence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often quiet buyers return after each length of silence, to choose the reactivation window."""
    return movements.returns_after_silence(monthly_revenue_job(spark, data_dir))


def transaction_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, clean = _clean(spark, data_dir)
    return transactions.transaction_diagnostics(
        lines, clean, transactions.customers_from_transactions(clean), transactions.monthly_revenue(clean)
    )


def assign_assumed_economics_job(
    spark: SparkSession, data_dir: str, seed: int = defaults.ASSUMED_ECONOMICS_SEED
) -> DataFrame:
    customers = transactions.customers_from_transactions(_clean(spark, data_dir)[1])
    return transactions.assign_assumed_economics(customers, read_table(spark, data_dir, "channel_assumptions"), seed)


def retail_tables(spark: SparkSession, data_dir: str, seed: int = defaults.ASSUMED_ECONOMICS_SEED):
    """Customers (with assumed economics), monthly revenue events and diagnostics of the invoice log."""
    lines, clean = _clean(spark, data_dir)
    base = transactions.customers_from_transactions(clean)
    events = transactions.monthly_revenue(clean)
    drawn = transactions.assign_assumed_economics(base, read_table(spark, data_dir, "channel_assumptions"), seed)
    customers = base.join(drawn, "customer_id").select(
        "customer_id", "signup_date", "acquisition_channel", "initial_plan", "cac", "cac_is_assumed", "country"
    )
    diagnostics = transactions.transaction_diagnostics(lines, clean, base, events)
    return customers, events, diagnostics


def retail_dataset_build_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = defaults.ASSUMED_ECONOMICS_SEED,
) -> DataFrame:
    """Write customers, events and the diagnostics row of the invoice log; return the written customers."""
    root = posixpath.join(run_folder(spark, output_dir), "retail")
    customers, events, diagnostics = retail_tables(spark, data_dir, seed)
    write_table(customers, root, "customers")
    write_table(events, root, "events")
    write_table(diagnostics, root, "diagnostics")
    return read_written(spark, root, "customers")


def _as_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumn("cohort_month", F.col("signup_date"))


def retail_payback_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> DataFrame:
    """Invoice log to the payback month of each assumed channel under the blended model.

    Builds and writes the retail dataset, then the blended panel and the
    payback summary, computed from the tables as written.
    """
    output_dir = run_folder(spark, output_dir)
    root = posixpath.join(output_dir, "retail")
    retail_dataset_build_job(spark, data_dir, output_dir)
    customers = _as_customers(read_written(spark, root, "customers"))
    events = read_written(spark, root, "events")
    panel = customer_panel(customers, events, "blended", reactivation_window, latest_month(events))
    write_table(panel, root, "panel")
    summary = payback.payback_summary(read_written(spark, root, "panel"), customers)
    write_table(summary, root, "payback_summary")
    return read_written(spark, root, "payback_summary")


def retail_cohort_retention_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> DataFrame:
    """Invoice log to cohort retention under the blended model (assumed economics play no part)."""
    clean = _clean(spark, data_dir)[1]
    customers = _as_customers(transactions.customers_from_transactions(clean))
    events = transactions.monthly_revenue(clean)
    panel = customer_panel(customers, events, "blended", reactivation_window)
    root = posixpath.join(run_folder(spark, output_dir), "retail")
    write_table(panel, root, "blended_panel")
    return retention.cohort_retention(read_written(spark, root, "blended_panel"))
