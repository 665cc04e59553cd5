"""The load job: raw exports to canonical customers, events, panel and quarantine tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cohortlens import defaults
from cohortlens.operators.panel import check_revenue_model, customer_panel, latest_month, panel_partitions
from cohortlens.session import run_folder
from cohortlens.sources import validation
from cohortlens.sources.accounts import load_customers
from cohortlens.sources.billing import load_revenue_events, merge_partitions
from cohortlens.sources.quarantine import quarantine_invalid_rows
from cohortlens.sources.csv_tables import load_dataset
from cohortlens.sources.sinks import counts_frame, read_written, stored, write_dataset, write_table
from cohortlens.sources.tables import read_delivered, read_table
from cohortlens.sources.versions import commit, current_folder, last_commit, new_run

TABLES = ("customers", "events", "panel", "quarantine")


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Read both exports, validate, merge restatements, build the panel and write four tables.

    Writes ``customers``, ``events``, ``panel`` and ``quarantine`` (plus the
    ``validation`` report) under ``output_dir/dataset``. A rerun into the same
    folder replaces them at once when it is complete; until then, and after a stop
    part way, ``dataset_tables`` reads those of the run before. An unknown revenue
    model fails before anything is written; in strict mode so does any rule
    violation. The panel is built from the customers and events as written.
    Returns (table_name, n_rows) per written table.
    """
    check_revenue_model(revenue_model, reactivation_window)
    dataset = posixpath.join(run_folder(spark, output_dir), "dataset")
    before, run = last_commit(spark, dataset), new_run()
    root = posixpath.join(dataset, run)
    accounts = read_table(spark, data_dir, "accounts")
    billing = read_table(spark, data_dir, "billing_months")
    report = validation.validate_inputs(
        read_delivered(spark, data_dir, "accounts"), read_delivered(spark, data_dir, "billing_months")
    )
    if strict:
        validation.enforce(report)
    write_table(report, root, "validation")
    counts = {
        "customers": write_table(load_customers(accounts), root, "customers"),
        "events": write_table(load_revenue_events(billing, merge_partitions(billing)), root, "events"),
        "quarantine": write_table(quarantine_invalid_rows(accounts, billing), root, "quarantine"),
    }
    customers = read_written(spark, root, "customers")
    events = read_written(spark, root, "events")
    panel = customer_panel(
        customers, events, revenue_model, reactivation_window, latest_month(events), panel_partitions(customers)
    )
    counts["panel"] = write_table(panel, root, "panel")
    commit(spark, dataset, before, [run])
    return counts_frame(spark, [(name, counts[name]) for name in TABLES])


def dataset_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The tables of the last complete run of ``build_dataset`` into ``output_dir``."""
    root = current_folder(spark, posixpath.join(output_dir, "dataset"))
    return {name: read_written(spark, root, name) for name in TABLES}


def write_dataset_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the canonical customers and events as headed CSV folders under ``output_dir/export``.

    A rerun into the same folder replaces the export when it is complete;
    ``export_folder`` names the one that counts.
    """
    export = posixpath.join(run_folder(spark, output_dir), "export")
    before, run = last_commit(spark, export), new_run()
    customers = load_customers(read_table(spark, data_dir, "accounts"))
    billing = read_table(spark, data_dir, "billing_months")
    events = load_revenue_events(billing, merge_partitions(billing))
    counts = write_dataset(customers, events, posixpath.join(export, run))
    commit(spark, export, before, [run])
    return counts


def export_folder(spark: SparkSession, output_dir: str) -> str:
    """Folder of the last complete export into ``output_dir``: ``customers`` and ``events`` lie in it."""
    return current_folder(spark, posixpath.join(output_dir, "export"))


def load_dataset_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> DataFrame:
    """Export both tables as CSV, read the files back as a user's upload and write the panel built from them."""
    check_revenue_model(revenue_model, reactivation_window)
    output_dir = run_folder(spark, output_dir)
    write_dataset_job(spark, data_dir, output_dir)
    files = export_folder(spark, output_dir)
    tables = load_dataset(
        spark, posixpath.join(files, "customers"), posixpath.join(files, "events"), revenue_model, reactivation_window
    )
    return stored(tables[2], posixpath.join(output_dir, "loaded", new_run()), "panel")
