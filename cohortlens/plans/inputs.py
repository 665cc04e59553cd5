"""Canonical inputs of the subscription analyses, built from the raw exports in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cohortlens import defaults
from cohortlens.operators.panel import customer_panel, latest_month, panel_partitions
from cohortlens.sources.accounts import load_customers
from cohortlens.sources.billing import load_revenue_events
from cohortlens.sources.tables import read_table


@dataclass
class Canonical:
    """Customers, revenue events and the customer panel of one dataset."""

    customers: DataFrame
    events: DataFrame
    panel: DataFrame
    latest: Column


def canonical(
    spark: SparkSession,
    data_dir: str,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> Canonical:
    accounts = read_table(spark, data_dir, "accounts")
    customers = load_customers(accounts)
    billing = read_table(spark, data_dir, "billing_months")
    events = load_revenue_events(billing)
    latest = latest_month(events)
    partitions = panel_partitions(accounts)
    dealt = load_revenue_events(billing, partitions)
    panel = customer_panel(customers, dealt, revenue_model, reactivation_window, latest, partitions)
    return Canonical(customers, events, panel, latest)
