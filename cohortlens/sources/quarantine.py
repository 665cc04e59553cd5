"""Rows of the raw exports that the load jobs set aside, with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.accounts import account_rejects
from cohortlens.sources.billing import billing_rejects


def quarantine_invalid_rows(accounts: DataFrame, billing: DataFrame) -> DataFrame:
    """Every raw account and billing row not kept by the loaders.

    One row per (source_table, reason, customer_id, month) with ``n_rows``.
    Raw rows equal kept rows plus quarantined rows, table by table.
    """
    acc = account_rejects(accounts).select(
        F.lit("accounts").alias("source_table"),
        "reason",
        "customer_id",
        F.lit(None).cast("date").alias("month"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    bil = billing_rejects(billing).select(
        F.lit("billing_months").alias("source_table"),
        "reason",
        "customer_id",
        "month",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )
    return acc.unionByName(bil)
