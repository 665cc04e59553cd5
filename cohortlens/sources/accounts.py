"""The CRM export: typed, trimmed, one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start, strip_ws

CORE_COLUMNS = ("customer_id", "signup_date", "acquisition_channel", "initial_plan", "cac")
TRIMMED_COLUMNS = ("acquisition_channel", "initial_plan")


def _reject_reason(accounts: DataFrame):
    """Why a raw account row cannot be loaded, or null when it can."""
    return (
        F.when(F.col("signup_date").isNull(), F.lit("null_signup_date"))
        .when(F.col("cac") < 0, F.lit("negative_cac"))
    )


def _typed(accounts: DataFrame) -> DataFrame:
    extras = [c for c in accounts.columns if c not in CORE_COLUMNS]
    return accounts.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        month_start("signup_date").alias("signup_date"),
        month_start("signup_date").alias("cohort_month"),
        strip_ws("acquisition_channel").alias("acquisition_channel"),
        strip_ws("initial_plan").alias("initial_plan"),
        F.col("cac").cast("double").alias("cac"),
        *extras,
    )


def load_customers(accounts: DataFrame) -> DataFrame:
    """One typed customer row per distinct ``customer_id``.

    The signup date is floored to its month, which is also the cohort month;
    channel and plan lose edge white space; ids stay verbatim. Rows with a
    null signup date or a negative CAC are left out (see ``account_rejects``),
    and re-delivered copies of a row count once. Extra columns pass through.

    The de-duplication groups by ``customer_id``, so the result comes out
    hash-partitioned by customer, the layout the panel join wants.
    """
    valid = accounts.filter(_reject_reason(accounts).isNull() & F.col("customer_id").isNotNull())
    typed = _typed(valid)
    others = [c for c in typed.columns if c != "customer_id"]
    # Copies are identical rows; the minimum picks one deterministically if they ever differ.
    picked = typed.groupBy("customer_id").agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def account_rejects(accounts: DataFrame) -> DataFrame:
    """Raw account rows that ``load_customers`` does not keep, with a reason.

    One row per (reason, customer_id) and the number of raw rows: first
    ``null_signup_date``, then ``negative_cac``, then ``repeated_copy`` for
    every copy of a kept customer's row beyond the first.
    """
    reason = _reject_reason(accounts)
    counted = (
        accounts.withColumn("_reason", reason)
        .groupBy(F.col("customer_id").cast("string").alias("customer_id"), "_reason")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counted.select(
        F.coalesce(F.col("_reason"), F.lit("repeated_copy")).alias("reason"),
        "customer_id",
        F.when(F.col("_reason").isNull() & F.col("customer_id").isNotNull(), F.col("_n") - 1)
        .otherwise(F.col("_n"))
        .alias("n_rows"),
    ).filter(F.col("n_rows") > 0)
