"""Canonical customer and revenue tables as headed CSV: reading them back into a panel.

CSV columns are read as text by header name and the known columns are cast,
so ids keep leading zeros and extra customer columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.columns import month_start, strip_ws
from cohortlens.operators.panel import customer_panel
from cohortlens.sources.sinks import read_csv_as_text

CUSTOMER_COLUMNS = ("customer_id", "signup_date", "acquisition_channel", "initial_plan", "cac")
EVENT_COLUMNS = ("customer_id", "month", "mrr")


def _require(df: DataFrame, columns: tuple[str, ...], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lack columns {missing}")


def customers_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customers from a headed CSV folder: dates floored to the month, channel and plan trimmed, CAC parsed.

    Rows with an unparsable date, an unparsable or negative CAC, or a
    repeated id raise ``ValueError``; an empty CAC is allowed.
    """
    raw = read_csv_as_text(spark, path)
    _require(raw, CUSTOMER_COLUMNS, "customers")
    extras = [c for c in raw.columns if c not in CUSTOMER_COLUMNS]
    typed = raw.select(
        "customer_id",
        month_start(F.try_to_date("signup_date")).alias("signup_date"),
        month_start(F.try_to_date("signup_date")).alias("cohort_month"),
        strip_ws("acquisition_channel").alias("acquisition_channel"),
        strip_ws("initial_plan").alias("initial_plan"),
        F.col("cac").try_cast("double").alias("cac"),
        *extras,
        F.col("cac").alias("_cac_text"),
    )
    bad = typed.agg(
        F.count_if(F.col("signup_date").isNull()).alias("bad_date"),
        F.count_if(F.col("cac").isNull() & (F.trim("_cac_text") != "")).alias("bad_cac"),
        F.count_if(F.col("cac") < 0).alias("negative_cac"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("repeated_id"),
    ).first()
    problems = {k: v for k, v in bad.asDict().items() if v}
    if problems:
        raise ValueError(f"customers rejected: {problems}")
    return typed.drop("_cac_text")


def events_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Revenue events from a headed CSV folder: month floored, amount parsed (negative allowed).

    Two events of one customer in one month after flooring raise
    ``ValueError`` rather than being summed.
    """
    raw = read_csv_as_text(spark, path)
    _require(raw, EVENT_COLUMNS, "events")
    typed = raw.select(
        "customer_id",
        month_start(F.try_to_date("month")).alias("month"),
        F.col("mrr").try_cast("double").alias("mrr"),
        F.col("mrr").alias("_mrr_text"),
    )
    bad = typed.agg(
        F.count_if(F.col("month").isNull()).alias("bad_month"),
        F.count_if(F.col("mrr").isNull() & (F.trim("_mrr_text") != "")).alias("bad_mrr"),
    ).first()
    repeated = typed.groupBy("customer_id", "month").count().filter("count > 1").count()
    problems = {k: v for k, v in {**bad.asDict(), "repeated_customer_month": repeated}.items() if v}
    if problems:
        raise ValueError(f"events rejected: {problems}")
    return typed.drop("_mrr_text")


def load_dataset(
    spark: SparkSession,
    customers_path: str,
    events_path: str,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customers, events and the customer panel from two canonical CSV folders."""
    customers = customers_from_csv(spark, customers_path)
    events = events_from_csv(spark, events_path)
    return customers, events, customer_panel(customers, events, revenue_model, reactivation_window)
