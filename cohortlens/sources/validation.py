"""Input rule checks of both exports, as a violation report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import month_start

ACCOUNT_COLUMNS = ("customer_id", "signup_date", "acquisition_channel", "initial_plan", "cac")
BILLING_COLUMNS = ("customer_id", "billing_date", "mrr")


class InputValidationError(ValueError):
    """Raised in strict mode when an input rule is violated."""


def _rules(df: DataFrame, table: str, checks: dict, required: tuple) -> DataFrame:
    missing = sum(1 for c in required if c not in df.columns)
    present = {name: expr for name, expr in checks.items() if expr is not None}
    aggs = [F.count_if(expr).alias(name) for name, expr in present.items()] or [F.lit(0).alias("_none")]
    counted = df.agg(*aggs)
    pairs = [F.struct(F.lit("missing_columns").alias("rule"), F.lit(missing).cast("bigint").alias("n"))]
    for name in checks:
        value = F.col(name).cast("bigint") if name in present else F.lit(0).cast("bigint")
        pairs.append(F.struct(F.lit(name).alias("rule"), value.alias("n")))
    return counted.select(F.inline(F.array(*pairs))).select(
        F.lit(table).alias("table_name"), "rule", F.col("n").alias("n_violations")
    )


def _duplicate_keys(df: DataFrame | None, keys: list[str], table: str, rule: str, spark) -> DataFrame:
    """Number of distinct keys present in more than one row (0 when the key columns are missing)."""
    if df is None:
        return spark.range(1).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(0).cast("bigint").alias("n_violations")
        )
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("n_violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_violations"
    )


def validate_inputs(accounts: DataFrame, billing: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with the number of violations.

    accounts: missing_columns, null_customer_id, null_signup_date,
    negative_cac (null and zero pass), duplicate_customer_id (ids in more
    than one row). billing_months: missing_columns, null_customer_id,
    null_billing_date, duplicate_customer_month (customer and month pairs in
    more than one row). All nine rows are always present.
    """
    acols, bcols = set(accounts.columns), set(billing.columns)
    account_checks = {
        "null_customer_id": F.col("customer_id").isNull() if "customer_id" in acols else None,
        "null_signup_date": F.col("signup_date").isNull() if "signup_date" in acols else None,
        "negative_cac": (F.col("cac") < 0) if "cac" in acols else None,
    }
    billing_checks = {
        "null_customer_id": F.col("customer_id").isNull() if "customer_id" in bcols else None,
        "null_billing_date": F.col("billing_date").isNull() if "billing_date" in bcols else None,
    }
    spark = accounts.sparkSession
    ids = accounts.filter(F.col("customer_id").isNotNull()) if "customer_id" in acols else None
    pairs = None
    if {"customer_id", "billing_date"} <= bcols:
        pairs = billing.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull()).select(
            "customer_id", month_start("billing_date").alias("month")
        )
    parts = [
        _rules(accounts, "accounts", account_checks, ACCOUNT_COLUMNS),
        _duplicate_keys(ids, ["customer_id"], "accounts", "duplicate_customer_id", spark),
        _rules(billing, "billing_months", billing_checks, BILLING_COLUMNS),
        _duplicate_keys(pairs, ["customer_id", "month"], "billing_months", "duplicate_customer_month", spark),
    ]
    return reduce(DataFrame.unionByName, parts)


def enforce(report: DataFrame) -> DataFrame:
    """Fail when the violation report has any count above 0 (strict mode)."""
    bad = report.filter(F.col("n_violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.n_violations}" for r in bad)
        raise InputValidationError(f"input rules violated: {detail}")
    return report
