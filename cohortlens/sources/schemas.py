"""Declared schemas of the raw exports, so nothing is inferred at read time.

Timestamps are local wall-clock times without a zone (``TIMESTAMP_NTZ``),
so month boundaries never shift with the session time zone.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("customer_id", StringType()),
    ("signup_date", DateType()),
    ("acquisition_channel", StringType()),
    ("initial_plan", StringType()),
    ("cac", DoubleType()),
    ("country", StringType()),
    ("payment_method", StringType()),
)

BILLING_MONTHS = _schema(
    ("customer_id", StringType()),
    ("billing_date", DateType()),
    ("mrr", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

INVOICE_LINES = _schema(
    ("invoice", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", IntegerType()),
    ("invoice_date", TimestampNTZType()),
    ("price", DoubleType()),
    ("customer_no", DoubleType()),
    ("country", StringType()),
    ("source_batch", StringType()),
    ("loaded_at", TimestampNTZType()),
)

ACCOUNT_SNAPSHOTS = _schema(
    ("account_code", StringType()),
    ("tenure", IntegerType()),
    ("monthly_charges", DoubleType()),
    ("total_charges", StringType()),
    ("churn", StringType()),
    ("contract", StringType()),
    ("internet_service", StringType()),
    ("payment_method", StringType()),
    ("paperless_billing", StringType()),
)

CHANNEL_ASSUMPTIONS = _schema(
    ("channel", StringType()),
    ("share", DoubleType()),
    ("cac_mean", DoubleType()),
    ("cac_sd", DoubleType()),
    ("cac_min", DoubleType()),
    ("cac_max", DoubleType()),
)

WHAT_IF_SCENARIOS = _schema(
    ("scenario_id", LongType()),
    ("cac_shock", DoubleType()),
    ("retention_shift", DoubleType()),
)

SURVIVAL_PARAMS = _schema(
    ("param_id", LongType()),
    ("model", StringType()),
    ("alpha", DoubleType()),
    ("beta", DoubleType()),
    ("shape_k", DoubleType()),
    ("scale_lambda", DoubleType()),
    ("observed_tenure", IntegerType()),
)

RAW_TABLES = {
    "accounts": ACCOUNTS,
    "billing_months": BILLING_MONTHS,
    "invoice_lines": INVOICE_LINES,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "channel_assumptions": CHANNEL_ASSUMPTIONS,
    "what_if_scenarios": WHAT_IF_SCENARIOS,
    "survival_params": SURVIVAL_PARAMS,
}
