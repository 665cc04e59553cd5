"""Builders of small canonical tables for the tests.

All customers, events and amounts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

CUSTOMER_SCHEMA = (
    "customer_id string, signup_date date, acquisition_channel string, initial_plan string, cac double, "
    "country string, payment_method string"
)
EVENT_SCHEMA = "customer_id string, month date, mrr double, loaded_at timestamp_ntz"


def month(m: int, year: int = 2024) -> dt.date:
    return dt.date(year + (m - 1) // 12, (m - 1) % 12 + 1, 1)


def customers(spark, rows):
    """rows: (id, signup month number, channel, plan, cac)."""
    data = [(cid, month(m), ch, plan, cac, "US", "card") for cid, m, ch, plan, cac in rows]
    return spark.createDataFrame(data, CUSTOMER_SCHEMA).withColumn("cohort_month", F.col("signup_date"))


def events(spark, rows):
    """rows: (id, month number, mrr)."""
    data = [(cid, month(m), float(v) if v is not None else None, dt.datetime(2024, 1, 1)) for cid, m, v in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
