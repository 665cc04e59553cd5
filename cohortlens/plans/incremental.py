"""Incremental refresh of a stored customer panel.

The panel is stored as one row per customer with the months at which its amount
changed, and expanded to months when it is read. So when a later month arrives,
every customer's rows reach it without a file being rewritten. Customers, revenue
events and panel lie in the same hash buckets. A run merges what arrived into the
buckets it touches and commits them at once; a run that stops part way changes
nothing, and the next one starts from the last commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.columns import months_from
from cohortlens.operators.panel import activity_of, check_revenue_model
from cohortlens.sources.accounts import load_customers
from cohortlens.sources.billing import load_revenue_events
from cohortlens.sources.versions import BucketedTables

BUCKETS = 64


def amount_changes(customers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer: its columns and ``changes``, the months from which its amount differs.

    A month without an event, or with a null amount, counts 0. Events before the
    signup month or of unknown customers appear nowhere. The last change is to 0,
    one month after the last event, and holds for all later months.
    """
    paid = F.struct("month", F.coalesce("mrr", F.lit(0.0)).alias("mrr"))
    known = events.join(customers.select("customer_id", "cohort_month"), "customer_id").where("month >= cohort_month")
    by_customer = known.groupBy("customer_id").agg(F.array_sort(F.collect_list(paid)).alias("paid"))

    nothing = F.expr("cast(array() AS array<struct<month: date, mrr: double>>)")

    def zero_from(month: Column) -> Column:
        return F.array(F.struct(month.alias("month"), F.lit(0.0).alias("mrr")))

    def with_gap(event: Column, i: Column) -> Column:
        """The event, and 0 from the month after it if nothing was billed then."""
        after = F.add_months(event["month"], 1)
        return F.concat(F.array(event), F.when(F.get("paid", i + 1)["month"] == after, nothing).otherwise(zero_from(after)))

    joined = customers.join(by_customer, "customer_id", "left").withColumn("paid", F.coalesce("paid", nothing))
    billed_at_signup = F.get("paid", F.lit(0))["month"] == F.col("cohort_month")
    start = F.when(billed_at_signup, nothing).otherwise(zero_from(F.col("cohort_month")))
    joined = joined.withColumn("steps", F.concat(start, F.flatten(F.transform("paid", with_gap)))).drop("paid")
    changed = F.filter("steps", lambda step, i: (i == 0) | (step["mrr"] != F.get("steps", i - 1)["mrr"]))
    return joined.withColumn("changes", changed).drop("steps")


def expanded(changes: DataFrame, latest: dt.date | None) -> DataFrame:
    """Panel rows with ``mrr`` from the signup month to ``latest``, without activity."""
    last = F.lit(latest).cast("date")
    until = F.transform("changes", lambda c, i: F.struct(
        c["month"].alias("since"), F.least(F.coalesce(F.add_months(F.get("changes", i + 1)["month"], -1), last), last).alias("until"), c["mrr"].alias("mrr")
    ))
    spans = changes.withColumn("span", F.explode(until)).where("span.since <= span.until")
    months = F.explode(F.sequence("span.since", "span.until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    rows = spans.select("*", months).withColumns({"tenure_month": months_from("cohort_month", "month").cast("int"), "mrr": F.col("span.mrr")})
    return rows.drop("changes", "span", "signup_date")


def stored_panel(
    spark: SparkSession,
    state_dir: str,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
) -> DataFrame | None:
    """The panel after the last completed run, or None before the first."""
    store = BucketedTables(spark, state_dir)
    changes = store.read("panel")
    if changes is None:
        return None
    latest = store.last.info["latest"]
    grid = expanded(changes, latest and dt.date.fromisoformat(latest))
    return activity_of(grid, revenue_model, reactivation_window)


def refresh_panel(
    spark: SparkSession,
    state_dir: str,
    new_accounts: DataFrame,
    new_billing: DataFrame,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Apply one arrival of accounts and billing rows to the panel stored under ``state_dir``.

    Returns the refreshed panel. Once every row has arrived, it equals
    ``customer_panel`` over the full inputs, whatever the number and size of the
    runs. Billing rows may come before their accounts, which then get their full
    history.
    """
    check_revenue_model(revenue_model, reactivation_window)
    store = BucketedTables(spark, state_dir, buckets=buckets)
    arrived, billed = load_customers(new_accounts).persist(), load_revenue_events(new_billing).persist()
    touched = store.touched(arrived, billed)
    customers, events = store.read("customers", touched), store.read("events", touched)
    if customers is None:
        customers, events = arrived, billed
    else:
        customers = customers.join(arrived.select("customer_id"), "customer_id", "left_anti").unionByName(arrived)
        # Merged rows keep no billing day, which only orders equal amounts.
        events = load_revenue_events(events.unionByName(billed).withColumnRenamed("month", "billing_date"))
    months = [store.last.info.get("latest"), billed.select(F.max("month").cast("string")).first()[0]]
    latest = max((m for m in months if m), default=None)
    tables = {"customers": customers, "events": events, "panel": amount_changes(customers, events)}
    store.replace(tables, touched, latest=latest)
    arrived.unpersist()
    billed.unpersist()
    return stored_panel(spark, state_dir, revenue_model, reactivation_window)
