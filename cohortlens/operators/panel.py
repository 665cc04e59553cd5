"""The dense customer-month panel and its activity models.

The panel has one row per customer per month, from the signup month to the
latest month of the whole dataset. It is the largest table of the analysis
(customers x months), so it is built to never be shuffled: events are first
gathered per customer (a map from month to amount, bounded by the months in
the data), joined to the customers on ``customer_id``, and only then expanded
with ``posexplode(sequence(...))``. The result keeps the join's hash
partitioning by ``customer_id``, so the per-customer windows and aggregations
downstream run without another exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults

#: Customers whose panel rows one task holds, at most about.
CUSTOMERS_PER_TASK = 20_000
PANEL_HEAD = ("customer_id", "cohort_month", "month", "tenure_month", "mrr", "is_active", "activity_state")

def _by_tenure():
    return Window.partitionBy("customer_id").orderBy("tenure_month")


def check_revenue_model(revenue_model: str, reactivation_window: int = defaults.REACTIVATION_WINDOW) -> None:
    if revenue_model not in defaults.REVENUE_MODELS:
        raise ValueError(f"unknown revenue model {revenue_model!r}; expected one of {defaults.REVENUE_MODELS}")
    lo, hi = defaults.REACTIVATION_WINDOW_RANGE
    if revenue_model == "blended" and not lo <= int(reactivation_window) <= hi:
        raise ValueError(f"reactivation window must be {lo} to {hi} months, got {reactivation_window}")


def latest_month(events: DataFrame) -> Column:
    """The latest event month over all events, as a scalar subquery column.

    Orphan, zero and null-amount events count, so one stray late event moves
    the horizon of every customer.
    """
    return events.select(F.max("month")).scalar()


def panel_partitions(accounts: DataFrame) -> int | None:
    """Partitions that keep the panel rows of a task bounded; None where one per core is enough.

    Spark sizes partitions by the rows before they are expanded to months, so a large
    panel needs an explicit number. ``accounts`` is the stored customer table: only its
    row count is read.
    """
    needed = math.ceil(accounts.count() / CUSTOMERS_PER_TASK)
    return needed if needed > accounts.sparkSession.sparkContext.defaultParallelism else None


def _attribute_columns(customers: DataFrame) -> list[str]:
    skip = {"customer_id", "signup_date", "cohort_month"}
    return [c for c in customers.columns if c not in skip]


def month_grid(
    customers: DataFrame, events: DataFrame, latest: Column | None = None, partitions: int | None = None
) -> DataFrame:
    """Panel rows with ``mrr`` (0 where nothing was billed), before any activity model.

    Customers who sign up after the latest month get no rows; events of
    unknown customers or before the signup month appear nowhere.
    """
    last = latest_month(events) if latest is None else latest
    if partitions:
        customers, events = (rows.repartition(partitions, "customer_id") for rows in (customers, events))
    by_customer = events.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "mrr"))).alias("_mrr_by_month")
    )
    attrs = _attribute_columns(customers)
    eligible = customers.filter(F.col("cohort_month") <= last)
    joined = eligible.join(by_customer, "customer_id", "left")
    spine = F.sequence(F.col("cohort_month"), last, F.expr("INTERVAL 1 MONTH"))
    grid = joined.select(
        "customer_id",
        "cohort_month",
        "_mrr_by_month",
        *attrs,
        F.posexplode(spine).alias("tenure_month", "month"),
    )
    mrr = F.coalesce(F.try_element_at(F.col("_mrr_by_month"), F.col("month")), F.lit(0.0))
    return grid.select(
        "customer_id",
        "cohort_month",
        "month",
        F.col("tenure_month").cast("int").alias("tenure_month"),
        mrr.cast("double").alias("mrr"),
        *attrs,
    )


def with_subscription_activity(grid: DataFrame) -> DataFrame:
    """Active when the month bills a positive amount; tested month by month, so customers can return."""
    active = F.col("mrr") > 0
    return grid.withColumns(
        {
            "is_active": active,
            "activity_state": F.when(active, F.lit("active")).otherwise(F.lit("churned")),
        }
    )


def with_blended_activity(grid: DataFrame, reactivation_window: int = defaults.REACTIVATION_WINDOW) -> DataFrame:
    """Active when the customer transacted (non-zero amount) in any of the last ``w`` panel months.

    A refund-only month transacts, a month netting to zero does not. State is
    ``active`` when this month transacted, ``dormant`` when only an earlier
    month of the window did, else ``churned``.
    """
    w = int(reactivation_window)
    transacts = F.col("mrr") != 0
    trailing = _by_tenure().rowsBetween(1 - w, Window.currentRow)
    active = F.coalesce(F.bool_or(transacts).over(trailing), F.lit(False))
    state = F.when(transacts, F.lit("active")).when(F.col("is_active"), F.lit("dormant")).otherwise(F.lit("churned"))
    return grid.withColumn("is_active", active).withColumn("activity_state", state)


def _ordered(panel: DataFrame) -> DataFrame:
    rest = [c for c in panel.columns if c not in PANEL_HEAD]
    return panel.select(*PANEL_HEAD, *rest)


def activity_of(grid: DataFrame, revenue_model: str, reactivation_window: int) -> DataFrame:
    """The panel: grid rows with the activity columns of the revenue model."""
    if revenue_model == "subscription":
        return _ordered(with_subscription_activity(grid))
    return _ordered(with_blended_activity(grid, reactivation_window))


def customer_panel(
    customers: DataFrame,
    events: DataFrame,
    revenue_model: str = defaults.REVENUE_MODEL,
    reactivation_window: int = defaults.REACTIVATION_WINDOW,
    latest: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Dense panel with revenue, activity and every customer attribute.

    ``revenue_model`` is ``subscription`` (active when billed a positive
    amount) or ``blended`` (active when transacting within the reactivation
    window). ``latest`` overrides the horizon, e.g. to keep the full data's
    latest month after filtering. ``partitions`` deals the customers over that many
    tasks (see ``panel_partitions``). An unknown model raises ``ValueError``.
    """
    check_revenue_model(revenue_model, reactivation_window)
    return activity_of(month_grid(customers, events, latest, partitions), revenue_model, reactivation_window)
