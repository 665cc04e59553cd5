"""From a raw invoice log to customers and monthly revenue of a repeat-purchase business.

One wholesale buyer can hold a large share of all lines. Every aggregation
by buyer here is a plain ``groupBy`` whose partial (map-side) step collapses
a hot buyer's lines per partition before the shuffle, so no task receives
the buyer's raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.columns import month_index, month_start
from cohortlens.functions.draws import standard_normal, uniform

CUSTOMER_PREFIX = "RETAIL-"
CLEAN_COLUMNS = (
    "customer_id", "invoice", "stock_code", "description", "quantity", "price", "revenue",
    "invoice_date", "month", "country", "source_batch",
)


def drop_reason() -> Column:
    """Why an invoice line is not kept: no buyer, or a price of 0 or less."""
    return F.when(F.col("customer_no").isNull(), F.lit("null_customer")).when(
        F.col("price") <= 0, F.lit("non_positive_price")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Priced lines of known buyers, with ``customer_id``, ``revenue`` and ``month``.

    Lines without a buyer or with a price of 0 or less are dropped; returns
    (negative quantity) are kept; nothing is de-duplicated, so copies and
    lines exported in both batches count as often as they occur. The id is
    ``RETAIL-`` plus the buyer number as a whole number. The month is taken
    from the wall-clock invoice time.
    """
    kept = lines.filter(drop_reason().isNull())
    return kept.select(
        F.concat(F.lit(CUSTOMER_PREFIX), F.col("customer_no").cast("decimal(20,0)").cast("string")).alias(
            "customer_id"
        ),
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).alias("revenue"),
        "invoice_date",
        month_start("invoice_date").alias("month"),
        "country",
        "source_batch",
    )


def clean_transactions(*batches: DataFrame) -> DataFrame:
    """Append export batches without de-duplication and clean the lines (see ``clean_lines``)."""
    frames = list(batches)
    lines = frames[0]
    for other in frames[1:]:
        lines = lines.unionByName(other)
    return clean_lines(lines)


def customers_from_transactions(clean: DataFrame) -> DataFrame:
    """One customer per buyer: first purchase month and most frequent country (ties: lowest value).

    Every line counts, copies and returns included; country text compares
    exactly. The plan is ``n/a``: the log has none.
    """
    return clean.groupBy("customer_id").agg(
        F.min("month").alias("signup_date"),
        F.mode("country", deterministic=True).alias("country"),
    ).select("customer_id", "signup_date", "country", F.lit("n/a").alias("initial_plan"))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Net revenue per (customer_id, month): exact decimal sum of quantity x price, rounded half to even to cents."""
    line = F.col("quantity").cast("decimal(12,0)") * F.col("price").cast("decimal(20,6)")
    return clean.groupBy("customer_id", "month").agg(F.bround(F.sum(line), 2).cast("double").alias("mrr"))


def transaction_diagnostics(lines: DataFrame, clean: DataFrame, customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """One-row health summary of the reshaping.

    ``share_customers_below_full_span`` is the share of customers with fewer
    revenue months than the calendar months from the earliest to the latest
    cleaned month; it does not test for a gap followed by a repeat.
    """
    span = clean.select(
        (F.max(month_index("month")) - F.min(month_index("month")) + 1).alias("_span")
    ).scalar()
    active = revenue.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_months"))
    per_customer = active.agg(
        F.median("_months").cast("double").alias("median_active_months_per_customer"),
        (F.count_if(F.col("_months") < span) / F.count(F.lit(1))).alias("share_customers_below_full_span"),
    )
    return per_customer.select(
        lines.select(F.count(F.lit(1))).scalar().alias("n_raw_transaction_rows"),
        lines.select(F.count_if(F.col("customer_no").isNull())).scalar().alias("n_rows_dropped_no_customer_id"),
        customers.select(F.count(F.lit(1))).scalar().alias("n_customers"),
        revenue.select(F.count(F.lit(1))).scalar().alias("n_events"),
        "median_active_months_per_customer",
        "share_customers_below_full_span",
    )


def channel_bounds(assumptions: DataFrame) -> Column:
    """The assumptions table as one array of (channel, lo, hi, mean, sd, min, max), shares normalised.

    A scalar subquery: the table has one row per channel, so the array is
    small and is computed once, then shared by every task.
    """
    from pyspark.sql import Window

    total = F.sum("share").over(Window.partitionBy())
    upto = F.sum("share").over(Window.orderBy("channel").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bounds = assumptions.select(
        "channel", ((upto - F.col("share")) / total).alias("lo"), (upto / total).alias("hi"),
        "cac_mean", "cac_sd", "cac_min", "cac_max",
    )
    return bounds.select(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "channel", "cac_mean", "cac_sd", "cac_min", "cac_max")))
    ).scalar()


def assign_assumed_economics(
    customers: DataFrame, assumptions: DataFrame, seed: int = defaults.ASSUMED_ECONOMICS_SEED
) -> DataFrame:
    """Assumed acquisition channel and CAC for customers that have none, labelled as assumed.

    The channel is drawn with probability ``share``; the CAC is a normal draw
    with the channel's mean and sd, clipped to its bounds and rounded to
    cents. Draws are keyed by (seed, customer_id), so they repeat whatever
    the partitioning.
    """
    cid = F.col("customer_id").cast("string")
    u = uniform(seed, "channel", cid)
    table = F.col("_channels")
    picked = F.filter(table, lambda r: (u >= r["lo"]) & (u < r["hi"]))
    # Guard against a draw landing on the rounding edge of the last bound.
    row = F.coalesce(picked[0], F.element_at(table, -1))
    z = standard_normal(seed, "cac", cid)
    raw = row["cac_mean"] + row["cac_sd"] * z
    cac = F.bround(F.least(F.greatest(raw, row["cac_min"]), row["cac_max"]), 2)
    customers = customers.withColumn("_channels", channel_bounds(assumptions))
    return customers.select(
        "customer_id",
        row["channel"].alias("acquisition_channel"),
        cac.alias("cac"),
        F.lit(True).alias("cac_is_assumed"),
    )
