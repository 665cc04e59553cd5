"""From a point-in-time account snapshot to monthly billing under a constant-charge assumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.operators.transactions import assign_assumed_economics


def _anchor(anchor: str):
    return F.lit(anchor).cast("date")


def snapshot_signup(anchor: str = defaults.SNAPSHOT_ANCHOR):
    return F.add_months(_anchor(anchor), -F.col("tenure"))


def billed_months() -> "F.Column":
    """Months billed: tenure + 1 when still active (churn exactly ``No``), else max(tenure, 1).

    Without the extra month every active account would read as churned; a
    churned account with tenure 0 is billed in the anchor month.
    """
    return F.when(F.col("churn") == "No", F.col("tenure") + 1).otherwise(F.greatest(F.col("tenure"), F.lit(1)))


def snapshot_to_billing(snapshot: DataFrame, anchor: str = defaults.SNAPSHOT_ANCHOR) -> DataFrame:
    """One event per billed month from the signup month on, each at the monthly charge rounded to cents."""
    rows = snapshot.select(
        F.col("account_code").alias("customer_id"),
        snapshot_signup(anchor).alias("_signup"),
        F.bround("monthly_charges", 2).alias("mrr"),
        F.explode(F.sequence(F.lit(0), billed_months() - 1)).alias("_k"),
    )
    return rows.select("customer_id", F.add_months("_signup", F.col("_k")).alias("month"), "mrr")


def snapshot_customers(
    snapshot: DataFrame,
    assumptions: DataFrame,
    seed: int = defaults.ASSUMED_ECONOMICS_SEED,
    anchor: str = defaults.SNAPSHOT_ANCHOR,
) -> DataFrame:
    """Customer table of a snapshot: contract as plan, service and payment attributes, assumed channel and CAC."""
    base = snapshot.select(
        F.col("account_code").alias("customer_id"),
        snapshot_signup(anchor).alias("signup_date"),
        F.col("contract").alias("initial_plan"),
        "internet_service",
        "payment_method",
    )
    drawn = assign_assumed_economics(base.select("customer_id"), assumptions, seed)
    return base.join(drawn, "customer_id")


#: The values that the search for a median still has to sort are about this share of all.
MEDIAN_SHARE = 1e-5


def exact_median(values: DataFrame) -> float | None:
    """Median of the only column, nulls skipped; the mean of the two middle values for an even count.

    A quantile sketch, whose rank error is bounded, gives two values that
    enclose the middle. Only distinct values between them are sorted, so no
    task holds the whole column.
    """
    name = values.columns[0]
    values = values.where(F.col(name).isNotNull())
    accuracy = int(4 / MEDIAN_SHARE)
    ends = [0.5 - MEDIAN_SHARE / 2, 0.5 + MEDIAN_SHARE / 2]
    enclosing = values.agg(F.percentile_approx(name, ends, accuracy)).first()[0]
    if enclosing is None:
        return None
    low, high = enclosing
    count, below = values.agg(F.count(name), F.count_if(F.col(name) < low)).first()
    up_to = F.sum("n").over(Window.orderBy(name)) + below
    middle = values.where(F.col(name).between(low, high)).groupBy(name).agg(F.count("*").alias("n")).withColumn("up_to", up_to)
    ranks = [(count + 1) // 2, count // 2 + 1]
    lower, upper = middle.agg(*[F.min(F.when(F.col("up_to") >= rank, F.col(name))) for rank in ranks]).first()
    return (lower + upper) / 2


def snapshot_diagnostics(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Counts, churn rate, tenure range, tenure-0 accounts and how well a constant charge explains totals.

    The error is the median over accounts with tenure above 0 and a total
    that parses (after trimming) of ``|tenure x charge - total| / max(total, 1)``,
    rounded to 4 places.
    """
    total = F.trim(F.col("total_charges")).try_cast("double")
    err = F.abs(F.col("tenure") * F.col("monthly_charges") - total) / F.greatest(total, F.lit(1.0))
    checked = F.when((F.col("tenure") > 0) & total.isNotNull(), err)
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("n_customers"),
        (F.count_if(F.col("churn") == "Yes") / F.count(F.lit(1))).alias("churn_rate"),
        F.min("tenure").cast("int").alias("tenure_min"),
        F.max("tenure").cast("int").alias("tenure_max"),
        F.count_if(F.col("tenure") == 0).alias("single_month_cohort_customers"),
        F.bround(F.lit(exact_median(snapshot.select(checked.alias("error")))).cast("double"), 4).alias("constant_mrr_median_pct_error"),
    )
    return agg.select(
        "n_customers",
        events.select(F.count(F.lit(1))).scalar().alias("n_events"),
        "churn_rate",
        "tenure_min",
        "tenure_max",
        "single_month_cohort_customers",
        "constant_mrr_median_pct_error",
    )
