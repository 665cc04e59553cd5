"""The billing feed: one revenue event per customer and calendar month."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import money, month_start, months_from, share

#: Up to this many partitions, Spark shuffles rows straight to disk; for more, a task first buffers all the rows that it reads.
MOST_UNBUFFERED = 200
#: Billing rows that one task merges, at most about.
ROWS_PER_TASK = 500_000


def _arrival_rank():
    """Order of precedence among rows of one (customer, month).

    The latest arrival wins; among rows that arrived together, the larger
    amount wins and a null amount loses; the billing day breaks what is left.
    """
    return F.struct(
        F.col("loaded_at"),
        F.col("mrr").isNotNull(),
        F.col("mrr"),
        F.col("billing_date"),
    )


def _merged(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """The winning row of each customer and month, within each value of ``dealt_by``."""
    merged = rows.groupBy(*dealt_by, "customer_id", "month").agg(F.max(_arrival_rank()).alias("_win"))
    return merged.select("customer_id", "month", *(F.col("_win")[c].alias(c) for c in ("mrr", "loaded_at", "billing_date")))


def merge_partitions(billing: DataFrame) -> int | None:
    """Partitions that keep the merge of a stored billing feed bounded; None where one per core is enough."""
    needed = math.ceil(billing.count() / ROWS_PER_TASK)
    return needed if needed > billing.sparkSession.sparkContext.defaultParallelism else None


def load_revenue_events(billing: DataFrame, partitions: int | None = None) -> DataFrame:
    """Merge the billing feed into one event per (customer_id, month).

    Restatements replace earlier rows by arrival time, exact copies count
    once, and the winning row's ``mrr`` (sign kept, null kept) and
    ``loaded_at`` are returned. Ids are not checked against the customers.

    The merge is a plain aggregation with a partial (map-side) step, so hot
    keys and runs of copies collapse before the shuffle. That step sorts all rows
    of a file block at once. For a large feed, ``partitions`` deals the rows evenly
    over tasks first, and the events over that many tasks by ``customer_id``.
    """
    keyed = billing.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    rows = keyed.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        month_start("billing_date").alias("month"),
        "mrr",
        "loaded_at",
        "billing_date",
    )
    if partitions:
        tasks = min(partitions, MOST_UNBUFFERED)
        # By position, so that the copies of a row are dealt out as well.
        position = F.monotonically_increasing_id()
        dealt = rows.withColumn("_task", F.pmod(position, F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")
        rows = _merged(dealt, "_task").repartition(partitions, "customer_id")
    return _merged(rows).drop("billing_date")


def billing_rejects(billing: DataFrame) -> DataFrame:
    """Raw billing rows that ``load_revenue_events`` does not keep.

    One row per (reason, customer_id, month) and the number of raw rows:
    ``superseded`` for rows that lost to a later or larger row of their
    (customer, month), ``repeated_copy`` for each copy of the winning row
    beyond the first, ``null_key`` for rows without a customer or date.
    """
    rows = billing.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        "billing_date",
        "mrr",
        "loaded_at",
        month_start("billing_date").alias("month"),
    )
    keyed = rows.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    distinct_rows = keyed.groupBy("customer_id", "month", "billing_date", "mrr", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n")
    )
    rank = _arrival_rank()
    best = F.max(rank).over(Window.partitionBy("customer_id", "month"))
    flagged = distinct_rows.withColumn("_is_winner", rank.eqNullSafe(best))
    rejects = flagged.select(
        F.when(F.col("_is_winner"), F.lit("repeated_copy")).otherwise(F.lit("superseded")).alias("reason"),
        "customer_id",
        "month",
        F.when(F.col("_is_winner"), F.col("_n") - 1).otherwise(F.col("_n")).alias("n_rows"),
    )
    null_keys = (
        rows.filter(F.col("customer_id").isNull() | F.col("billing_date").isNull())
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("null_key").alias("reason"), "customer_id", "month", "n_rows")
    )
    grouped = rejects.filter(F.col("n_rows") > 0).groupBy("reason", "customer_id", "month").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return grouped.unionByName(null_keys)


def late_billing_rows(billing: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Rows per billed month and how many arrived late.

    A row is late when it arrived after the first moment of the following
    month plus ``late_after_days`` days. Every raw row counts, copies and
    restatements included.
    """
    month = month_start("billing_date")
    close = F.add_months(month, 1).cast("timestamp_ntz") + F.make_interval(days=F.lit(late_after_days))
    return (
        billing.filter(F.col("billing_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("loaded_at") > close).alias("n_late"),
        )
        .withColumn("late_share", share(F.col("n_late"), F.col("n_rows")))
    )


def revenue_revisions(billing: DataFrame) -> DataFrame:
    """Reported revenue of every billed month, as it stood 0, 1, 2, .. months after the month.

    The state after ``months_later`` months is what ``load_revenue_events`` gives from
    the rows that had arrived by the end of that month. One row per billed month and
    number of months, up to the month of the latest arrival. Every customer's
    winning amount is followed through time, and only its changes are summed, so
    the feed is aggregated once whatever the number of months.
    """
    keyed = billing.filter(F.col("customer_id").isNotNull() & F.col("billing_date").isNotNull())
    month = month_start("billing_date")
    later = F.greatest(months_from(month, "loaded_at"), F.lit(0)).alias("months_later")
    arrived = keyed.groupBy("customer_id", month.alias("month"), later).agg(F.max(_arrival_rank()).alias("_win"))
    through_time = Window.partitionBy("customer_id", "month").orderBy("months_later")
    amount = F.coalesce(money(F.max("_win").over(through_time)["mrr"]), F.lit(0).cast("decimal(20,6)"))
    states = arrived.select("customer_id", "month", "months_later", amount.alias("amount"))
    before = F.lag("amount").over(through_time)
    changes = states.select(
        "month", "months_later", (F.col("amount") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().cast("int").alias("new")
    )
    changes = changes.groupBy("month", "months_later").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    # From here on there is at most one row per pair of months.
    last = billing.select(F.max("loaded_at")).scalar()
    months = F.greatest(months_from("month", last), F.lit(0))
    every = changes.select("month").distinct().select("month", F.explode(F.sequence(F.lit(0), months)).alias("months_later"))
    so_far = Window.partitionBy("month").orderBy("months_later")
    return every.join(changes, ["month", "months_later"], "left").select(
        "month",
        "months_later",
        F.coalesce(F.sum("change").over(so_far).cast("double"), F.lit(0.0)).alias("reported_mrr"),
        F.coalesce(F.sum("new").over(so_far), F.lit(0)).cast("bigint").alias("n_customers"),
    )


def orphan_and_presignup_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events that the customer panel cannot hold, with a reason.

    ``orphan`` when the id is not a loaded customer, ``pre_signup`` when the
    month is before the customer's signup month. Ids match verbatim.
    """
    known = customers.select("customer_id", F.col("cohort_month").alias("_cohort"))
    joined = events.join(known, "customer_id", "left")
    reason = F.when(F.col("_cohort").isNull(), F.lit("orphan")).when(
        F.col("month") < F.col("_cohort"), F.lit("pre_signup")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("customer_id", "month", "mrr", "reason")
    )
