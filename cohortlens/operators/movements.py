"""Month-to-month movements: recurring revenue by cause, and returns after silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import money, months_from

MOVEMENTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def mrr_movements(panel: DataFrame) -> DataFrame:
    """Opening and closing recurring revenue of every panel month, and what changed it.

    A customer's recurring revenue is its ``mrr`` if positive, else 0, so a refund
    month counts 0. Its change since the month before is new (it never paid
    before), reactivated (it paid before, but not last month), expansion,
    contraction or churned; all are amounts of 0 or more. Opening plus the first
    three less the last two is closing. The per-customer windows run inside the
    panel's customer partitions, and only sums per month are shuffled.
    """
    history = Window.partitionBy("customer_id").orderBy("tenure_month")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    amount = F.greatest(money("mrr"), F.lit(0).cast("decimal(20,6)"))
    rows = panel.select("customer_id", "tenure_month", "month", amount.alias("now"))
    rows = rows.select("month", "now", F.lag("now", 1, 0).over(history).alias("before"), F.max("now").over(earlier).alias("highest"))
    change = F.col("now") - F.col("before")
    starts = (F.col("before") == 0) & (F.col("now") > 0)
    paid_before = F.coalesce(F.col("highest") > 0, F.lit(False))
    causes = {
        "new_mrr": F.when(starts & ~paid_before, change),
        "reactivated_mrr": F.when(starts & paid_before, change),
        "expansion_mrr": F.when((F.col("before") > 0) & (change > 0), change),
        "contraction_mrr": F.when((F.col("now") > 0) & (change < 0), -change),
        "churned_mrr": F.when((F.col("before") > 0) & (F.col("now") == 0), F.col("before")),
    }
    months = rows.groupBy("month").agg(F.sum("now").alias("closing_mrr"), *(F.sum(c).alias(name) for name, c in causes.items()))
    # One row per month is left here.
    opening = F.lag("closing_mrr").over(Window.orderBy("month"))
    return months.select(
        "month",
        *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in [("opening_mrr", opening), *((m, F.col(m)) for m in MOVEMENTS)]),
        F.col("closing_mrr").cast("double").alias("closing_mrr"),
    )


def returns_after_silence(revenue: DataFrame) -> DataFrame:
    """How often customers transact again after each length of silence.

    ``revenue`` holds one row per customer and month with a net ``mrr``; a month
    transacts if that is not 0. A silence is a run of months without, after a
    transacting month, up to the next one or, still open, to the latest month of
    the data. One row per length from 1 to the longest: silences that reach it,
    those of them that ended later, those of exactly this length that returned or
    are open, and the share of the decided ones that returned.
    """
    latest = revenue.select(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    gaps = revenue.where("mrr <> 0").select("month", following.alias("following"))
    returned = F.col("following").isNotNull()
    silent = F.when(returned, months_from("month", "following") - 1).otherwise(months_from("month", latest))
    lengths = gaps.select(silent.alias("silent_months"), returned.alias("returned")).where("silent_months > 0")
    counts = lengths.groupBy("silent_months").agg(F.count_if("returned").alias("n_returned"), F.count_if(~F.col("returned")).alias("n_open"))
    # From here on there is one row per length of silence, at most the months in the data.
    every = counts.agg(F.max("silent_months").alias("top")).where("top > 0")
    every = every.select(F.explode(F.sequence(F.lit(1), F.col("top").cast("int"))).alias("silent_months"))
    counts = every.join(counts, "silent_months", "left").na.fill(0, ["n_returned", "n_open"])
    at_least = Window.orderBy(F.col("silent_months").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.sum(F.col("n_returned") + F.col("n_open")).over(at_least)
    counts = counts.select("*", reached.alias("n_reached"), F.sum("n_returned").over(at_least).alias("n_returned_later"))
    return counts.select(
        "silent_months",
        "n_reached",
        "n_returned_later",
        "n_returned",
        "n_open",
        F.try_divide(F.col("n_returned").cast("double"), F.col("n_reached") - F.col("n_open")).alias("return_rate"),
    )
