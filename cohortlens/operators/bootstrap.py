"""Bootstrap resampling of customers, as Spark jobs.

A replicate draws exactly ``n`` customers with replacement from a group of
``n``. No row is made per draw. A survival curve depends on its customers only
through their life table, so a replicate of it is one multinomial draw over the
cells of that table. For payback curves the customers of a segment lie in hash
buckets of bounded size: a multinomial draw splits a replicate's picks over the
buckets, and each bucket resamples its own customers and returns only sums.
Draws are seeded by keys, so they repeat for a seed whatever the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.operators.payback import crossing

#: Customers that one task resamples at a time, about.
BUCKET_CUSTOMERS = 10_000
#: Replicates whose split over the buckets is drawn at once.
REPLICATE_BLOCK = 25


def _generator(*keys) -> np.random.Generator:
    """A random generator of its own for every combination of keys."""
    return np.random.default_rng(int.from_bytes(hashlib.sha256("|".join(map(str, keys)).encode()).digest(), "big"))


def _replicate_blocks(replicates: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(int(replicates) - 1), F.lit(REPLICATE_BLOCK))).alias("first_replicate")


def _split_picks(replicates: int, seed: int) -> Callable:
    def split(key: tuple, buckets: pd.DataFrame) -> pd.DataFrame:
        segment, first = key
        buckets = buckets.sort_values("bucket")
        size = buckets["size"].to_numpy()
        count = min(REPLICATE_BLOCK, replicates - first)
        picks = _generator(seed, "buckets", segment, first).multinomial(size.sum(), size / size.sum(), size=count)
        return buckets[["segment", "bucket", "first_replicate"]].assign(picks=list(picks.T))

    return split


def _resample_bucket(seed: int) -> Callable:
    def resample(key: tuple, points: pd.DataFrame, picks: pd.DataFrame) -> pd.DataFrame:
        segment, bucket = key
        points = points.sort_values(["customer_id", "t"])
        customer, ids = pd.factorize(points["customer_id"])
        months, month = np.unique(points["t"], return_inverse=True)
        steps = {name: points[name].to_numpy() for name in ("d_slope", "d_intercept", "d_count")}
        draws = _generator(seed, "customers", segment, bucket)
        result = []
        for block in picks.sort_values("first_replicate").itertuples():
            for replicate, count in enumerate(block.picks, block.first_replicate):
                weight = np.bincount(draws.integers(0, len(ids), count), minlength=len(ids))[customer]
                sums = {name: np.bincount(month, weight * step, len(months)) for name, step in steps.items()}
                result.append(pd.DataFrame({"segment": segment, "replicate": replicate, "t": months} | sums))
        return pd.concat(result)

    return resample


def resampled_sums(points: DataFrame, members: DataFrame, replicates: int, seed: int, bucket_customers: int = BUCKET_CUSTOMERS) -> DataFrame:
    """Sum the change points of the customers drawn in each replicate: (segment, replicate, t) and the three sums.

    ``members`` has one row per (customer_id, segment) and ``points`` at least
    one row for each of them. Only sums per bucket are shuffled, never draws.
    """
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.pmod(F.xxhash64("customer_id"), F.ceil(F.col("_n") / F.lit(bucket_customers)))
    placed = members.join(sizes, "segment").select("customer_id", "segment", bucket.alias("bucket"))
    picks = (
        placed.groupBy("segment", "bucket")
        .agg(F.count(F.lit(1)).alias("size"))
        .select("*", _replicate_blocks(replicates))
        .groupBy("segment", "first_replicate")
        .applyInPandas(_split_picks(replicates, seed), "segment string, bucket long, first_replicate int, picks array<long>")
    )
    sums = (
        points.join(placed, "customer_id")
        .groupBy("segment", "bucket")
        .cogroup(picks.groupBy("segment", "bucket"))
        .applyInPandas(_resample_bucket(seed), "segment string, replicate int, t int, d_slope double, d_intercept double, d_count double")
    )
    return sums.groupBy("segment", "replicate", "t").agg(*(F.sum(c).alias(c) for c in ("d_slope", "d_intercept", "d_count")))


def customer_margin_deltas(panel: DataFrame) -> DataFrame:
    """Each customer's cumulative revenue curve as sparse change points.

    A customer's running revenue at tenure t is ``slope(t) x t + intercept(t)``,
    where slope and intercept change only where the monthly amount changes
    (``+d`` to the slope and ``d x (1 - t)`` to the intercept), and both
    drop back to 0 after the last observed month. Observation starts at
    tenure 0 (``count`` +1) and ends after the last month (``count`` -1).
    Constant runs of billing therefore cost one row, not one per month.
    """
    by_t = Window.partitionBy("customer_id").orderBy("tenure_month")
    running = by_t.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = panel.select(
        "customer_id",
        "tenure_month",
        F.col("mrr").cast("double").alias("mrr"),
        (F.col("mrr") - F.coalesce(F.lag("mrr").over(by_t), F.lit(0.0))).alias("_d"),
        F.sum("mrr").over(running).alias("_cum"),
        F.max("tenure_month").over(by_t.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_last"),
    )
    changed = (F.col("_d") != 0) | (F.col("tenure_month") == 0)
    leaves = F.col("tenure_month") == F.col("_last")
    change = F.struct(
        F.col("tenure_month").alias("t"),
        F.col("_d").alias("d_slope"),
        (F.col("_d") * (F.lit(1) - F.col("tenure_month"))).alias("d_intercept"),
        F.when(F.col("tenure_month") == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("d_count"),
    )
    exit_ = F.struct(
        (F.col("tenure_month") + 1).alias("t"),
        (-F.col("mrr")).alias("d_slope"),
        (-(F.col("_cum") - F.col("mrr") * F.col("tenure_month"))).alias("d_intercept"),
        F.lit(-1.0).alias("d_count"),
    )
    # Both kinds of points come from one pass over the panel, and only from the few rows that have any.
    points = F.array_compact(F.array(F.when(changed, change), F.when(leaves, exit_)))
    return rows.filter(changed | leaves).select("customer_id", F.inline(points))


def replicate_curves(
    panel: DataFrame,
    customers: DataFrame,
    segment_col: str = defaults.SEGMENT_COLUMN,
    replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
    gross_margin: float = defaults.GROSS_MARGIN,
) -> DataFrame:
    """Payback curves of every bootstrap replicate of every segment.

    Customers (panel-less ones included, carrying their CAC) are resampled
    within their segment; each replicate's mean CAC skips null CAC. Per
    (segment, replicate, t): ``coverage`` = weighted customers observed at t
    over n, ``avg_cum_margin`` over them, and ``ratio`` = margin / mean CAC.

    Each customer's CAC rides along as a change point at t = -1, so the
    resample is consumed once.
    """
    members = customers.select(
        "customer_id", F.col(segment_col).cast("string").alias("segment"), "cac"
    ).filter(F.col("segment").isNotNull())
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    cac_points = members.select(
        "customer_id",
        F.lit(-1).alias("t"),
        F.coalesce(F.col("cac"), F.lit(0.0)).alias("d_slope"),
        F.when(F.col("cac").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("d_intercept"),
        F.lit(0.0).alias("d_count"),
    )
    points = customer_margin_deltas(panel).unionByName(cac_points)
    sums = resampled_sums(points, members.select("customer_id", "segment"), replicates, seed)
    sums = sums.withColumnsRenamed({"d_slope": "_s", "d_intercept": "_i", "d_count": "_c"})
    # Per replicate: mean CAC from the t = -1 points; last observed tenure is one before the last exit. The other
    # points are looked up in a map by tenure, so that the resample is computed once.
    per_rep = sums.groupBy("segment", "replicate").agg(
        F.try_divide(F.max(F.when(F.col("t") == -1, F.col("_s"))), F.max(F.when(F.col("t") == -1, F.col("_i")))).alias(
            "rep_cac"
        ),
        (F.max("t") - 1).alias("_top"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("t") >= 0, F.struct("t", F.struct("_s", "_i", "_c").alias("sums"))))
        ).alias("_at"),
    )
    spine = per_rep.filter(F.col("_top") >= 0).join(sizes, "segment").select(
        "segment", "replicate", "rep_cac", "_n", "_at", F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("t")
    ).withColumn("_at", F.try_element_at("_at", "t"))
    running = Window.partitionBy("segment", "replicate").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dense = spine.select(
        "segment",
        "replicate",
        "t",
        "rep_cac",
        "_n",
        F.sum(F.coalesce("_at._s", F.lit(0.0))).over(running).alias("_slope"),
        F.sum(F.coalesce("_at._i", F.lit(0.0))).over(running).alias("_icpt"),
        F.sum(F.coalesce("_at._c", F.lit(0.0))).over(running).alias("_obs"),
    )
    margin = F.lit(float(gross_margin)) * (F.col("_slope") * F.col("t") + F.col("_icpt")) / F.col("_obs")
    return dense.filter(F.col("_obs") > 0.5).select(
        "segment",
        "replicate",
        F.col("t").cast("int").alias("tenure_month"),
        (F.col("_obs") / F.col("_n")).alias("coverage"),
        margin.alias("avg_cum_margin"),
        "rep_cac",
        F.try_divide(margin, F.col("rep_cac")).alias("ratio"),
    )


def payback_interval(
    curves: DataFrame,
    replicates: int = defaults.PAYBACK_BOOTSTRAP_REPLICATES,
    alpha: float = defaults.BOOTSTRAP_ALPHA,
    min_coverage: float = defaults.MIN_COVERAGE,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Bootstrap interval of each segment's payback month and the share of replicates paying back.

    A replicate pays back at its first t with coverage >= ``min_coverage``
    and margin >= its mean CAC. The interval (linear percentiles) uses the
    replicates that paid back and is null when fewer than
    ``max(5, floor(0.1 x B))`` did. With ``segments`` (a ``segment``
    column), every listed segment gets a row, so one whose customers have no
    panel months reports a share of 0.
    """
    hit = (F.col("coverage") >= min_coverage) & F.col("rep_cac").isNotNull() & crossing(
        F.col("avg_cum_margin"), F.col("rep_cac")
    )
    firsts = curves.groupBy("segment", "replicate").agg(
        F.min(F.when(hit, F.col("tenure_month"))).alias("_first")
    )
    need = max(5, int(0.1 * replicates))
    agg = firsts.groupBy("segment").agg(
        F.count("_first").alias("_k"),
        F.percentile("_first", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("_q"),
    )
    if segments is not None:
        agg = segments.select("segment").distinct().join(agg, "segment", "left").withColumn(
            "_k", F.coalesce(F.col("_k"), F.lit(0))
        )
    enough = F.col("_k") >= need
    return agg.select(
        "segment",
        F.when(enough, F.col("_q")[0]).alias("payback_ci_lo"),
        F.when(enough, F.col("_q")[1]).alias("payback_ci_hi"),
        F.bround(F.col("_k") / F.lit(float(replicates)), 3).alias("pct_bootstrap_reached_payback"),
        F.lit(int(replicates)).alias("n_bootstrap"),
    )


def payback_curve_band(
    curves: DataFrame,
    alpha: float = defaults.BOOTSTRAP_ALPHA,
    min_coverage: float = defaults.MIN_COVERAGE,
) -> DataFrame:
    """Percentile band of the payback ratio per (segment, t) over replicates meeting coverage there."""
    covered = curves.filter((F.col("coverage") >= min_coverage) & F.col("ratio").isNotNull())
    agg = covered.groupBy("segment", "tenure_month").agg(
        F.percentile("ratio", F.array(F.lit(alpha / 2), F.lit(0.5), F.lit(1 - alpha / 2))).alias("_q")
    )
    return agg.select(
        "segment",
        "tenure_month",
        F.col("_q")[0].alias("ratio_lo"),
        F.col("_q")[1].alias("ratio_mid"),
        F.col("_q")[2].alias("ratio_hi"),
    )


def _draw_life_tables(replicates: int, seed: int) -> Callable:
    def draw(key: tuple, life: pd.DataFrame) -> pd.DataFrame:
        first, count = key[0], min(REPLICATE_BLOCK, replicates - key[0])
        life = life.sort_values("duration")
        cells = np.concatenate([life["n_events"], life["n_censored"]])
        drawn = _generator(seed, "life table", first).multinomial(cells.sum(), cells / cells.sum(), size=count)
        events, censored = np.hsplit(drawn, 2)
        return pd.DataFrame({
            "replicate": np.repeat(np.arange(first, first + count), len(life)),
            "duration": np.tile(life["duration"], count),
            "n_events": events.ravel(),
            "n_censored": censored.ravel(),
        })

    return draw


def kaplan_meier_band(
    durations: DataFrame,
    point: DataFrame,
    replicates: int = defaults.KM_BOOTSTRAP_REPLICATES,
    seed: int = defaults.BOOTSTRAP_SEED,
    alpha: float = defaults.BOOTSTRAP_ALPHA,
) -> DataFrame:
    """Bootstrap band of the all-customer Kaplan-Meier curve at the grid months.

    Every replicate draws n customers from all n; the life table of its draws
    gives its own curve, read at the grid of the original durations.
    ``point`` is the original curve on that grid (``survival_on_grid``).
    """
    from cohortlens.operators.survival import grid_step, kaplan_meier_from_life_table, life_table, step_lookup

    life = (
        life_table(durations, None)
        .select("*", _replicate_blocks(replicates))
        .groupBy("first_replicate")
        .applyInPandas(_draw_life_tables(replicates, seed), "replicate int, duration int, n_events long, n_censored long")
    )
    km = kaplan_meier_from_life_table(life, ["replicate"])
    top = durations.select(F.max("duration")).scalar()
    asks = durations.sparkSession.range(replicates).select(
        F.col("id").cast("int").alias("replicate"), F.explode(F.sequence(F.lit(0), top, grid_step(top))).alias("t")
    )
    at_grid = step_lookup(km, asks, ["replicate"])
    band = at_grid.groupBy("t").agg(
        F.percentile("survival_prob", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("_q")
    )
    return point.join(band, "t", "left").select(
        "t", "survival_prob", F.col("_q")[0].alias("ci_lo"), F.col("_q")[1].alias("ci_hi")
    )
