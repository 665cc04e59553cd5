"""Scenarios and bootstrap intervals on small hand-built inputs."""

# The customers, events and scenarios below are made up for these tests.

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import bootstrap, lifetime, payback, scenarios, survival
from cohortlens.operators.panel import customer_panel
from tests.helpers import as_dict, customers, events

SCEN = "scenario_id bigint, cac_shock double, retention_shift double"


@pytest.fixture(scope="module")
def f1(spark):
    cust = customers(spark, [
        ("C1", 1, "A", "Basic", 250.0), ("C2", 1, "A", "Basic", 250.0),
        ("C3", 2, "A", "Basic", 250.0), ("C4", 1, "B", "Plus", 500.0),
    ])
    ev = events(spark, [("C1", 1, 100), ("C1", 2, 100), ("C1", 3, 0), ("C2", 1, 100), ("C2", 2, 0),
                        ("C3", 2, 100), ("C3", 3, 100), ("C4", 1, 200), ("C4", 2, 200), ("C4", 3, 300)])
    return cust, customer_panel(cust, ev)


def test_zero_shock_reproduces_payback(spark, f1):
    cust, panel = f1
    curve = payback.payback_curve(panel, cust, 1.0)
    runs = scenarios.payback_scenarios(curve, lifetime.arpa(panel), spark.createDataFrame([(1, 0.0, 0.0)], SCEN), 1.0)
    assert as_dict(runs, "segment", "payback_month") == {"A": None, "B": 2}


def test_drawn_scenarios_repeat_and_stay_in_range(spark):
    a = scenarios.draw_scenarios(spark, 500, 42).orderBy("scenario_id").collect()
    b = scenarios.draw_scenarios(spark, 500, 42).repartition(7).orderBy("scenario_id").collect()
    assert a == b
    assert all(-0.2 <= r.cac_shock <= 0.2 and -5 <= r.retention_shift <= 5 for r in a)
    c = scenarios.draw_scenarios(spark, 500, 43).orderBy("scenario_id").collect()
    assert a != c


def test_near_breakeven_share_is_fractional(spark):
    cust = customers(spark, [(f"X{i}", 1, "X", "Basic", 100.0) for i in range(20)])
    ev = events(spark, [(f"X{i}", m, 40) for i in range(20) for m in (1, 2, 3)])
    panel = customer_panel(cust, ev)
    curve = payback.payback_curve(panel, cust, 1.0)
    arpa = lifetime.arpa(panel)
    conf = lifetime.fit_confidence(survival.customer_durations(panel))
    zero = scenarios.payback_scenarios(curve, arpa, spark.createDataFrame([(1, 0.0, 0.0)], SCEN), 1.0)
    assert zero.first().payback_month == 2
    runs = scenarios.payback_scenarios(curve, arpa, scenarios.draw_scenarios(spark, 200, 42, 0.30, 10.0), 1.0)
    share = scenarios.payback_sensitivity(runs, cust, conf).first().pct_sims_reached_payback
    assert 0 < share < 1
    hist = scenarios.payback_histogram(runs)
    assert hist.agg(F.sum("n_runs")).first()[0] == runs.filter(F.col("payback_month").isNotNull()).count()


def test_one_customer_interval_collapses(spark, f1):
    cust, panel = f1
    curves = bootstrap.replicate_curves(panel, cust, "acquisition_channel", 100, 42, 1.0)
    interval = {r.segment: r for r in bootstrap.payback_interval(curves, 100).collect()}
    assert (interval["B"].payback_ci_lo, interval["B"].payback_ci_hi) == (2.0, 2.0)
    assert interval["B"].pct_bootstrap_reached_payback == 1.0
    assert interval["A"].payback_ci_lo is None and interval["A"].pct_bootstrap_reached_payback == 0.0
    band = bootstrap.payback_curve_band(curves).filter((F.col("segment") == "B") & (F.col("tenure_month") == 2)).first()
    assert abs(band.ratio_lo - 1.4) < 1e-9 and abs(band.ratio_mid - 1.4) < 1e-9 and abs(band.ratio_hi - 1.4) < 1e-9
    a = bootstrap.payback_curve_band(curves).filter(F.col("segment") == "A").collect()
    assert all(r.ratio_lo <= r.ratio_mid <= r.ratio_hi for r in a)


def test_segment_without_panel_months_gets_a_zero_share(spark, f1):
    cust, panel = f1
    late = customers(spark, [("L1", 9, "Late", "Basic", 10.0)])
    everyone = cust.unionByName(late)
    curves = bootstrap.replicate_curves(panel, everyone, "acquisition_channel", 20, 42, 1.0)
    segs = everyone.select(F.col("acquisition_channel").alias("segment"))
    row = bootstrap.payback_interval(curves, 20, segments=segs).filter(F.col("segment") == "Late").first()
    assert row.pct_bootstrap_reached_payback == 0.0 and row.payback_ci_lo is None and row.n_bootstrap == 20


def test_buckets_of_a_segment_share_exactly_its_number_of_picks(spark):
    members = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"), (F.col("id") % 3).cast("string").alias("segment"))
    points = members.select("customer_id", F.lit(0).alias("t"), F.col("customer_id").cast("double").alias("d_slope"),
                            F.lit(0.0).alias("d_intercept"), F.lit(1.0).alias("d_count"))
    sums = bootstrap.resampled_sums(points, members, 60, 42, bucket_customers=50).collect()
    assert len(sums) == 180 and all(r.d_count == (334 if r.segment == "0" else 333) for r in sums)
    again = bootstrap.resampled_sums(points.repartition(5), members.repartition(3), 60, 42, bucket_customers=50).collect()
    assert sorted(sums) == sorted(again)
    # The mean of a replicate scatters around the mean of the segment as that of independent draws does.
    means = np.array([r.d_slope / r.d_count for r in sums if r.segment == "0"])
    error = np.arange(0, 1000, 3).std() / np.sqrt(334)
    assert abs(means.mean() - 499.5) < 4 * error / np.sqrt(60) and 0.65 < means.std() / error < 1.4


def test_survival_band_matches_drawing_customers_one_by_one(spark):
    rng = np.random.default_rng(5)
    duration, churned = rng.integers(1, 13, 300), rng.random(300) < 0.6
    rows = [(str(i), int(d), bool(e)) for i, (d, e) in enumerate(zip(duration, churned))]
    durations = spark.createDataFrame(rows, "customer_id string, duration int, event_observed boolean")
    point = survival.survival_on_grid(survival.kaplan_meier(durations), durations)
    band = {r.t: r for r in bootstrap.kaplan_meier_band(durations, point, 1000, 42).collect()}
    curves = []
    for _ in range(4000):
        drawn = rng.integers(0, 300, 300)
        d, e = duration[drawn], churned[drawn]
        curves.append(np.cumprod([1 - (e & (d == t)).sum() / max((d >= t).sum(), 1) for t in range(13)]))
    low, high = np.quantile(curves, [0.025, 0.975], axis=0)
    assert sorted(band) == list(range(13))
    assert all(abs(band[t].ci_lo - low[t]) < 0.02 and abs(band[t].ci_hi - high[t]) < 0.02 for t in band)


def test_replicate_curve_deltas_equal_dense_sums(spark, f1):
    cust, panel = f1
    deltas = bootstrap.customer_margin_deltas(panel)
    dense = payback.with_cumulative_revenue(panel).select("customer_id", "tenure_month", "cum_mrr").collect()
    per = {}
    for r in deltas.collect():
        per.setdefault(r.customer_id, []).append(r)
    for row in dense:
        pts = [p for p in per[row.customer_id] if p.t <= row.tenure_month]
        value = sum(p.d_slope for p in pts) * row.tenure_month + sum(p.d_intercept for p in pts)
        assert abs(value - float(row.cum_mrr)) < 1e-9
