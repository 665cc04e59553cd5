"""Findings tie rules, assumed economics bounds and repeatability, and plan shape."""

# The customers, events and scenarios below are made up for these tests.

import math

from pyspark.sql import functions as F

from cohortlens.operators import findings, transactions
from cohortlens.plans import analysis, retail
from cohortlens.sources.tables import read_table

SUMMARY = "segment string, avg_cac double, payback_month int, max_observed_tenure int"
INTERVAL = "segment string, payback_ci_lo double, payback_ci_hi double, pct_bootstrap_reached_payback double, n_bootstrap int"


def test_ranking_ties_and_top_two(spark):
    summary = spark.createDataFrame([("b", 1.0, 3, 9), ("a", 1.0, 3, 9), ("c", 1.0, None, 9)], SUMMARY)
    interval = spark.createDataFrame([("a", 2.0, 4.0, 1.0, 300), ("b", 4.0, 5.0, 1.0, 300)], INTERVAL)
    ranking = findings.segment_ranking(summary, interval, None)
    order = [r.segment for r in ranking.orderBy("rank").collect()]
    assert order == ["a", "b", "c"]
    assert ranking.filter("segment = 'c'").first().fit_confidence == "ok"
    top = findings.top_two_comparison(ranking).first()
    assert (top.leader, top.runner_up, top.intervals_overlap) == ("a", "b", True)  # touching intervals overlap


def test_resilience_needs_two_distinct_shares(spark):
    schema = "segment string, pct_sims_reached_payback double"
    same = spark.createDataFrame([("a", 0.5), ("b", 0.5)], schema)
    assert findings.resilience_extremes(same).count() == 0
    mixed = spark.createDataFrame([("b", 0.9), ("a", 0.9), ("c", 0.1), ("d", None)], schema)
    row = findings.resilience_extremes(mixed).first()
    assert (row.most_resilient, row.most_fragile) == ("a", "c")


def test_unreached_spotlight_prefers_non_zero_share(spark):
    summary = spark.createDataFrame([("a", 1.0, None, 9), ("b", 1.0, None, 9), ("c", 1.0, None, 9)], SUMMARY)
    interval = spark.createDataFrame(
        [("a", None, None, 0.0, 300), ("b", None, None, 0.3, 300), ("c", None, None, 0.1, 300)], INTERVAL
    )
    resilience = spark.createDataFrame([("x", 1.0, "c", 0.0)],
                                       "most_resilient string, resilient_share double, most_fragile string, fragile_share double")
    row = findings.unreached_spotlight(summary, interval, resilience).first()
    assert row.segment == "b"


def test_assumed_economics_within_bounds_and_repeatable(spark, data_root):
    folder = str(data_root / "sf0.01")
    drawn = retail.assign_assumed_economics_job(spark, folder)
    table = {r.channel: r for r in read_table(spark, folder, "channel_assumptions").collect()}
    total = sum(r.share for r in table.values())
    n = drawn.count()
    stats = drawn.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("m"), F.avg("cac").alias("mean"), F.min("cac").alias("lo"), F.max("cac").alias("hi")
    ).collect()
    for r in stats:
        a = table[r.acquisition_channel]
        p = a.share / total
        assert abs(r.m - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
        assert a.cac_min <= r.lo and r.hi <= a.cac_max
    again = transactions.assign_assumed_economics(
        retail.customers_from_transactions_job(spark, folder).repartition(7),
        read_table(spark, folder, "channel_assumptions"),
    )
    assert drawn.exceptAll(again.select(*drawn.columns)).count() == 0
    assert drawn.filter(~F.col("cac_is_assumed")).count() == 0


def test_panel_plan_has_no_python_and_no_exchange_under_windows(spark, data_root):
    folder = str(data_root / "sf0.001")
    plan = analysis.cumulative_margin_curve_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    lines = plan.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [sum" in line)
    generate = next(i for i, line in enumerate(lines) if "Generate posexplode" in line)
    assert window < generate
    assert not any("Exchange" in line for line in lines[window:generate])
