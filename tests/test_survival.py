"""Kaplan-Meier, projections, horizons, fitted parameters and confidence flags."""

import numpy as np
from pyspark.sql import functions as F
from cohortlens.operators import lifetime, survival
from tests.helpers import as_dict, close

DURATION_SCHEMA = "customer_id string, acquisition_channel string, duration int, event_observed boolean"


def durations(spark, rows, segment="A"):
    return spark.createDataFrame([(f"c{i}", segment, d, e) for i, (d, e) in enumerate(rows)], DURATION_SCHEMA)


def test_kaplan_meier_textbook(spark):
    d = durations(spark, [(2, True), (3, True), (5, True), (5, True), (9, True), (8, False)])
    km = {r.t: (r.n_at_risk, r.n_events, r.survival_prob) for r in survival.kaplan_meier(d).collect()}
    assert set(km) == {2, 3, 5, 9}
    assert km[2][:2] == (6, 1) and close(km[2][2], 5 / 6)
    assert km[3][:2] == (5, 1) and close(km[3][2], 2 / 3)
    assert km[5][:2] == (4, 2) and close(km[5][2], 1 / 3)
    assert km[9][:2] == (1, 1) and km[9][2] == 0.0


def test_survival_on_grid_steps(spark):
    d = durations(spark, [(2, True), (3, True), (5, True), (5, True), (9, True), (8, False)])
    grid = as_dict(survival.survival_on_grid(survival.kaplan_meier(d), d), "t", "survival_prob")
    assert sorted(grid) == list(range(10))
    assert grid[0] == 1.0 and grid[1] == 1.0 and close(grid[2], 5 / 6) and close(grid[4], 2 / 3)
    assert close(grid[8], 1 / 3) and grid[9] == 0.0


def test_churn_at_zero_gives_a_row(spark):
    d = durations(spark, [(0, True), (1, False)])
    rows = survival.kaplan_meier(d).collect()
    assert rows[0].t == 0 and close(rows[0].survival_prob, 0.5)


PARAMS = "param_id bigint, model string, alpha double, beta double, shape_k double, scale_lambda double, observed_tenure int"


def expected(spark, model, p1, p2, max_tenure):
    best = spark.createDataFrame([("s", model, float(p1), float(p2))], "segment string, survival_model string, p1 double, p2 double")
    tenure = spark.createDataFrame([("s", max_tenure)], "segment string, max_tenure int")
    return lifetime.expected_lifetime(best, tenure).first()


def test_fit_confidence_thresholds(spark):
    def flag(n, censored):
        k = round(n * censored)
        rows = [(5, False)] * k + [(3, True)] * (n - k)
        return lifetime.fit_confidence(durations(spark, rows)).first().fit_confidence

    assert flag(10, 0.1) == "low_confidence"
    assert flag(1000, 0.9) == "low_confidence"
    assert flag(1000, 0.1) == "ok"
    assert flag(30, 0.7) == "ok"


def life_from(spark, d, e, segment="s"):
    df = spark.createDataFrame([(segment, int(a), bool(b)) for a, b in zip(d, e)],
                               "segment string, duration int, event_observed boolean")
    return df.groupBy("segment", "duration").agg(
        F.count_if("event_observed").alias("n_events"), F.count_if(~F.col("event_observed")).alias("n_censored")
    )


# The samples below are simulated for the test from known parameters.
def sbg_sample(alpha, beta, n, cap, seed):
    rng = np.random.default_rng(seed)
    theta = rng.beta(alpha, beta, n)  # per-period retention probability
    t = rng.geometric(1 - np.clip(theta, 0, 1 - 1e-12))
    return np.minimum(t, cap), t <= cap
