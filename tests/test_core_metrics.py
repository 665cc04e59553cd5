"""Hand-worked four-customer example: retention, payback, bridge, revenue retention, durations.

Gross margin is 1.0 throughout. C1-C3 are channel A (CAC 250), C4 is channel B (CAC 500).
"""

# The customers, events and scenarios below are made up for these tests.

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import payback, survival
from cohortlens.operators.panel import customer_panel
from tests.helpers import as_dict, close, customers, events


@pytest.fixture(scope="module")
def f1(spark):
    cust = customers(spark, [
        ("C1", 1, "A", "Basic", 250.0), ("C2", 1, "A", "Basic", 250.0),
        ("C3", 2, "A", "Basic", 250.0), ("C4", 1, "B", "Plus", 500.0),
    ])
    ev = events(spark, [
        ("C1", 1, 100), ("C1", 2, 100), ("C1", 3, 0),
        ("C2", 1, 100), ("C2", 2, 0),
        ("C3", 2, 100), ("C3", 3, 100),
        ("C4", 1, 200), ("C4", 2, 200), ("C4", 3, 300),
    ])
    return cust, ev, customer_panel(cust, ev)


def test_panel_is_dense(f1):
    _, _, panel = f1
    assert panel.count() == 11
    counts = as_dict(panel.groupBy("customer_id").count(), "customer_id", "count")
    assert counts == {"C1": 3, "C2": 3, "C3": 2, "C4": 3}


def test_cumulative_margin_and_payback(f1):
    cust, _, panel = f1
    curve = payback.cumulative_margin_curve(panel, 1.0)
    a = as_dict(curve.filter(F.col("segment") == "A"), "tenure_month", "avg_cum_margin")
    b = as_dict(curve.filter(F.col("segment") == "B"), "tenure_month", "avg_cum_margin")
    assert close(a[0], 100) and close(a[1], 500 / 3) and close(a[2], 150)
    assert close(b[0], 200) and close(b[1], 400) and close(b[2], 700)
    summary = as_dict(payback.payback_summary(panel, cust, 1.0), "segment", "payback_month")
    assert summary == {"A": None, "B": 2}


def test_bridge_b_against_a(f1):
    cust, _, panel = f1
    bridge = payback.payback_bridge(payback.payback_curve(panel, cust, 1.0))
    row = bridge.filter((F.col("segment_a") == "B") & (F.col("segment_b") == "A")).first()
    assert row.reference_month == 2
    assert close(row.ratio_a, 1.4) and close(row.ratio_b, 0.6)
    assert close(row.cac_effect, -0.3) and close(row.margin_effect, 1.1) and close(row.total_gap, 0.8)
    assert close(row.cac_effect + row.margin_effect, row.total_gap)
    back = bridge.filter((F.col("segment_a") == "A") & (F.col("segment_b") == "B")).first()
    assert close(back.total_gap, -row.total_gap)


def test_durations(f1):
    rows = {r.customer_id: (r.duration, r.event_observed) for r in survival.customer_durations(f1[2]).collect()}
    assert rows == {"C1": (2, True), "C2": (1, True), "C3": (2, False), "C4": (3, False)}
