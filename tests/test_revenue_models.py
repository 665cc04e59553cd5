"""Subscription against blended activity, and durations under each."""

# The customers, events and scenarios below are made up for these tests.

import pytest

from cohortlens.operators import lifetime, survival
from cohortlens.operators.panel import customer_panel
from tests.helpers import close, customers, events


@pytest.fixture(scope="module")
def f3(spark):
    cust = customers(spark, [("D1", 1, "organic", "Basic", 50.0), ("D2", 1, "organic", "Basic", 50.0),
                             ("D3", 7, "organic", "Basic", 50.0)])
    ev = events(spark, [("D1", 1, 50), ("D2", 1, 80), ("D2", 4, 80), ("D3", 7, 10)])
    return cust, ev


def states(panel, cid):
    return [r.activity_state for r in panel.filter(f"customer_id = '{cid}'").orderBy("tenure_month").collect()]


def test_blended_states(f3):
    panel = customer_panel(*f3, revenue_model="blended", reactivation_window=3)
    assert states(panel, "D1") == ["active", "dormant", "dormant", "churned", "churned", "churned", "churned"]
    assert states(panel, "D2") == ["active", "dormant", "dormant", "active", "dormant", "dormant", "churned"]
    assert states(panel, "D3") == ["active"]


def test_subscription_churns_immediately(f3):
    panel = customer_panel(*f3)
    assert states(panel, "D1")[:2] == ["active", "churned"]


def test_unknown_model_raises(f3):
    with pytest.raises(ValueError):
        customer_panel(*f3, revenue_model="usage")


def test_blended_durations_and_arpa(f3):
    panel = customer_panel(*f3, revenue_model="blended")
    got = {r.customer_id: (r.duration, r.event_observed) for r in survival.customer_durations(panel).collect()}
    assert got == {"D1": (3, True), "D2": (6, True), "D3": (1, False)}
    assert close(lifetime.arpa(panel).first().arpa, 22.0)
    sub = customer_panel(*f3)
    got = {r.customer_id: r.duration for r in survival.customer_durations(sub).collect()}
    assert got["D2"] == 1  # a return after a lapse does not undo the first lapse


def test_refund_and_net_zero_months(spark):
    cust = customers(spark, [("R1", 1, "x", "p", 1.0)])
    ev = events(spark, [("R1", 1, 10), ("R1", 2, -5), ("R1", 3, 0)])
    blended = {r.tenure_month: r.activity_state for r in customer_panel(cust, ev, "blended", 1).collect()}
    sub = {r.tenure_month: r.is_active for r in customer_panel(cust, ev).collect()}
    assert blended == {0: "active", 1: "active", 2: "churned"}
    assert sub == {0: True, 1: False, 2: False}
