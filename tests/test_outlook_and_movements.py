"""Backtest and forecast of active customers, revenue movements, and lifetime value by hand.

All customers, amounts and parameters are made up for these tests.
"""

import math

import numpy as np
import pytest

from cohortlens.operators import lifetime
from cohortlens.operators.movements import mrr_movements, returns_after_silence
from cohortlens.operators.outlook import revenue_forecast, survival_backtest
from cohortlens.operators.panel import customer_panel
from tests.helpers import close, customers, events, month


@pytest.fixture(scope="module")
def two_channels(spark):
    cust = customers(spark, [(f"C{k}", 1 + k % 3, "AB"[k % 2], "Basic", 10.0) for k in range(8)] + [("C9", 8, "A", "Basic", 1.0)])
    paid = {  # months with an amount; C2 lapses in month 7 and returns in month 8
        "C0": range(1, 11), "C1": range(2, 5), "C2": [3, 4, 5, 6, 8, 9], "C3": range(1, 9),
        "C4": range(2, 8), "C5": range(3, 11), "C6": range(1, 3), "C7": range(2, 7), "C9": range(8, 11),
    }
    ev = events(spark, [(c, m, 10 * (1 + int(c[1]))) for c, months in paid.items() for m in months])
    return cust, ev, customer_panel(cust, ev), paid


def test_movements_by_cause(spark):
    cust = customers(spark, [("C1", 1, "A", "Basic", 1.0), ("C2", 2, None, None, None)])
    ev = events(spark, [("C1", 1, 100), ("C1", 2, 150), ("C1", 3, -20), ("C1", 4, 80), ("C2", 3, 10), ("C2", 4, 5), ("C2", 5, 0)])
    rows = [tuple(r)[1:] for r in mrr_movements(customer_panel(cust, ev)).orderBy("month").collect()]
    # opening, new, reactivated, expansion, contraction, churned, closing; a refund month counts as 0.
    assert rows == [
        (0, 100, 0, 0, 0, 0, 100), (100, 0, 0, 50, 0, 0, 150), (150, 10, 0, 0, 0, 150, 10),
        (10, 0, 80, 0, 5, 0, 85), (85, 0, 0, 0, 0, 85, 0),
    ]


def test_movements_add_up_on_odd_rows(spark, data_root):
    from cohortlens.plans.analysis import mrr_movements_job

    before = 0.0
    for r in mrr_movements_job(spark, str(data_root / "odd")).orderBy("month").collect():
        assert r.opening_mrr == before and min(r[1:]) >= 0
        gained = r.new_mrr + r.reactivated_mrr + r.expansion_mrr
        assert close(before + gained - r.contraction_mrr - r.churned_mrr, r.closing_mrr)
        before = r.closing_mrr


def test_silences(spark):
    revenue = spark.createDataFrame(
        [("a", month(1), 5.0), ("a", month(4), -1.0), ("a", month(5), 0.0), ("b", month(2), 3.0), ("b", month(4), 3.0), ("c", month(6), 1.0)],
        "customer_id string, month date, mrr double",
    )
    # a: two months, returned, then two open; b: one month, returned, then two open.
    assert sorted(map(tuple, returns_after_silence(revenue).collect())) == [(1, 4, 2, 1, 0, 0.25), (2, 3, 1, 1, 2, 1.0)]
    assert returns_after_silence(revenue.limit(0)).count() == 0
