"""Incremental panel refresh against a full rebuild."""

import datetime as dt

import pytest

from cohortlens.operators.panel import customer_panel
from cohortlens.plans.incremental import refresh_panel, stored_panel
from cohortlens.sources import versions
from cohortlens.sources.accounts import load_customers
from cohortlens.sources.billing import load_revenue_events
from cohortlens.sources.schemas import ACCOUNTS, BILLING_MONTHS
from cohortlens.sources.versions import last_commit

# Accounts and billing rows made up for the test.
ACCOUNT_ROWS = [
    ("0001", dt.date(2024, 1, 4), "organic", "Starter", 10.0, "US", "card"),
    ("0002", dt.date(2024, 2, 9), "referral", "Growth", 20.0, "GB", "card"),
    ("0003", dt.date(2024, 3, 2), "organic", "Starter", 30.0, "US", None),
]


def bill(cid, day, mrr, loaded):
    return (cid, day, mrr, loaded)


FIRST = [
    bill("0001", dt.date(2024, 1, 4), 10.0, dt.datetime(2024, 1, 5)),
    bill("0001", dt.date(2024, 2, 4), 10.0, dt.datetime(2024, 2, 5)),
    bill("0002", dt.date(2024, 2, 9), 15.0, dt.datetime(2024, 2, 10)),
    bill("0003", dt.date(2024, 3, 2), 5.0, dt.datetime(2024, 3, 3)),  # its account arrives later
]
SECOND = [
    bill("0001", dt.date(2024, 2, 20), 0.0, dt.datetime(2024, 3, 15)),  # restated to a churn month
    bill("0002", dt.date(2024, 4, 9), 15.0, dt.datetime(2024, 4, 10)),  # moves the latest month
]


@pytest.mark.parametrize("model", ["subscription", "blended"])
def test_two_runs_equal_a_full_build(spark, tmp_path, model):
    accounts = spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS)
    first, second = spark.createDataFrame(FIRST, BILLING_MONTHS), spark.createDataFrame(SECOND, BILLING_MONTHS)
    state = str(tmp_path / "state")
    refresh_panel(spark, state, accounts.filter("customer_id <> '0003'"), first, model)
    panel = refresh_panel(spark, state, accounts.filter("customer_id = '0003'"), second, model)
    full = customer_panel(load_customers(accounts), load_revenue_events(first.unionByName(second)), model)
    got = panel.select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert got.count() == 4 + 3 + 2


@pytest.mark.parametrize("model", ["subscription", "blended"])
def test_accounts_before_any_billing_and_empty_runs(spark, tmp_path, model):
    accounts, billing = spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS), spark.createDataFrame(FIRST, BILLING_MONTHS)
    no_accounts, no_billing = accounts.limit(0), billing.limit(0)
    state = str(tmp_path / "state")
    refresh_panel(spark, state, accounts, no_billing, model)
    refresh_panel(spark, state, no_accounts, billing.filter("customer_id = '0001'"), model)
    refresh_panel(spark, state, no_accounts, no_billing, model)
    panel = refresh_panel(spark, state, no_accounts, billing.filter("customer_id = '0003'"), model)
    full = customer_panel(load_customers(accounts), load_revenue_events(billing.filter("customer_id <> '0002'")), model)
    got = panel.select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0 and got.count() == 3 + 2 + 1


def test_untouched_buckets_keep_their_files_when_a_month_is_added(spark, tmp_path):
    accounts, billing = spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS), spark.createDataFrame(FIRST, BILLING_MONTHS)
    state = str(tmp_path / "state")
    refresh_panel(spark, state, accounts, billing, buckets=16)
    before = last_commit(spark, state).runs
    later = spark.createDataFrame([bill("0002", dt.date(2024, 9, 9), 15.0, dt.datetime(2024, 9, 10))], BILLING_MONTHS)
    panel = refresh_panel(spark, state, accounts.limit(0), later)
    assert sum(a != b for a, b in zip(before, last_commit(spark, state).runs)) == 1
    full = customer_panel(load_customers(accounts), load_revenue_events(billing.unionByName(later)))
    assert panel.count() == full.count() == 9 + 8 + 7 and panel.exceptAll(full).count() == 0


def test_a_run_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    accounts, billing = spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS), spark.createDataFrame(FIRST, BILLING_MONTHS)
    state = str(tmp_path / "state")
    assert stored_panel(spark, state) is None
    before = refresh_panel(spark, state, accounts, billing).collect()
    second = spark.createDataFrame(SECOND, BILLING_MONTHS)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_panel(spark, state, accounts.limit(0), second)
    assert sorted(stored_panel(spark, state).collect()) == sorted(before)
    panel = refresh_panel(spark, state, accounts.limit(0), second)
    full = customer_panel(load_customers(accounts), load_revenue_events(billing.unionByName(second)))
    assert panel.exceptAll(full).count() == 0 and panel.count() == full.count()
