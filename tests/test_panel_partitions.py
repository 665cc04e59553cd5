"""A large panel is dealt over more tasks, with the same rows."""

from datetime import date, datetime

import pytest

from cohortlens.operators import panel
from cohortlens.plans import analysis, inputs
from cohortlens.sources import billing as billing_source
from cohortlens.sources.billing import load_revenue_events

JOBS = [
    analysis.mrr_movements_job,
    analysis.revenue_retention_by_segment_job,
    analysis.revenue_retention_observed_base_job,
]


@pytest.mark.parametrize("job", JOBS)
def test_tasks_hold_a_bounded_number_of_customers(spark, data_root, monkeypatch, job):
    data = str(data_root / "sf0.001")
    expected = sorted(job(spark, data).collect())
    monkeypatch.setattr(panel, "CUSTOMERS_PER_TASK", 20)
    customers = spark.read.parquet(f"{data}/accounts.parquet").count()
    assert inputs.canonical(spark, data).panel.rdd.getNumPartitions() == -(-customers // 20)
    assert sorted(job(spark, data).collect()) == expected


def test_a_large_feed_is_merged_in_even_tasks(spark):
    # One file block with many copies of one row, which a restatement replaces.
    feed = [("a", date(2024, 1, 5), 10.0, datetime(2024, 1, 6))] * 500
    feed += [("a", date(2024, 1, 9), 7.0, datetime(2024, 2, 1)), ("a", date(2024, 1, 9), None, datetime(2024, 2, 1))]
    feed += [(f"c{i}", date(2024, 2, 1), float(i), None) for i in range(100)] + [(None, date(2024, 1, 1), 1.0, None)]
    billing = spark.createDataFrame(feed, "customer_id string, billing_date date, mrr double, loaded_at timestamp_ntz").coalesce(1)
    events = load_revenue_events(billing, 6)
    held = events.rdd.glom().map(len).collect()
    assert len(held) == 6 and max(held) < 40
    expected = [("a", date(2024, 1, 1), 7.0, datetime(2024, 2, 1))]
    expected += [(f"c{i}", date(2024, 2, 1), float(i), None) for i in range(100)]
    assert sorted(map(tuple, events.collect())) == sorted(expected)


def test_loading_a_large_feed_deals_its_rows(spark, data_root, monkeypatch, tmp_path):
    data = str(data_root / "sf0.001")
    expected = sorted(map(repr, analysis.load_revenue_events_job(spark, data).collect()))
    monkeypatch.setattr(billing_source, "ROWS_PER_TASK", 200)
    dealt = analysis.load_revenue_events_job(spark, data, str(tmp_path))
    assert len(list((tmp_path / "events").glob("*.parquet"))) == -(-spark.read.parquet(f"{data}/billing_months.parquet").count() // 200)
    assert sorted(map(repr, dealt.collect())) == expected
