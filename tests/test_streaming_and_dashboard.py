"""Streaming upsert across a restart, and the dashboard refresh against the standalone queries."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortlens.plans import dashboard, survival_jobs
from cohortlens.sources import versions
from cohortlens.sources.schemas import BILLING_MONTHS
from cohortlens.streaming import feeds


def test_upsert_applies_latest_arrival_across_restart(spark, tmp_path):
    # Billing rows made up for the test: a restatement, an exact copy, a late row and a same-time tie.
    def ts(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    batches = [
        [("0001", dt.date(2024, 1, 5), 10.0, ts(6)), ("0001", dt.date(2024, 1, 5), 10.0, ts(6)),
         ("0002", dt.date(2024, 1, 9), None, ts(10))],
        [("0001", dt.date(2024, 1, 20), 12.0, ts(21)), ("0002", dt.date(2024, 1, 9), 7.0, ts(10))],
        [("0001", dt.date(2024, 1, 3), 99.0, ts(4)), ("0003", dt.date(2023, 12, 1), 5.0, ts(30))],
    ]
    source = tmp_path / "in"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, BILLING_MONTHS).coalesce(1).write.parquet(str(source / f"b{i}"))
        # Later files are newer, so the stream reads them in arrival order.
        for f in (source / f"b{i}").iterdir():
            os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    files = str(source / "*")
    table, ckpt = str(tmp_path / "events"), str(tmp_path / "ckpt")
    feeds.upsert_revenue_events(spark, files, table, ckpt, max_batches=1)
    feeds.upsert_revenue_events(spark, files, table, ckpt)
    feeds.upsert_revenue_events(spark, files, table, ckpt)
    got = {(r.customer_id, str(r.month)): r.mrr for r in feeds.revenue_events(spark, table).collect()}
    assert got == {("0001", "2024-01-01"): 12.0, ("0002", "2024-01-01"): 7.0, ("0003", "2023-12-01"): 5.0}
    assert feeds.revenue_events(spark, table).count() == 3
    with pytest.raises(StreamingQueryException, match="maintained from"):
        feeds.upsert_revenue_events(spark, files, table, str(tmp_path / "other"))


def test_latest_arrivals_are_merged_without_sorting(spark):
    # Amounts and arrival times made up for the test.
    def ts(day):
        return dt.datetime(2024, 1, day)

    month = dt.date(2024, 1, 1)
    rows = [("a", month, 5.0, ts(3)), ("a", month, None, ts(4)), ("b", month, 1.0, ts(2)), ("b", month, 2.0, ts(2)),
            ("c", month, 7.0, None), ("d", month, 9.0, None), ("d", month, 3.0, ts(1))]
    merged = feeds._latest_arrival(spark.createDataFrame(rows, "customer_id string, month date, mrr double, loaded_at timestamp_ntz"))
    assert {tuple(r) for r in merged.collect()} == {
        ("a", month, None, ts(4)), ("b", month, 2.0, ts(2)), ("c", month, 7.0, None), ("d", month, 3.0, ts(1))}
    assert "Sort" not in merged._jdf.queryExecution().executedPlan().toString()


def test_batches_are_added_once_despite_crashes_and_replays(spark, tmp_path, monkeypatch):
    # Amounts made up for the test.
    def rows(*found):
        return spark.createDataFrame([(c, dt.date(2024, m, 1), Decimal(n)) for c, m, n in found], "customer_id string, month date, net decimal(38,6)")

    table = str(tmp_path / "revenue")

    def add(batch, number):
        feeds.merge_batch(batch, number, table, "revenue", feeds._net_revenue, "stream", buckets=8)

    add(rows(("a", 1, 5), ("a", 1, -2), ("b", 1, 1)), 0)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            add(rows(("a", 1, 10)), 1)
    assert {tuple(r) for r in feeds.monthly_revenue_table(spark, table).collect()} == {("a", dt.date(2024, 1, 1), 3.0), ("b", dt.date(2024, 1, 1), 1.0)}
    add(rows(("a", 1, 10)), 1)
    add(rows(("a", 1, 10)), 1)
    add(rows(), 2)
    assert {(r.customer_id, r.mrr) for r in feeds.monthly_revenue_table(spark, table).collect()} == {("a", 13.0), ("b", 1.0)}


def test_dashboard_writes_tables_and_matches_ranking(spark, data_root, out_dir):
    folder = str(data_root / "sf0.001")
    ranking = dashboard.dashboard_refresh(spark, folder, out_dir, replicates=50)
    written = set(os.listdir(versions.current_folder(spark, os.path.join(out_dir, "dashboard"))))
    assert {"cohort_retention", "payback_summary", "payback_interval", "segment_ltv", "ltv_to_cac",
            "payback_sensitivity", "payback_histogram", "kaplan_meier", "kaplan_meier_band",
            "segment_ranking", "lagging_segments", "unreached_spotlight"} <= written
    standalone = survival_jobs.segment_ranking_job(spark, folder)
    cols = ["rank", "segment", "avg_cac", "payback_month", "fit_confidence"]
    assert ranking.select(*cols).exceptAll(standalone.select(*cols)).count() == 0
    assert ranking.filter(F.col("pct_bootstrap_reached_payback").isNull()).count() == 0
    dashboard.dashboard_refresh(spark, folder, out_dir, replicates=5, values=["partner"])
    assert [r.segment for r in dashboard.dashboard_table(spark, out_dir, "segment_ranking").collect()] == ["partner"]
    assert ranking.count() > 1
