"""Tables that the load queries write, columns missing from a delivery, and the distributed median."""

import random
from statistics import median

import pytest

from cohortlens.operators import payback
from cohortlens.operators.snapshots import exact_median
from cohortlens.plans import analysis, snapshot
from cohortlens.sources.sinks import read_by_key, read_written
from cohortlens.sources.tables import read_table


@pytest.mark.parametrize(
    "job, tables",
    [
        (analysis.load_customers_job, ["customers", "rejected_accounts"]),
        (analysis.load_revenue_events_job, ["events"]),
        (analysis.validate_inputs_job, ["validation"]),
        (analysis.quarantine_job, ["quarantine"]),
        (analysis.customer_panel_job, ["panel"]),
    ],
)
def test_jobs_write_what_they_return(spark, data_root, out_dir, job, tables):
    returned = job(spark, str(data_root / "odd"), output_dir=out_dir)
    written = [read_written(spark, out_dir, name) for name in tables]
    assert written[0].count() == returned.count() > 0
    assert written[0].exceptAll(returned).count() == 0
    assert all(table.count() > 0 for table in written)


def test_snapshot_job_writes_three_tables(spark, data_root, out_dir):
    events = snapshot.snapshot_to_billing_job(spark, str(data_root / "odd"), out_dir)
    written = {name: read_written(spark, f"{out_dir}/snapshot", name) for name in ("events", "customers", "diagnostics")}
    assert events.columns == ["customer_id", "month", "mrr"]
    assert written["events"].count() == events.count() == written["diagnostics"].first().n_events


def test_columns_missing_from_the_files_are_counted(spark, data_root, out_dir):
    odd = str(data_root / "odd")
    read_table(spark, odd, "accounts").drop("cac", "initial_plan").write.parquet(f"{out_dir}/accounts.parquet")
    read_table(spark, odd, "billing_months").drop("mrr").write.parquet(f"{out_dir}/billing_months.parquet")
    report = analysis.validate_inputs_job(spark, out_dir).where("rule = 'missing_columns'")
    assert {r.table_name: r.n_violations for r in report.collect()} == {"accounts": 2, "billing_months": 1}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 4001, 30000])
def test_exact_median(spark, count):
    rng = random.Random(count)
    values = [rng.choice([round(rng.random(), 2), rng.random()]) for _ in range(count)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "value double")
    assert exact_median(table) == (pytest.approx(median(values), abs=1e-15) if values else None)


def test_jobs_over_the_stored_panel_do_not_shuffle_customers(spark, data_root, out_dir):
    panel = analysis.customer_panel_job(spark, str(data_root / "odd"), out_dir)
    again = read_by_key(spark, out_dir, "panel", "customer_id", "tenure_month", int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert again.exceptAll(panel).count() == 0 and again.count() == panel.count() > 0
    for table in (panel, again):
        plan = payback.with_cumulative_revenue(table)._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange" not in plan
        assert payback.with_cumulative_revenue(table).count() == panel.count()
