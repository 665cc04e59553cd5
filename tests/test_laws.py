"""Laws of the loaders, panel, export and load job, on the copy of the tables with odd rows."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import months_from
from cohortlens.operators import segments
from cohortlens.plans import analysis, load_job
from cohortlens.plans.inputs import canonical
from cohortlens.sources.sinks import read_csv_as_text
from cohortlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_quarantine_accounts_for_every_raw_row(spark, odd):
    q = analysis.quarantine_job(spark, odd)
    per_table = {r.source_table: r.n for r in q.groupBy("source_table").agg(F.sum("n_rows").alias("n")).collect()}
    assert read_table(spark, odd, "accounts").count() == analysis.load_customers_job(spark, odd).count() + per_table["accounts"]
    assert read_table(spark, odd, "billing_months").count() == (
        analysis.load_revenue_events_job(spark, odd).count() + per_table["billing_months"]
    )


def test_events_are_unique_and_restatements_win(spark, odd):
    events = analysis.load_revenue_events_job(spark, odd)
    assert events.groupBy("customer_id", "month").count().filter("count > 1").count() == 0
    raw = read_table(spark, odd, "billing_months").withColumn("month", F.trunc("billing_date", "month"))
    latest = raw.groupBy("customer_id", "month").agg(F.max("loaded_at").alias("latest"))
    joined = events.join(latest, ["customer_id", "month"])
    assert joined.filter(F.col("loaded_at") != F.col("latest")).count() == 0


def test_panel_rows_per_customer(spark, odd):
    data = canonical(spark, odd)
    last = data.events.agg(F.max("month")).first()[0]
    expected = data.customers.filter(F.col("cohort_month") <= F.lit(last)).select(
        "customer_id", (months_from("cohort_month", F.lit(last)) + 1).alias("n")
    )
    got = data.panel.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_validation_report_has_nine_rows(spark, odd):
    rows = analysis.validate_inputs_job(spark, odd).collect()
    assert len(rows) == 9 and all(r.n_violations >= 0 for r in rows)
    assert {(r.table_name, r.rule) for r in rows} >= {("accounts", "duplicate_customer_id"),
                                                     ("billing_months", "duplicate_customer_month")}


def test_trimmed_segments_keep_case(spark, odd):
    customers = analysis.load_customers_job(spark, odd)
    values = customers.select("acquisition_channel").distinct().collect()
    assert all(v[0] is None or v[0] == v[0].strip() for v in values)


def test_filter_refuses_empty_and_inactive(spark, odd):
    panel = canonical(spark, odd).panel
    with pytest.raises(ValueError):
        segments.filter_segments(panel, "acquisition_channel", [])
    with pytest.raises(ValueError):
        segments.filter_segments(panel, "acquisition_channel", ["no-such-channel"])


def test_csv_export_round_trip(spark, odd, out_dir):
    counts = {r.table_name: r.n_rows for r in load_job.write_dataset_job(spark, odd, out_dir).collect()}
    back = read_csv_as_text(spark, f"{load_job.export_folder(spark, out_dir)}/customers")
    customers = analysis.load_customers_job(spark, odd)
    assert counts["customers"] == customers.count() == back.count()
    ids = {r.customer_id for r in back.select("customer_id").collect()}
    assert ids == {r.customer_id for r in customers.select("customer_id").collect()}
    assert any(i.startswith("0") for i in ids)
    mine = customers.select(
        "customer_id", F.date_format("signup_date", "yyyy-MM-dd").alias("signup_date"), "acquisition_channel"
    )
    theirs = back.select("customer_id", "signup_date", "acquisition_channel")
    assert mine.exceptAll(theirs).count() == 0


def test_load_job_reruns_and_refuses_unknown_model(spark, odd, out_dir):
    with pytest.raises(ValueError):
        load_job.build_dataset(spark, odd, out_dir, revenue_model="usage")
    first = {r.table_name: r.n_rows for r in load_job.build_dataset(spark, odd, out_dir).collect()}
    again = {r.table_name: r.n_rows for r in load_job.build_dataset(spark, odd, out_dir).collect()}
    assert load_job.dataset_tables(spark, out_dir)["panel"].count() == first["panel"]
    assert first == again and set(first) == {"customers", "events", "panel", "quarantine"}
    assert first["panel"] == canonical(spark, odd).panel.count()


def test_csv_export_loads_back_into_the_same_panel(spark, data_root, out_dir):
    from cohortlens.sources.csv_tables import load_dataset

    folder = str(data_root / "sf0.001")
    load_job.write_dataset_job(spark, folder, out_dir)
    files = load_job.export_folder(spark, out_dir)
    _, _, panel = load_dataset(spark, f"{files}/customers", f"{files}/events")
    expected = canonical(spark, folder).panel
    cols = ["customer_id", "cohort_month", "month", "tenure_month", "mrr", "is_active", "acquisition_channel"]
    assert panel.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(panel.select(*cols)).count() == 0


def test_csv_loader_refuses_repeated_months(spark, out_dir):
    from cohortlens.sources.csv_tables import events_from_csv
    from cohortlens.sources.sinks import write_csv

    rows = [("0007", "2024-01-03", "10"), ("0007", "2024-01-20", "5")]
    write_csv(spark.createDataFrame(rows, "customer_id string, month string, mrr string"), f"{out_dir}/ev")
    with pytest.raises(ValueError):
        events_from_csv(spark, f"{out_dir}/ev")
