"""Reruns into one folder, runs that stop part way, and CSV uploads. Customers and values are made up."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import analysis, load_job
from cohortlens.sources.csv_tables import load_dataset
from cohortlens.sources.sinks import write_csv, write_dataset
from cohortlens.sources.versions import BucketedTables, last_commit
from tests.helpers import customers, events


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_reruns_replace_the_dataset_and_remove_nothing(spark, data_root, out_dir):
    small, odd = str(data_root / "sf0.001"), str(data_root / "odd")
    first = load_job.build_dataset(spark, small, out_dir)
    kept = files(out_dir)
    counts = {r.table_name: r.n_rows for r in load_job.build_dataset(spark, odd, out_dir).collect()}
    tables = load_job.dataset_tables(spark, out_dir)
    assert counts == {name: table.count() for name, table in tables.items()} != {r.table_name: r.n_rows for r in first.collect()}
    assert kept < files(out_dir)


def test_a_stopped_run_leaves_the_last_complete_one(spark, data_root, out_dir, monkeypatch):
    small, odd = str(data_root / "sf0.001"), str(data_root / "odd")
    load_job.build_dataset(spark, small, out_dir)
    before = {name: table.count() for name, table in load_job.dataset_tables(spark, out_dir).items()}
    with monkeypatch.context() as patch:
        patch.setattr(load_job, "customer_panel", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_job.build_dataset(spark, odd, out_dir)
    assert {name: table.count() for name, table in load_job.dataset_tables(spark, out_dir).items()} == before
    clean = load_job.build_dataset(spark, odd).collect()
    assert load_job.build_dataset(spark, odd, out_dir).collect() == clean
    with pytest.raises(FileNotFoundError):
        load_job.dataset_tables(spark, f"{out_dir}/empty")


def test_exports_follow_reruns(spark, data_root, out_dir):
    for folder in ("sf0.001", "odd"):
        counts = load_job.write_dataset_job(spark, str(data_root / folder), out_dir)
    path = load_job.export_folder(spark, out_dir)
    tables = load_dataset(spark, f"{path}/customers", f"{path}/events")
    assert {r.table_name: r.n_rows for r in counts.collect()} == {"customers": tables[0].count(), "events": tables[1].count()}


def test_csv_round_trip_changes_nothing(spark, out_dir):
    notes = ["", None, "NA", "null", " two  blanks ", 'say "hi"', "a\r\nb\nc", "back\\slash\\", "Zürich, 中", "\t", "#x", "'"]
    cust = customers(spark, [(f"00{k}", 1, "A", "Basic", 0.1 + 0.2) for k in range(len(notes))]).drop("country")
    extra = spark.createDataFrame([(f"00{k}", note) for k, note in enumerate(notes)], "customer_id string, country string")
    cust = cust.join(extra, "customer_id")
    write_dataset(cust, events(spark, [("000", 1, 1e-7), ("001", 2, None)]), out_dir)
    read, revenue, panel = load_dataset(spark, f"{out_dir}/customers", f"{out_dir}/events")
    assert {r.customer_id: (r.country, r.cac) for r in read.collect()} == {f"00{k}": (n, 0.1 + 0.2) for k, n in enumerate(notes)}
    assert {r.customer_id: r.mrr for r in revenue.collect()} == {"000": 1e-7, "001": None}
    assert panel.count() == 2 * len(notes)


GOOD = {"customer_id": "01", "signup_date": "2024-01-09", "acquisition_channel": "A", "initial_plan": "B", "cac": "5"}
BILL = {"customer_id": "01", "month": "2024-01-01", "mrr": "7"}


@pytest.mark.parametrize(
    "people, bills",
    [
        ([{**GOOD, "cac": "-1"}], [BILL]),
        ([{**GOOD, "cac": "five"}], [BILL]),
        ([{**GOOD, "signup_date": "soon"}], [BILL]),
        ([GOOD, GOOD], [BILL]),
        ([{k: v for k, v in GOOD.items() if k != "initial_plan"}], [BILL]),
        ([GOOD], [{**BILL, "mrr": "x"}]),
        ([GOOD], [{**BILL, "month": "2024-13-01"}]),
        ([GOOD], [BILL, {**BILL, "month": "2024-01-20"}]),
        ([GOOD], [{k: v for k, v in BILL.items() if k != "mrr"}]),
    ],
)
def test_uploads_that_break_a_rule_are_refused(spark, out_dir, people, bills):
    for name, rows in (("customers", people), ("events", bills)):
        columns = list(reversed(rows[0]))
        table = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
        write_csv(table, f"{out_dir}/{name}")
    with pytest.raises(ValueError):
        load_dataset(spark, f"{out_dir}/customers", f"{out_dir}/events")


def test_unknown_revenue_model_writes_nothing(spark, data_root, out_dir):
    for job in (load_job.load_dataset_job, load_job.build_dataset):
        with pytest.raises(ValueError):
            job(spark, str(data_root / "odd"), out_dir, revenue_model="rent")
    assert not files(out_dir)


def test_only_touched_buckets_are_rewritten(spark, out_dir):
    rows = spark.createDataFrame([(str(k), k) for k in range(40)], "customer_id string, n int")
    store = BucketedTables(spark, out_dir, buckets=8)
    assert store.read("t") is None
    store.replace({"t": rows}, list(range(8)), batch=1)
    one = rows.where("customer_id = '7'")
    touched = store.touched(one)
    changed = store.read("t", touched).selectExpr("customer_id", "n + 100 as n")
    BucketedTables(spark, out_dir).replace({"t": changed}, touched)
    store = BucketedTables(spark, out_dir)
    assert len(touched) == 1 and store.last.info["batch"] == 1 and store.last.number == 1
    assert sum(run != store.last.runs[touched[0]] for run in store.last.runs) == 7
    found = {r.customer_id: r.n for r in store.read("t").collect()}
    assert len(found) == 40 and found["7"] == 107 and sum(n >= 100 for n in found.values()) == changed.count()
    assert last_commit(spark, f"{out_dir}/none").number == -1


def test_a_task_holds_one_bucket(spark, out_dir):
    rows = spark.createDataFrame([(str(k), k) for k in range(200)], "customer_id string, n int")
    store = BucketedTables(spark, out_dir, buckets=16)
    tasks = store.dealt(rows).select("bucket", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r.bucket for r in tasks}) == len({r.task for r in tasks}) == 16


def test_ranges_and_segment_columns_of_jobs(spark, data_root):
    folder = str(data_root / "sf0.001")
    with pytest.raises(ValueError):
        analysis.payback_summary_job(spark, folder, gross_margin=0.99)
    plans = {r.segment for r in analysis.payback_summary_by_plan_job(spark, folder).collect()}
    assert plans == {"Starter", "Growth", "Scale", "Enterprise"}
