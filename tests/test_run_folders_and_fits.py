"""Separate folders per run, CSV values with breaks and quotes, and fits on ridges."""

import numpy as np
from cohortlens.plans import retail
from cohortlens.sources.sinks import read_csv_as_text, write_csv


def test_a_rerun_leaves_earlier_results_readable(spark, data_root):
    folder = str(data_root / "sf0.001")
    first = retail.retail_dataset_build_job(spark, folder)
    count = first.count()
    retail.retail_payback_job(spark, folder)
    assert first.count() == count > 0


def test_csv_keeps_breaks_quotes_and_backslashes(spark, out_dir):
    rows = [("1", 'say "hi"'), ("2", "two\nlines"), ("3", "back\\slash"), ("4", None)]
    assert write_csv(spark.createDataFrame(rows, "id string, note string"), f"{out_dir}/notes") == 4
    assert sorted(map(tuple, read_csv_as_text(spark, f"{out_dir}/notes").collect())) == rows
