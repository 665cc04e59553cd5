"""The dashboard results share passes over the panel, with the same rows as separate ones."""

import pytest

from cohortlens.operators import bootstrap
from cohortlens.plans import dashboard, inputs


@pytest.fixture(scope="module")
def data(spark, data_root):
    return inputs.canonical(spark, str(data_root / "sf0.001"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_customers_are_resampled_once(data):
    curves = bootstrap.replicate_curves(data.panel, data.customers, replicates=30)
    assert plan(curves).count("FlatMapCoGroupsInPandas") == 1
