"""Tests that plans joining rows to their own aggregates scan the input only once."""

import pytest
from pyspark.sql import functions as F

from pollhouse.operators.runs import describe_runs
from pollhouse.plans.availability import find_outages
from pollhouse.plans.traffic import billing_percentiles
from pollhouse.sources.inputs import read_input
from tests.building import DAY
from tests.measuring import measured


def status_runs(help_desk):
    versions_df = help_desk.select(
        "incident_number", "last_modified_date", "status"
    ).distinct()
    day_bucket = F.floor(F.col("last_modified_date") / DAY)
    return describe_runs(
        versions_df, ["incident_number"], "last_modified_date", ["status"], day_bucket
    )


@pytest.mark.parametrize(
    ("plan", "name"),
    [
        (billing_percentiles, "traffic_samples"),
        (find_outages, "response_samples"),
        (status_runs, "help_desk"),
    ],
)
def test_input_is_scanned_once(spark, small_tables, plan, name):
    input_df = read_input(spark, small_tables, name)
    with measured(spark) as row_counts:
        assert plan(input_df).collect()
    assert row_counts["read"] == input_df.count()
