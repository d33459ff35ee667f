"""Tests for the physical plan properties that determine whether jobs scale."""

import pytest
from pyspark.sql import functions as F

from pollhouse.catalog import discover_queries
from pollhouse.jobs.feeds import FEEDS
from pollhouse.jobs.snapshots import build_snapshot
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.schedule import Schedule
from pollhouse.plans.tickets import newest_tickets
from pollhouse.session import session_config
from pollhouse.settings import DEFAULTS
from pollhouse.sources.inputs import ParquetInputs

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "BroadcastExchange",
)
REPORTS = discover_queries("pollhouse.plans")


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the physical plan, with auto-broadcast off to mimic large tables."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain


def find_table_scans(plan, table_name):
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and table_name in node
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_and_nested_loop_joins(
    spark, small_tables, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, small_tables))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    ("name", "exchanges"),
    [("cpu", 5), ("response", 11), ("traffic", 10), ("errors", 10)],
)
def test_snapshot_has_no_redundant_shuffles(
    spark, small_tables, plan_of, name, exchanges
):
    feed = FEEDS[name]
    schedule = Schedule.once(DEFAULTS.run_time)
    # Disable AQE because an adaptive plan only shows exchange reuse after execution.
    with session_config(spark, {"spark.sql.adaptive.enabled": False}):
        plan = plan_of(
            build_snapshot(feed, ParquetInputs(spark, small_tables), schedule, DEFAULTS)
        )
    assert plan.count(") Exchange") <= exchanges
    assert len(find_table_scans(plan, feed.samples)) == 2


def test_tie_count_and_latest_timestamp_are_computed_in_one_pass(
    spark, small_tables, plan_of
):
    plan = plan_of(REPORTS["latest_traffic_with_ties"](spark, small_tables))
    assert (
        len(find_table_scans(plan, "traffic_samples")) == 2
        and plan.count(") Exchange") == 4
    )


def test_top_n_applies_limit_before_shuffle_and_prunes_text_column(
    spark, small_tables, plan_of
):
    plan = plan_of(newest_tickets(spark, small_tables))
    assert "row_number(), 5, Partial" in plan and "detailed_description" not in plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    small_partition_config = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    with session_config(spark, small_partition_config):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
        assert "skew=true" in plan_of(totals_df)
