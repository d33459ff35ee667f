"""Tests for batch and streaming band joins that salt skewed keys based on their pair count."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pollhouse.operators.bands import time_band_join
from pollhouse.operators.lanes import LANE, PAIRS_PER_TASK, PAIRS_SETTING, SaltingPlan
from pollhouse.session import session_config
from tests.building import at, make_df, table
from tests.comparing import assert_rows_equal

BEFORE = timedelta(seconds=150)
AFTER = timedelta(seconds=120)
FEEDS = ("response_samples", "cpu_samples")


@pytest.mark.parametrize("value", ["id", "7L"], ids=["distinct rows", "identical rows"])
def test_salting_balances_five_billion_pairs_across_tasks(spark, value):
    def count_by_task_and_salt(df):
        counts = df.groupBy(F.spark_partition_id(), LANE).count().collect()
        return {(task, salt): row_count for task, salt, row_count in counts}

    input_dfs = [
        spark.range(n).selectExpr("1 AS key", f"{value} AS x")
        for n in (500_000, 10_000)
    ]
    salting_plan = SaltingPlan.measure(*input_dfs, ["key"])
    left_counts, right_counts = map(
        count_by_task_and_salt, salting_plan.deal(*input_dfs)
    )
    pair_counts = [0] * salting_plan.tasks
    for (task, salt), row_count in left_counts.items():
        pair_counts[task] += row_count * right_counts[task, salt]
    assert len(pair_counts) == 250 and sum(pair_counts) == 5_000_000_000
    assert (
        0.8 * PAIRS_PER_TASK < min(pair_counts)
        and max(pair_counts) < 1.25 * PAIRS_PER_TASK
    )
    assert sum(left_counts.values()) + sum(right_counts.values()) < 15 * 510_000


def test_keys_with_few_matches_are_not_salted(spark):
    left_df, right_df = (
        spark.range(n).selectExpr("id % 3 AS key") for n in (100_000, 90)
    )
    assert SaltingPlan.measure(left_df, right_df, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_band_join_returns_exact_pairs_for_skewed_and_unskewed_keys(spark, how):
    rng = random.Random(8)

    def make_rows(key, count, min_step, max_step):
        offsets = (
            30 * rng.randint(min_step, max_step) + rng.choice([0, 1e-6])
            for _ in range(count)
        )
        return [(key, at(offset)) for offset in offsets]

    null_rows = [(None, at(0))] * 40 + [(1, None)]
    left_rows = (
        make_rows(1, 200, -15, 25)
        + [(1, at(0))] * 90
        + make_rows(2, 20, 0, 90)
        + make_rows(3, 1, 0, 0)
        + null_rows
    )
    right_rows = (
        make_rows(1, 150, 0, 9)
        + make_rows(2, 20, 0, 90)
        + make_rows(3, 400, 0, 1)
        + make_rows(4, 50, 0, 0)
        + null_rows
    )
    expected = []
    for key, left_ts in left_rows:
        candidates = (
            t for k, t in right_rows if None not in (key, left_ts, t) and k == key
        )
        matches = [
            right_ts
            for right_ts in candidates
            if left_ts - BEFORE <= right_ts <= left_ts + AFTER
        ]
        expected += [
            (key, left_ts, right_ts) for right_ts in matches or [None] * (how == "left")
        ]

    input_dfs = make_df("key int, a timestamp_ntz", left_rows), make_df(
        "key int, b timestamp_ntz", right_rows
    )
    with session_config(spark, {PAIRS_SETTING: 4_000}):
        joined_df = time_band_join(*input_dfs, ["key"], ("a", "b"), BEFORE, AFTER, how)
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal((row[:3] for row in actual), expected)
    task_ids = [row.task for row in actual]
    assert len(set(task_ids)) > 8 and max(map(task_ids.count, set(task_ids))) < 4_000


def make_burst(node_id, start, count=70):
    return [(node_id, start + i % 7) for i in range(count)]
