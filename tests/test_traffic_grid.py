"""Tests for resampling interface traffic into fixed time slots."""

import math
from datetime import datetime, timedelta

from pollhouse.plans.traffic import resample_traffic
from tests.building import DAY, HOUR, NOW, at, table
from tests.comparing import assert_rows_equal
from tests.measuring import measured

COLUMNS = "node_id interface_id sample_ts weight in_avg_bps out_avg_bps in_max_bps"


def run_traffic_on_grid(*samples, **kwargs):
    return resample_traffic(table("traffic_samples", COLUMNS, *samples), **kwargs)


def test_long_sample_is_not_shuffled_once_per_slot(spark):
    samples = [
        (node_id, node_id, at(-7), float(DAY), 8.0, 2.0, None) for node_id in range(10)
    ]
    with measured(spark) as row_counts:
        slots = run_traffic_on_grid(*samples).collect()
    assert len(slots) == len(samples) * (DAY // 300 + 1)
    assert row_counts["shuffled"] < len(slots) / 4


def test_samples_are_weighted_by_overlap_across_hour_boundary():
    samples = [
        (1, 1, at(100.5), 200.9, 30.0, None, None),
        (1, 1, at(300), 199.0, 60.0, 5.0, None),
        (1, 2, NOW, 600.0, 1.0, 2.0, None),
    ]
    weighted_avg = (100.5 * 30 + 199 * 60) / 299.5
    expected = [
        (1, at(-600), 1, 1.0, 2.0),
        (1, at(-300), 2, 31.0, 2.0),
        (1, NOW, 1, weighted_avg, 5.0),
    ]
    assert_rows_equal(run_traffic_on_grid(*samples), expected)
    expected_hourly = [(1, at(-HOUR), 2, 31.0, 2.0), (1, NOW, 1, weighted_avg, 5.0)]
    assert_rows_equal(
        run_traffic_on_grid(*samples, slot=timedelta(hours=1)), expected_hourly
    )


def test_removes_exact_duplicates_but_keeps_distinct_samples_with_same_timestamp():
    duplicate = (1, 1, NOW, 300.0, 10.0, 1.0, None)
    tie = (1, 1, NOW, 300.0, 10.0, 1.0, 99.0)
    other_rate = (1, 1, NOW, 300.0, 40.0, None, None)
    other_node = (2, 1, NOW, 300.0, 7.0, 3.0, None)
    expected = [(1, at(-300), 1, 20.0, 1.0), (2, at(-300), 1, 7.0, 3.0)]
    assert_rows_equal(
        run_traffic_on_grid(
            duplicate, duplicate, duplicate, tie, other_rate, other_node
        ),
        expected,
    )


def test_invalid_samples_are_dropped_and_invalid_rates_become_null():
    valid_row = (1, 1, NOW, 300.0, 1.0, 1.0, None)
    invalid_rows = [(*valid_row[:i], None, *valid_row[i + 1 :]) for i in range(4)]
    invalid_weights = (0.9, -300.0, DAY + 0.5, math.nan, math.inf)
    invalid_rows += [(1, 1, NOW, weight, 1.0, 1.0, None) for weight in invalid_weights]
    assert_rows_equal(run_traffic_on_grid(), [])
    assert_rows_equal(run_traffic_on_grid(*invalid_rows), [])
    bad_rate_rows = [
        (1, 2, NOW, 1.0, math.nan, -1.0, None),
        (1, 3, NOW, 1.0, math.inf, None, None),
    ]
    pre_epoch_row = (2, 4, datetime(1969, 12, 31, 23, 59), 60.0, 4.0, 0.0, None)
    expected = [
        (1, at(-300), 2, None, None),
        (2, datetime(1969, 12, 31, 23, 55), 1, 4.0, 0.0),
    ]
    assert_rows_equal(
        run_traffic_on_grid(*invalid_rows, *bad_rate_rows, pre_epoch_row), expected
    )
