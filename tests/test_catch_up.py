"""Tests for combining multiple schedules into a single catch-up run."""

from datetime import timedelta

import pytest
from pollhouse.operators.schedule import (
    RUN_TIME_COLUMN,
    Schedule,
    CompositeSchedule,
    merge_adjacent_schedules,
)
from tests.building import DAY, HOUR, NOW, at, make_df, network, table
from tests.comparing import assert_rows_equal

HOURLY_SCHEDULE = Schedule(at(-3 * HOUR), at(-HOUR), timedelta(hours=1))
POLL_SCHEDULE = Schedule(at(-HOUR + 300), NOW, timedelta(minutes=5))


def test_composite_schedule_assigns_samples_to_runs_within_lookback():
    schedule = CompositeSchedule(
        (HOURLY_SCHEDULE, Schedule.once(at(-HOUR + 7)), POLL_SCHEDULE)
    )
    lookback = timedelta(minutes=6)
    times = [at(half_seconds / 2) for half_seconds in range(-7 * HOUR, HOUR, 15)]
    assigned_df = schedule.assign(
        make_df("time timestamp_ntz", zip([*times, None])), "time", lookback
    )
    expected = [
        (time, run)
        for time in times
        for run in schedule.times()
        if run - lookback < time <= run
    ]
    assert_rows_equal(assigned_df, expected)
    assert_rows_equal(
        schedule.repeat(make_df("id long", [(1,)])).select(RUN_TIME_COLUMN),
        zip(schedule.times()),
    )


def test_overlapping_or_distant_schedules_are_not_merged():
    distant = Schedule.once(at(-DAY))
    overlapping = Schedule.once(at(-7))
    merged = merge_adjacent_schedules(
        [POLL_SCHEDULE, overlapping, HOURLY_SCHEDULE, distant]
    )
    assert merged == [
        distant,
        CompositeSchedule((HOURLY_SCHEDULE, POLL_SCHEDULE)),
        overlapping,
    ]
    with pytest.raises(ValueError, match="begin after"):
        CompositeSchedule((POLL_SCHEDULE, overlapping))
