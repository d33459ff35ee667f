"""Tests that jobs processing an entity's history in chunks are correct across chunk boundaries."""

from datetime import timedelta

from pollhouse.jobs.status_replay import replay_statuses
from pollhouse.operators.schedule import Schedule
from pollhouse.plans.feed_audits import find_gaps
from tests.building import DAY, HOUR, at, network, make_run_settings, table
from tests.comparing import assert_rows_equal


def test_schedule_chunks_contain_each_run_exactly_once():
    schedule = Schedule(at(10), at(100), timedelta(seconds=7))
    for chunk_seconds in (1, 7, 10, 200):
        chunks = (
            schedule.within(at(start), at(start + chunk_seconds))
            for start in range(0, 200, chunk_seconds)
        )
        assert [
            run_time for chunk in chunks if chunk for run_time in chunk.times()
        ] == schedule.times()


def test_detects_gap_spanning_days_without_samples():
    sample_offsets = [
        (1, 0),
        (1, 300),
        (1, 40 * DAY),
        (2, -HOUR - 100),
        (2, -HOUR + 100),
    ]
    rows = ((interface_id, at(offset), 60.0) for interface_id, offset in sample_offsets)
    traffic_df = table("traffic_samples", "interface_id sample_ts weight", *rows)
    gaps_df = find_gaps(traffic_df, timedelta(seconds=360))
    assert_rows_equal(gaps_df, [(1, at(300), at(40 * DAY), 40.0 * DAY - 360)])


def test_status_replay_carries_node_state_across_steps():
    # Node 2 is not in the catalog, so it has no status during the second step.
    node_hours = [(1, hour) for hour in range(6)] + [(2, 2), (2, 6), (2, 8)]
    rows = ((node_id, at(hour * HOUR), 100.0) for node_id, hour in node_hours)
    responses_df = table("response_samples", "node_id sample_ts availability", *rows)
    replay_df = replay_statuses(
        network([1, 2], [1], response_samples=responses_df),
        [Schedule(at(0), at(8 * HOUR), timedelta(hours=1))],
        make_run_settings(8 * HOUR, retention=timedelta(hours=3), require_cpu=False),
        step=timedelta(hours=3),
    )
    expected = [
        (1, 100, at(0), "new", True),
        (1, 100, at(5 * HOUR), "new", False),
        (1, 0, at(6 * HOUR), "changed", False),
        (2, 100, at(2 * HOUR), "new", True),
        (2, 100, at(8 * HOUR), "new", False),
    ]
    assert_rows_equal(replay_df, expected)
