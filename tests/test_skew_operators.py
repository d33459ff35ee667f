"""Tests for operators that split skewed keys, checked against brute-force implementations."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pollhouse.functions.times import time_bucket
from pollhouse.operators.bands import (
    nearest_time_join,
    slice_min_max_times,
    time_band_join,
)
from pollhouse.operators.clipping import sigma_clip
from pollhouse.operators.components import connected_components
from pollhouse.operators.fanout import match_flag_join, repeat_rows
from pollhouse.operators.presence import count_recent_members
from pollhouse.operators.quantiles import weighted_quantile
from pollhouse.operators.running import (
    history_slice,
    merge_intervals,
    number_rows,
    with_preceding_aggregates,
    trailing_count,
)
from pollhouse.operators.runs import describe_runs
from pollhouse.plans.availability import find_outages
from pollhouse.session import session_config
from tests.building import at, make_df, table
from tests.comparing import assert_rows_equal

KEYS = [1, 1, 1, 1, 1, 1, 2, 3]
BEFORE = timedelta(seconds=150)
AFTER = timedelta(seconds=120)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    with session_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def draw():
    return random.Random(5)


def random_key_times(draw, count):
    """Return distinct (key, time) pairs on a grid that often falls on or near band boundaries."""
    seconds = (
        30 * draw.randrange(200) + draw.choice([0, 0, 1e-6, -1e-6])
        for _ in range(count)
    )
    return sorted({(draw.choice(KEYS), at(second)) for second in seconds})


def find_band_matches(left_row, right_rows):
    key, time = left_row
    return [t for k, t in right_rows if k == key and time - BEFORE <= t <= time + AFTER]


@pytest.fixture
def sides(draw):
    left_rows = random_key_times(draw, 150)
    right_rows = random_key_times(draw, 150)
    dfs = make_df("key int, a timestamp_ntz", left_rows), make_df(
        "key int, b timestamp_ntz", right_rows
    )
    return left_rows, right_rows, *dfs


def find_consecutive_runs(rows, key):
    """Return (previous, current, next) for each run of a key's rows that differ only in time."""
    key_rows = sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
    runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2:])]
    return zip([None, *runs], runs, [*runs[1:], None])


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_runs_are_independent_of_slice_boundaries(draw, width):
    states = [(None, None)] * 6 + [(1, None), (1, "a")]
    rows = [
        (draw.choice(KEYS), time, *draw.choice(states)) for time in range(-150, 150)
    ]
    input_df = make_df("key int, time long, code int, name string", rows)
    runs_df = describe_runs(
        input_df, ["key"], "time", ["code", "name"], F.floor(F.col("time") / width)
    )
    expected = dict.fromkeys(rows)
    for key in set(KEYS):
        for prev_run, run, next_run in find_consecutive_runs(rows, key):
            expected[run[0]] = (
                len(run),
                prev_run and prev_run[0][2:],
                next_run and next_run[0][1],
            )
    actual_rows = runs_df.collect()
    assert len(actual_rows) == len(rows)
    assert {tuple(row[:-1]): row.run for row in actual_rows} == expected


@pytest.mark.parametrize(
    ("step", "share_down"), [(600, 0.5), (1800, 0.9), (7200, 0.5), (600, 1)]
)
def test_outages_are_merged_across_any_number_of_slices(draw, step, share_down):
    rows = [
        (draw.choice(KEYS), at(poll * step), 100.0 * (draw.random() >= share_down))
        for poll in range(400)
    ]
    expected = []
    for key in set(KEYS):
        for _, run, next_run in find_consecutive_runs(rows, key):
            (_, started_at, availability), recovered_at = (
                run[0],
                next_run and next_run[0][1],
            )
            duration_seconds = recovered_at and int(
                (recovered_at - started_at).total_seconds()
            )
            if not availability:
                expected.append(
                    (
                        key,
                        started_at,
                        run[-1][1],
                        recovered_at,
                        len(run),
                        duration_seconds,
                    )
                )
    samples_df = table(
        "response_samples", "node_id sample_ts availability", *rows, *rows[:50]
    )
    assert_rows_equal(find_outages(samples_df), expected)


def test_asymmetric_band_join(sides):
    left_rows, right_rows, left_df, right_df = sides
    null_rows = [(None, at(0)), (1, None)]
    null_df = make_df(left_df.schema, null_rows)
    joined_df = time_band_join(
        left_df.union(null_df),
        right_df.union(null_df),
        ["key"],
        ("a", "b"),
        BEFORE,
        AFTER,
        "left",
    )
    expected = [
        (*row, time)
        for row in left_rows
        for time in find_band_matches(row, right_rows) or [None]
    ]
    assert_rows_equal(joined_df, expected + [(*row, None) for row in null_rows])


def test_slice_min_max_times_preserves_semi_join_matches(sides):
    left_rows, right_rows, left_df, right_df = sides
    min_max_df = slice_min_max_times(right_df, ["key"], "b", BEFORE + AFTER)
    assert min_max_df.count() < len(right_rows)
    matched_df = time_band_join(
        left_df, min_max_df, ["key"], ("a", "b"), BEFORE, AFTER, "left_semi"
    )
    assert_rows_equal(
        matched_df, [row for row in left_rows if find_band_matches(row, right_rows)]
    )


def test_nearest_time_join_breaks_ties_by_earlier_time(sides):
    left_rows, right_rows, left_df, right_df = sides

    def expected_row(row):
        matches = find_band_matches(row, right_rows)
        return (
            *row,
            min(matches, key=lambda time: (abs(time - row[1]), time), default=None),
            len(matches),
        )

    result_df = nearest_time_join(left_df, right_df, ["key"], ("a", "b"), BEFORE, AFTER)
    assert_rows_equal(result_df, map(expected_row, left_rows))


@pytest.mark.parametrize(
    "minutes", [1, 20, 100_000], ids=["tiny slices", "some", "one slice"]
)
def test_running_totals(draw, minutes):
    rows = [
        (*row, draw.choice([None, 1, -4, 9])) for row in random_key_times(draw, 200)
    ]
    input_df = make_df("key int, time timestamp_ntz, value long", rows)
    slice_expr = time_bucket("time", timedelta(minutes=minutes))
    aggregates = {"sum": (F.sum, "value"), "previous": (F.max, "time")}

    def expected_row(key, time, value):
        preceding_rows = [row for row in rows if row[0] == key and row[1] < time]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        previous_time = preceding_rows[-1][1] if preceding_rows else None
        return key, time, value, sum(values) if values else None, previous_time

    result_df = with_preceding_aggregates(
        input_df, ["key"], ["time"], slice_expr, aggregates
    )
    assert_rows_equal(result_df, [expected_row(*row) for row in rows])


def test_trailing_count_excludes_window_start(draw):
    rows = random_key_times(draw, 200)
    counts_df = trailing_count(
        make_df("key int, time timestamp_ntz", rows), ["key"], "time", AFTER
    )
    expected = [
        (key, end, sum(k == key and end - AFTER < t <= end for k, t in rows))
        for key, end in rows
    ]
    assert_rows_equal(counts_df, expected)


def test_row_numbers_are_consecutive_across_range_partitions(draw):
    rows = [(draw.choice(KEYS), value) for value in draw.sample(range(1000), 300)]
    numbered_df = number_rows(
        make_df("key int, value int", rows), ["key"], [F.desc("value")], "place"
    )
    expected = [
        (key, value, sum(k == key and v >= value for k, v in rows))
        for key, value in rows
    ]
    assert_rows_equal(numbered_df, expected)


def test_intervals_merge_across_slices(draw):
    starts = [draw.randrange(900) for _ in range(150)]
    rows = [
        (draw.choice(KEYS), start, start + draw.choice([0, 1, 2, 5, 60]))
        for start in starts
    ]
    expected = []
    for key, start, end in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    input_df = make_df("key int, start int, end int", rows)
    assert_rows_equal(
        merge_intervals(input_df, "key", "start", "end", F.expr("start div 20")),
        expected,
    )


def test_count_recent_members(draw):
    flags = [True, False, None]
    events = [
        (*row, draw.randrange(6), draw.choice(flags))
        for row in random_key_times(draw, 300)
    ]
    probes = [
        (draw.choice([*KEYS, 4]), at(30 * draw.randrange(210))) for _ in range(200)
    ]

    def expected_row(key, time):
        recent = [
            event
            for event in events
            if event[0] == key and time - BEFORE <= event[1] <= time
        ]
        flagged = [event for event in recent if event[3]]
        member_counts = (
            len({event[2] for event in group}) for group in (recent, flagged)
        )
        return (
            key,
            time,
            *member_counts,
            min((event[1] for event in flagged), default=None),
        )

    result_df = count_recent_members(
        make_df("key int, asked timestamp_ntz", [*probes, (1, None)]),
        make_df("key int, time timestamp_ntz, member int, flag boolean", events),
        "key",
        ("asked", "time"),
        "member",
        BEFORE,
        F.col("flag"),
    )
    assert_rows_equal(
        result_df, [*(expected_row(*probe) for probe in probes), (1, None, 0, 0, None)]
    )


@pytest.mark.parametrize("share", ["0.5", "0.95"])
def test_weighted_quantile(draw, share):
    values = [
        None,
        0.0,
        -7.5,
        1e9,
        1e9 + 1,
        1e9 + 2,
        *(draw.uniform(-5, 5) for _ in range(20)),
    ]
    rows = [
        (draw.choice(KEYS), draw.choice(values), draw.choice([1, 120]))
        for _ in range(200)
    ]
    # Add groups whose cumulative weight hits a quantile exactly, and one with only nulls.
    rows += [
        (4, 1.0, 19),
        (4, 2.0, 1),
        (5, -3.0, 1),
        (5, None, 1),
        (5, 8.0, 1),
        (6, None, 1),
    ]

    def expected_row(key):
        group = [row for row in rows if row[0] == key]
        points = [(value, weight) for _, value, weight in group if value is not None]
        target_weight = Fraction(share) * sum(weight for _, weight in points)
        cum_weights = {
            value: sum(w for v, w in points if v <= value) for value, _ in points
        }
        lower = min(
            (value for value in cum_weights if cum_weights[value] >= target_weight),
            default=None,
        )
        upper = min(
            (value for value in cum_weights if cum_weights[value] > target_weight),
            default=None,
        )
        return key, len(group), lower, upper

    input_df = make_df("key int, value double, weight int", rows)
    result_df = weighted_quantile(input_df, ["key"], "value", "weight", float(share))
    assert_rows_equal(result_df, map(expected_row, range(1, 7)))


def test_sigma_clip_handles_small_and_large_groups(draw):
    groups = {
        1: [draw.gauss(20, 2) for _ in range(90)] + [60.0, 400.0, 9000.0],
        2: [draw.gauss(5, 1) for _ in range(30)] + [50.0, 900.0],
        3: [7.0],
    }

    def expected_row(key):
        values, iterations = groups[key], 0
        while True:
            mean, stddev = statistics.fmean(values), statistics.pstdev(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
            if inliers == values:
                return (
                    key,
                    len(inliers),
                    len(groups[key]) - len(inliers),
                    iterations,
                    mean,
                    stddev,
                )
            values, iterations = inliers, iterations + 1

    input_df = make_df(
        "key int, ms double", [(key, ms) for key in groups for ms in groups[key]]
    )
    assert_rows_equal(sigma_clip(input_df, "key", "ms"), map(expected_row, groups))


def test_connected_components_of_long_random_chain_and_star_graph(draw):
    chain = draw.sample(range(1, 5000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(6000, 6200)),
        (7, 7),
    ]
    roots_df = connected_components(make_df("a long, b long", edges).repartition(4))
    expected = [(vertex, min(chain)) for vertex in chain if vertex != min(chain)]
    assert_rows_equal(
        roots_df, expected + [(vertex, 6000) for vertex in [*range(6001, 6200), 9000]]
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_one_day_of_hot_key_is_aggregated_across_partitions():
    input_df = make_df(
        "key int, time timestamp_ntz", [(1, at(10 * step)) for step in range(9000)]
    )
    aggregates = {"earlier": (F.sum, F.lit(1))}
    result_df = with_preceding_aggregates(
        input_df, ["key"], ["time"], history_slice("time"), aggregates
    )
    assert max_partition_size(result_df.where("earlier > 0")) <= 4500


def test_repeat_rows_spreads_large_fanout_across_partitions():
    counts = [("a", 1), ("b", 1_000), ("c", 25_001)]
    repeated_df = repeat_rows(make_df("name string, copies long", counts), "copies")
    assert_rows_equal(repeated_df.groupBy("name").count(), counts)
    assert max_partition_size(repeated_df) < 10_000


def test_duplicate_join_keys_fan_out_and_null_keys_never_match():
    left_df = make_df("bp string", [("a",), ("b",), (None,)])
    right_df = make_df("account string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        match_flag_join(left_df, right_df, "bp", "account", "flag"),
        [("a", "SI", "a"), ("a", "SI", "a"), ("b", None, None), (None, None, None)],
    )
