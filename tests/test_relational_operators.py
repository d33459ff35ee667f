"""Tests for projection, filter, join, update and count operators on small DataFrames."""

from datetime import timedelta
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.operators import (
    filters,
    joins,
    latest,
    mutations,
    nulls,
    profiling,
    projection,
)
from pollhouse.operators.schedule import RUN_TIME_COLUMN, Schedule
from tests.building import DAY, NOW, at, make_df
from tests.comparing import assert_rows_equal

LOOKBACK = timedelta(seconds=360)


def times(*seconds):
    return make_df(
        "time timestamp_ntz", [(None if s is None else at(s),) for s in seconds]
    )


def test_project_rename_maps_one_column_to_multiple_aliases():
    renamed_df = projection.project_rename(
        make_df("a int, b int", [(1, 2)]), {"x": "b", "y": "b"}
    )
    assert renamed_df.first().asDict() == {"x": 2, "y": 2}


def test_positional_rename_requires_one_name_per_column():
    df = make_df("a int, b int", [])
    assert projection.rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError, match="1 names for 2 columns"):
        projection.rename_positional(df, ["x"])


def test_conform_schema_drops_adds_reorders_and_casts_columns():
    target_schema = StructType.fromDDL("c string, b double")
    assert_rows_equal(
        projection.conform_schema(make_df("a int, b int", [(1, 2)]), target_schema),
        [(None, 2.0)],
    )


def test_union_aligns_by_name():
    union_df = projection.union_by_name(
        make_df("a int, b int", [(1, 2)]), make_df("b int", [(3,)])
    )
    assert_rows_equal(union_df, [(1, 2), (None, 3)])


@pytest.mark.parametrize(
    ("options", "kept"),
    [
        ({}, [-359, 0]),
        ({"inclusive": True}, [-360, -359, 0]),
        ({"allow_future": True}, [-359, 0, 1]),
    ],
)
def test_lookback_window_boundaries(options, kept):
    df = times(-361, -360, -359, 0, 1, None)
    assert_rows_equal(
        filters.filter_by_lookback(df, "time", NOW, LOOKBACK, **options), times(*kept)
    )


def test_missing_value_filter_matches_null_and_empty_but_not_whitespace():
    df = make_df("text string", [(None,), ("",), (" ",), ("0",)])
    assert_rows_equal(filters.filter_missing_values(df, "text"), [(None,), ("",)])


def test_sample_is_assigned_to_every_run_whose_lookback_contains_it():
    schedule = Schedule(at(7), at(607), timedelta(seconds=300))
    assigned_df = schedule.assign(times(-353, -352, 7, 8, 608, None), "time", LOOKBACK)
    expected = [(-352, 7), (7, 7), (7, 307), (8, 307)]
    assert_rows_equal(
        assigned_df.select("time", RUN_TIME_COLUMN),
        [(at(time), at(run)) for time, run in expected],
    )


def test_schedule_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the first"):
        Schedule(at(1), at(0), LOOKBACK)


def test_gap_fill_adds_missing_keys_and_preserves_observed_rows():
    observed_df = make_df(
        "id long, load double", [(1, None), (1, 5.0), (9, 7.0), (None, 1.0)]
    )
    filled_df = joins.gap_fill(
        observed_df, make_df("id long", [(1,), (2,)]), ["id"], {"load": 0.0}
    )
    assert_rows_equal(
        filled_df, [(*row, False) for row in observed_df.collect()] + [(2, 0.0, True)]
    )


def test_latest_rows_with_and_without_ties():
    df = make_df(
        "id long, time int, value int",
        [(1, 1, 9), (1, 2, 5), (1, 2, 5), (1, 2, None), (2, None, 1), (None, 3, 1)],
    )
    assert_rows_equal(
        latest.latest_with_ties(df, ["id"], "time"),
        [(1, 2, 5), (1, 2, 5), (1, 2, None)],
    )
    latest_df = latest.latest_row_per_key(df, ["id"], ["time", "value"])
    assert_rows_equal(latest_df, [(1, 2, 5), (2, None, 1), (None, 3, 1)])


def test_only_rows_strictly_before_cutoff_expire():
    retained_df = mutations.drop_expired(
        times(-DAY - 1, -DAY, 5, None), "time", at(-DAY)
    )
    assert_rows_equal(retained_df, times(-DAY, 5, None))


def test_latest_change_overwrites_all_entity_rows_even_with_null():
    target_df = make_df(
        "nodo_id long, load int, memory int", [(1, 10, 7), (1, 11, 8), (2, 20, 9)]
    )
    changes_df = make_df(
        "nodo_id long, load int, step int", [(1, 50, 1), (1, None, 2), (3, 30, 1)]
    )
    updated_df = mutations.update_by_entity(target_df, changes_df, ["step"])
    assert_rows_equal(updated_df, [(1, None, 7), (1, None, 8), (2, 20, 9)])


def test_update_matches_on_interface_id_regardless_of_node():
    target_df, changes_df = (
        make_df("nodo_id long, interface_id long", [(node, 5)]) for node in (1, 2)
    )
    assert_rows_equal(
        mutations.update_by_entity(target_df, changes_df, ["nodo_id"]), changes_df
    )


def test_delete_by_ids_ignores_null_ids():
    ids_df = make_df("id long", [(1,), (1,), (None,), (9,)])
    remaining_df = mutations.delete_by_ids(
        make_df("id long", [(1,), (2,), (None,)]), ids_df, "id"
    )
    assert_rows_equal(remaining_df, [(2,), (None,)])


def test_null_strings_are_normalized_only_when_specified():
    df = make_df("text string, value double", [("None", nan), (" None", 1.0)])
    assert_rows_equal(nulls.normalize_nulls(df), [("None", None), (" None", 1.0)])
    assert_rows_equal(
        nulls.normalize_nulls(df, ["None"]), [(None, None), (" None", 1.0)]
    )


def test_blanks_become_null_and_nulls_are_filled_with_sentinel():
    df = nulls.blank_to_null(
        make_df("text string, value int", [("\t", None), (" a", 1)])
    )
    assert_rows_equal(
        nulls.fill_nulls_with_sentinel(df, text="?"), [("?", "?"), (" a", "1")]
    )


def test_counts_are_zero_for_empty_table():
    empty_df = make_df("id long, text string", [])
    assert_rows_equal(
        profiling.count_by_condition(empty_df, {"large": F.col("id") > 1}), [(0,)]
    )
    assert_rows_equal(
        profiling.profile_columns(empty_df),
        [("id", 1, "bigint", 0, 0, 0, 0), ("text", 2, "string", 0, 0, 0, 0)],
    )
