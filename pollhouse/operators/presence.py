"""Count a group's distinct active members over a lookback window, without a range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.times import (
    SECOND,
    add_interval,
    ceil_time,
    floor_time,
    time_bucket,
)
from pollhouse.operators.bands import ZERO_DURATION, explode_time_slices
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.projection import union_by_name

_COUNT_COLUMNS = ("members", "flagged_members")


def count_recent_members(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    member_col: str,
    lookback: timedelta,
    flag_condition: Column,
) -> DataFrame:
    """Add distinct member counts for each probe row's key over ``[time - lookback, time]``.

    ``members`` counts members with an event in the window, and ``flagged_members`` those with an
    event matching ``flag_condition``. ``first_flagged`` is the time of the earliest matching event.
    ``time_cols`` names the probe timestamp, which must be in whole seconds, and the event timestamp.

    Time is bucketed into slices of length ``lookback``. Events are converted to count deltas, which
    are aggregated per second and cumulatively summed. A task therefore processes at most one row
    per second of a slice, regardless of how many probes, members and events the key has.
    """
    probe_time_col, event_time_col = time_cols
    group_cols = [key, "_slice", probe_time_col]
    probe_markers = probes.select(
        key,
        time_bucket(probe_time_col, lookback).alias("_slice"),
        probe_time_col,
        F.lit(True).alias("_asked"),
    )
    events = events.select(
        key, member_col, event_time_col, flag_condition.alias("_flag")
    )
    # Record each flagged event at the last second whose lookback window still includes it.
    flagged_events = explode_time_slices(
        events.where("_flag"), event_time_col, lookback, ZERO_DURATION, lookback
    ).select(
        key,
        "_slice",
        add_interval(floor_time(event_time_col, SECOND), lookback).alias(
            probe_time_col
        ),
        F.col(event_time_col).alias("first_flagged"),
    )
    per_second_df = (
        union_by_name(
            probe_markers,
            flagged_events,
            _member_count_deltas(events, key, time_cols, member_col, lookback),
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("first_flagged").alias("first_flagged"),
            F.max("_asked").alias("_asked"),
        )
    )
    slice_window = Window.partitionBy(key, "_slice")
    asc_window = slice_window.orderBy(probe_time_col)
    desc_window = slice_window.orderBy(F.desc(probe_time_col))
    first_flagged = F.col("first_flagged")
    counts_df = (
        per_second_df.withColumns(
            {name: F.sum(name).over(asc_window) for name in _COUNT_COLUMNS}
        )
        .withColumn("first_flagged", F.min(first_flagged).over(desc_window))
        .where("_asked")
        .withColumn(
            "first_flagged",
            F.when(first_flagged <= F.col(probe_time_col), first_flagged),
        )
        .drop("_slice", "_asked")
    )
    return lookup_join(probes, counts_df, [key, probe_time_col], "left").fillna(
        0, list(_COUNT_COLUMNS)
    )


def _member_count_deltas(
    events: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    member_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Return +1/-1 deltas at the seconds when a member becomes active or inactive.

    A null timestamp marks the start of a slice. Within a slice, a member is active until its last
    event in the previous slice expires, and again from its first event in the current slice.
    """
    probe_time_col, event_time_col = time_cols
    event_time = F.col(event_time_col)
    is_current_slice = F.col("_slice") == F.col("_own_slice")
    conditions = dict(zip(_COUNT_COLUMNS, (F.lit(True), F.col("_flag"))))
    member_bounds = (
        events.withColumn("_own_slice", time_bucket(event_time, lookback))
        .withColumn("_slice", F.explode(F.array("_own_slice", F.col("_own_slice") + 1)))
        .groupBy(key, "_slice", member_col)
        .agg(
            *(
                F.max(F.when(~is_current_slice & cond, event_time)).alias(
                    f"{name}_last"
                )
                for name, cond in conditions.items()
            ),
            *(
                F.min(F.when(is_current_slice & cond, event_time)).alias(
                    f"{name}_first"
                )
                for name, cond in conditions.items()
            ),
        )
    )

    def build_deltas(count_col: str) -> list[Column]:
        expires_at = add_interval(
            floor_time(f"{count_col}_last", SECOND), lookback + SECOND
        )
        resumes_at = ceil_time(f"{count_col}_first", SECOND)
        in_previous_slice = F.isnotnull(f"{count_col}_last")
        in_current_slice = F.isnotnull(f"{count_col}_first")
        has_gap = F.coalesce(expires_at < resumes_at, F.lit(True))
        transitions = (
            (F.lit(None).cast("timestamp_ntz"), F.when(in_previous_slice, 1)),
            (expires_at, F.when(in_previous_slice & has_gap, -1)),
            (resumes_at, F.when(in_current_slice & has_gap, 1)),
        )
        return [
            F.struct(
                timestamp.alias(probe_time_col),
                F.lit(count_col).alias("_count"),
                delta.alias("_step"),
            )
            for timestamp, delta in transitions
        ]

    deltas = F.array(
        *(delta for count_col in _COUNT_COLUMNS for delta in build_deltas(count_col))
    )
    return (
        member_bounds.select(key, "_slice", F.inline(deltas))
        .where(F.isnotnull("_step"))
        .withColumns(
            {
                name: F.when(F.col("_count") == name, F.col("_step"))
                for name in _COUNT_COLUMNS
            }
        )
    )
