"""Skew-resistant running totals, row numbering and interval merging.

A window partitioned only by key sorts all of that key's rows in one task. These operators split
each key's rows into ordered *slices* instead. Windows run within a slice, and only one summary row
per slice enters the window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pollhouse.functions import ColumnOrName, as_column
from pollhouse.functions.times import add_interval, time_bucket
from pollhouse.sources.scratch import checkpoint_rows

# An aggregate function that can merge its own partial results (sum, max or min), and its input.
MergeableAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def _earlier(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def history_slice(time_col: ColumnOrName) -> Column:
    """Return a two-hour bucket: long enough for dozens of polls, short enough to split a busy day."""
    return time_bucket(time_col, timedelta(hours=2))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_by: ColumnOrName,
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add aggregates over all preceding rows of the same key. They are null on its first row.

    This can also replace ``lag``: the maximum preceding timestamp is the previous timestamp, and
    the maximum preceding ``struct(time, x)`` holds the previous ``x``.

    Args:
        order_by: Sort order within a key. Must break all ties between distinct rows.
        slice_by: A non-null value that is non-decreasing in ``order_by`` and shared by many rows.
        aggregates: The aggregates to add, keyed by output column name.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    agg_inputs = {name: as_column(expr) for name, (_, expr) in aggregates.items()}
    sliced_df = df.withColumns({**agg_inputs, "_slice": as_column(slice_by)})
    # One extra row per slice, sorted first, carries over the aggregates of all preceding slices.
    carryover_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_over(_earlier(keys, ["_slice"])))
    )
    slice_window = _earlier([*keys, "_slice"], [F.asc_nulls_first("_own"), *order_by])
    return (
        sliced_df.withColumn("_own", F.lit(True))
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(aggregate_over(slice_window))
        .where("_own")
        .drop("_own", "_slice")
    )


def trailing_count(
    events: DataFrame, keys: Sequence[str], time_col: str, lookback: timedelta
) -> DataFrame:
    """Count the events in ``(time - lookback, time]`` as ``recent``, per key and timestamp.

    Each event emits +1 at its timestamp and -1 after ``lookback``, so the count is a running sum.
    Timestamps must be unique within a key.
    """
    deltas = F.array(
        F.struct(F.col(time_col), F.lit(1).alias("_step")),
        F.struct(
            add_interval(time_col, lookback).alias(time_col), F.lit(-1).alias("_step")
        ),
    )
    deltas_df = events.select(*keys, F.inline(deltas))
    aggregates = {"recent": (F.sum, "_step")}
    return (
        with_preceding_aggregates(
            deltas_df, keys, [time_col, "_step"], history_slice(time_col), aggregates
        )
        .where(F.col("_step") == 1)
        .select(*keys, time_col, (F.coalesce("recent", F.lit(0)) + 1).alias("recent"))
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key for any sort order, using range partitions as slices."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to keep them stable when the rows are read twice.
    checkpointed_df = checkpoint_rows(partitioned_df)
    counted_df = with_preceding_aggregates(
        checkpointed_df, keys, order_by, "_range", {output_col: (F.sum, F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1).drop(
        "_range"
    )


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, slice_by: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, counting the input intervals as ``merged``.

    ``slice_by`` is a coarser bucket of ``start``, such as its date.
    """
    agg_exprs = F.max(end).alias(end), F.sum("merged").alias("merged")
    intervals = checkpoint_rows(
        df.withColumn("merged", F.lit(1)).groupBy(key, start).agg(*agg_exprs)
    )
    with_max_end = with_preceding_aggregates(
        intervals, [key], [start], slice_by, {"_reach": (F.max, end)}
    )
    group_start = F.when(
        F.isnull("_reach") | (F.col(start) > F.col("_reach")), F.col(start)
    )
    with_group_start = with_preceding_aggregates(
        with_max_end, [key], [start], slice_by, {"_opened": (F.max, group_start)}
    )
    return with_group_start.groupBy(
        key, F.coalesce(group_start, "_opened").alias(start)
    ).agg(*agg_exprs)
