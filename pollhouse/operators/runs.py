"""Find runs of equal states (gaps and islands) in one pass, splitting each key across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _min_over_following(
    value: Column, partition_by: Sequence[str], order_col: str
) -> Column:
    # Use a running minimum in descending order, since a frame of following rows is quadratic.
    desc_window = Window.partitionBy(*partition_by).orderBy(F.desc(order_col))
    return F.min(value).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))


def _slice_boundary_context(
    sliced_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return, per slice, the preceding state and the start of the first run after the slice.

    The start position is a row offset from the slice's first row. If no run follows, it points to
    the end of the key's rows.
    """
    row_index = F.col("_number")
    slice_size = F.col("_size")
    is_change = F.col("_changes")
    slice_summaries = sliced_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_size"),
        F.min(time_col).alias("_start"),
        F.min_by("_state", time_col).alias("_first"),
        F.max_by("_state", time_col).alias("_last"),
        F.min(F.when(is_change, F.col(time_col))).alias("_change_time"),
        F.min(F.when(is_change, row_index)).alias("_change_number"),
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_slice")
    offset = F.col("_offset")
    with_offsets = slice_summaries.withColumns(
        {
            "_entering": F.lag("_last").over(ordered_window),
            "_offset": F.sum(slice_size).over(ordered_window) - slice_size,
            "_total": F.sum(slice_size).over(key_window),
        }
    )
    continues_run = F.col("_entering").eqNullSafe(F.col("_first"))
    first_run_time = F.when(continues_run, F.col("_change_time")).otherwise(
        F.col("_start")
    )
    first_run_index = offset + F.when(continues_run, F.col("_change_number")).otherwise(
        0
    )
    next_run_index = (
        F.coalesce(_min_over_following(first_run_index, keys, "_slice"), "_total")
        - offset
    )
    return with_offsets.select(
        *keys,
        "_slice",
        "_entering",
        _min_over_following(first_run_time, keys, "_slice").alias("_time_beyond"),
        next_run_index.alias("_number_beyond"),
    )


def describe_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Annotate each run of a key's consecutive rows with equal ``state_cols`` (null-safe).

    Adds a ``run`` struct that is set on the first row of each run and null elsewhere. It holds the
    run's ``length`` in rows, the ``previous`` run's state, and the next run's start time as
    ``until``. The last two are null when there is no such run.

    Args:
        keys: Non-null key columns.
        time_col: Timestamp column. Must be non-null and unique within a key.
        slice_by: A coarse numeric bucket that increases with time. Only one summary row per slice
            enters the window over the whole key.
    """
    slice_keys = [*keys, "_slice"]
    row_index = F.col("_number")
    is_change = F.col("_changes")
    slice_window = Window.partitionBy(*slice_keys).orderBy(time_col)
    window_exprs = {
        "_number": F.row_number().over(slice_window) - 1,
        "_before": F.lag("_state").over(slice_window),
    }
    # A non-nullable slice column gets no null check, so both sides of the join share one scan.
    sliced_df = (
        df.withColumns(
            {"_slice": F.coalesce(slice_by, F.lit(0)), "_state": F.struct(*state_cols)}
        )
        .withColumns(window_exprs)
        .withColumn("_changes", F.col("_before") != F.col("_state"))
    )

    def next_run_value(value: Column, fallback_col: str) -> Column:
        return F.coalesce(
            _min_over_following(F.when(is_change, value), slice_keys, time_col),
            fallback_col,
        )

    previous_state = F.coalesce("_before", "_entering")
    run = F.struct(
        (next_run_value(row_index, "_number_beyond") - row_index).alias("length"),
        previous_state.alias("previous"),
        next_run_value(F.col(time_col), "_time_beyond").alias("until"),
    )
    is_run_start = ~previous_state.eqNullSafe(F.col("_state"))
    joined_df = sliced_df.join(
        _slice_boundary_context(sliced_df, keys, time_col), slice_keys
    )
    return joined_df.select(*df.columns, F.when(is_run_start, run).alias("run"))
