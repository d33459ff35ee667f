"""Select the latest or top-N rows per key.

These operators reduce each input partition before the shuffle: aggregates use partial aggregation
and rankings use Spark's partial ``WindowGroupLimit``. A hot key therefore shuffles only its
candidate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.operators.filters import filled


def max_time_by_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest timestamp per key, ignoring rows with a null key or timestamp."""
    return (
        filled(df, *keys, time_col).groupBy(*keys).agg(F.max(time_col).alias(time_col))
    )


def join_on_max_time(
    df: DataFrame, max_times: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the full rows matching the keys and timestamps from :func:`max_time_by_key`."""
    return df.join(max_times, [*keys, time_col], "left_semi")


def latest_with_ties(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows at each key's latest timestamp, excluding null keys and timestamps.

    Uses a join, which can be split, because a ranking window would send all of a key's ties to
    one task.
    """
    return join_on_max_time(df, max_time_by_key(df, keys, time_col), keys, time_col)


def latest_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_by``. Nulls sort lowest.

    ``order_by`` must break all ties between distinct rows, or the result is nondeterministic.
    ``extra_aggs`` are additional aggregates over all of the key's rows, computed in the same pass.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    latest_df = df.groupBy(*keys).agg(latest_row, *extra_aggs)
    agg_cols = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(*keys, "_row.*", *agg_cols).select(*df.columns, *agg_cols)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``position``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def preview(df: DataFrame, limit: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``limit`` rows. Each partition keeps its top rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(limit)
