"""Exact weighted quantiles. Spark's ``percentile`` would hold a group's values in one buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column
from pollhouse.operators.joins import lookup_join

_BUCKETS_PER_DOUBLING = 8
# Relative tolerance so that rounding in floating-point sums does not hide an exact quantile match.
_TOLERANCE = 1e-13


def weighted_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    weight: ColumnOrName,
    quantile: float,
) -> DataFrame:
    """Compute a quantile per group. Requires finite values, positive weights and non-null keys.

    Returns the keys, the group's row count as ``rows``, the smallest value whose cumulative weight
    fraction is at least ``quantile`` as ``lower``, and the smallest whose fraction exceeds it as
    ``upper``. Rows with a null value only count towards ``rows``.

    Weights are first summed per log-scale value bucket, so only the bucket containing the quantile
    is sorted.
    """
    value = as_column(value)
    weight = F.when(value.isNotNull(), as_column(weight).cast("double")).otherwise(0.0)
    weighted_df = df.select(*keys, value.alias("_value"), weight.alias("_weight"))
    group_window = Window.partitionBy(*keys)
    cum_weight = F.col("_through")
    target_weight = F.col("_target")
    reaches_target = cum_weight >= target_weight * (1 - _TOLERANCE)
    exceeds_target = cum_weight > target_weight * (1 + _TOLERANCE)

    def cumulative_weight(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
        return F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, 0))

    def min_value_where(condition: Column) -> Column:
        return F.coalesce(F.min(F.when(condition, F.col("_value"))), F.max("_value"))

    signed_log = F.coalesce(
        F.signum("_value") * F.log2(F.abs("_value") + 1), F.lit(0.0)
    )
    bucketed_df = weighted_df.withColumn(
        "_band", F.floor(signed_log * _BUCKETS_PER_DOUBLING)
    )
    weight_sum = F.sum("_weight").alias("_weight")
    window_exprs = {
        "_through": cumulative_weight("_band"),
        "_target": F.sum("_weight").over(group_window) * quantile,
        "rows": F.sum("_size").over(group_window),
    }
    quantile_buckets = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(weight_sum, F.count("*").alias("_size"))
        .withColumns(window_exprs)
        .withColumn("_before", cum_weight - F.col("_weight"))
        .where(reaches_target & (F.col("_before") <= target_weight * (1 + _TOLERANCE)))
        .select(*keys, "_band", "_before", "_target", "rows")
    )
    # Keep "_band" as the first join key. With a group key first, Spark would push a null check
    # down one side only, preventing the two sides from reusing the upstream shuffles.
    return (
        lookup_join(bucketed_df, quantile_buckets, ["_band", *keys])
        .groupBy(*quantile_buckets.columns, "_value")
        .agg(weight_sum)
        .repartition(*keys)
        .withColumn("_through", F.col("_before") + cumulative_weight("_value", "_band"))
        .groupBy(*keys, "rows")
        .agg(
            min_value_where(reaches_target).alias("lower"),
            min_value_where(exceeds_target).alias("upper"),
        )
    )
