"""Sigma clipping: remove each key's outliers and recompute its statistics until convergence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import checkpoint_rows, checkpoint_and_count


def sigma_clip(
    df: DataFrame,
    key: str,
    value_col: str,
    deviations: float = 3.0,
    margin: float = 0.0,
) -> DataFrame:
    """Compute summary statistics per key after iteratively removing outliers.

    A value is an outlier if it lies more than ``deviations`` population standard deviations plus
    ``margin`` from the mean of the remaining values. Keys and values must not be null.

    Returns the key, ``kept``, ``discarded``, ``passes`` (iterations that removed a value), and the
    ``mean`` and ``deviation`` of the kept values. Each pass is one partial aggregation, so a key
    may be of any size. Its kept values always form a single range, so only that range, not the
    values, is carried between passes.
    """
    if deviations < 1:
        raise ValueError("less than one deviation could discard every value")
    df = checkpoint_rows(df.select(key, F.col(value_col).alias("value")))
    agg_exprs = (
        F.count("*").alias("kept"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )

    def is_outlier(column: str) -> Column:
        return (
            F.abs(F.col(column) - F.col("mean"))
            > F.col("deviation") * deviations + margin
        )

    has_outliers = is_outlier("least") | is_outlier("greatest")
    state = df.groupBy(key).agg(*agg_exprs)
    state = state.withColumns({"total": F.col("kept"), "passes": F.lit(0)})
    while True:
        state, num_unconverged = checkpoint_and_count(state, has_outliers)
        if not num_unconverged:
            discarded = (F.col("total") - F.col("kept")).alias("discarded")
            return state.select(key, "kept", discarded, "passes", "mean", "deviation")
        inliers = lookup_join(df, state.where(has_outliers), [key]).where(
            F.col("value").between(F.col("least"), F.col("greatest"))
            & ~is_outlier("value")
        )
        grouped = inliers.groupBy(key, "total", (F.col("passes") + 1).alias("passes"))
        state = state.where(~has_outliers).unionByName(grouped.agg(*agg_exprs))
