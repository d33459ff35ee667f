"""Cumulative offsets per key in a seeded random order, for any number of rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.running import with_preceding_aggregates

# Each key's rows are split into 2**_LANE_BITS buckets, each a separate window partition.
_LANE_BITS = 12


def add_shuffled_offsets(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    size: Column,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Add the total ``size`` of preceding rows with the same key, ordered by a hash of ``id_cols``.

    The order depends only on the seed and those columns. The input is scanned twice.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *id_cols))
    bucket = F.shiftright("_draw", 64 - _LANE_BITS)
    totals = with_preceding_aggregates(
        hashed, [key], ["_draw", *id_cols], bucket, {output_col: (F.sum, size)}
    )
    return totals.withColumn(output_col, F.coalesce(output_col, F.lit(0))).drop("_draw")
