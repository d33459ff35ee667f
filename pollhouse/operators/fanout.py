"""Fan-out operators, whose output is far larger than their input when a hot key multiplies rows.

Spark sizes tasks by their input, so a single task would produce all of that output. These
operators check for hot keys first and repartition the rows if any are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join

# Maximum copies of a row generated at once. Larger counts are split into blocks across tasks.
_REPEAT_BLOCK_SIZE = 1_000


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def repeat_rows(
    df: DataFrame, count_col: str, counts: DataFrame | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    ``counts`` is an optional, cheaper DataFrame with the same column, used to detect large counts.
    """
    num_copies = F.col(count_col)
    block_size = F.lit(_REPEAT_BLOCK_SIZE)
    block_starts = F.sequence(F.lit(0).cast("long"), num_copies - 1, block_size)
    blocks = df.withColumn("_start", F.explode(block_starts))
    if not (df if counts is None else counts).where(num_copies > block_size).isEmpty():
        blocks = _repartition_round_robin(blocks)
    block_copies = F.array_repeat(
        F.lit(True), F.least(num_copies - F.col("_start"), block_size).cast("int")
    )
    return blocks.withColumn("_copy", F.explode(block_copies)).drop(
        count_col, "_start", "_copy"
    )


def match_flag_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    flag_col: str,
    flag_value: str = "SI",
) -> DataFrame:
    """Return each left row once per match with a flag and the right key, both null if unmatched.

    The right side is reduced to counts, so duplicate keys fan out after the join, not inside it.
    """
    join_key = F.col(right_key).alias(left_key)
    match_counts = (
        filled(right, right_key).groupBy(join_key).agg(F.count("*").alias("_matches"))
    )
    is_matched = F.isnotnull("_matches")
    flagged = lookup_join(left, match_counts, [left_key], "left").select(
        *left.columns,
        F.when(is_matched, flag_value).alias(flag_col),
        F.when(is_matched, F.col(left_key)).alias(right_key),
        F.coalesce("_matches", F.lit(1)).alias("_matches"),
    )
    return repeat_rows(flagged, "_matches", match_counts)
