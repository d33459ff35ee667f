"""Band joins (time range joins) and counts over rows that are close in time.

Data is partitioned by key *and* time slice. Rows near a slice boundary are replicated into the
adjacent slice, so no task needs more than one slice of a key, however long its history is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollhouse.functions.times import (
    MICROSECOND,
    SECOND,
    add_interval,
    epoch_micros,
    time_bucket,
)
from pollhouse.operators.filters import filled
from pollhouse.operators.lanes import SaltingPlan
from pollhouse.operators.projection import union_by_name

ZERO_DURATION = timedelta(0)


def explode_time_slices(
    df: DataFrame, time_col: str, width: timedelta, back: timedelta, ahead: timedelta
) -> DataFrame:
    """Replicate each row into every ``_slice`` that overlaps ``[time - back, time + ahead]``."""
    first_slice = time_bucket(add_interval(time_col, -back), width)
    last_slice = time_bucket(add_interval(time_col, ahead), width)
    return filled(df, time_col).withColumn(
        "_slice", F.explode(F.sequence(first_slice, last_slice))
    )


def slice_width(before: timedelta, after: timedelta) -> timedelta:
    """Return a band join slice width that balances row replication against comparison count."""
    return max(2 * (before + after), SECOND)


def time_band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to right rows with the same key in ``[time - before, time + after]``.

    Both bounds are inclusive. ``time_cols`` names the left and right time columns. The two sides
    must not share column names other than the join keys. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.

    Inner and left joins eagerly count the right side. A key that is hot within a slice is salted
    across as many tasks as its pair count requires; see :mod:`pollhouse.operators.lanes`.
    """
    left_time, right_time = time_cols
    width = slice_width(before, after)
    join_keys = [*keys, "_slice"]
    left_sliced = left.withColumn("_slice", time_bucket(left_time, width))
    right_sliced = explode_time_slices(
        right, right_time, width, back=after, ahead=before
    ).withColumns(
        {
            "_from": add_interval(right_time, -after),
            "_to": add_interval(right_time, before),
        }
    )
    in_band = F.col(left_time).between(F.col("_from"), F.col("_to"))

    def join_slices(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        aliases = {name: f"_right_{name}" for name in join_keys}
        condition = [
            *(F.col(name) == F.col(alias) for name, alias in aliases.items()),
            in_band,
        ]
        # Without the hint, Spark would go by compressed file size and broadcast millions of samples.
        joined = left_df.join(
            right_df.withColumnsRenamed(aliases).hint("merge"), condition, how
        )
        return joined.drop("_slice", "_from", "_to", *aliases.values())

    salting_plan = (
        SaltingPlan.measure(left_sliced, right_sliced, join_keys)
        if how in ("inner", "left")
        else None
    )
    if salting_plan is None:
        return join_slices(left_sliced, right_sliced)
    unsalted = join_slices(
        salting_plan.calm(left_sliced), salting_plan.calm(right_sliced)
    )
    parts = [unsalted, salting_plan.join(left_sliced, right_sliced).where(in_band)]
    if how == "left":
        # No salt bucket sees all of a row's matches, so unmatched rows need a separate anti join.
        right_bounds = slice_min_max_times(right, keys, right_time, before + after)
        skewed_left = salting_plan.crowded(left_sliced)
        parts.append(
            time_band_join(
                skewed_left, right_bounds, keys, time_cols, before, after, "left_anti"
            )
        )
    return union_by_name(*parts).select(*unsalted.columns)


def slice_min_max_times(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    """Reduce a history to each key's min and max timestamp per slice of ``width``.

    A band at least that wide contains one of these timestamps if and only if it contains any, so
    they can replace the full history, however dense, in a semi or anti :func:`time_band_join`.
    """
    return (
        filled(df, *keys, time_col)
        .groupBy(
            *keys,
            (
                time_bucket(time_col, width)
                if width >= SECOND
                else F.col(time_col).alias("_at")
            ),
        )
        .agg(F.array(F.min(time_col), F.max(time_col)).alias("_extremes"))
        .select(*keys, F.explode(F.array_distinct("_extremes")).alias(time_col))
    )


def nearest_time_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Join each left row to the nearest right row in its band, preferring the earlier on a tie.

    ``candidates`` counts the right rows in the band; if there are none, the right columns are null.
    The right side must be unique by key and time. Left rows with a null key or time are dropped.
    The two sides are unioned and scanned in time order, which avoids generating row pairs.
    """
    left_time, right_time = time_cols
    width = 2 * slice_width(before, after)
    before_micros = before // MICROSECOND
    after_micros = after // MICROSECOND
    right_cols = [name for name in right.columns if name not in keys]
    left_sliced = filled(left, *keys, left_time).withColumns(
        {"_slice": time_bucket(left_time, width), "_micros": epoch_micros(left_time)}
    )
    right_sliced = (
        explode_time_slices(
            filled(right, *keys), right_time, width, back=after, ahead=before
        )
        .withColumn("_micros", epoch_micros(right_time))
        .select(
            *keys,
            "_slice",
            "_micros",
            F.struct("_micros", *right_cols).alias("_partner"),
        )
    )
    # A right row with the same timestamp may sort before or after; it is the nearest either way.
    window = Window.partitionBy(*keys, "_slice").orderBy("_micros")

    def count_right_rows_up_to(offset: int) -> Column:
        return F.count("_partner").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    window_cols = {
        "_earlier": F.expr("lag(_partner) IGNORE NULLS").over(window),
        "_later": F.expr("lead(_partner) IGNORE NULLS").over(window),
        # Spark recomputes a sliding frame for every row; two expanding frames take one pass.
        "candidates": count_right_rows_up_to(after_micros)
        - count_right_rows_up_to(-before_micros - 1),
    }
    gap_before = F.col("_micros") - F.col("_earlier._micros")
    gap_after = F.col("_later._micros") - F.col("_micros")
    later_is_nearer = F.coalesce(
        (gap_after <= after_micros) & (gap_after < gap_before), F.lit(False)
    )
    nearest = F.when(
        (gap_before <= before_micros) & ~later_is_nearer, F.col("_earlier")
    ).when(gap_after <= after_micros, F.col("_later"))
    return (
        union_by_name(left_sliced, right_sliced)
        .withColumns(window_cols)
        .where(F.isnull("_partner"))
        .withColumn("_nearest", nearest)
        .select(
            *left.columns, *(f"_nearest.{name}" for name in right_cols), "candidates"
        )
    )
