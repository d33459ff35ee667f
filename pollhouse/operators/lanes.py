"""Salted many-to-many joins that size tasks by output row pairs rather than input rows.

The rows of a skewed key are spread over a grid of *salt buckets*. Each left row is replicated
across one grid row and each right row across one grid column, so every pair is joined exactly
once. The grid grows with the product of both row counts and is shaped to minimize replication.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join
from pollhouse.sources.scratch import stored

# Session config for the target number of row pairs per task. It never affects results.
PAIRS_SETTING = "spark.pollhouse.pairsPerTask"
PAIRS_PER_TASK = 20_000_000
TASK, LANE = "_task", "_lane"

# Up to this many matches per row, the join output costs no more than its input, so Spark's own
# task sizing and splitting is sufficient.
_MAX_UNSKEWED_ROWS = 32
# Several buckets per task balance the load from keys that need only a few buckets.
_SALT_BUCKETS_PER_TASK = 8
_MAX_TASKS = 100_000
_LEFT, _RIGHT = "_left_lanes", "_right_lanes"


def max_pairs_per_salt_bucket(spark: SparkSession) -> float:
    """Return the row pair limit per salt bucket, derived from the session config."""
    return (
        int(spark.conf.get(PAIRS_SETTING, str(PAIRS_PER_TASK))) / _SALT_BUCKETS_PER_TASK
    )


def estimate_join_cost(left_count: Column, right_count: Column) -> Column:
    """Estimate join cost as the number of row pairs, or the input row cost if that is higher."""
    left_count, right_count = (
        F.greatest(count, F.lit(_MAX_UNSKEWED_ROWS)).cast("double")
        for count in (left_count, right_count)
    )
    return left_count * right_count


def compute_salt_grid(
    left_count: Column,
    right_count: Column,
    pairs_per_bucket: float,
    max_buckets: int = _MAX_TASKS * _SALT_BUCKETS_PER_TASK,
) -> tuple[Column, Column]:
    """Return the number of salts for each side, targeting ``pairs_per_bucket`` row pairs."""
    one = F.lit(1)
    left_count = F.greatest(left_count, one)
    right_count = F.greatest(right_count, one)
    num_buckets = F.least(
        F.ceil(estimate_join_cost(left_count, right_count) / pairs_per_bucket),
        F.lit(max_buckets),
    )
    ideal_left_salts = F.round(F.sqrt(left_count / right_count * num_buckets))
    left_salts = F.greatest(F.least(ideal_left_salts, num_buckets, left_count), one)
    return left_salts.cast("int"), F.least(
        F.ceil(num_buckets / left_salts), right_count
    ).cast("int")


@dataclass(frozen=True)
class SaltingPlan:
    """The salt grid dimensions for each skewed join key, and the number of tasks required."""

    keys: Sequence[str]
    grids: DataFrame
    tasks: int

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> SaltingPlan | None:
        """Build a plan from both sides' row counts, or return None if no right key is skewed."""

        def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
            return filled(df, *keys).groupBy(*keys).agg(F.count("*").alias(count_col))

        skewed_keys = count_by_key(right, "_right").where(
            F.col("_right") > _MAX_UNSKEWED_ROWS
        )
        if skewed_keys.isEmpty():
            return None
        counts = (F.col("_left"), F.col("_right"))
        pairs_per_bucket = max_pairs_per_salt_bucket(left.sparkSession)
        grid_dims = dict(
            zip((_LEFT, _RIGHT), compute_salt_grid(*counts, pairs_per_bucket))
        )
        grids = stored(
            skewed_keys.join(
                count_by_key(left, "_left"), list(keys), "left"
            ).withColumns(grid_dims)
        )
        num_tasks = grids.agg(F.sum(estimate_join_cost(*counts))).first()[0] / (
            pairs_per_bucket * _SALT_BUCKETS_PER_TASK
        )
        return cls(
            keys,
            grids.select(*keys, *grid_dims),
            min(math.ceil(num_tasks) or 1, _MAX_TASKS),
        )

    def calm(self, df: DataFrame) -> DataFrame:
        """Filter either join side to the rows whose keys are not skewed."""
        return lookup_join(df, self.grids, self.keys, "left_anti").select(*df.columns)

    def crowded(self, df: DataFrame) -> DataFrame:
        """Filter either join side to the rows whose keys are skewed."""
        return lookup_join(df, self.grids, self.keys, "left_semi").select(*df.columns)

    def deal(self, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Replicate both sides' skewed rows per salt bucket (``_lane``) and repartition by task."""
        return self._dealt(left, _LEFT, _RIGHT), self._dealt(right, _RIGHT, _LEFT)

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Run a salted inner join on the skewed keys only."""
        left, right = self.deal(left, right)
        return left.join(right.hint("merge"), [TASK, *self.keys, LANE]).drop(TASK, LANE)

    def _dealt(self, df: DataFrame, salts_col: str, other_salts_col: str) -> DataFrame:
        # The salt is a hash of the row's values, so task retries are deterministic. Duplicate rows
        # are counted and spread evenly over consecutive salts, starting from that hash.
        num_salts = F.col(salts_col)
        salt_offset = F.col("_step")
        duplicate_count = F.col("_copies")
        replicated_df = (
            lookup_join(df, self.grids, self.keys)
            .groupBy(*df.columns, _LEFT, _RIGHT)
            .agg(F.count("*").alias("_copies"))
            .withColumn(
                "_step",
                F.explode(
                    F.sequence(F.lit(0), F.least(duplicate_count, num_salts) - 1)
                ),
            )
            .withColumn(
                "_across", F.explode(F.sequence(F.lit(0), F.col(other_salts_col) - 1))
            )
        )
        salts = {
            salts_col: F.pmod(F.hash(*df.columns) + salt_offset, num_salts),
            other_salts_col: F.col("_across"),
        }
        bucket_id = salts[_LEFT] * F.col(_RIGHT) + salts[_RIGHT]
        task_id = F.pmod(F.hash(*self.keys) + bucket_id, F.lit(self.tasks)).cast("int")
        copies_in_bucket = F.ceil((duplicate_count - salt_offset) / num_salts).cast(
            "int"
        )
        return (
            replicated_df.select(
                *df.columns,
                bucket_id.alias(LANE),
                task_id.alias(TASK),
                copies_in_bucket.alias("_n"),
            )
            .repartitionById(self.tasks, TASK)
            .withColumn("_n", F.explode(F.array_repeat(F.lit(True), "_n")))
            .drop("_n")
        )
