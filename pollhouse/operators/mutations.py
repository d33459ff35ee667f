"""Updates and deletes as functions that return a table's new contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.functions.times import timestamp_ntz_lit
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.latest import latest_row_per_key


def drop_expired(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Drop rows strictly before the cutoff. Rows with a null timestamp are kept."""
    return df.where(
        F.col(time_col).isNull() | (F.col(time_col) >= timestamp_ntz_lit(cutoff))
    )


def update_by_id(
    target: DataFrame, updates: DataFrame, key: str, flag_col: str | None = None
) -> DataFrame:
    """Update all target rows that match on ``key``, overwriting columns shared with ``updates``.

    ``updates`` must have one row per key. Its nulls also overwrite, and unmatched keys are ignored.
    ``flag_col`` names a boolean target column that is set to true on every matched row.
    """
    update_cols = [
        name for name in updates.columns if name != key and name in target.columns
    ]
    patch_df = updates.select(key, F.struct(*update_cols).alias("_patch"))
    is_matched = F.col("_patch").isNotNull()
    assignments = {
        name: F.when(is_matched, F.col("_patch")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    if flag_col:
        assignments[flag_col] = is_matched | F.col(flag_col)
    return (
        lookup_join(target, patch_df, [key], "left")
        .withColumns(assignments)
        .select(*target.columns)
    )


def entity_key(columns: Sequence[str]) -> str:
    """Return the entity key column: the interface ID if present, otherwise the node ID."""
    return "interface_id" if "interface_id" in columns else "nodo_id"


def update_by_entity(
    target: DataFrame,
    updates: DataFrame,
    order_by: Sequence[ColumnOrName],
    flag_col: str | None = None,
) -> DataFrame:
    """Apply :func:`update_by_id` using each entity's latest update by ``order_by``."""
    key = entity_key(updates.columns)
    return update_by_id(
        target, latest_row_per_key(updates, [key], order_by), key, flag_col
    )


def delete_by_ids(target: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Delete rows whose key is in ``ids``. Null, duplicate and unmatched IDs are ignored."""
    distinct_ids = ids.select(key).distinct()
    return lookup_join(target, distinct_ids, [key], "left_anti").select(*target.columns)
