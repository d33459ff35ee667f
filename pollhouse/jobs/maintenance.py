"""Purge, update, delete and upsert operations on stored tables.

Each operation is atomic and rewrites only the affected partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_row_per_key
from pollhouse.operators.mutations import delete_by_ids, drop_expired, update_by_id
from pollhouse.operators.projection import union_by_name, union_labelled
from pollhouse.sources.changes import BROADCAST_KEYS, ChangeLog
from pollhouse.sources.layout import (
    PartitionLayout,
    partition_by_key_block,
    find_expired_labels,
)
from pollhouse.sources.tables import PARTITION_COLUMN, Counts, VersionedTable

log = logging.getLogger(__name__)

# Every read has to merge the change log, so it is compacted once it reaches this many batches.
_PENDING_BATCHES = 32


def purge(table: VersionedTable, time_column: str, cutoff: datetime) -> int:
    """Delete rows before the cutoff from a table partitioned by run or day; return their count.

    Fully expired partitions are dropped, and only the day containing the cutoff is rewritten.
    """
    expired_labels, boundary_labels = find_expired_labels(table.labels(), cutoff)
    if not expired_labels and not boundary_labels:
        return 0
    deleted_count = table.read(expired_labels + boundary_labels).count()
    if boundary_labels:
        retained_df = drop_expired(table.read(boundary_labels), time_column, cutoff)
        deleted_count -= table.write(
            retained_df, boundary_labels[0], drop=expired_labels
        )["rows"]
    else:
        table.drop(expired_labels)
    table.vacuum()
    log.info("%s: purged %d rows", table.location, deleted_count)
    return deleted_count


class KeyedTable:
    """A stored table partitioned by a function of its key, by default into blocks of keys.

    Small updates and inserts are appended to a change log and merged on read, which avoids
    rewriting whole partitions. The next rewrite of any kind compacts the change log.
    """

    def __init__(
        self, table: VersionedTable, key: str, layout: PartitionLayout | None = None
    ):
        self.table = table
        self.key = key
        self._layout = layout or partition_by_key_block(key)

    def read(self) -> DataFrame:
        """Return all rows with pending changes applied."""
        return ChangeLog(self.table).applied_to(self.table.read())

    def replace(self, rows: DataFrame) -> Counts:
        """Overwrite the whole table with the given rows."""
        return self.table.replace(rows, self._layout)

    def edit(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        mark: str | None = None,
        count: Mapping[str, Column] | None = None,
    ) -> Counts:
        """Replace the rows of the given keys with the result of applying ``transform`` to them.

        Only partitions with those keys or with pending changes are rewritten. If the key count is
        small, the keys are broadcast and all other rows are copied through without a shuffle.
        """
        if not self.table.labels():
            return self.table.write(
                transform(self.read()), self._layout, mark=mark, count=count
            )
        keys_df = keys.select(self.key).distinct()
        return self._rewrite(keys_df, self._per_part(keys_df), transform, mark, count)

    def amend(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        count: Mapping[str, Column] | None = None,
        is_changed: Column | None = None,
    ) -> Counts:
        """Like :meth:`edit`, but append the new rows to the change log while it has capacity.

        Every new row must have a key, and no key may lose all its rows. ``is_changed`` optionally
        selects the rows of the keys that differ from the stored data; only those are appended.
        """
        if not self.table.labels():
            return self.edit(keys, transform, count=count)
        keys_df = keys.select(self.key).distinct()
        change_log = ChangeLog(self.table)
        key_counts = self._per_part(keys_df)
        if change_log.batches >= _PENDING_BATCHES or not change_log.has_room(
            sum(key_counts.values())
        ):
            return self._rewrite(keys_df, key_counts, transform, None, count)
        stored_df = change_log.applied_to(self.table.read(key_counts))
        changes_df = transform(
            stored_df.join(F.broadcast(keys_df), self.key, "left_semi")
        )
        changes_df = changes_df if is_changed is None else changes_df.where(is_changed)
        return change_log.add(changes_df, self.key, sum(key_counts.values()), count)

    def fold(self) -> None:
        """Compact the change log into the table's partitions."""
        if ChangeLog(self.table).batches:
            self.edit(self.table.read([]), lambda stored_df: stored_df)

    def _per_part(self, rows: DataFrame) -> dict[str, int]:
        counts = rows.groupBy(self._layout.part).count().collect()
        return {
            self._layout.label(str(partition)): row_count
            for partition, row_count in counts
        }

    def _rewrite(
        self,
        keys_df: DataFrame,
        key_counts: Mapping[str, int],
        transform: Callable[[DataFrame], DataFrame],
        mark: str | None,
        count: Mapping[str, Column] | None,
    ) -> Counts:
        layout = self._layout
        change_log = ChangeLog(self.table)
        affected_labels = {
            *key_counts,
            *(self._per_part(change_log.read()) if change_log.batches else ()),
        }
        can_broadcast = sum(key_counts.values()) <= BROADCAST_KEYS
        stored_df = self.table.read(affected_labels)
        matched_df, unmatched_df = (
            change_log.applied_to(stored_df).join(
                F.broadcast(keys_df) if can_broadcast else keys_df, self.key, how
            )
            for how in ("left_semi", "left_anti")
        )
        changed_df = transform(matched_df)
        if can_broadcast and layout.scattered:
            changed_df = changed_df.withColumn(PARTITION_COLUMN, layout.part).hint(
                "rebalance", F.col(PARTITION_COLUMN)
            )
            layout = layout._replace(scattered=False)
        result_df = union_by_name(changed_df, unmatched_df)
        return self.table.write(
            result_df, layout, drop=affected_labels, mark=mark, count=count
        )

    def update(self, changes_df: DataFrame, flag_column: str | None = None) -> None:
        """Apply one change per key; see :func:`~pollhouse.operators.mutations.update_by_id`."""
        self.amend(
            changes_df,
            lambda stored_df: update_by_id(
                stored_df, changes_df, self.key, flag_column
            ),
        )

    def delete(self, ids: DataFrame) -> None:
        """Delete the rows whose key is in ``ids``."""
        self.edit(ids, lambda stored_df: delete_by_ids(stored_df, ids, self.key))
        self.table.vacuum()

    def upsert(self, batch_df: DataFrame, order_by: Sequence[ColumnOrName]) -> Counts:
        """Keep each key's latest row by ``order_by``; return ``inserted`` and ``updated`` counts.

        Ties keep the stored row, so batches may arrive in any order and more than once. Rows
        without a key are ignored.
        """
        batch_df = filled(batch_df, self.key)

        def merge_batch(stored_df: DataFrame) -> DataFrame:
            combined_df = union_labelled(
                "_stored", {True: stored_df, False: batch_df.select(*stored_df.columns)}
            )
            key_exists = F.max("_stored").alias("_known")
            return latest_row_per_key(
                combined_df, [self.key], [*order_by, "_stored"], key_exists
            )

        key_exists = F.col("_known")
        is_stored = F.col("_stored")
        counts = self.amend(
            batch_df,
            merge_batch,
            {"inserted": ~key_exists, "updated": key_exists & ~is_stored},
            ~is_stored,
        )
        inserted = counts["inserted"]
        updated = counts["updated"]
        log.info("%s: inserted %d, updated %d", self.table.location, inserted, updated)
        return counts


def refresh_derived_table(
    table: VersionedTable, query: Callable[[], DataFrame]
) -> bool:
    """Recompute a stored query result, like a materialized view, and return whether it succeeded.

    A failure is logged and leaves the previous contents in place, since a stale summary is more
    useful to consumers than none.
    """
    try:
        row_count = table.replace(query())["rows"]
    except Exception as error:
        log.error(
            "%s: refresh failed, keeping the old contents: %s", table.location, error
        )
        return False
    log.info("%s: refreshed, %d rows", table.location, row_count)
    return True
