"""Merge-on-read change log for small upserts to a large table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.operators.latest import latest_with_ties
from pollhouse.sources.tables import (
    PARTITION_COLUMN,
    BatchTable,
    Counts,
    VersionedTable,
    get_changes_folder,
)

# Maximum number of keys to broadcast, which also caps the keys a change log can accumulate.
BROADCAST_KEYS = 500_000


class ChangeLog(BatchTable):
    """Numbered change batches for a versioned table, each replacing all rows for a set of keys.

    The log belongs to a single table version. Compacting the changes into the next version and
    publishing it therefore retires the log in the same step.

    Attributes:
        batches: Number of batches when the log was opened.
        key: Name of the merge key column, or None if the log is empty.
    """

    def __init__(self, table: VersionedTable):
        super().__init__(
            table.location / get_changes_folder(table.version), table.schema
        )
        self._table = table
        labels = self.labels()
        metadata = self.counts(labels[-1]) if labels else {}
        self.batches = len(labels)
        self.key = metadata.get("key")
        self._keys = metadata.get("keys", 0)

    def has_room(self, keys: int) -> bool:
        """Return whether ``keys`` additional keys fit within the broadcast limit."""
        return self._keys + keys <= BROADCAST_KEYS

    def add(
        self,
        rows: DataFrame,
        key: str,
        keys: int,
        count: Mapping[str, Column] | None = None,
    ) -> Counts:
        """Append a batch of replacement rows covering at most ``keys`` distinct keys."""
        self._table.require_newest()
        metadata = {"key": key, "keys": self._keys + keys}
        return self.append(rows, f"{self.batches + 1:06d}", count, metadata)

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Merge the log into ``base_df``, replacing each changed key's rows with its latest batch.

        The base rows are not shuffled.
        """
        if not self.batches:
            return base_df
        key, spark = self.key, self.location.spark
        changes = spark.read.schema(self.schema).parquet(self.location.path)
        unchanged = base_df.join(
            F.broadcast(changes.select(key).distinct()), key, "left_anti"
        )
        latest_changes = latest_with_ties(changes, [key], PARTITION_COLUMN)
        return unchanged.select(*self.schema.names).union(
            latest_changes.select(*self.schema.names)
        )
