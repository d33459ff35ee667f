"""Access to the tables stored under a warehouse root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollhouse.sources import scratch
from pollhouse.sources.changes import ChangeLog
from pollhouse.sources.history import RunHistory
from pollhouse.sources.layout import PartitionLayout
from pollhouse.sources.locations import Location
from pollhouse.sources.outlets import PublishedDataset, list_superseded_copies
from pollhouse.sources.tables import (
    JSON_LINES,
    PARQUET,
    PARTITION_COLUMN,
    BatchTable,
    FileFormat,
    VersionedTable,
    list_obsolete_entries,
)

_PUBLISHED_FOLDER = "published"


def get_audit_table_name(name: str) -> str:
    """Return the name of the audit table that holds the last batch sent to table ``name``."""
    return f"{name}_last_batch"


class Warehouse:
    """A single run's view of the warehouse tables, each stored at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create an empty one in shared scratch storage."""
        self.spark = spark
        self.root = (
            Location(spark, root)
            if root
            else scratch.create_scratch_folder(spark, "warehouse")
        )
        self._versioned: dict[str, VersionedTable] = {}

    def batches(self, name: str, schema: StructType) -> BatchTable:
        """Open an append-only table."""
        return BatchTable(self.root / name, schema)

    def history(self, name: str, schema: StructType) -> RunHistory:
        """Open a history table that retains the output of every run."""
        return RunHistory(self.root / name, schema)

    def table(
        self, name: str, schema: StructType, file_format: FileFormat = PARQUET
    ) -> VersionedTable:
        """Open a mutable, versioned table."""
        if name not in self._versioned:
            self._versioned[name] = VersionedTable(
                self.root / name, schema, file_format
            )
        return self._versioned[name]

    def store(
        self,
        name: str,
        df: DataFrame,
        label: str | PartitionLayout = VersionedTable.WHOLE,
    ) -> VersionedTable:
        """Overwrite a table with ``df`` and return the table."""
        table = self.table(name, df.schema)
        table.replace(df, label)
        return table

    def audit_copy(self, name: str, schema: StructType) -> VersionedTable:
        """Open the JSON Lines audit copy of the last batch sent to table ``name``."""
        return self.table(get_audit_table_name(name), schema, JSON_LINES)

    def outlet(self, name: str, file_format: FileFormat) -> PublishedDataset:
        """Open the export for external tools at the fixed path ``<root>/published/<name>.<format>``."""
        return PublishedDataset(self.root / _PUBLISHED_FOLDER, name, file_format)

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows by name, detecting its type and schema from storage."""
        location = self.root / name
        if table := VersionedTable.as_stored(location):
            return ChangeLog(table).applied_to(table.read())
        if history := RunHistory.as_stored(location):
            return history.read()
        return self.spark.read.parquet(location.path).drop(PARTITION_COLUMN)

    def stream_output(self, name: str, schema: StructType) -> DataFrame:
        """Read the committed rows of a table that a streaming file sink appends to."""
        return self.spark.read.schema(schema).parquet((self.root / name).path)

    def retired(self) -> list[str]:
        """List the obsolete paths of all tables, for the storage owner to clean up."""
        paths = list_superseded_copies(self.root / _PUBLISHED_FOLDER)
        for location in (self.root / name for name in self.root.names()):
            history = RunHistory.as_stored(location)
            paths += history.retired() if history else list_obsolete_entries(location)
        return paths
