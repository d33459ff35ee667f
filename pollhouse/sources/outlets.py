"""Table snapshots published at stable paths for consumers that do not use this library."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.sources.locations import Location, ManagedFolder
from pollhouse.sources.tables import FileFormat

_NOTE, _SUPERSEDED = "_edition", "_superseded"


class PublishedDataset:
    """A full table snapshot, stored as plain data files in the directory ``<name>.<format>``.

    A new snapshot is written to a staging directory and swapped in with two renames, so readers
    never see a partial snapshot or a mix of two. The path is missing between the renames; if the
    job fails at that point, rerunning it recovers. Old snapshots are archived in ``_superseded``.
    """

    def __init__(self, parent_dir: Location, name: str, file_format: FileFormat):
        self._folder = parent_dir
        self._format = file_format
        self._name = f"{name}.{file_format.name}"
        self.location = parent_dir / self._name

    def read(self, schema: StructType) -> DataFrame:
        """Read the snapshot using only its path, its format and the given schema."""
        reader = self.location.spark.read.format(self._format.name).options(
            **self._format.options
        )
        return reader.schema(schema).load(self.location.path)

    def replace(self, rows: DataFrame, edition: str | None = None) -> int:
        """Replace the snapshot with ``rows`` and return the row count.

        Args:
            edition: A version identifier. The write is skipped if this version is already published.
        """
        metadata_file = self.location / _NOTE
        metadata = (
            json.loads(metadata_file.read_text()) if metadata_file.exists() else {}
        )
        if edition is not None and metadata.get("edition") == edition:
            return metadata["rows"]
        if not metadata and self.location.exists():
            raise FileExistsError(
                f"{self.location} holds something other than a published copy"
            )
        staging = ManagedFolder(self._folder, "_staging")
        observation = Observation()
        try:
            writer = rows.observe(observation, F.count("*").alias("rows")).write
            writer.format(self._format.name).options(**self._format.options).save(
                f"{staging}/copy"
            )
            (staging / f"copy/{_NOTE}").write_text(
                json.dumps({"edition": edition, **observation.get})
            )
            if metadata:
                unique_suffix = staging.name.rpartition("-")[2]
                self.location.move_to(
                    self._folder / f"{_SUPERSEDED}/{self._name}-{unique_suffix}"
                )
            staging.publish("copy", self.location)
        finally:
            staging.discard()
        return observation.get["rows"]


def list_superseded_copies(parent_dir: Location) -> list[str]:
    """Return the paths of the superseded snapshots of the datasets published in a directory."""
    archive_dir = parent_dir / _SUPERSEDED
    return [f"{archive_dir}/{name}" for name in archive_dir.names()]
