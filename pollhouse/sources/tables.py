"""Tables with atomic commits: Spark writes to a staging directory and one rename commits the write.

Plain ``append`` and ``overwrite`` expose partial batches to readers and lose the old contents when
a job fails. The two classes here add only the commit step. They require a file system with atomic
renames, as Structured Streaming checkpoints do, and a single writer per table at a time.

A table consists of labelled *partitions*, such as one per run or per day. Labels may contain only
letters, digits and ``_.+-``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.operators.projection import literal_rows
from pollhouse.sources.layout import PartitionLayout
from pollhouse.sources.locations import Location, ManagedFolder

PARTITION_COLUMN = "part"
_PARTITION_PREFIX = f"{PARTITION_COLUMN}="
_MANAGED_PREFIXES = ("data-", "versions/", "changes-")

# Row counts observed during a write, keyed by metric name. Always includes ``rows``.
Counts = dict[str, int]


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options used for both reads and writes."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_LINES = FileFormat("json", MICROSECOND_TIMESTAMP_OPTIONS)


class _Table:
    def __init__(
        self, location: Location, schema: StructType, file_format: FileFormat = PARQUET
    ):
        self.location = location
        self.schema = schema.toNullable()
        self._format = file_format

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.location.spark
        if not paths:
            return literal_rows(spark, [], self.schema)
        reader = spark.read.format(self._format.name).options(**self._format.options)
        return reader.schema(self.schema).load(paths)

    def _stage(
        self,
        rows: DataFrame,
        label: str | PartitionLayout,
        folder: ManagedFolder,
        count: Mapping[str, Column] | None,
    ) -> tuple[dict[str, str], Counts]:
        """Write one subfolder per partition; return the subfolders by label and the row counts."""
        observation = Observation()
        metrics = [
            F.count_if(condition).alias(name)
            for name, condition in (count or {}).items()
        ]
        if (
            rows.select(*self.schema.names).schema.simpleString()
            != self.schema.simpleString()
        ):
            raise TypeError(f"{self.location} holds {self.schema.simpleString()}")

        def build_writer(df: DataFrame, *extra_columns: str) -> DataFrameWriter:
            observed_df = df.observe(observation, F.count("*").alias("rows"), *metrics)
            writer = observed_df.select(*self.schema.names, *extra_columns).write.mode(
                "append"
            )
            return writer.format(self._format.name).options(**self._format.options)

        if isinstance(label, str):
            build_writer(rows).save(f"{folder}/{_PARTITION_PREFIX}{label}")
            return {label: f"{_PARTITION_PREFIX}{label}"}, dict(observation.get)
        partitioned_df = rows.withColumn(PARTITION_COLUMN, label.part)
        if label.scattered:
            partitioned_df = partitioned_df.hint("rebalance", F.col(PARTITION_COLUMN))
        build_writer(partitioned_df, PARTITION_COLUMN).partitionBy(
            PARTITION_COLUMN
        ).save(folder.path)
        subfolders = {
            label.label(value): f"{_PARTITION_PREFIX}{value}"
            for value in _list_partition_labels(folder)
        }
        return subfolders, dict(observation.get)


def _list_partition_labels(folder: Location) -> list[str]:
    names = folder.names()
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    ]


class BatchTable(_Table):
    """An append-only table, stored as standard partitioned Parquet with one folder per batch.

    Each batch is committed atomically and each label is committed at most once, so a job that
    labels its batch with its run time is safe to retry.
    """

    _COUNTS_FILE = "_counts.json"

    def labels(self) -> list[str]:
        """Return the sorted labels of the committed batches."""
        return _list_partition_labels(self.location)

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label exists."""
        return self.folder(label).exists()

    def held(self, labels: Iterable[str]) -> set[str]:
        """Return the subset of ``labels`` whose batches exist."""
        return set(filter(self.holds, labels))

    def folder(self, label: str) -> Location:
        """Return the location of a batch's data files."""
        return self.location / f"{_PARTITION_PREFIX}{label}"

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all batches, or only the given ones, skipping any that do not exist."""
        selected_labels = (
            self.labels() if labels is None else filter(self.holds, labels)
        )
        return self._scan(
            [f"{self.location}/{_PARTITION_PREFIX}{label}" for label in selected_labels]
        )

    def counts(self, label: str) -> Counts:
        """Return a batch's write counts; only ``rows`` if it was part of a multi-batch write."""
        counts_file = self.folder(label) / self._COUNTS_FILE
        if counts_file.exists():
            return json.loads(counts_file.read_text())
        return {"rows": self.read([label]).count()}

    def append(
        self,
        rows: DataFrame,
        label: str | PartitionLayout,
        count: Mapping[str, Column] | None = None,
        notes: dict | None = None,
        expected: Iterable[str] = (),
    ) -> Counts:
        """Append one batch under a fixed label, or one batch per partition of a layout.

        ``count`` maps metric names to conditions whose matching rows are counted during the write.
        The conditions may reference columns outside the table schema. ``notes`` is extra metadata
        saved with the counts. A layout's ``expected`` labels are committed even if they are empty.
        """
        staging = ManagedFolder(self.location, "_staging")
        try:
            subfolders, counts = self._stage(rows, label, staging, count)
            for batch_label in sorted({*subfolders, *expected}):
                subfolder = subfolders.get(batch_label, f"empty-{batch_label}")
                if isinstance(label, str) or batch_label not in subfolders:
                    metadata = (
                        counts | (notes or {})
                        if batch_label in subfolders
                        else {"rows": 0}
                    )
                    (staging / f"{subfolder}/{self._COUNTS_FILE}").write_text(
                        json.dumps(metadata)
                    )
                staging.publish(subfolder, self.folder(batch_label))
            return counts
        finally:
            staging.discard()


class VersionedTable(_Table):
    """A table whose partitions can be replaced or dropped atomically.

    Each commit adds a small numbered manifest that lists the folders of the active partitions. An
    instance sees the version it opened plus its own commits. If another writer has committed in
    the meantime, the instance's next commit fails instead of overwriting that work.

    Attributes:
        version: The number of commits so far; 0 for a table that has never been written.
        mark: The most recently committed progress marker, used to skip work that is already done.
    """

    WHOLE = "all"

    def __init__(
        self, location: Location, schema: StructType, file_format: FileFormat = PARQUET
    ):
        super().__init__(location, schema, file_format)
        self._own: dict[str, ManagedFolder] = {}
        self.reload()

    def reload(self) -> None:
        """Load the latest version to pick up commits from another writer."""
        self.version, manifest = _read_latest_version(self.location)
        self._parts: dict[str, str] = manifest.get("parts", {})
        self.mark: str | None = manifest.get("mark")

    @classmethod
    def as_stored(cls, location: Location) -> VersionedTable | None:
        """Open a table using its stored schema and format, or return None if it does not exist."""
        version, manifest = _read_latest_version(location)
        if not version:
            return None
        schema = StructType.fromJson(manifest["schema"])
        return cls(location, schema, FileFormat(**manifest["format"]))

    def labels(self) -> list[str]:
        """Return the sorted labels of the active partitions."""
        return sorted(self._parts)

    def holds(self, label: str) -> bool:
        """Return whether the current version contains this partition."""
        return label in self._parts

    def has_reached(self, mark: str) -> bool:
        """Return whether this progress marker, or a later one, has been committed."""
        return self.mark is not None and self.mark >= mark

    def require_newest(self) -> None:
        """Raise if another writer has committed a newer version than this instance's."""
        if (self.location / _get_version_path(self.version + 1)).exists():
            raise FileExistsError(f"{self.location} was changed by another run")

    def folders(self, labels: Iterable[str] | None = None) -> list[str]:
        """Return the paths of all active partitions, or only of the given ones."""
        selected_labels = (
            self.labels() if labels is None else filter(self.holds, labels)
        )
        return [f"{self.location}/{self._parts[label]}" for label in selected_labels]

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only the given ones without listing the others' files."""
        return self._scan(self.folders(labels))

    def write(
        self,
        rows: DataFrame,
        label: str | PartitionLayout,
        *,
        drop: Iterable[str] = (),
        mark: str | None = None,
        count: Mapping[str, Column] | None = None,
    ) -> Counts:
        """Add or overwrite the ``label`` partitions and remove those in ``drop``, atomically."""
        folder = ManagedFolder(self.location, "data")
        try:
            subfolders, counts = self._stage(rows, label, folder, count)
        except Exception:
            folder.discard()
            raise
        self._commit(folder, subfolders, drop, mark)
        return counts

    def replace(
        self,
        rows: DataFrame,
        label: str | PartitionLayout = WHOLE,
        *,
        mark: str | None = None,
        count: Mapping[str, Column] | None = None,
    ) -> Counts:
        """Overwrite the entire table with ``rows``, which may be derived from the table itself."""
        return self.write(rows, label, drop=self.labels(), mark=mark, count=count)

    def drop(self, labels: Iterable[str], mark: str | None = None) -> None:
        """Drop the given partitions without reading them."""
        self._commit(ManagedFolder(self.location, "data"), {}, labels, mark)

    def vacuum(self) -> None:
        """Delete the partitions written by this run that are no longer active.

        Files from earlier runs are never deleted; :func:`list_obsolete_entries` lists them.
        """
        self._remove_own_except(set(self._parts.values()))

    def _commit(
        self,
        folder: ManagedFolder,
        subfolders: Mapping[str, str],
        drop: Iterable[str],
        mark: str | None,
    ) -> None:
        dropped = set(drop)
        added = {
            label: f"{folder.name}/{subfolder}"
            for label, subfolder in subfolders.items()
        }
        partitions = {
            label: path for label, path in self._parts.items() if label not in dropped
        } | added
        mark = mark or self.mark
        metadata = {"schema": self.schema.jsonValue(), "format": asdict(self._format)}
        (folder / "version").write_text(
            json.dumps({"parts": partitions, "mark": mark, **metadata})
        )
        folder.publish("version", self.location / _get_version_path(self.version + 1))
        # Retain the previous version's files for queries that are still reading them.
        self._remove_own_except({*partitions.values(), *self._parts.values()})
        self.version, self._parts, self.mark = self.version + 1, partitions, mark
        self._own.update(dict.fromkeys(added.values(), folder))
        if not added:
            folder.discard()

    def _remove_own_except(self, retained_paths: set[str]) -> None:
        for path in self._own.keys() - retained_paths:
            folder = self._own.pop(path)
            folder.discard(
                path.partition("/")[2] if folder in self._own.values() else None
            )


def get_changes_folder(version: int) -> str:
    """Return the subfolder that holds the incremental changes on top of a table version."""
    return f"changes-{version}"


def _get_version_path(version: int) -> str:
    """Return a manifest's path, nested by ten thousands and hundreds to keep listings short."""
    return f"versions/{version // 10_000:06d}/{version // 100 % 100:02d}/{version:010d}.json"


def _find_last_number(folder: Location) -> int:
    for name in reversed(folder.names()):
        is_file = name.endswith(".json")
        if version := (
            int(name.removesuffix(".json"))
            if is_file
            else _find_last_number(folder / name)
        ):
            return version
    return 0


def _read_latest_version(location: Location) -> tuple[int, dict]:
    """Return a table's latest version number and manifest, or ``(0, {})`` if it has none."""
    version = _find_last_number(location / "versions")
    return version, (
        json.loads((location / _get_version_path(version)).read_text())
        if version
        else {}
    )


def list_obsolete_entries(location: Location) -> list[str]:
    """List the files and folders that a versioned table no longer references.

    The result is only valid while no job is writing to the table.
    """
    version, manifest = _read_latest_version(location)
    active_paths = [
        *manifest.get("parts", {}).values(),
        _get_version_path(version),
        get_changes_folder(version),
    ]
    ancestor_dirs = {
        parent for path in active_paths for parent in PurePosixPath(path).parents
    }

    def iter_candidates(folder: PurePosixPath) -> Iterator[PurePosixPath]:
        for path in (folder / name for name in (location / str(folder)).names()):
            if path in ancestor_dirs:
                yield from iter_candidates(path)
            elif str(path).startswith(_MANAGED_PREFIXES) and not path.name.startswith(
                "_"
            ):
                yield path

    candidates = map(str, iter_candidates(PurePosixPath())) if version else ()
    return [
        f"{location}/{path}"
        for path in sorted(set(candidates).difference(active_paths))
    ]
