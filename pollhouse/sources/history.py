"""A history table that appends one small batch per run, at a constant cost as it grows over years.

It is stored as standard partitioned Parquet, ``load_date=yyyy-MM-dd/part=<label>``, so any reader
can open it and prune by day. A partition holds one run, or all the runs of a compacted day.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from pollhouse.functions.times import timestamp_ntz_lit
from pollhouse.operators.projection import union_by_name
from pollhouse.schemas import TEXT, build_schema
from pollhouse.sources.layout import partition_by_run, label_time
from pollhouse.sources.locations import Location
from pollhouse.sources.tables import (
    PARTITION_COLUMN,
    BatchTable,
    Counts,
    VersionedTable,
    list_obsolete_entries,
)

LOAD_DATE = "load_date"

_DAY_PREFIX = f"{LOAD_DATE}="
_PARTITION_SCHEMA = build_schema((DateType(), LOAD_DATE), (TEXT, PARTITION_COLUMN))
_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"
_REBUILT = "_rebuilt"


def day_of(label: str) -> str:
    """Return the day label for a partition label."""
    return label.partition("T")[0]


def group_runs_by_day(runs: Iterable[str]) -> dict[str, list[str]]:
    """Group run labels by day label, in sorted order."""
    return {day: list(day_runs) for day, day_runs in groupby(sorted(runs), day_of)}


def in_runs(run_time_col: str, runs: Iterable[str]) -> Column:
    """Return a predicate that matches rows from the given runs."""
    return F.col(run_time_col).isin(
        *(timestamp_ntz_lit(label_time(run)) for run in runs)
    )


def _day_labels_from_paths(paths: Iterable[str]) -> list[str]:
    folders = {path.partition("/")[0] for path in paths if path.startswith(_DAY_PREFIX)}
    return sorted(name.removeprefix(_DAY_PREFIX).replace("-", "") for name in folders)


class DayPartition(NamedTuple):
    """Metadata for the partitions stored for one day.

    Attributes:
        folders: The path of each partition, keyed by label.
        merged: The runs in the compacted partition, which uses the day's label.
        column: The run time column that identifies each run in the compacted partition.
    """

    label: str
    folders: dict[str, str]
    merged: list[str]
    column: str | None

    @property
    def single(self) -> list[str]:
        """The uncompacted runs, each stored in its own partition."""
        return sorted(self.folders.keys() - {self.label})

    @property
    def runs(self) -> list[str]:
        """All run labels for the day, sorted."""
        return sorted([*self.single, *self.merged])


class RunHistory(BatchTable):
    """A table of per-run batches that supports run replacement, daily compaction and full rebuilds.

    A replacement partition is first committed atomically under ``_incoming``, after which this
    class reads it instead of the partitions it replaces. Those are then archived in
    ``_superseded``, and the replacement is moved into the table. External readers never see
    duplicates, but the affected rows are missing between the two moves. If a job fails at that
    point, :meth:`settle` completes the moves. Loads may run concurrently with a job that replaces
    partitions, but only one such job may run at a time.
    """

    def __init__(self, location: Location, schema: StructType):
        super().__init__(location, schema)
        self._incoming = BatchTable(location / _INCOMING, schema)
        self._rebuilt = VersionedTable(location / _REBUILT, schema)

    @classmethod
    def as_stored(cls, location: Location) -> RunHistory | None:
        """Open a history table with its stored schema, or return None if there is none."""
        if rebuilt := VersionedTable.as_stored(location / _REBUILT):
            return cls(location, rebuilt.schema)
        history = cls(location, StructType())
        for day in reversed(history.days()):
            # A day with only empty runs has no data file to infer the schema from.
            with suppress(AnalysisException):
                paths = history.day(day).folders.values()
                return cls(location, location.spark.read.parquet(*paths).schema)
        return None

    def folder(self, label: str) -> Location:
        """Return the final location of a partition."""
        return Location(
            self.location.spark,
            f"{self._day_path(day_of(label))}/{PARTITION_COLUMN}={label}",
        )

    def days(self) -> list[str]:
        """Return the sorted labels of the stored days."""
        return _day_labels_from_paths(self.location.names())

    def unmerged_days(self) -> list[str]:
        """Return the days with uncompacted runs, without reading any metadata files."""
        days = _day_labels_from_paths(
            self.location.matching(f"{_DAY_PREFIX}*/{PARTITION_COLUMN}=*T*")
        )
        return [day for day in days if day >= self._rebuilt_through]

    def day(self, day: str) -> DayPartition:
        """Return the active partitions for one day, without listing other days."""
        day_table = BatchTable(
            Location(self.location.spark, self._day_path(day)), self.schema
        )
        # List pending partitions first, so that one moved into the table concurrently is not missed.
        pending = [label for label in self._incoming.labels() if day_of(label) == day]
        table_by_label = dict.fromkeys(day_table.labels(), day_table) | dict.fromkeys(
            pending, self._incoming
        )
        metadata = (
            table_by_label[day].counts(day)
            if day in table_by_label
            else {"runs": [], "column": None}
        )
        active = table_by_label.keys() - metadata["runs"]
        paths = {
            label: f"{table_by_label[label].location}/{PARTITION_COLUMN}={label}"
            for label in active
        }
        return DayPartition(day, paths, metadata["runs"], metadata["column"])

    def labels(self) -> list[str]:
        """Return the sorted runs since the last rebuild, compacted or not. This lists every day."""
        runs = (run for day in self.days() for run in self.day(day).runs)
        return [run for run in runs if not self._is_rebuilt(run)]

    def holds(self, label: str) -> bool:
        """Return whether a run is stored in its own partition, a compacted day or a rebuild."""
        return bool(self.held([label]))

    def held(self, labels: Iterable[str]) -> set[str]:
        """Return the subset of the given runs that are stored."""
        requested = set(labels)
        stored = {
            run for day in group_runs_by_day(requested) for run in self.day(day).runs
        }
        return {run for run in requested if run in stored or self._is_rebuilt(run)}

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the given runs, skipping any covered by the last rebuild."""
        if labels is None:
            rebuilt_dfs = [self._rebuilt.read()] if self._rebuilt.version else []
            return union_by_name(self.between().drop(LOAD_DATE), *rebuilt_dfs)
        full_scan_paths, filtered_dfs = [], []
        for label, runs in group_runs_by_day(
            run for run in labels if not self._is_rebuilt(run)
        ).items():
            day = self.day(label)
            full_scan_paths += [day.folders[run] for run in runs if run in day.folders]
            compacted_runs = sorted(set(runs).intersection(day.merged))
            if compacted_runs and compacted_runs == day.merged:
                full_scan_paths.append(day.folders[label])
            elif compacted_runs:
                filtered_dfs.append(
                    self._scan([day.folders[label]]).where(
                        in_runs(day.column, compacted_runs)
                    )
                )
        return union_by_name(self._scan(full_scan_paths), *filtered_dfs)

    def between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read the runs in an inclusive date range, with ``load_date`` for further partition pruning."""
        since_rebuild = (day for day in self.days() if day >= self._rebuilt_through)
        days = [
            day
            for day in since_rebuild
            if start_date <= date.fromisoformat(day) <= end_date
        ]
        days_to_resolve = {
            self._rebuilt_through,
            *map(day_of, self._incoming.labels()),
        }.intersection(days)
        reader = self.location.spark.read.schema(
            StructType([*self.schema, *_PARTITION_SCHEMA])
        )
        if direct_paths := [
            self._day_path(day) for day in days if day not in days_to_resolve
        ]:
            reader = reader.option("basePath", self.location.path)
        dfs = [reader.parquet(*direct_paths)]
        for day in sorted(days_to_resolve):
            day_df = self.read(self.day(day).runs)
            dfs.append(day_df.withColumn(LOAD_DATE, F.lit(date.fromisoformat(day))))
        return union_by_name(*dfs).select(*self.schema.names, LOAD_DATE)

    def merge_day(self, day: DayPartition, df: DataFrame, run_time_col: str) -> Counts:
        """Replace a day's runs with ``df`` as one partition. ``run_time_col`` identifies each run."""
        self.settle()
        metadata = {"runs": day.runs, "column": run_time_col}
        counts = self._incoming.append(df, day.label, notes=metadata)
        self.settle()
        return counts

    def replace_runs(
        self, df: DataFrame, run_time_col: str, labels: Iterable[str]
    ) -> None:
        """Atomically overwrite each of the given stored runs with its rows in ``df``, if any.

        ``df`` must not read lazily from this table. A compacted day is rewritten in full.
        """
        self.settle()
        for label, runs in group_runs_by_day(labels).items():
            day = self.day(label)
            replacement_df = df.where(in_runs(run_time_col, runs))
            if set(runs).isdisjoint(day.merged):
                self._incoming.append(
                    replacement_df, partition_by_run(run_time_col), expected=runs
                )
                self.settle()
            else:
                num_files = len(self._scan([day.folders[label]]).inputFiles())
                merged_df = union_by_name(
                    self.read(set(day.runs).difference(runs)), replacement_df
                )
                self.merge_day(day, merged_df.coalesce(max(num_files, 1)), run_time_col)

    def settle(self) -> None:
        """Move pending partitions from ``_incoming`` into the table, archiving those they replace."""
        for label in self._incoming.labels():
            archive_dir = self.location / f"{_SUPERSEDED}/{label}-{uuid.uuid4().hex}"
            compacted_runs = self.day(label).merged if label == day_of(label) else []
            for old_label in (label, *compacted_runs):
                if (folder := self.folder(old_label)).exists():
                    folder.move_to(archive_dir / f"{PARTITION_COLUMN}={old_label}")
            self._incoming.folder(label).move_to(self.folder(label))

    def rebuild(
        self, df: DataFrame, through: str, count: Mapping[str, Column]
    ) -> Counts:
        """Supersede all stored runs, and any other runs up to ``through``, with ``df``.

        The rebuild is visible only through this class; external readers still see the original runs.
        """
        last_day_runs = (run for day in self.days()[-1:] for run in self.day(day).runs)
        high_water_mark = max(through, self._rebuilt.mark or "", *last_day_runs)
        return self._rebuilt.replace(df, mark=high_water_mark, count=count)

    def retired(self) -> list[str]:
        """Return the paths of obsolete partitions and rebuilds, which are no longer read."""
        superseded = self.location / _SUPERSEDED
        days = (self.day(day) for day in self.days() if self._is_rebuilt(day))
        return [
            *(f"{superseded}/{name}" for name in superseded.names()),
            *(
                day.folders[run]
                for day in days
                for run in filter(self._is_rebuilt, day.single)
            ),
            *list_obsolete_entries(self._rebuilt.location),
        ]

    def _day_path(self, day: str) -> str:
        return f"{self.location}/{_DAY_PREFIX}{date.fromisoformat(day)}"

    @property
    def _rebuilt_through(self) -> str:
        return day_of(self._rebuilt.mark or "")

    def _is_rebuilt(self, run: str) -> bool:
        return self._rebuilt.has_reached(run)
