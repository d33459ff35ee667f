"""Idempotent sinks that jobs use to write to stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame

from pollhouse.sources.delimited import CSV
from pollhouse.sources.history import in_runs
from pollhouse.sources.layout import partition_by_run
from pollhouse.sources.tables import BatchTable, Counts, VersionedTable
from pollhouse.sources.warehouse import Warehouse


def append_sink(
    batch: DataFrame,
    table: BatchTable,
    label: str,
    count: Mapping[str, Column] | None = None,
) -> Counts:
    """Append a batch unless its label already exists, and return the stored batch's counts."""
    return (
        table.counts(label) if table.holds(label) else table.append(batch, label, count)
    )


def append_runs(
    rows: DataFrame, table: BatchTable, run_time: str, labels: Iterable[str]
) -> int:
    """Append the given runs in one Spark job, skipping existing ones; return the appended row count.

    ``rows`` must contain only the runs listed in ``labels``.
    """
    labels = set(labels)
    existing_labels = table.held(labels)
    if existing_labels == labels:
        return 0
    if existing_labels:
        rows = rows.where(~in_runs(run_time, existing_labels))
    return table.append(
        rows, partition_by_run(run_time), expected=labels - existing_labels
    )["rows"]


def mirror_runs(
    long: BatchTable, short: VersionedTable, run_time: str, labels: Iterable[str]
) -> None:
    """Copy the given runs from the long-term history to the short-term history where missing.

    Copying rather than recomputing ensures that a restart between the two writes stores identical
    rows, even if late samples have since arrived in the source. The long-term history is already
    partitioned by run, so no further shuffle is needed.
    """
    missing_labels = [label for label in labels if not short.holds(label)]
    if missing_labels:
        partitioning = (
            missing_labels[0]
            if len(missing_labels) == 1
            else partition_by_run(run_time, scattered=False)
        )
        short.write(long.read(missing_labels), partitioning)


def append_to_histories(
    rows: DataFrame,
    long: BatchTable,
    short: VersionedTable,
    run_time: str,
    labels: list[str],
) -> None:
    """Append the same runs to the long-term and short-term history tables."""
    append_runs(rows, long, run_time, labels)
    mirror_runs(long, short, run_time, labels)


def audit_sink(
    batch: DataFrame, copy: VersionedTable, label: str, rows: int | None = None
) -> None:
    """Overwrite the audit copy with a batch, unless the batch is empty or no newer than the copy.

    Pass the row count as ``rows``, if known, to avoid an ``isEmpty()`` action on the batch.
    """
    if copy.has_reached(label) or (batch.isEmpty() if rows is None else rows == 0):
        return
    copy.replace(batch, mark=label)
    copy.vacuum()


def csv_sink(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    count: Mapping[str, Column] | None = None,
) -> tuple[VersionedTable, Counts]:
    """Overwrite an export with CSV files that each have a header. File names sort in row order."""
    export = warehouse.table(name, rows.schema, CSV)
    counts = export.replace(rows, count=count)
    export.vacuum()
    return export, counts
