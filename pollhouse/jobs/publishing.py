"""Publish exports and audit copies to stable paths for downstream dashboards and scripts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.jobs.feeds import CPU, FEEDS
from pollhouse.jobs.polls import load_poll
from pollhouse.jobs.tickets import TICKET_JOB, TICKET_TABLE
from pollhouse.operators.projection import union_labelled
from pollhouse.schemas import TICKETS
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.changes import ChangeLog
from pollhouse.sources.delimited import CSV
from pollhouse.sources.inputs import ParquetInputs
from pollhouse.sources.outlets import PublishedDataset
from pollhouse.sources.tables import JSON_LINES, PARQUET, FileFormat, VersionedTable
from pollhouse.sources.warehouse import Warehouse, get_audit_table_name

log = logging.getLogger(__name__)

FORMATS = {file_format.name: file_format for file_format in (CSV, JSON_LINES, PARQUET)}


def _read_with_fingerprint(table: VersionedTable) -> tuple[DataFrame, str]:
    """Return a table's current rows and a fingerprint that changes whenever the table does."""
    change_log = ChangeLog(table)
    return change_log.applied_to(table.read()), f"{table.version}+{change_log.batches}"


def publish_table(
    warehouse: Warehouse,
    name: str,
    file_format: FileFormat = CSV,
    descending: Sequence[str] = (),
) -> PublishedDataset:
    """Publish a table's current rows to its stable path, unless it is known to be up to date.

    Args:
        descending: Columns to sort by in descending order. The sort is global across the output
            files when they are read in filename order.
    """
    if table := VersionedTable.as_stored(warehouse.root / name):
        df, table_fingerprint = _read_with_fingerprint(table)
        fingerprint = " ".join([table_fingerprint, *descending])
    else:
        df, fingerprint = warehouse.read(name), None
    if descending:
        # Break ties with a row hash so that a skewed sort key can spread over several files.
        df = df.orderBy(*map(F.desc_nulls_last, descending), F.xxhash64(*df.columns))
    dataset = warehouse.outlet(name, file_format)
    log.info("%s holds %d rows", dataset.location, dataset.replace(df, fingerprint))
    return dataset


def publish_audit_copy(job: str, warehouse: Warehouse) -> PublishedDataset:
    """Publish a load job's last non-empty batch to its stable path, or no rows if it has none."""
    feed = None if job == TICKET_JOB else FEEDS[job]
    table_name, schema = (
        (feed.history, feed.schema) if feed else (TICKET_TABLE, TICKETS)
    )
    dataset = warehouse.outlet(get_audit_table_name(table_name), JSON_LINES)
    dataset.replace(*_read_with_fingerprint(warehouse.audit_copy(table_name, schema)))
    return dataset


def published_load_outputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
    hours_back: Sequence[int] = (25, 1, 0, 0),
) -> DataFrame:
    """Simulate scheduled runs of the CPU job and read its outputs using only their stable paths.

    Each run relies only on persisted state, and the last one is a retry. The ``output`` column
    identifies the source: the ``long`` history, the CSV ``export`` of the short-term history, or
    the ``audit`` copy of the last batch.
    """
    inputs = ParquetInputs(spark, data_dir)
    root = Warehouse(spark, root).root.path
    for hours in hours_back:
        warehouse = Warehouse(spark, root)
        run_time = settings.run_time - timedelta(hours=hours)
        load_poll(CPU, inputs, warehouse, replace(settings, run_time=run_time))
        audit = publish_audit_copy(CPU.name, warehouse)
        export = publish_table(warehouse, CPU.short_history)
    long_history_df = (
        spark.read.schema(CPU.schema)
        .parquet(f"{root}/{CPU.history}")
        .select(*CPU.schema.names)
    )
    outputs = {
        "long": long_history_df,
        "export": export.read(CPU.schema),
        "audit": audit.read(CPU.schema),
    }
    return union_labelled("output", outputs)
