"""The status log: one row whenever a node's whole-number availability changes."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import coerce_to_int, finite
from pollhouse.functions.times import timestamp_ntz_lit, whole_seconds_between
from pollhouse.jobs.snapshots import build_availability_snapshot
from pollhouse.operators.filters import filter_changed_or_new
from pollhouse.operators.joins import previous_state_join
from pollhouse.operators.mutations import drop_expired
from pollhouse.operators.profiling import distinct_rows
from pollhouse.operators.projection import with_run_time, union_labelled
from pollhouse.operators.schedule import Schedule
from pollhouse.schemas import STATUS_LOG
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input
from pollhouse.sources.layout import (
    PartitionLayout,
    partition_by_day,
    format_day_label,
    find_expired_labels,
    run_label,
)
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_TABLE = "detalle_estatus_nodos"
LOGGED_AT = "fecha_movimiento"


def open_status_table(warehouse: Warehouse) -> VersionedTable:
    """Open the status log table."""
    return warehouse.table(STATUS_TABLE, STATUS_LOG)


def import_status_log(inputs: Inputs, warehouse: Warehouse) -> None:
    """Seed the status log table from the inputs if the warehouse does not have one yet."""
    table = open_status_table(warehouse)
    if not table.version:
        table.replace(inputs["status_log"], partition_by_day(LOGGED_AT))


def get_latest_statuses(status_log_df: DataFrame) -> DataFrame:
    """Return the latest log row for each node, with the node's row count as ``log_rows``.

    A null timestamp sorts as the latest, a null status is treated as 0 (down), and timestamp ties
    are broken by the highest status.
    """
    sort_key = F.struct(
        F.isnull(LOGGED_AT).alias("undated"),
        LOGGED_AT,
        F.coalesce("estatus", F.lit(0)).alias("estatus"),
    )
    return (
        status_log_df.groupBy("nodo_id")
        .agg(F.max(sort_key).alias("newest"), F.count("*").alias("log_rows"))
        .select("nodo_id", "newest.estatus", f"newest.{LOGGED_AT}", "log_rows")
    )


def status_changes(
    batch: DataFrame, status_log_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return log rows for the nodes in a response run that are new or whose status has changed.

    Availability values are deduplicated before truncation, so tied samples of 99.2 and 99.7
    log status 99 twice.
    """
    availability_df = batch.withColumn("availability", finite("availability"))
    current_df = distinct_rows(availability_df, ["nodo_id", "availability"]).select(
        "nodo_id", coerce_to_int("availability").alias("estatus")
    )
    joined_df = previous_state_join(
        current_df, get_latest_statuses(status_log_df), "nodo_id", "estatus"
    )
    changes_df = filter_changed_or_new(joined_df, "estatus", "previous_estatus")
    return with_run_time(changes_df, LOGGED_AT, run_time).select(*STATUS_LOG.names)


def log_status_changes(
    batch: DataFrame, warehouse: Warehouse, settings: Settings
) -> int:
    """Atomically append a response run's changes and purge expired rows; return the appended count.

    Changes are detected before the purge, so a stable node whose last row expires now is logged as
    new by the next run. A run at or before the last logged run is a no-op.
    """
    table = open_status_table(warehouse)
    run = run_label(settings.run_time)
    if table.has_reached(run):
        return 0
    cutoff = settings.retention_cutoff
    expired_labels, boundary_labels = find_expired_labels(table.labels(), cutoff)
    dfs_by_label = {
        run: status_changes(batch, table.read(), settings.run_time),
        format_day_label(cutoff): drop_expired(
            table.read(boundary_labels), LOGGED_AT, cutoff
        ),
    }
    label_col = F.col("label")
    counts = table.write(
        union_labelled("label", dfs_by_label),
        PartitionLayout(label_col),
        drop=expired_labels + boundary_labels,
        mark=run,
        count={"appended": label_col == run},
    )
    table.vacuum()
    log.info("status log: appended %d", counts["appended"])
    return counts["appended"]


def status_log_update(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Update the status log for the run time without loading the response history."""
    inputs = ParquetInputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    import_status_log(inputs, warehouse)
    batch = build_availability_snapshot(
        inputs, Schedule.once(settings.run_time), settings
    )
    log_status_changes(batch, warehouse, settings)
    return open_status_table(warehouse).read()


def current_node_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's latest logged status and the age of that status in seconds."""
    age_seconds = whole_seconds_between(LOGGED_AT, timestamp_ntz_lit(settings.run_time))
    return get_latest_statuses(read_input(spark, data_dir, "status_log")).withColumn(
        "age_seconds", age_seconds
    )
