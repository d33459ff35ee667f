"""The four poll jobs: load one run's snapshot into a feed's long- and short-term history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.jobs.feeds import CPU, ERRORS, RESPONSE, TRAFFIC, Feed
from pollhouse.jobs.maintenance import purge
from pollhouse.jobs.reporting import LoadReport
from pollhouse.jobs.snapshots import build_snapshot
from pollhouse.jobs.status import import_status_log, log_status_changes
from pollhouse.operators.joins import PLACEHOLDER
from pollhouse.operators.projection import union_labelled
from pollhouse.operators.schedule import Schedule
from pollhouse.schemas import LOAD_TIME_COLUMN
from pollhouse.session import run_concurrently
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.layout import run_label
from pollhouse.sources.sinks import audit_sink, mirror_runs
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_poll(
    feed: Feed, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> LoadReport:
    """Load one run of a feed.

    The long-term history is written first and all other outputs are derived from it. If a run
    fails after that write, a retry completes it without rereading the inputs.
    Expired rows are purged only after all writes have succeeded.
    """
    label = run_label(settings.run_time)
    long_history = feed.long(warehouse)
    short_history = feed.short(warehouse)
    if long_history.holds(label):
        counts = long_history.counts(label)
    else:
        snapshot_df = build_snapshot(
            feed, inputs, Schedule.once(settings.run_time), settings
        )
        counts = long_history.append(
            snapshot_df, label, {"missing": F.col(PLACEHOLDER)}
        )

    batch_df = long_history.read([label])
    tasks = [
        partial(mirror_runs, long_history, short_history, LOAD_TIME_COLUMN, [label])
    ]
    for table_name in (feed.history, feed.short_history):
        audit_table = warehouse.audit_copy(table_name, feed.schema)
        tasks.append(partial(audit_sink, batch_df, audit_table, label, counts["rows"]))
    if feed is RESPONSE:
        tasks.append(partial(log_status_changes, batch_df, warehouse, settings))
    try:
        run_concurrently(warehouse.spark, tasks)
    except Exception as error:
        log.error(
            "%s: run %s is incomplete and has to be repeated: %s",
            feed.name,
            label,
            error,
        )
        raise
    purge(short_history, LOAD_TIME_COLUMN, settings.retention_cutoff)

    report = LoadReport(feed.name, counts["rows"], counts.get("missing"))
    log.info("%s", report)
    return report


def read_combined_history(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Union a feed's two history tables, with a ``history`` column of ``long`` or ``short``."""
    histories = {
        "long": feed.long(warehouse).read(),
        "short": feed.short(warehouse).read(),
    }
    return union_labelled("history", histories)


def _load_and_read_long_history(
    feed: Feed, data_dir: str, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    load_poll(feed, ParquetInputs(warehouse.spark, data_dir), warehouse, settings)
    return feed.long(warehouse).read()


def cpu_poll_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Load each node's latest CPU and memory metrics, zero-filling non-reporting nodes."""
    return _load_and_read_long_history(CPU, data_dir, Warehouse(spark, root), settings)


def response_poll_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Load each node's latest response time with its CPU load, and log status changes.

    A catalogued node without matching response and CPU samples is loaded as down, with 100% loss.
    """
    warehouse = Warehouse(spark, root)
    import_status_log(ParquetInputs(spark, data_dir), warehouse)
    return _load_and_read_long_history(RESPONSE, data_dir, warehouse, settings)


def traffic_poll_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Load each interface's latest traffic in local time, zero-filling non-reporting interfaces."""
    return _load_and_read_long_history(
        TRAFFIC, data_dir, Warehouse(spark, root), settings
    )


def errors_poll_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Load each interface's latest error and discard counters, or zeros if it did not report."""
    return _load_and_read_long_history(
        ERRORS, data_dir, Warehouse(spark, root), settings
    )


def dual_history_retention(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
    hours_back: Sequence[int] = (27, 25, 24, 1, 0),
) -> DataFrame:
    """Run the errors job before and after the retention cutoff; return counts per history and run.

    The long-term history retains every run; expired runs are purged from the short-term history.
    """
    inputs = ParquetInputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    for hours in hours_back:
        run_time = settings.run_time - timedelta(hours=hours)
        load_poll(ERRORS, inputs, warehouse, replace(settings, run_time=run_time))
    return (
        read_combined_history(ERRORS, warehouse)
        .groupBy("history", LOAD_TIME_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("interface_id").alias("interface_count"),
        )
    )
