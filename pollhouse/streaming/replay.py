"""Replay historical data through a streaming job to backfill its tables or test a change."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.times import (
    DAY,
    EPOCH,
    SECOND,
    to_epoch_seconds,
    timestamp_ntz_lit,
    time_bucket,
)
from pollhouse.operators.projection import literal_rows, union_by_name
from pollhouse.schemas import LONG, build_schema
from pollhouse.session import session_config, run_concurrently
from pollhouse.settings import DEFAULTS, LATENESS, Settings
from pollhouse.sources import scratch
from pollhouse.sources.inputs import ParquetInputs
from pollhouse.sources.locations import Location, ManagedFolder
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import StreamContext

StreamJob = Callable[[StreamContext], StreamingQuery]

NUM_DELIVERIES = 3
_ROWS_PER_FILE = 2_000_000
_ROWS_PER_STORE = 25_000
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay(
    spark: SparkSession,
    data_dir: str,
    stream_names: Sequence[str],
    job: StreamJob,
    lateness: timedelta = LATENESS,
    settings: Settings = DEFAULTS,
    columns: Sequence[str] = ("*",),
    warehouse: Warehouse | None = None,
    as_stored: bool = False,
) -> Warehouse:
    """Run a job over all rows of the ``stream_names`` inputs and return its warehouse.

    Rows are published as files in event-time order, so none is late however the job batches them.
    The files are split into a few deliveries, and the job resumes from its checkpoint for each.
    Heartbeats in the last delivery close the remaining windows. Pass the ``columns`` the job reads
    to avoid copying the others. ``as_stored`` preserves the storage order instead, including late
    rows. A new warehouse is created unless one is given.

    The row count is known up front, so the state uses only as many of the session's partitions as
    it needs.
    """
    inputs = ParquetInputs(spark, data_dir)
    warehouse = warehouse or Warehouse(spark)
    tables = {name: inputs[name].select(*columns) for name in stream_names}
    earliest, latest, row_count = _get_time_range_and_count(tables.values())
    end = max(latest + 1, to_epoch_seconds(settings.run_time))
    write_files = partial(
        _write_sorted_files, [end, end + (lateness + DAY) // SECOND], as_stored
    )

    folder = scratch.create_scratch_folder(spark, "replay")
    inboxes = {name: ManagedFolder(folder, name) for name in stream_names}
    paths = {name: inbox.path for name, inbox in inboxes.items()}
    origin = min(earliest - 1, 0)
    context = StreamContext(
        warehouse, paths, lambda: inputs, settings, lateness, ahead=None, origin=origin
    )
    num_partitions = max(math.ceil(row_count / _ROWS_PER_STORE), 2)
    context = replace(
        context, state_partitions=min(num_partitions, context.partitions())
    )
    try:
        files = run_concurrently(
            spark, [partial(write_files, tables[n], folder / n) for n in inboxes]
        )
        for delivery in range(NUM_DELIVERIES):
            for (name, inbox), file_names in zip(inboxes.items(), files):
                for index, file_name in enumerate(file_names):
                    if ((index + 1) * NUM_DELIVERIES - 1) // len(
                        file_names
                    ) == delivery:
                        folder.publish(
                            f"{name}/{file_name}", inbox / file_name, arrival=index
                        )
            with session_config(
                spark, {_NO_DATA_BATCHES_SETTING: delivery == NUM_DELIVERIES - 1}
            ):
                query = job(context)
            query.awaitTermination()
    finally:
        folder.discard()
    return warehouse


def _event_epoch_seconds(df: DataFrame) -> Column:
    """Return each row's event time in epoch seconds."""
    if "sample_ts" in df.columns:
        return time_bucket("sample_ts", SECOND)
    return F.col("last_modified_date")


def _get_time_range_and_count(tables: Iterable[DataFrame]) -> tuple[int, int, int]:
    """Return the minimum and maximum event time in epoch seconds, and the total row count."""
    times_df = union_by_name(
        *(df.select(_event_epoch_seconds(df).alias("at")) for df in tables)
    )
    return tuple(
        value or 0
        for value in times_df.agg(F.min("at"), F.max("at"), F.count("*")).first()
    )


def _write_sorted_files(
    heartbeats: list[int], as_stored: bool, table: DataFrame, target: Location
) -> list[str]:
    """Write range-partitioned, sorted Parquet files and return their names in row order."""
    spark = target.spark
    if "sample_ts" in table.columns:
        heartbeats_df = literal_rows(
            spark, list(zip(heartbeats)), build_schema((LONG, "at"))
        )
        heartbeat_ts = timestamp_ntz_lit(EPOCH) + F.lit(SECOND) * F.col("at")
        table = union_by_name(
            table, heartbeats_df.select(heartbeat_ts.alias("sample_ts"))
        )
    num_partitions = NUM_DELIVERIES * spark.sparkContext.defaultParallelism
    sort_key = (
        F.monotonically_increasing_id() if as_stored else _event_epoch_seconds(table)
    )
    partitioned_df = table.withColumn("_place", sort_key).repartitionByRange(
        num_partitions, "_place"
    )
    writer = partitioned_df.sortWithinPartitions("_place").drop("_place").write
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(target.path)
    file_names = (name for name in target.names() if name.endswith(".parquet"))
    return sorted(
        file_names, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
