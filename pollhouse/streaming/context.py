"""Shared infrastructure for streaming jobs: sources, event-time handling and query startup."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pollhouse.functions.times import MICROSECOND, MINUTE, SECOND, epoch_micros
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import literal_rows
from pollhouse.schemas import INPUT_SCHEMAS, TIME, build_schema
from pollhouse.session import session_config
from pollhouse.settings import AHEAD, LATENESS, Settings
from pollhouse.sources.inputs import Inputs
from pollhouse.sources.locations import Location
from pollhouse.sources.scratch import staging
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EVENT_TIME = "event_time"

BATCH_BYTES_PER_CORE = 64 << 20
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keep state in RocksDB on the executors' disks and checkpoint only each batch's changelog.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
}

# Callback that receives a micro-batch and its label. Labels sort in batch order.
BatchSink = Callable[[DataFrame, str], object]


def send_heartbeat(spark: SparkSession, inbox: str, time: datetime) -> None:
    """Write a heartbeat row to a sample inbox to advance its readers' event time to ``time``."""
    literal_rows(spark, [(time,)], build_schema((TIME, "sample_ts"))).write.mode(
        "append"
    ).parquet(inbox)


def arrival_micros() -> Column:
    """Return the arrival (modification) time of each row's source file in epoch microseconds."""
    return F.unix_micros("_metadata.file_modification_time")


class BatchProgress(NamedTuple):
    """A job's last batch commit time, if any, and whether a later batch is still uncommitted."""

    last_batch_micros: int | None
    unfinished: bool


@dataclass(frozen=True)
class StreamContext:
    """The configuration, sources and sinks of a streaming job.

    Event time is the sample timestamp, so it advances as newer samples arrive. A *heartbeat*, a
    row with only ``sample_ts`` set, advances it while an entire feed is idle.

    Attributes:
        warehouse: Stores the results and, under ``checkpoints``, each job's checkpoint.
        inboxes: Maps each streaming input to the landing directory for its Parquet files.
        open_inputs: Opens the static inputs as of the time of the call.
        lateness: How far a sample may lag the latest one and still be guaranteed to be processed.
        every: The trigger interval. None processes the available files and then stops.
        ahead: How far a sample's timestamp may exceed its file's arrival time. Samples beyond this
            are excluded, as they would make all current samples late. None disables the check,
            as in a replay.
        batch_bytes: The maximum input size of a micro-batch. A backlog is split across batches,
            oldest files first. Defaults to :data:`BATCH_BYTES_PER_CORE` per cluster core.
        state_partitions: The number of state store partitions. Defaults to the session's
            ``spark.sql.shuffle.partitions``. The checkpoint fixes this value on first start, so
            size it for future load; note that each partition writes a few files per batch.
        origin: An epoch second earlier than all samples, used as the event-time zero because
            Spark treats event times at or before zero as late.
    """

    warehouse: Warehouse
    inboxes: Mapping[str, str]
    open_inputs: Callable[[], Inputs]
    settings: Settings
    lateness: timedelta = LATENESS
    every: timedelta | None = None
    ahead: timedelta | None = AHEAD
    batch_bytes: int | None = None
    state_partitions: int | None = None
    origin: int = 0

    def stream(self, name: str, **metadata_columns: Column) -> DataFrame:
        """Read an input as a stream with its declared schema, excluding rows dated too far ahead.

        ``metadata_columns`` adds columns derived from Spark's ``_metadata`` column.
        """
        spark = self.warehouse.spark
        max_bytes = (
            self.batch_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes
        )
        source_df = reader.parquet(self.inboxes[name], recursiveFileLookup=True)
        flagged_df = self._flagged(source_df).withColumns(metadata_columns)
        observed_df = flagged_df.observe(
            name, F.count_if("_premature").alias("set_aside")
        )
        return observed_df.where(~F.col("_premature")).drop("_premature")

    def arrived(self, name: str, since_micros: int | None = None) -> DataFrame:
        """Batch-read an inbox's accepted rows, optionally only those arriving since a given time.

        A replay has no real arrival times, so it ignores ``since_micros`` and returns all rows.
        """
        source_df = self._inbox(name)
        if since_micros is not None and self.ahead is not None:
            source_df = source_df.where(arrival_micros() >= since_micros)
        return self._flagged(source_df).where(~F.col("_premature")).drop("_premature")

    def set_aside(self, name: str) -> DataFrame:
        """Return the samples in an inbox that all jobs exclude for being dated too far ahead."""
        return self._flagged(self._inbox(name)).where("_premature").drop("_premature")

    def _inbox(self, name: str) -> DataFrame:
        reader = self.warehouse.spark.read.schema(INPUT_SCHEMAS[name])
        return reader.parquet(self.inboxes[name], recursiveFileLookup=True)

    def _flagged(self, rows: DataFrame) -> DataFrame:
        is_premature = F.lit(False)
        if self.ahead is not None and "sample_ts" in rows.columns:
            lead_micros = epoch_micros("sample_ts") - arrival_micros()
            is_premature = F.coalesce(
                lead_micros > self.ahead // MICROSECOND, is_premature
            )
        return rows.withColumn("_premature", is_premature)

    def partitions(self) -> int:
        """Return the number of state store partitions a job gets on first start."""
        return self.state_partitions or int(
            self.warehouse.spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )

    def state_settings(self) -> AbstractContextManager:
        """Return a context manager that configures the session to start a job or read its state."""
        overrides = (
            {SHUFFLE_PARTITIONS_SETTING: self.state_partitions}
            if self.state_partitions
            else {}
        )
        return session_config(self.warehouse.spark, _STATE_STORE_CONFIG | overrides)

    def checkpoint(self, job: str) -> Location:
        """Return a job's checkpoint location."""
        return self.warehouse.root / f"checkpoints/{job}"

    def progress(self, job: str) -> BatchProgress:
        """Read a job's progress from its checkpoint."""

        def get_last_batch_id(folder: Location) -> int | None:
            return max(map(int, filter(str.isdigit, folder.names())), default=None)

        offsets_dir, commits_dir = (
            self.checkpoint(job) / name for name in ("offsets", "commits")
        )
        started_id = get_last_batch_id(offsets_dir)
        committed_id = get_last_batch_id(commits_dir)
        commit_micros = (
            None
            if committed_id is None
            else 1000 * (commits_dir / str(committed_id)).stamp()[0]
        )
        return BatchProgress(commit_micros, started_id != committed_id)

    def watermarked(
        self,
        rows: DataFrame,
        time: str,
        *,
        lead: timedelta = timedelta(0),
        keep: Column | None = None,
    ) -> DataFrame:
        """Add a watermarked ``event_time`` timestamp derived from the TIMESTAMP_NTZ column ``time``.

        Args:
            lead: How far ``time`` can be ahead of the sample timestamp, e.g. for a window end.
            keep: Filter condition for the output. Rejected rows still advance the watermark.
        """
        # Non-nullable, so that the state schema is the same for empty and non-empty batches.
        micros = F.coalesce(epoch_micros(time) - self.origin * 1_000_000, F.lit(0))
        event_time = F.timestamp_micros(micros)
        delay = f"{(self.lateness + lead) // SECOND + 1} seconds"
        watermarked_df = (
            filled(rows, time)
            .withColumn(EVENT_TIME, event_time)
            .withWatermark(EVENT_TIME, delay)
        )
        # Spark pushes a filter below the watermark unless it references the event time. Any extra
        # rows that the added condition lets through are late anyway.
        return (
            watermarked_df
            if keep is None
            else watermarked_df.where(keep | (F.unix_micros(EVENT_TIME) < 0))
        )

    def append_to_files(self, rows: DataFrame, table_name: str) -> StreamingQuery:
        """Start a query that appends finalised results to a Parquet table, exactly once."""
        location = self.warehouse.root / table_name
        return self._start(
            rows.writeStream.format("parquet").option("path", location.path), table_name
        )

    def for_each_batch(
        self,
        rows: DataFrame,
        job: str,
        sink: BatchSink,
        *,
        summarise: Callable[[DataFrame], DataFrame] | None = None,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each non-empty micro-batch to ``sink``, cached for reuse.

        ``summarise`` reduces a batch before it is cached. It must always consume the entire batch,
        or the stream's state is not committed; an inner join with an empty table would not do so.
        After a restart, the sink may receive the last batch again with the same label.

        Set ``stateful`` for the output of a stateful operator, to stage it as a table instead of
        caching it. Spark misses the cache when one plan reads such a batch twice. It then rescans
        the state and estimates the output size from the batch's input, which may be empty.
        """
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"{batch_id:012d}"
            # The union moves the batch out of the streaming session, which cannot split skewed
            # keys because adaptive query execution is disabled there.
            batch_df = literal_rows(spark, [], batch_df.schema.toNullable()).union(
                batch_df
            )
            if summarise:
                batch_df = summarise(batch_df).coalesce(
                    max(batch_df.rdd.getNumPartitions(), 1)
                )
            if stateful:
                with staging(spark) as stage:
                    if not (staged_df := stage(batch_df)).isEmpty():
                        sink(staged_df, label)
                return
            batch_df.persist()
            try:
                if batch_df.count():
                    sink(batch_df, label)
            finally:
                batch_df.unpersist()

        return self._start(rows.writeStream.foreachBatch(process_batch), job)

    def _start(self, writer: DataStreamWriter, job: str) -> StreamingQuery:
        writer.option("checkpointLocation", self.checkpoint(job).path)
        if self.every is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{self.every // SECOND} seconds")
        with self.state_settings():
            return writer.start()


def warn_late_rows(job: str, rows: int) -> None:
    """Log a warning if any rows arrived after their results were finalised."""
    if rows:
        log.warning("%s: %d rows came too late to count", job, rows)


def monitor_query(
    query: StreamingQuery,
    job: str,
    every: timedelta = MINUTE,
    stop_if: Callable[[], bool] | None = None,
) -> bool:
    """Wait for a query to terminate, logging warnings about late and future-dated rows.

    ``stop_if`` is polled periodically and stops the query when it returns True. Returns whether
    the query terminated on its own.
    """
    last_reported_id = -1
    while True:
        terminated = query.awaitTermination(every // SECOND)
        for progress in query.recentProgress:
            if progress.batchId > last_reported_id and progress.numInputRows:
                last_reported_id = progress.batchId
                warn_late_rows(
                    job,
                    sum(op.numRowsDroppedByWatermark for op in progress.stateOperators),
                )
                if excluded_count := sum(
                    metrics["set_aside"]
                    for metrics in progress.observedMetrics.values()
                ):
                    log.warning(
                        "%s: %d samples are dated too far ahead and set aside",
                        job,
                        excluded_count,
                    )
        if terminated:
            return True
        if stop_if and stop_if():
            query.stop()
            return False
