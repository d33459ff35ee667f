"""Streaming status log that captures every change, including those between poll runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.numbers import coerce_to_int
from pollhouse.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    add_interval,
    epoch_micros,
    floor_time,
    timestamp_ntz_lit,
)
from pollhouse.jobs.feeds import RESPONSE
from pollhouse.jobs.status import LOGGED_AT
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_row_per_key
from pollhouse.operators.projection import union_by_name
from pollhouse.operators.running import history_slice, with_preceding_aggregates
from pollhouse.schemas import LONG, TEXT, TIME, build_schema
from pollhouse.settings import LATENESS
from pollhouse.sources.layout import run_label
from pollhouse.sources.scratch import Stage, staging, stored
from pollhouse.sources.sinks import append_sink
from pollhouse.sources.tables import BatchTable, VersionedTable
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import StreamContext, warn_late_rows
from pollhouse.streaming.replay import replay

CHANGE_LOG_SCHEMA = build_schema(
    (LONG, "nodo_id estatus"), (TIME, LOGGED_AT), (TEXT, "reason")
)
_STATUS_SCHEMA = build_schema((LONG, "nodo_id estatus"), (TIME, LOGGED_AT))
_MIN_MICROS = -(1 << 63)

TimeRange = tuple[datetime, datetime]


def open_change_log(warehouse: Warehouse) -> BatchTable:
    """Open the table that :func:`log_changes` appends to."""
    return warehouse.batches("status_changes", CHANGE_LOG_SCHEMA)


def open_status_state(warehouse: Warehouse) -> VersionedTable:
    """Open the state table of :func:`log_changes`: each node's latest entry, until it expires."""
    return warehouse.table("status_changes_state", CHANGE_LOG_SCHEMA)


def detect_status_changes(
    statuses: DataFrame, state: DataFrame, retention: timedelta, keep: Stage = stored
) -> DataFrame:
    """Return the statuses to log, given each node's latest entry in ``state``.

    A status is logged as ``new`` if the node's latest entry is missing or older than ``retention``,
    and otherwise as ``changed`` if it differs from the previous status. ``statuses`` must span no
    more than ``retention``. No entry logged within such a span can also expire in it, so only a
    node's first entry can be new. ``keep`` materializes the few candidate rows, which are read twice.
    """
    event_time = F.col(LOGGED_AT)

    def with_preceding_max(df: DataFrame, **columns: Column) -> DataFrame:
        aggregates = {name: (F.max, column) for name, column in columns.items()}
        return with_preceding_aggregates(
            df, ["nodo_id"], [event_time], history_slice(event_time), aggregates
        )

    history_df = with_preceding_max(
        union_by_name(state.withColumn("logged_at", event_time), statuses),
        previous=F.struct(event_time, "estatus"),
        last_entry=F.col("logged_at"),
    )
    expiry = add_interval("last_entry", retention)
    previous = F.col("previous")
    is_unknown = previous.isNull() | (
        (event_time > expiry) & (previous[LOGGED_AT] <= expiry)
    )
    is_changed = F.col("estatus") != previous["estatus"]
    candidates = keep(
        history_df.where(F.isnull("logged_at") & (is_changed | is_unknown))
    )
    reason = F.when(is_unknown & F.isnull("earlier_candidate"), "new").when(
        is_changed, "changed"
    )
    entries = with_preceding_max(candidates, earlier_candidate=event_time).withColumn(
        "reason", reason
    )
    return filled(entries, "reason").select(*CHANGE_LOG_SCHEMA.names)


def next_state(
    state: DataFrame, entries: DataFrame, now: datetime, retention: timedelta
) -> DataFrame:
    """Return each node's latest entry, dropping those expired for all samples after ``now``."""
    latest_entries = latest_row_per_key(state.union(entries), ["nodo_id"], [LOGGED_AT])
    return latest_entries.where(
        add_interval(LOGGED_AT, retention) > timestamp_ntz_lit(now)
    )


def _merge_time_ranges(
    ranges: Iterable[TimeRange], max_duration: timedelta
) -> Iterator[TimeRange]:
    """Greedily merge short, inclusive time ranges into ranges of at most ``max_duration``."""
    pending = sorted(ranges)
    while pending:
        start = pending[0][0]
        ends = [end for _, end in pending if end - start <= max_duration]
        yield start, ends[-1]
        pending = pending[len(ends) :]


def _log_finalized_changes(
    samples: DataFrame, context: StreamContext, batch_label: str
) -> None:
    """Idempotently log the status changes in samples that the watermark has passed."""
    change_log = open_change_log(context.warehouse)
    state = open_status_state(context.warehouse)
    retention = context.settings.retention
    event_time = F.col(LOGGED_AT)
    ranges_df = samples.groupBy(floor_time(event_time, min(HOUR, retention))).agg(
        F.min(event_time), F.max(event_time)
    )
    # Live data yields a single range; only catching up on a multi-day backlog yields several.
    for start, end in _merge_time_ranges(
        (row[1:] for row in ranges_df.collect()), retention
    ):
        label = f"{run_label(end)}-{batch_label}"
        if state.has_reached(label):
            continue
        in_range_df = samples.where(
            event_time.between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
        )
        min_status_df = in_range_df.groupBy("nodo_id", LOGGED_AT).agg(
            F.min("estatus").alias("estatus")
        )
        with staging(context.warehouse.spark) as stage:
            append_sink(
                detect_status_changes(
                    stage(min_status_df), state.read(), retention, stage
                ),
                change_log,
                label,
            )
        state.replace(
            next_state(state.read(), change_log.read([label]), end, retention),
            mark=label,
        )


def _parse_label_micros(label: str) -> int:
    return int(label.partition("_")[2])


def log_changes(context: StreamContext) -> StreamingQuery:
    """Append each node's status when it changes, and again once its latest entry has expired.

    Samples are buffered until they trail the newest sample by more than the allowed lateness. The
    minimum status per node and timestamp is then compared with a state of one row per node, which
    expires by event time. The log itself is never scanned, so its size does not affect performance.

    The buffer and the state are stored as tables. A state store would need a lookup and a write for
    every sample, and a stateful function would process all of a node's samples in one task.
    """
    # A part's label ends with its maximum event time. The table's mark ends with the watermark,
    # the time through which everything has been logged.
    buffer_table = context.warehouse.table("status_changes_waiting", _STATUS_SCHEMA)
    delay_micros = (context.lateness + SECOND) // MICROSECOND
    event_micros = epoch_micros(LOGGED_AT)
    statuses = filled(context.stream(RESPONSE.samples), "sample_ts").select(
        F.col("node_id").alias("nodo_id"),
        coerce_to_int("availability").alias("estatus"),
        F.col("sample_ts").alias(LOGGED_AT),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if buffer_table.has_reached(label):
            return
        prev_watermark = (
            _parse_label_micros(buffer_table.mark) if buffer_table.mark else _MIN_MICROS
        )
        is_late = F.isnotnull("nodo_id") & (event_micros <= prev_watermark)
        max_micros, late_count = batch_df.agg(
            F.max(event_micros), F.count_if(is_late)
        ).first()
        warn_late_rows("status_changes", late_count)
        incoming_df = filled(batch_df, "nodo_id")
        watermark = max(prev_watermark, max_micros - delay_micros)
        finalized_df = (
            buffer_table.read()
            .unionByName(incoming_df)
            .where((event_micros > prev_watermark) & (event_micros <= watermark))
        )
        _log_finalized_changes(finalized_df, context, label)
        processed_parts = [
            part
            for part in buffer_table.labels()
            if _parse_label_micros(part) <= watermark
        ]
        pending_df = incoming_df.where(event_micros > watermark)
        buffer_table.write(
            pending_df,
            f"{label}_{max_micros}",
            drop=processed_parts,
            mark=f"{label}_{watermark}",
        )

    return context.for_each_batch(statuses, "status_changes", process_batch)


def stream_status_changes(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Every node's availability changes, with stable nodes confirmed once a day."""
    columns = ("node_id", "sample_ts", "availability")
    warehouse = replay(
        spark, data_dir, [RESPONSE.samples], log_changes, lateness, columns=columns
    )
    return open_change_log(warehouse).read()
