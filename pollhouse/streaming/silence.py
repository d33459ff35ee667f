"""Streaming alerts for catalogued nodes that stop reporting or never report."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.times import add_interval, ceil_time, timestamp_ntz_lit
from pollhouse.jobs.backfills import CATCH_UP
from pollhouse.jobs.feeds import RESPONSE
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import union_by_name
from pollhouse.schemas import LONG, TIME, build_schema
from pollhouse.settings import DEFAULTS, LATENESS, Settings
from pollhouse.sources.sinks import append_sink
from pollhouse.sources.tables import BatchTable, VersionedTable
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import EVENT_TIME, StreamContext
from pollhouse.streaming.replay import replay

ALERT_SCHEMA = build_schema(
    (LONG, "node_id"), (TIME, "silent_since alert_time resumed")
)

_STEP = timedelta(minutes=1)


def _tables(warehouse: Warehouse) -> tuple[VersionedTable, BatchTable]:
    """Open the node state table and the resolved alerts table.

    The state holds each node's last-seen time, with an ``alert_time`` if the node is overdue.
    """
    return warehouse.table("node_watch", ALERT_SCHEMA), warehouse.batches(
        "ended_silences", ALERT_SCHEMA
    )


def read_silence_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all open and resolved alerts. ``resumed`` is null while the node is still silent."""
    state_table, resolved_table = _tables(warehouse)
    committed_labels = filter(state_table.has_reached, resolved_table.labels())
    return filled(state_table.read(), "alert_time").union(
        resolved_table.read(committed_labels)
    )


def watch_for_silence(
    context: StreamContext, start: datetime, end: datetime = datetime.max
) -> StreamingQuery:
    """Raise an alert when a catalogued node sends no samples for a full poll lookback.

    The alert is written as soon as event time reaches the timeout, and is resolved when the node
    reports again. Every node is treated as last seen at ``start``. A gap within one minute cannot
    trigger an alert, so the stream keeps only each node's first and last timestamp per minute,
    however often it reports.
    """
    state_table, resolved_table = _tables(context.warehouse)
    timeout = context.settings.poll_lookback
    window_size = min(_STEP, timeout)
    sample_ts = F.col("sample_ts")
    samples = context.stream(RESPONSE.samples).where(
        sample_ts > timestamp_ntz_lit(start)
    )
    samples = samples.select(
        F.when(sample_ts <= timestamp_ntz_lit(end), F.col("node_id")).alias("node_id"),
        sample_ts,
        ceil_time(sample_ts, window_size).alias("step_end"),
    )
    windowed_df = (
        context.watermarked(samples, "step_end", lead=window_size)
        .groupBy("node_id", "step_end", EVENT_TIME)
        .agg(F.min(sample_ts).alias("heard"), F.max(sample_ts).alias("silent_since"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if state_table.has_reached(label):
            return
        now = timestamp_ntz_lit(
            batch_df.agg(F.least(F.max("step_end"), timestamp_ntz_lit(end))).first()[0]
        )
        nodes = context.open_inputs()["node_catalog"].select("node_id")
        last_seen_df = nodes.join(state_table.read(), "node_id", "left").select(
            "node_id",
            F.coalesce("silent_since", timestamp_ntz_lit(start)).alias("silent_since"),
        )
        resumed = F.lead("heard").over(
            Window.partitionBy("node_id").orderBy("silent_since")
        )
        gaps_df = union_by_name(
            last_seen_df, batch_df.join(nodes, "node_id", "left_semi")
        ).withColumns(
            {"alert_time": add_interval("silent_since", timeout), "resumed": resumed}
        )
        deadline = F.col("alert_time")
        append_sink(gaps_df.where(F.col("resumed") > deadline), resolved_table, label)
        latest_df = gaps_df.where(F.isnull("resumed")).withColumn(
            "alert_time", F.when(deadline <= now, deadline)
        )
        state_table.replace(latest_df, mark=label)

    return context.for_each_batch(
        windowed_df, "node_watch", process_batch, stateful=True
    )


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Replay the response samples and return the silence alerts for the last three hours."""
    job = partial(
        watch_for_silence, start=settings.run_time - CATCH_UP, end=settings.run_time
    )
    return read_silence_alerts(
        replay(spark, data_dir, [RESPONSE.samples], job, lateness, settings)
    )
