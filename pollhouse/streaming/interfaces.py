"""Streaming jobs for network interfaces: latest traffic, current state and error bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.numbers import finite_columns, finite_or_zero
from pollhouse.functions.times import SECOND
from pollhouse.jobs.feeds import ERRORS, INTERFACE_KEY, TRAFFIC
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.operators.fanout import repeat_rows
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_with_ties
from pollhouse.operators.schedule import RUN_TIME_COLUMN, assign_runs
from pollhouse.schemas import DOUBLE, LONG, TIME, build_schema
from pollhouse.session import session_config
from pollhouse.settings import LATENESS
from pollhouse.sources.sinks import append_sink
from pollhouse.sources.tables import BatchTable
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import EVENT_TIME, StreamContext
from pollhouse.streaming.replay import StreamJob, replay

_RATE_COLUMNS = ("in_avg_bps", "out_avg_bps")

WINDOW_TRAFFIC_SCHEMA = build_schema(
    (TIME, "window_end"),
    (LONG, "node_id interface_id"),
    (TIME, "sample_ts"),
    (DOUBLE, "in_avg_bps out_avg_bps"),
)

INTERFACE_STATE_SCHEMA = build_schema(
    (LONG, "interface_id node_id"),
    (TIME, "sample_ts"),
    (DOUBLE, "in_avg_bps out_avg_bps"),
    (TIME, "first_seen"),
    (LONG, "samples_seen"),
)

BURST_TABLE = "error_bursts"
BURST_SCHEMA = build_schema(
    (LONG, "interface_id"),
    (TIME, "burst_start burst_end"),
    (LONG, "faulty_samples"),
    (DOUBLE, "total_errors peak_errors"),
)


def _read_rate_stream(context: StreamContext) -> DataFrame:
    return context.stream(TRAFFIC.samples).select(
        *INTERFACE_KEY, "sample_ts", *finite_columns(*_RATE_COLUMNS)
    )


def _replay_rates(
    spark: SparkSession, data_dir: str, job: StreamJob, lateness: timedelta = LATENESS
) -> Warehouse:
    columns = (*INTERFACE_KEY, "sample_ts", *_RATE_COLUMNS)
    return replay(spark, data_dir, [TRAFFIC.samples], job, lateness, columns=columns)


def window_traffic(warehouse: Warehouse) -> BatchTable:
    """Open the table written by :func:`keep_latest_per_window`."""
    return warehouse.batches("window_traffic", WINDOW_TRAFFIC_SCHEMA)


def keep_latest_per_window(context: StreamContext) -> StreamingQuery:
    """Append each interface's latest samples per sliding window when the window closes.

    Windows match the traffic job's: they span one lookback and slide by one period. The state
    holds a count per distinct sample, not a list per interface, so ties cannot bloat a state row.
    """
    table = window_traffic(context.warehouse)
    window_size = context.settings.poll_lookback
    windowed_df = assign_runs(
        _read_rate_stream(context), "sample_ts", TRAFFIC.period, window_size
    )
    watermarked_df = context.watermarked(
        windowed_df, RUN_TIME_COLUMN, lead=window_size
    ).withColumnRenamed(RUN_TIME_COLUMN, "window_end")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Force a sort-merge join: there are nearly as many latest timestamps as samples, however
        # small their files are.
        latest_df = latest_with_ties(
            batch_df.hint("merge"), ["window_end", *INTERFACE_KEY], "sample_ts"
        )
        append_sink(repeat_rows(latest_df, "count", batch_df), table, label)

    counts_df = watermarked_df.groupBy(*watermarked_df.columns).count().drop(EVENT_TIME)
    return context.for_each_batch(
        counts_df, "window_traffic", write_batch, stateful=True
    )


def stream_latest_per_window(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Return the latest samples per five-minute traffic run, including all tenants and late data."""
    warehouse = _replay_rates(spark, data_dir, keep_latest_per_window, lateness)
    return window_traffic(warehouse).read()


def interface_state(warehouse: Warehouse) -> KeyedTable:
    """Open the table maintained by :func:`track_interfaces`."""
    return KeyedTable(
        warehouse.table("interface_state", INTERFACE_STATE_SCHEMA), "interface_id"
    )


def track_interfaces(context: StreamContext) -> StreamingQuery:
    """Upsert each interface's latest sample, first-seen time and sample count per micro-batch.

    All three aggregates are order-independent, so late samples are never dropped. Each batch is
    committed with its label, so a retried batch is not double-counted.
    """
    state_table = interface_state(context.warehouse)
    samples_df = filled(
        _read_rate_stream(context), "interface_id", "sample_ts"
    ).withColumns(
        {"first_seen": F.col("sample_ts"), "samples_seen": F.lit(1).cast("long")}
    )

    def aggregate_state(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("interface_id")
            .agg(
                F.max(F.struct("sample_ts", "node_id", *_RATE_COLUMNS)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
                F.sum("samples_seen").alias("samples_seen"),
            )
            .select("*", "newest.*")
            .drop("newest")
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not state_table.table.has_reached(label):
            state_table.edit(
                batch_df,
                lambda existing_df: aggregate_state(existing_df.unionByName(batch_df)),
                mark=label,
            )

    return context.for_each_batch(
        samples_df, "interface_state", upsert_batch, summarise=aggregate_state
    )


def stream_interface_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples and return each interface's latest traffic, regardless of arrival order."""
    return interface_state(_replay_rates(spark, data_dir, track_interfaces)).read()


def group_error_bursts(
    context: StreamContext, gap: timedelta = timedelta(seconds=360)
) -> StreamingQuery:
    """Append one row per burst: a session of an interface's error samples at most ``gap`` apart."""
    error_count = finite_or_zero("in_errors") + finite_or_zero("out_errors")
    has_errors = F.isnotnull("interface_id") & (error_count > 0)
    bursts_df = (
        context.watermarked(
            context.stream(ERRORS.samples), "sample_ts", keep=has_errors
        )
        .groupBy("interface_id", "sample_ts", EVENT_TIME)
        .agg(F.max(error_count).alias("errors"))
        .groupBy(
            "interface_id", F.session_window(EVENT_TIME, f"{gap // SECOND} seconds")
        )
        .agg(
            F.min("sample_ts").alias("burst_start"),
            F.max("sample_ts").alias("burst_end"),
            F.count("*").alias("faulty_samples"),
            F.sum("errors").alias("total_errors"),
            F.max("errors").alias("peak_errors"),
        )
    )
    # Merge sessions within each partition first, so that a hot interface shuffles few rows.
    local_merge_config = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
    }
    with session_config(context.warehouse.spark, local_merge_config):
        return context.append_to_files(
            bursts_df.select(*BURST_SCHEMA.names), BURST_TABLE
        )


def stream_error_bursts(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Replay interface errors and return them grouped into bursts, one record per sustained fault."""
    warehouse = replay(spark, data_dir, [ERRORS.samples], group_error_bursts, lateness)
    return warehouse.stream_output(BURST_TABLE, BURST_SCHEMA)
