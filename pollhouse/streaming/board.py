"""A live dashboard of reporting nodes, down nodes and response time per tenant."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollhouse.functions.numbers import finite, safe_divide
from pollhouse.functions.times import HOUR, ceil_time, time_bucket
from pollhouse.jobs.feeds import RESPONSE
from pollhouse.jobs.maintenance import KeyedTable
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import with_tenant
from pollhouse.schemas import DOUBLE, INPUT_SCHEMAS, LONG, TEXT, TIME, build_schema
from pollhouse.settings import LATENESS
from pollhouse.sources.layout import PartitionLayout, partition_by_day
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming.context import StreamContext, warn_late_rows
from pollhouse.streaming.replay import replay
from pollhouse.views import is_down

BOARD_TABLE = "tenant_board"
BOARD_SCHEMA = build_schema(
    (TEXT, "customer_name"),
    (TIME, "window_end"),
    (LONG, "samples reporting_nodes down_nodes"),
    (DOUBLE, "avg_response_time"),
)


def _open_board_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.table(BOARD_TABLE, BOARD_SCHEMA),
        "window_end",
        partition_by_day("window_end"),
    )


def tenant_board(warehouse: Warehouse) -> DataFrame:
    """Read the dashboard table maintained by :func:`feed_tenant_board`."""
    return _open_board_table(warehouse).read()


def _aggregate_by_tenant(
    samples_df: DataFrame, node_properties_df: DataFrame
) -> DataFrame:
    response_time = finite("avg_response_time")
    per_node_df = (
        samples_df.distinct()
        .groupBy("node_id", "window_end")
        .agg(
            F.count("*").alias("samples"),
            F.max(is_down()).alias("down"),
            F.sum(response_time).alias("total_time"),
            F.count(response_time).alias("timed"),
        )
    )
    return (
        with_tenant(per_node_df, node_properties_df)
        .groupBy("customer_name", "window_end")
        .agg(
            F.sum("samples").alias("samples"),
            F.count("*").alias("reporting_nodes"),
            F.count_if("down").alias("down_nodes"),
            safe_divide(F.sum("total_time"), F.sum("timed")).alias("avg_response_time"),
        )
    )


def feed_tenant_board(
    context: StreamContext, size: timedelta = timedelta(minutes=5)
) -> StreamingQuery:
    """Maintain one row per tenant and window, applying late samples until the window closes.

    Streaming aggregations do not support distinct counts. Instead, the samples of open hours are
    buffered in a table, from which the windows affected by a batch are recomputed. The dashboard
    is written first, so a retried batch reads the same samples and writes the same rows.
    """
    board_table = _open_board_table(context.warehouse)
    input_name = RESPONSE.samples
    buffer_table = context.warehouse.table(
        f"{BOARD_TABLE}_samples", INPUT_SCHEMAS[input_name]
    )
    window_end = ceil_time("sample_ts", size).alias("window_end")
    hour_bucket = time_bucket(window_end, HOUR)
    lateness_hours = context.lateness // HOUR + 1

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if buffer_table.has_reached(label):
            return
        buffered_hours = [int(hour) for hour in buffer_table.labels()]
        hour_counts = batch_df.groupBy(hour_bucket).count().collect()
        min_open_hour = (
            max(buffered_hours) - lateness_hours
            if buffered_hours
            else min(hour_counts)[0]
        )
        warn_late_rows(
            BOARD_TABLE,
            sum(count for hour, count in hour_counts if hour < min_open_hour),
        )
        affected_hours = [hour for hour, _ in hour_counts if hour >= min_open_hour]
        on_time_df = batch_df.where(hour_bucket >= min_open_hour)
        samples_df = (
            buffer_table.read(map(str, affected_hours))
            .unionByName(on_time_df)
            .select("*", window_end)
        )
        windows_df = on_time_df.select(window_end).distinct()
        affected_samples_df = samples_df.join(windows_df, "window_end", "left_semi")
        metrics_df = _aggregate_by_tenant(
            affected_samples_df, context.open_inputs()["node_properties"]
        )
        board_table.edit(windows_df, lambda _: metrics_df)

        cutoff_hour = max(buffered_hours + affected_hours) - lateness_hours
        expired_labels = [str(hour) for hour in buffered_hours if hour < cutoff_hour]
        layout = PartitionLayout(hour_bucket, scattered=True)
        buffer_table.write(
            samples_df.where(hour_bucket >= cutoff_hour),
            layout,
            drop=expired_labels,
            mark=label,
        )

    return context.for_each_batch(
        filled(context.stream(input_name), "sample_ts"), BOARD_TABLE, write_batch
    )


def stream_tenant_availability(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Replay samples and return node counts and response time per tenant and five-minute window."""
    return tenant_board(
        replay(spark, data_dir, [RESPONSE.samples], feed_tenant_board, lateness)
    )
