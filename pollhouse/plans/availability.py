"""Node availability reports: daily availability, outages, flapping and reliability."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite, is_positive, safe_divide, weighted_mean
from pollhouse.functions.times import (
    HOUR,
    local_date,
    micros_between,
    timestamp_ntz_lit,
    whole_seconds_between,
)
from pollhouse.operators.filters import filled
from pollhouse.operators.running import (
    history_slice,
    with_preceding_aggregates,
    trailing_count,
)
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import ParquetInputs, read_input
from pollhouse.sources.scratch import checkpoint_rows
from pollhouse.views import is_down

_PRECEDING_ROWS = Window.unboundedPreceding, -1


def daily_availability(
    response_samples: DataFrame, node_properties: DataFrame
) -> DataFrame:
    """Compute weighted mean availability and response time per node and local date.

    Each sample is weighted by the seconds it covers. The input mixes hourly summaries with
    individual polls, so an unweighted mean would be biased towards the polls.
    """
    valid_samples = filled(response_samples, "node_id", "sample_ts").where(
        F.col("availability").between(0, 100) & is_positive("weight")
    )
    daily = (
        valid_samples.distinct()
        .groupBy("node_id", local_date("sample_ts").alias("local_date"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_down()).alias("down_samples"),
            F.sum("weight").alias("covered_seconds"),
            weighted_mean("availability", "weight").alias("availability"),
            weighted_mean(finite("avg_response_time"), "weight").alias(
                "avg_response_time"
            ),
        )
    )
    keys = daily.columns[:2]
    metrics = daily.columns[2:]
    return daily.join(node_properties, "node_id", "left").select(
        *keys, "customer_name", *metrics
    )


def node_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service-level report: each node's availability and response time per local day."""
    inputs = ParquetInputs(spark, data_dir)
    return daily_availability(inputs["response_samples"], inputs["node_properties"])


def _with_previous_state(states: DataFrame) -> DataFrame:
    """Add ``was_down``, the node's state at its previous timestamp (null for its first row)."""
    ts, down = F.col("sample_ts"), F.col("down")
    aggs = {"last_up": (F.max, F.when(~down, ts)), "previous": (F.max, ts)}
    checkpointed = checkpoint_rows(states.select("node_id", ts, down))
    df = with_preceding_aggregates(
        checkpointed, ["node_id"], [ts], history_slice(ts), aggs
    )
    was_down = F.when(
        F.isnotnull("previous"), ~F.col("previous").eqNullSafe(F.col("last_up"))
    )
    return df.withColumn("was_down", was_down).drop(*aggs)


def _compact_node_states(response_samples: DataFrame) -> DataFrame:
    """Reduce samples to one state per node and timestamp, ``down`` if any sample is down.

    Up rows that follow another up row in the same ``slice`` are dropped. They make up most of the
    history and never start or end an outage, so dropping them keeps the cross-slice steps small.
    ``last_up`` is the latest preceding up timestamp in the slice, or null if there is none.
    """
    ts, down = F.col("sample_ts"), F.col("down")
    samples = filled(
        response_samples.withColumn("down", is_down()), "node_id", "sample_ts", "down"
    )
    states = samples.groupBy("node_id", ts).agg(F.max(down).alias("down"))
    slice_window = Window.partitionBy("node_id", "slice").orderBy(ts)
    window_columns = {
        "was_down": F.lag(down, default=True).over(slice_window),
        "last_up": F.max(F.when(~down, ts)).over(
            slice_window.rowsBetween(*_PRECEDING_ROWS)
        ),
    }
    sliced = states.withColumn("slice", history_slice(ts)).withColumns(window_columns)
    return sliced.where(down | F.col("was_down")).drop("was_down")


def find_outages(response_samples: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive down samples of a node.

    Only an up sample ends an outage; a gap in the data does not.
    """
    ts = F.col("sample_ts")
    down = F.col("down")
    is_recovered = F.isnotnull("recovered")
    aggs = {
        "started": (F.min, F.when(down, ts)),
        "last_down": (F.max, F.when(down, ts)),
        "recovered": (F.max, F.when(~down, ts)),
        "down_samples": (F.sum, down.cast("long")),
    }
    # Within a slice, an outage's down rows and its recovery row share the same last_up.
    segments = (
        _compact_node_states(response_samples)
        .groupBy("node_id", "slice", "last_up")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
    )
    # Only segments at a slice boundary need merging across slices; interior ones are complete.
    interior_slice = F.when(F.isnotnull("last_up") & is_recovered, F.col("slice"))
    window = Window.partitionBy("node_id", "inside").orderBy("slice", "last_up")
    return (
        segments.withColumn("inside", interior_slice)
        .withColumn(
            "number",
            F.count_if(is_recovered).over(window.rowsBetween(*_PRECEDING_ROWS)),
        )
        .groupBy("node_id", "inside", "number")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
        .where(F.col("down_samples") > 0)
        .withColumn("duration_seconds", whole_seconds_between("started", "recovered"))
        .drop("inside", "number")
    )


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start and recovery time of each node outage."""
    return find_outages(read_input(spark, data_dir, "response_samples"))


def find_flapping(
    response_samples: DataFrame, window_size: timedelta = HOUR, min_transitions: int = 4
) -> DataFrame:
    """Find nodes with at least ``min_transitions`` state changes within ``window_size``.

    Each row includes the transition count and end time of the node's peak window.
    """
    states = _with_previous_state(_compact_node_states(response_samples))
    transitions = states.where(F.col("down") != F.col("was_down"))
    return (
        trailing_count(transitions, ["node_id"], "sample_ts", window_size)
        .groupBy("node_id")
        .agg(
            F.count("*").alias("total_switches"),
            F.max("recent").alias("peak_switches"),
            F.min(F.struct(-F.col("recent"), "sample_ts"))["sample_ts"].alias(
                "peak_time"
            ),
        )
        .where(F.col("peak_switches") >= min_transitions)
    )


def flapping_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nodes with four or more state changes within an hour, a sign of an unstable link."""
    return find_flapping(read_input(spark, data_dir, "response_samples"))


def measure_reliability(status_log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute uptime, downtime, failures and repairs per node from its first row to ``as_of``."""
    ts = F.col("sample_ts")
    down = F.col("down")
    was_down = F.col("was_down")
    entries = status_log.withColumnsRenamed(
        {"nodo_id": "node_id", "fecha_movimiento": "sample_ts"}
    )
    states = (
        entries.where(ts <= timestamp_ntz_lit(as_of))
        .groupBy("node_id", ts)
        .agg((F.max(F.coalesce("estatus", F.lit(0))) <= 0).alias("down"))
    )
    remaining_micros = micros_between(ts, timestamp_ntz_lit(as_of))

    def sum_seconds_in_state(state: Column, previous_state: Column) -> Column:
        # Add the time remaining until as_of on entering the state, and subtract it on leaving.
        delta = state.cast("int") - F.coalesce(previous_state.cast("int"), F.lit(0))
        return F.sum(delta * remaining_micros.cast("decimal(20)")).cast("double") / 1e6

    return (
        _with_previous_state(states)
        .groupBy(F.col("node_id").alias("nodo_id"))
        .agg(
            sum_seconds_in_state(~down, ~was_down).alias("up_seconds"),
            sum_seconds_in_state(down, was_down).alias("down_seconds"),
            F.count_if(down & ~was_down).alias("failures"),
            F.count_if(~down & was_down).alias("repairs"),
        )
        .withColumn("seconds_per_failure", safe_divide("up_seconds", "failures"))
        .withColumn("seconds_per_repair", safe_divide("down_seconds", "repairs"))
    )


def node_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report mean time between failures (MTBF) and to repair (MTTR) from the node status log."""
    return measure_reliability(
        read_input(spark, data_dir, "status_log"), settings.run_time
    )
