"""Node health reports: hourly summary, memory leak detection and response time baselines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite, is_positive, non_negative, snap_to_zero
from pollhouse.functions.times import timestamp_ntz_lit, seconds_between
from pollhouse.operators.clipping import sigma_clip
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import with_membership_flag
from pollhouse.operators.projection import union_by_name
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input
from pollhouse.views import with_hour_start, peak_bps

# Memory usage growing faster than this many percentage points per hour counts as a leak.
LEAK_RATE_THRESHOLD = 0.01


def hourly_health(inputs: Inputs) -> DataFrame:
    """Compute worst-case metrics for each node and hour with a sample in any of the four feeds."""
    keys = ["node_id", "hour_start"]

    def aggregate_hourly(table: str, **metrics: Column) -> DataFrame:
        aggs = (metric.alias(name) for name, metric in metrics.items())
        return with_hour_start(inputs[table], "node_id").groupBy(*keys).agg(*aggs)

    faulty_id = F.when(
        is_positive("in_errors") | is_positive("out_errors"), F.col("interface_id")
    )
    feed_metrics = union_by_name(
        aggregate_hourly(
            "response_samples",
            min_availability=F.min(finite("availability")),
            max_response_time=F.max(finite("max_response_time")),
        ),
        aggregate_hourly("cpu_samples", max_load=F.max(finite("max_load"))),
        aggregate_hourly("traffic_samples", peak_bps=F.max(peak_bps())),
        aggregate_hourly(
            "error_samples", interfaces_with_errors=F.count_distinct(faulty_id)
        ),
    )
    metric_columns = feed_metrics.columns[len(keys) :]
    hourly = feed_metrics.groupBy(*keys).agg(
        F.count("*").cast("int").alias("feeds_reporting"),
        *(F.max(name).alias(name) for name in metric_columns),
    )
    return (
        with_membership_flag(hourly, inputs["node_catalog"], "node_id", "catalogued")
        .select(*keys, "feeds_reporting", "catalogued", *metric_columns)
        .fillna(0, "interfaces_with_errors")
    )


def node_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all four feeds into one row per node and hour, for dashboards."""
    return hourly_health(ParquetInputs(spark, data_dir))


def fit_memory_trend(cpu_samples: DataFrame, now: datetime) -> DataFrame:
    """Fit a least-squares memory usage trend for each node with three or more distinct timestamps."""
    percent_used = F.col("percent_memory_used")
    slope = F.col("percent_per_hour")
    points = (
        filled(cpu_samples, "node_id", "sample_ts")
        .where(percent_used.between(0, 100))
        .select("node_id", "sample_ts", percent_used)
        .distinct()
        .withColumn(
            "hours", seconds_between(timestamp_ntz_lit(now), "sample_ts") / 3600
        )
    )
    headroom = F.greatest(100 - F.col("percent_now"), F.lit(0.0))
    return (
        points.groupBy("node_id")
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("sample_ts").alias("times"),
            snap_to_zero(F.regr_slope(percent_used, "hours")).alias("percent_per_hour"),
            F.regr_intercept(percent_used, "hours").alias("percent_now"),
        )
        .where(F.col("times") >= 3)
        .withColumn(
            "hours_to_full", F.when(slope > LEAK_RATE_THRESHOLD, headroom / slope)
        )
        .drop("times")
    )


def memory_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each node's memory growth rate and, for leaks, the hours until memory is full."""
    return fit_memory_trend(
        read_input(spark, data_dir, "cpu_samples"), settings.run_time
    )


def response_baselines(response_samples: DataFrame) -> DataFrame:
    """Compute each node's response time mean and standard deviation after 3-sigma clipping."""
    response_times = response_samples.select(
        "node_id", "sample_ts", non_negative("avg_response_time").alias("ms")
    )
    points = filled(response_times, *response_times.columns).distinct()
    return sigma_clip(points, "node_id", "ms", deviations=3, margin=0.001).select(
        "node_id",
        "kept",
        "discarded",
        F.col("passes").alias("rounds"),
        F.col("mean").alias("baseline_ms"),
        snap_to_zero("deviation").alias("deviation_ms"),
    )


def response_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each node's baseline response time, excluding past incidents, for alert thresholds."""
    return response_baselines(read_input(spark, data_dir, "response_samples"))
