"""Time-align the response and CPU feeds, which are polled at different times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite, finite_columns
from pollhouse.operators.bands import nearest_time_join, time_band_join
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import ParquetInputs

_TIME_COLUMNS = ("response_ts", "cpu_ts")


def pair_with_cpu(
    responses: DataFrame, cpu_samples: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join each response sample to all CPU samples for its node within ``tolerance``."""
    response_metrics = ["avg_response_time", "availability"]
    cpu_metrics = ["avg_load", "percent_memory_used"]
    sample_ts = F.col("sample_ts")
    response_df = responses.select(
        "node_id", sample_ts.alias(_TIME_COLUMNS[0]), *finite_columns(*response_metrics)
    )
    cpu_df = cpu_samples.select(
        "node_id", sample_ts.alias(_TIME_COLUMNS[1]), *finite_columns(*cpu_metrics)
    )
    joined_df = time_band_join(
        response_df, cpu_df, ["node_id"], _TIME_COLUMNS, tolerance, tolerance, "left"
    )
    return joined_df.select("node_id", *_TIME_COLUMNS, *response_metrics, *cpu_metrics)


def response_cpu_band_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the full response history to nearby CPU samples, to check if load explains latency."""
    inputs = ParquetInputs(spark, data_dir)
    return pair_with_cpu(
        inputs["response_samples"], inputs["cpu_samples"], settings.band
    )


def attach_nearest_cpu(
    responses: DataFrame, cpu_samples: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Match each node's distinct response timestamps to the nearest CPU one within ``tolerance``.

    If several CPU samples share that timestamp, the maximum load is used.
    """
    sample_ts = F.col("sample_ts")
    response_timestamps = responses.select(
        "node_id", sample_ts.alias(_TIME_COLUMNS[0])
    ).distinct()
    cpu_loads = cpu_samples.groupBy("node_id", sample_ts.alias(_TIME_COLUMNS[1])).agg(
        F.max(finite("avg_load")).alias("avg_load")
    )
    return nearest_time_join(
        response_timestamps, cpu_loads, ["node_id"], _TIME_COLUMNS, tolerance, tolerance
    )


def response_nearest_cpu(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align responses with their nearest CPU sample, for statistics that fan-out would distort."""
    inputs = ParquetInputs(spark, data_dir)
    return attach_nearest_cpu(
        inputs["response_samples"], inputs["cpu_samples"], settings.band
    )
