"""Forecast each interface's inbound rate for the next hour.

The baseline level is a trimmed mean of the last hour, which is robust to a single outlier. One
linear regression, shared by all interfaces, corrects it using the offsets of several lag windows
from that level, including the same time yesterday. It is trained on the previous hour's actuals.
"""

from __future__ import annotations

import math
import sys
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import clamp, non_negative, safe_divide
from pollhouse.functions.times import HOUR, timestamp_ntz_lit
from pollhouse.models.registry import PRIOR_WEIGHT, ModelVersion
from pollhouse.operators.filters import filled
from pollhouse.operators.latest import latest_row_per_key
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import read_input
from pollhouse.sources.scratch import checkpoint_rows
from pollhouse.sources.warehouse import Warehouse

NAME = "traffic_forecast"

# Windows compared with the baseline level, as (start, end) hours relative to the forecast origin.
LAG_WINDOWS = ((-0.25, 0), (-2, -1), (-24, -22.75), (-25.25, -24), (-24, 0))
# Log differences are clamped to this bound so that a port shutdown does not dominate the fit.
_MAX_CORRECTION = 0.4


def _value_in_window(column: str, origin: datetime, start: float, end: float) -> Column:
    sample_ts = F.col("sample_ts")
    start_ts, end_ts = (
        timestamp_ntz_lit(origin + timedelta(hours=hours)) for hours in (start, end)
    )
    return F.when((sample_ts >= start_ts) & (sample_ts < end_ts), F.col(column))


def _lag_features(origin: datetime) -> Column:
    """Return an aggregate of the log-scale ``level`` at ``origin`` and the lag window offsets."""
    last_hour = _value_in_window("log_bps", origin, -1, 0)
    trimmed_mean = safe_divide(
        F.sum(last_hour) - F.min(last_hour) - F.max(last_hour), F.count(last_hour) - 2
    )
    history = F.when(F.col("sample_ts") < timestamp_ntz_lit(origin), F.col("log_bps"))
    level = F.coalesce(trimmed_mean, F.avg(last_hour), F.avg(history))
    lag_means = (
        F.avg(_value_in_window("log_bps", origin, *window)) for window in LAG_WINDOWS
    )
    offsets = (F.coalesce(_step(mean - level), F.lit(0.0)) for mean in lag_means)
    return F.struct(level.alias("level"), F.array(*offsets).alias("offsets"))


def _step(log_diff: Column) -> Column:
    return clamp(log_diff, -_MAX_CORRECTION, _MAX_CORRECTION)


def _fit_correction(interfaces: DataFrame) -> LinearRegressionModel:
    label = _step(F.log1p("last_hour_bps") - F.col("an_hour_ago.level"))
    examples = interfaces.select(
        "an_hour_ago.offsets", label.alias("label"), F.lit(1.0)
    )
    prior_df = interfaces.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(LAG_WINDOWS)), F.lit(0.0), F.lit(PRIOR_WEIGHT)
    )
    train_df = (
        filled(examples, "label").union(prior_df).toDF("offsets", "label", "weight")
    )
    estimator = LinearRegression(weightCol="weight", fitIntercept=False, regParam=0.01)
    return estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("offsets")))
    )


def forecast_next_hour(
    traffic: DataFrame, warehouse: Warehouse, origin: datetime
) -> DataFrame:
    """Return forecast and actual rates for the hour from ``origin``, per interface with history.

    The reported metrics are mean absolute errors in ``ln(1 + rate)``, for the forecast and for a
    naive baseline that repeats the interface's last rate.
    """
    sample_ts = F.col("sample_ts")
    rates = traffic.select(
        "interface_id", sample_ts, non_negative("in_avg_bps").alias("bps")
    )
    rates = filled(rates, *rates.columns)
    latest = latest_row_per_key(
        rates.where(sample_ts < timestamp_ntz_lit(origin)),
        ["interface_id"],
        [sample_ts, "bps"],
    )
    summaries = (
        rates.withColumn("log_bps", F.log1p("bps"))
        .groupBy("interface_id")
        .agg(
            F.avg(_value_in_window("bps", origin, 0, 1)).alias("actual_bps"),
            F.avg(_value_in_window("bps", origin, -1, 0)).alias("last_hour_bps"),
            _lag_features(origin).alias("now"),
            _lag_features(origin - HOUR).alias("an_hour_ago"),
        )
    )
    latest = latest.select("interface_id", F.col("bps").alias("last_bps"))
    interfaces = checkpoint_rows(latest.join(summaries, "interface_id"))

    version = ModelVersion(warehouse, NAME)
    model = version.save(_fit_correction(interfaces))
    features = interfaces.withColumn("features", array_to_vector(F.col("now.offsets")))
    level = F.col("now.level") + _step(F.col("prediction"))
    rate = F.expm1(clamp(level, 0.0, math.log(sys.float_info.max) - 1))
    # Forecast zero for a shut-down port; applying a correction would only add noise.
    forecast = F.when(F.col("now.level") > 0, rate).otherwise(0.0).alias("forecast_bps")
    forecasts = model.transform(features).select(
        "interface_id", "last_bps", "actual_bps", forecast
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log1p(prediction_col) - F.log1p("actual_bps")))

    metrics = forecasts.agg(
        F.count("actual_bps"),
        mean_abs_log_error("forecast_bps"),
        mean_abs_log_error("last_bps"),
    ).first()
    version.report(**dict(zip(("judged", "error", "baseline_error"), metrics)))
    return forecasts


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Return each interface's forecast and actual rate for the hour ending at the run time."""
    traffic = read_input(spark, data_dir, "traffic_samples")
    return forecast_next_hour(traffic, Warehouse(spark, root), settings.run_time - HOUR)
