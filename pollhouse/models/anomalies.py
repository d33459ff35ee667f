"""Hourly multivariate anomaly scores per node, based on delay, load, traffic and errors.

Each signal is first standardized by the node's own median and spread. The four robust z-scores are
then combined into a Mahalanobis distance using their network-wide correlation. High load with high
traffic is normal and scores low; high load with falling traffic scores high, even if neither
signal would cross a threshold on its own.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import clamp, finite_or_zero, non_negative
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.projection import union_by_name
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.scratch import checkpoint_rows
from pollhouse.views import with_hour_start

# Minimum log-scale standard deviation per signal, so that a flat history does not turn small
# fluctuations into outliers. Error counts are mostly zero and need the highest floor.
MIN_STDDEV = {"delay": 0.1, "load": 0.1, "traffic": 0.1, "errors": 1.0}
SIGNALS = tuple(MIN_STDDEV)

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Z-scores are clipped to this when estimating correlations, so faults do not skew the baseline.
_INLIER_THRESHOLD = 3.0
_SHRINKAGE = 0.05


def hourly_signals(inputs: Inputs) -> DataFrame:
    """Aggregate each log-scaled signal per node and hour; null where it has no samples."""
    keys = ["node_id", "hour_start"]

    def read_log_signal(
        table: str, name: str, value: Column, *extra_keys: str
    ) -> DataFrame:
        samples = with_hour_start(inputs[table], "node_id", *extra_keys)
        log_value = F.log1p(non_negative(value)).alias(name)
        return filled(samples.select(*keys, *extra_keys, log_value), name)

    # A node's interfaces differ by orders of magnitude, so center each on its own mean first.
    # Otherwise one missed poll of the uplink would look like a collapse of the node's traffic.
    total_bps = F.col("in_avg_bps") + F.col("out_avg_bps")
    interface_keys = ["node_id", "interface_id"]
    hourly_traffic_df = (
        read_log_signal("traffic_samples", "traffic", total_bps, "interface_id")
        .groupBy(*keys, "interface_id")
        .agg(F.avg("traffic").alias("traffic"))
    )
    baseline_df = hourly_traffic_df.groupBy(*interface_keys).agg(
        F.avg("traffic").alias("usual")
    )
    centered_traffic_df = lookup_join(
        hourly_traffic_df, baseline_df, interface_keys
    ).select(*keys, (F.col("traffic") - F.col("usual")).alias("traffic"))
    total_errors = finite_or_zero("in_errors") + finite_or_zero("out_errors")
    signals_df = union_by_name(
        read_log_signal("response_samples", "delay", F.col("avg_response_time")),
        read_log_signal("cpu_samples", "load", F.col("avg_load")),
        read_log_signal("error_samples", "errors", total_errors),
        centered_traffic_df,
    )
    return signals_df.groupBy(*keys).agg(*(F.avg(name).alias(name) for name in SIGNALS))


def robust_z_scores(signals_df: DataFrame) -> DataFrame:
    """Replace each signal with its robust z-score, based on the node's median and IQR.

    Quartiles are approximated with mergeable sketches, so no task holds a node's full history.
    """
    quartiles = {
        f"_{name}": F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in SIGNALS
    }
    signals_df = checkpoint_rows(signals_df)
    quartiles_df = signals_df.groupBy("node_id").agg(
        *(expr.alias(name) for name, expr in quartiles.items())
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (F.get(f"_{name}", index) for index in range(3))
        robust_stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(MIN_STDDEV[name]))
        return (F.col(name) - median) / robust_stddev

    joined_df = lookup_join(signals_df, quartiles_df, ["node_id"])
    return joined_df.withColumns({name: z_score(name) for name in SIGNALS}).drop(
        *quartiles
    )


def _whitening_matrix(z_scores_df: DataFrame) -> np.ndarray:
    """Compute the whitening matrix that decorrelates the signals' z-scores."""
    clipped = [
        clamp(finite_or_zero(name), -_INLIER_THRESHOLD, _INLIER_THRESHOLD)
        for name in SIGNALS
    ]
    cross_products = z_scores_df.agg(
        *(F.sum(a * b) for a, b in product(clipped, repeat=2))
    ).first()
    identity = np.eye(len(SIGNALS))
    moments = (
        np.array([total or 0.0 for total in cross_products]).reshape(identity.shape)
        + identity
    )
    scale = np.sqrt(np.diag(moments))
    correlation = (1 - _SHRINKAGE) * moments / np.outer(
        scale, scale
    ) + _SHRINKAGE * identity
    return np.linalg.inv(np.linalg.cholesky(correlation))


def score_anomalies(inputs: Inputs) -> DataFrame:
    """Return the anomaly ``score``, ``main_signal`` and per-signal z-scores per node and hour.

    Normal hours score below 3. A signal without samples is treated as normal.
    """
    z_scores_df = checkpoint_rows(robust_z_scores(hourly_signals(inputs)))
    z_scores = [finite_or_zero(name) for name in SIGNALS]
    whitened = (
        sum(x * float(w) for x, w in zip(z_scores, weights))
        for weights in _whitening_matrix(z_scores_df)
    )
    signal_magnitudes = (
        F.struct(F.abs(x).alias("size"), F.lit(name).alias("name"))
        for x, name in zip(z_scores, SIGNALS)
    )
    return z_scores_df.select(
        "node_id",
        "hour_start",
        F.sqrt(sum(component * component for component in whitened)).alias("score"),
        F.greatest(*signal_magnitudes)["name"].alias("main_signal"),
        *(F.col(name).alias(f"{name}_deviation") for name in SIGNALS),
    )


def node_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every node and hour to detect faults that single-metric thresholds miss."""
    return score_anomalies(ParquetInputs(spark, data_dir))
