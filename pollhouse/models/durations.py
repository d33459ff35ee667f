"""Predict how long a ticket will stay open, using features available at submission time.

Durations range from minutes to weeks, so a ridge regression is fitted to the log duration.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import clamp
from pollhouse.functions.text import words
from pollhouse.functions.times import (
    elapsed_hours,
    to_epoch_seconds,
    from_epoch,
    local_date,
)
from pollhouse.models.registry import PRIOR_WEIGHT, ModelVersion
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import literal_rows, union_by_name
from pollhouse.schemas import DOUBLE, build_schema
from pollhouse.sources.inputs import read_input
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import current_incidents

NAME = "ticket_durations"
TRAIN_UNTIL = datetime(2024, 1, 1)
# Later incidents are right-censored: only short ones have closed, which would favour low estimates.
EVAL_UNTIL = datetime(2024, 3, 1)

# Keep the feature count low enough to solve the normal equations in one pass over the incidents.
_HASH_BUCKETS = {"words": 768, "facts": 256}
_MAX_HOURS = 1e6


def _build_features(incidents: DataFrame) -> DataFrame:
    categorical_cols = {
        name: F.col(name) for name in ("organization", "priority", "impact")
    }
    categorical_cols["weekday"] = F.weekday(local_date(from_epoch("submit_date")))
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in categorical_cols.items()
    )
    features_df = incidents.withColumns(
        {"words": words("detailed_description"), "facts": F.array(*tokens)}
    )
    for name, num_buckets in _HASH_BUCKETS.items():
        hashing_tf = HashingTF(
            inputCol=name, outputCol=f"_{name}", numFeatures=num_buckets, binary=True
        )
        features_df = hashing_tf.transform(features_df)
    hashed_cols = [f"_{name}" for name in _HASH_BUCKETS]
    return VectorAssembler(inputCols=hashed_cols, outputCol="features").transform(
        features_df
    )


def fit_duration_model(closed_df: DataFrame) -> LinearRegressionModel:
    """Train on incidents with ``actual_hours``. With no training rows, always predict one hour."""
    prior_df = literal_rows(
        closed_df.sparkSession,
        [(1.0, PRIOR_WEIGHT)],
        build_schema((DOUBLE, "actual_hours weight")),
    )
    train_df = union_by_name(closed_df.withColumn("weight", F.lit(1.0)), prior_df)
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=0.1)
    return estimator.fit(
        _build_features(train_df).withColumn("label", F.log1p("actual_hours"))
    )


def predict_durations(model: LinearRegressionModel, incidents: DataFrame) -> DataFrame:
    """Add a ``predicted_hours`` column to the incidents."""
    predicted_hours = F.expm1(clamp("prediction", 0.0, math.log1p(_MAX_HOURS)))
    scored_df = model.transform(_build_features(incidents))
    return scored_df.select(
        *incidents.columns, predicted_hours.alias("predicted_hours")
    )


def train_and_evaluate_durations(
    help_desk: DataFrame,
    warehouse: Warehouse,
    train_until: datetime,
    eval_until: datetime,
) -> DataFrame:
    """Train on incidents closed before ``train_until`` and score those submitted from then on.

    Reports the mean absolute error in ``ln(1 + hours)`` for the model and for a baseline that
    always predicts the training median.
    """
    feature_cols = (
        "organization",
        "priority",
        "impact",
        "submit_date",
        "detailed_description",
    )
    actual_hours = elapsed_hours("submit_date", "closed_date").alias("actual_hours")
    incidents = current_incidents(help_desk, *feature_cols, "closed_date", actual_hours)
    train_df = filled(incidents, "actual_hours").where(
        F.col("closed_date") < to_epoch_seconds(train_until)
    )
    test_df = incidents.where(F.col("submit_date") >= to_epoch_seconds(train_until))

    version = ModelVersion(warehouse, NAME)
    predictions_df = predict_durations(
        version.save(fit_duration_model(train_df)), test_df
    )
    stored_df = warehouse.store(
        NAME,
        predictions_df.select(
            "incident_number", "submit_date", "actual_hours", "predicted_hours"
        ),
    ).read()

    log_actual = F.log1p("actual_hours")
    (train_median,) = train_df.agg(F.percentile_approx(log_actual, 0.5)).first()
    metrics_df = stored_df.where(
        F.col("submit_date") < to_epoch_seconds(eval_until)
    ).agg(
        F.count(log_actual).alias("judged"),
        F.avg(F.abs(log_actual - F.log1p("predicted_hours"))).alias("error"),
        F.avg(F.abs(log_actual - F.lit(train_median))).alias("baseline_error"),
    )
    version.report(**metrics_df.first().asDict())
    return stored_df.drop("submit_date")


def ticket_duration_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict hours to close for recent incidents, to give ticket submitters an estimate."""
    help_desk = read_input(spark, data_dir, "help_desk")
    return train_and_evaluate_durations(
        help_desk, Warehouse(spark, root), TRAIN_UNTIL, EVAL_UNTIL
    )
