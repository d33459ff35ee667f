"""Predict a new ticket's fault type from its description using bag-of-words naive Bayes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.text import words
from pollhouse.functions.ticket_codes import FAULT_TYPES, fault_type_code
from pollhouse.functions.times import to_epoch_seconds
from pollhouse.models.registry import PRIOR_WEIGHT, ModelVersion
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import literal_rows, union_by_name
from pollhouse.schemas import DOUBLE, INT, build_schema
from pollhouse.sources.inputs import read_input
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import current_incidents

NAME = "fault_types"
TRAIN_UNTIL = datetime(2024, 1, 1)
_WORD_BUCKETS = 1 << 15


def _build_features(incidents: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        incidents.withColumn("words", words("detailed_description"))
    )


def fit_fault_classifier(labelled_df: DataFrame) -> NaiveBayesModel:
    """Train in a single pass on incidents labelled with ``actual_type``."""
    # Spark indexes only the classes seen in training, so add a prior row for every fault type.
    priors_df = literal_rows(
        labelled_df.sparkSession,
        [(code, PRIOR_WEIGHT) for code in FAULT_TYPES.values()],
        build_schema((INT, "actual_type"), (DOUBLE, "weight")),
    )
    train_df = union_by_name(labelled_df.withColumn("weight", F.lit(1.0)), priors_df)
    estimator = NaiveBayes(weightCol="weight", smoothing=0.01)
    return estimator.fit(
        _build_features(train_df).withColumn("label", F.col("actual_type") - 1)
    )


def predict_fault_types(model: NaiveBayesModel, incidents: DataFrame) -> DataFrame:
    """Add the likeliest fault type for each ``detailed_description`` as ``predicted_type``."""
    predicted_type = (F.col("prediction").cast("int") + 1).alias("predicted_type")
    return model.transform(_build_features(incidents)).select(
        *incidents.columns, predicted_type
    )


def classify_faults(
    help_desk: DataFrame, warehouse: Warehouse, train_until: datetime
) -> DataFrame:
    """Train on incidents submitted before ``train_until``; predict and evaluate on later ones."""
    label = fault_type_code("resolution_category_tier_2", other=None).alias(
        "actual_type"
    )
    incidents = current_incidents(
        help_desk, "submit_date", "detailed_description", label
    )
    is_train = F.col("submit_date") < to_epoch_seconds(train_until)

    version = ModelVersion(warehouse, NAME)
    model = version.save(
        fit_fault_classifier(filled(incidents.where(is_train), "actual_type"))
    )
    predictions_df = predict_fault_types(model, incidents.where(~is_train))
    stored_df = warehouse.store(
        NAME, predictions_df.select("incident_number", "actual_type", "predicted_type")
    ).read()
    is_correct = (F.col("actual_type") == F.col("predicted_type")).cast("double")
    n_evaluated, accuracy = stored_df.agg(
        F.count(is_correct), F.avg(is_correct)
    ).first()
    version.report(judged=n_evaluated, accuracy=accuracy)
    return stored_df


def ticket_fault_classifier(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict fault types for recent incidents so they can be routed before manual triage."""
    help_desk = read_input(spark, data_dir, "help_desk")
    return classify_faults(help_desk, Warehouse(spark, root), TRAIN_UNTIL)
