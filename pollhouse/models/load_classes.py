"""Cluster interfaces into load classes using k-means on log-scaled rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import non_negative, safe_mean
from pollhouse.models.registry import SEED
from pollhouse.operators.filters import filled
from pollhouse.session import run_concurrently
from pollhouse.sources.inputs import read_input
from pollhouse.sources.scratch import checkpoint_and_count
from pollhouse.sources.warehouse import Warehouse

CENTROID_TABLE = "load_class_centres"
_LEVEL_COLUMNS = ["in_level", "out_level"]
_NUM_RESTARTS = 3


def compute_load_levels(traffic: DataFrame) -> DataFrame:
    """Compute each interface's inbound and outbound ``ln(1 + mean rate)``."""
    rates = traffic.select(
        "interface_id",
        non_negative("in_avg_bps").alias("inbound"),
        non_negative("out_avg_bps").alias("outbound"),
    )
    return (
        filled(rates, *rates.columns)
        .groupBy("interface_id")
        .agg(F.log1p(safe_mean("inbound")), F.log1p(safe_mean("outbound")))
        .toDF("interface_id", *_LEVEL_COLUMNS)
    )


def _fit_best_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the best of several fits, as k-means can yield a local optimum or an empty cluster."""
    estimators = [
        KMeans(
            k=num_clusters,
            seed=SEED + restart,
            initSteps=num_clusters,
            maxIter=300,
            tol=1e-3,
        )
        for restart in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        features.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )


def classify_loads(
    traffic: DataFrame, warehouse: Warehouse, num_clusters: int = 5
) -> DataFrame:
    """Return each interface's load levels and ``cluster_id``, numbered from 0 by ascending load.

    Cluster centroids and sizes are written to ``load_class_centres``.
    """
    levels, num_interfaces = checkpoint_and_count(compute_load_levels(traffic))
    classified = levels.withColumn("cluster_id", F.lit(0))
    if num_interfaces:
        features = VectorAssembler(
            inputCols=_LEVEL_COLUMNS, outputCol="features"
        ).transform(levels)
        model = _fit_best_kmeans(features, num_clusters)
        loads = [centroid.sum() for centroid in model.clusterCenters()]
        clusters_by_load = F.lit(sorted(range(len(loads)), key=loads.__getitem__))
        rank = (F.array_position(clusters_by_load, F.col("prediction")) - 1).cast("int")
        classified = model.transform(features).select(
            *levels.columns, rank.alias("cluster_id")
        )
    centroids = classified.groupBy("cluster_id").agg(
        *(F.avg(name).alias(name) for name in _LEVEL_COLUMNS),
        F.count("*").alias("interfaces"),
    )
    warehouse.store(CENTROID_TABLE, centroids)
    return classified


def interface_load_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster interfaces into five load classes for per-class capacity and threshold planning."""
    return classify_loads(
        read_input(spark, data_dir, "traffic_samples"), Warehouse(spark, root)
    )
