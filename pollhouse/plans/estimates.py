"""Approximate full-history statistics, computed with sketches in one pass and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import with_tenant
from pollhouse.operators.projection import union_labelled
from pollhouse.sources.inputs import ParquetInputs
from pollhouse.views import with_hour_start

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_MERGE_SALT_BUCKETS = 512


def response_percentiles(
    response_samples: DataFrame, node_properties: DataFrame
) -> DataFrame:
    """Estimate the response time :data:`PERCENTILES` per tenant and hour."""
    samples = filled(
        with_hour_start(response_samples).withColumn("ms", finite("avg_response_time")),
        "ms",
    )
    estimates = F.percentile_approx(
        "ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_tenant(samples, node_properties)
        .groupBy("customer_name", "hour_start")
        .agg(F.count("*").alias("samples"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail response times per tenant and hour, which a mean would hide."""
    inputs = ParquetInputs(spark, data_dir)
    return response_percentiles(inputs["response_samples"], inputs["node_properties"])


def find_heavy_hitters(
    feeds: Mapping[str, DataFrame], min_share: float = 0.002
) -> DataFrame:
    """Find the nodes that account for at least ``min_share`` of each feed's rows.

    The result includes every such node and none below half of ``min_share``. A frequent-items
    sketch with k counters has an error of at most 3.5 / k of the row count. The sketch is sized to
    keep that error below ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    sketch = F.expr(f"approx_top_k_accumulate(node_id, {math.ceil(16 / min_share)})")
    merged_sketch = F.expr("approx_top_k_combine(sketch)")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    # Salt the merge into two stages so that no task receives a sketch from every input split.
    salt = F.spark_partition_id() % _MERGE_SALT_BUCKETS
    return (
        filled(union_labelled("feed", feeds), "node_id")
        .select("feed", "node_id", salt.alias("lane"))
        .groupBy("feed", "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("feed_rows"))
        .groupBy("feed")
        .agg(merged_sketch.alias("sketch"), F.sum("feed_rows").alias("feed_rows"))
        .select("feed", F.inline(top_k).alias("node_id", "estimated_rows"), "feed_rows")
        .where(F.col("estimated_rows") >= F.col("feed_rows") * (0.75 * min_share))
    )


def approx_heavy_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nodes that send a large share of interface samples and cause skew in the load jobs."""
    inputs = ParquetInputs(spark, data_dir)
    return find_heavy_hitters(
        {"traffic": inputs["traffic_samples"], "errors": inputs["error_samples"]}
    )
