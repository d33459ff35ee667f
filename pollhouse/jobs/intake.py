"""Ingestion of the raw sample feeds: validate them and union them into a single table."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite
from pollhouse.functions.times import run_date_text
from pollhouse.jobs.feeds import FEEDS, Feed
from pollhouse.operators.projection import (
    with_pushdown_barrier,
    conform_schema,
    union_by_name,
    union_labelled,
)
from pollhouse.schemas import (
    DOUBLE,
    INPUT_SCHEMAS,
    LONG,
    TEXT,
    TIME,
    columns_of_type,
    build_schema,
)
from pollhouse.session import run_concurrently
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.layout import partition_by_name_and_day
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse

VALID = "ok"

# Metrics expressed as percentages.
PERCENTAGE_COLUMNS = frozenset(
    (
        "min_load",
        "max_load",
        "avg_load",
        "percent_memory_used",
        "percent_loss",
        "availability",
    )
)

UNIFIED_SAMPLES_SCHEMA = build_schema(
    (TEXT, "feed sample_date"),
    (LONG, "node_id interface_id"),
    (TIME, "sample_ts"),
    (DOUBLE, "avg_load availability avg_response_time"),
    (DOUBLE, "in_avg_bps out_avg_bps in_errors out_errors weight"),
)


def verdict(feed: Feed) -> Column:
    """Return the first validation rule a sample fails, or ``ok``. Null metrics pass all rules."""
    metric_names = columns_of_type(INPUT_SCHEMAS[feed.samples], DOUBLE)
    metrics = {name: F.col(name) for name in metric_names}
    min_max_pairs = [
        (name, name.replace("min_", "max_")) for name in metric_names if "min_" in name
    ]

    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(or_, conditions, F.lit(False))

    # least and greatest both skip nulls, and Spark orders NaN above infinity.
    min_value = F.least(*metric_names)
    max_value = F.greatest(*metric_names)
    return (
        F.when(any_of(map(F.isnull, feed.entity)), "no_key")
        .when(F.isnull("sample_ts"), "no_time")
        .when((max_value >= math.inf) | (min_value == -math.inf), "not_finite")
        .when(min_value < 0, "negative")
        .when(
            any_of(
                metrics[name] > 100
                for name in metric_names
                if name in PERCENTAGE_COLUMNS
            ),
            "over_100",
        )
        .when(
            any_of(metrics[low] > metrics[high] for low, high in min_max_pairs),
            "min_above_max",
        )
        .otherwise(VALID)
    )


def validate_feed(feed: Feed, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Split a feed into the tables ``<samples>_valid`` and ``<samples>_quarantine``.

    Quarantined rows keep their original values and gain a ``verdict`` column. Returns the node ID
    and verdict of every stored row.
    """
    validated_df = with_pushdown_barrier(inputs[feed.samples], "verdict", verdict(feed))
    is_valid = F.col("verdict") == VALID
    valid_table, quarantine_table = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.store,
                f"{feed.samples}_valid",
                validated_df.where(is_valid).drop("verdict"),
            ),
            partial(
                warehouse.store,
                f"{feed.samples}_quarantine",
                validated_df.where(~is_valid),
            ),
        ],
    )
    return union_by_name(
        valid_table.read().select("node_id", F.lit(VALID).alias("verdict")),
        quarantine_table.read().select("node_id", "verdict"),
    )


def validate_feeds(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Validate all feeds, and count rows and distinct nodes per feed and verdict."""
    tasks = [partial(validate_feed, feed, inputs, warehouse) for feed in FEEDS.values()]
    return (
        union_labelled(
            "feed", dict(zip(FEEDS, run_concurrently(warehouse.spark, tasks)))
        )
        .groupBy("feed", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("node_id").alias("node_count"),
        )
    )


def unify_feeds(
    inputs: Inputs, warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS.values()
) -> VersionedTable:
    """Store the feeds' main measures in one table, in parts labelled like ``cpu.20240312``.

    The feeds and days that occur in the inputs are replaced, and all others are kept.
    """
    samples_df = union_labelled(
        "feed", {feed.name: inputs[feed.samples] for feed in feeds}
    )
    dated_df = samples_df.withColumn("sample_date", run_date_text("sample_ts"))
    finite_metrics = {
        name: finite(name) for name in columns_of_type(UNIFIED_SAMPLES_SCHEMA, DOUBLE)
    }
    table = warehouse.table("samples", UNIFIED_SAMPLES_SCHEMA)
    table.write(
        conform_schema(dated_df, UNIFIED_SAMPLES_SCHEMA).withColumns(finite_metrics),
        partition_by_name_and_day("feed", "sample_ts"),
    )
    return table


def sample_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid samples with a failure reason, and return counts per feed and verdict."""
    return validate_feeds(ParquetInputs(spark, data_dir), Warehouse(spark, root))


def unified_sample_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store all four feeds in one table, so that a single query returns all of a node's samples."""
    return unify_feeds(ParquetInputs(spark, data_dir), Warehouse(spark, root)).read()
