"""Small pre-aggregated tables of the sample feeds, so readers can avoid scanning raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import non_negative, weighted_mean
from pollhouse.functions.times import DAY, floor_time
from pollhouse.jobs.maintenance import refresh_derived_table
from pollhouse.operators.joins import with_tenant
from pollhouse.operators.projection import union_labelled
from pollhouse.schemas import DOUBLE, LONG, TIME, build_schema
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import with_hour_start

CPU_HOURLY_SCHEMA = build_schema(
    (LONG, "node_id"),
    (TIME, "hour_start"),
    (LONG, "samples"),
    (DOUBLE, "min_load max_load avg_load"),
)

# A sketch of 2**15 registers takes at most 32 KiB and has a standard error of 0.6 %.
SKETCH_BITS = 15


def cpu_hourly(cpu_samples_df: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and time-weighted mean load per node and hour."""
    return (
        with_hour_start(cpu_samples_df, "node_id")
        .groupBy("node_id", "hour_start")
        .agg(
            F.count("*").alias("samples"),
            F.min(non_negative("min_load")).alias("min_load"),
            F.max(non_negative("max_load")).alias("max_load"),
            weighted_mean(non_negative("avg_load"), "weight").alias("avg_load"),
        )
    )


def open_cpu_hourly_table(warehouse: Warehouse) -> VersionedTable:
    """Open the table that stores the output of :func:`cpu_hourly`."""
    return warehouse.table("cpu_hourly", CPU_HOURLY_SCHEMA)


def refresh_cpu_hourly(cpu_samples_df: DataFrame, warehouse: Warehouse) -> bool:
    """Recompute the hourly CPU table; on failure, keep the previous version and return False."""
    return refresh_derived_table(
        open_cpu_hourly_table(warehouse), lambda: cpu_hourly(cpu_samples_df)
    )


def build_interface_sketches(inputs: Inputs, warehouse: Warehouse) -> VersionedTable:
    """Store one HyperLogLog sketch of the reporting interfaces per tenant and hour."""
    traffic_df = with_hour_start(inputs["traffic_samples"], "interface_id")
    sketches_df = (
        with_tenant(traffic_df, inputs["node_properties"])
        .groupBy("customer_name", F.col("hour_start").alias("period_start"))
        .agg(
            F.count("*").alias("samples"),
            F.hll_sketch_agg("interface_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return warehouse.store("interface_sketches", sketches_df)


def estimate_distinct_interfaces(hourly_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct interfaces per hour and, by merging the hourly sketches, per UTC day."""
    day_start = floor_time("period_start", DAY).alias("period_start")
    daily_sketches_df = hourly_sketches_df.groupBy("customer_name", day_start).agg(
        F.sum("samples").alias("samples"), F.hll_union_agg("sketch").alias("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("interfaces")
    combined_df = union_labelled(
        "grain", {"hour": hourly_sketches_df, "day": daily_sketches_df}
    )
    return combined_df.select(
        "customer_name", "grain", "period_start", "samples", estimate
    )


def approx_reporting_interfaces(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate each tenant's number of reporting interfaces, per hour and per day."""
    sketch_table = build_interface_sketches(
        ParquetInputs(spark, data_dir), Warehouse(spark, root)
    )
    return estimate_distinct_interfaces(sketch_table.read())
