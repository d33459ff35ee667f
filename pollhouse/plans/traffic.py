"""Interface traffic reports: totals, peaks, billing percentiles and error rates.

Pollers deliver some samples twice, so identical rows are deduplicated before samples are summed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import (
    finite,
    finite_columns,
    finite_or_zero,
    is_positive,
    non_negative,
    positive_flag,
    safe_divide,
    weighted_mean,
)
from pollhouse.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    SECOND,
    epoch_micros,
    local_date,
    timestamp_ntz_lit,
)
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join, with_tenant
from pollhouse.operators.latest import top_n_per_group
from pollhouse.operators.projection import union_by_name
from pollhouse.operators.quantiles import weighted_quantile
from pollhouse.session import shuffle_partitions
from pollhouse.sources.inputs import ParquetInputs, read_input
from pollhouse.views import with_hour_start, peak_bps

_INTERFACE_KEYS = ["node_id", "interface_id"]
# Small enough to keep the aggregated rows narrow; equals one hour on a five-minute grid.
_SLOTS_PER_SLICE = 12


def last_known_traffic(traffic: DataFrame) -> DataFrame:
    """Return all samples at each interface's latest timestamp, with their count in ``tied_rows``."""
    measures = finite_columns(
        "in_avg_bps", "out_avg_bps", "in_total_bytes", "out_total_bytes"
    )
    samples = traffic.select(*_INTERFACE_KEYS, "sample_ts", *measures)
    keys = [*_INTERFACE_KEYS, "sample_ts"]
    sample_counts = (
        filled(samples, *keys).groupBy(*keys).agg(F.count("*").alias("tied_rows"))
    )
    latest = sample_counts.groupBy(*_INTERFACE_KEYS).agg(
        F.max("sample_ts").alias("sample_ts"),
        F.max_by("tied_rows", "sample_ts").alias("tied_rows"),
    )
    return lookup_join(samples, latest, keys)


def latest_traffic_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interface's latest samples, however old, to find any that stopped reporting."""
    return last_known_traffic(read_input(spark, data_dir, "traffic_samples"))


def roll_up_traffic(traffic: DataFrame, node_properties: DataFrame) -> DataFrame:
    """Roll up samples, distinct interfaces and bytes per local day by node, tenant and overall."""
    per_interface = (
        filled(traffic, *_INTERFACE_KEYS, "sample_ts")
        .distinct()
        .groupBy(local_date("sample_ts").alias("local_date"), *_INTERFACE_KEYS)
        .agg(
            F.count("*").alias("samples"),
            F.sum(finite_or_zero("in_total_bytes")).alias("in_bytes"),
            F.sum(finite_or_zero("out_total_bytes")).alias("out_bytes"),
        )
    )
    keys = ["local_date", "customer_name", "node_id"]
    level = (
        F.when(F.grouping("customer_name") == 1, "all")
        .when(F.grouping("node_id") == 1, "tenant")
        .otherwise("node")
    )
    totals = {
        "samples": F.sum("samples"),
        "interfaces": F.count_distinct("interface_id"),
        "in_bytes": F.sum("in_bytes"),
        "out_bytes": F.sum("out_bytes"),
    }
    return (
        per_interface.join(node_properties, "node_id", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"), *(total.alias(name) for name, total in totals.items())
        )
        .select("local_date", "level", "customer_name", "node_id", *totals)
    )


def tenant_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic volume per local day for each node, each tenant and the whole network."""
    inputs = ParquetInputs(spark, data_dir)
    return roll_up_traffic(inputs["traffic_samples"], inputs["node_properties"])


def resample_traffic(
    traffic: DataFrame, slot: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count reporting ``interfaces`` and sum their mean rates per node and time slot.

    A sample covers the ``weight`` seconds (rounded down) before its timestamp; samples with a
    weight under a second or over a day are dropped. It is weighted in each slot by the length
    of the overlap. Slots that overlap none of a node's samples produce no row.

    Time is bucketed into slices of a few slots. Samples and totals are shuffled once per slice,
    and slots stay pivoted as columns until aggregation is complete. No task needs more than one
    slice of an interface, and a node's interfaces are partially aggregated before the shuffle.
    """
    rates = {"in_bps": "in_avg_bps", "out_bps": "out_avg_bps"}
    slot_micros = slot // MICROSECOND
    start = F.col("start")
    end = F.col("end")
    intervals = (
        filled(traffic, *_INTERFACE_KEYS, "sample_ts")
        .where(F.col("weight").between(1, DAY / SECOND))
        .distinct()
        .withColumn("end", epoch_micros("sample_ts"))
        .withColumn("start", end - F.floor("weight") * (SECOND // MICROSECOND))
    )
    slice_micros = F.lit(_SLOTS_PER_SLICE * slot_micros)
    slices = F.explode(
        F.sequence(start - F.pmod(start, slice_micros), end - 1, slice_micros)
    )
    overlaps, measures, slots = {}, {}, []
    for i in range(_SLOTS_PER_SLICE):
        lower, overlap_col = F.col("slice") + i * slot_micros, f"share_{i}"
        overlaps[overlap_col] = (
            F.least(end, lower + slot_micros) - F.greatest(start, lower)
        ) / slot_micros
        measures[f"interfaces_{i}"] = F.max(positive_flag(overlap_col))
        measures |= {f"{name}_{i}": weighted_mean(name, overlap_col) for name in rates}
        totals = (F.col(f"{name}_{i}").alias(name) for name in ("interfaces", *rates))
        slots.append(F.struct(lower.alias("opens"), *totals))
    slot_start = timestamp_ntz_lit(EPOCH) + F.lit(MICROSECOND) * F.col("opens")
    return (
        intervals.withColumns(
            {name: non_negative(source) for name, source in rates.items()}
        )
        .select(*_INTERFACE_KEYS, start, end, *rates, slices.alias("slice"))
        # These rows are much smaller than their aggregates, so AQE must not coalesce partitions.
        .repartition(
            shuffle_partitions(traffic.sparkSession), *_INTERFACE_KEYS, "slice"
        )
        .withColumns(overlaps)
        .groupBy(*_INTERFACE_KEYS, "slice")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy("node_id", "slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select("node_id", F.inline(F.array(*slots)))
        .where(F.col("interfaces") > 0)
        .select("node_id", slot_start.alias("slot_start"), "interfaces", *rates)
    )


def node_traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample node traffic to a five-minute grid, aligning interfaces polled at different times."""
    return resample_traffic(read_input(spark, data_dir, "traffic_samples"))


def billing_percentiles(traffic: DataFrame) -> DataFrame:
    """Compute the time-weighted 95th percentile of reported rates per interface and direction."""
    samples = (
        filled(traffic, "interface_id", "sample_ts")
        .where(is_positive("weight"))
        .distinct()
    )
    rates = F.array(finite("in_avg_bps"), finite("out_avg_bps"))
    unpivoted = samples.select(
        "interface_id", "weight", F.posexplode(rates).alias("side", "bps")
    )
    percentiles = weighted_quantile(
        unpivoted, ["interface_id", "side"], "bps", "weight", 0.95
    )

    def select_p95(direction: int) -> Column:
        return F.max(F.when(F.col("side") == direction, F.col("lower")))

    return (
        percentiles.groupBy("interface_id")
        .agg(
            F.max("rows").alias("samples"),
            select_p95(0).alias("in_p95_bps"),
            select_p95(1).alias("out_p95_bps"),
        )
        .withColumn("billable_bps", F.greatest("in_p95_bps", "out_p95_bps"))
    )


def interface_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each interface's 95th-percentile rate, computed exactly because billing uses it."""
    return billing_percentiles(read_input(spark, data_dir, "traffic_samples"))


def busiest_interfaces(
    traffic: DataFrame, node_properties: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` interfaces per tenant and hour by peak rate in either direction."""
    samples = filled(
        with_hour_start(traffic, *_INTERFACE_KEYS).withColumn("peak_bps", peak_bps()),
        "peak_bps",
    )
    peaks = samples.groupBy(*_INTERFACE_KEYS, "hour_start").agg(
        F.max("peak_bps").alias("peak_bps")
    )
    keys = ["customer_name", "hour_start"]
    order_by = [F.desc("peak_bps"), "interface_id", "node_id"]
    ranked = top_n_per_group(with_tenant(peaks, node_properties), keys, order_by, top_n)
    return ranked.select(*keys, "position", *_INTERFACE_KEYS, "peak_bps")


def top_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's ten busiest interfaces per hour to identify upgrade candidates."""
    inputs = ParquetInputs(spark, data_dir)
    return busiest_interfaces(inputs["traffic_samples"], inputs["node_properties"])


def hourly_error_rates(traffic: DataFrame, error_samples: DataFrame) -> DataFrame:
    """Sum packets, errors and discards per interface and hour; null where a feed has no samples."""

    def sum_directions(samples: DataFrame, **counters: str) -> DataFrame:
        totals = (
            (finite_or_zero(f"in_{counter}") + finite_or_zero(f"out_{counter}")).alias(
                name
            )
            for name, counter in counters.items()
        )
        bucketed = with_hour_start(samples.distinct(), "interface_id")
        return bucketed.select("interface_id", "hour_start", *totals)

    counts = union_by_name(
        sum_directions(traffic, packets="total_pkts"),
        sum_directions(error_samples, errors="errors", discards="discards"),
    )
    error_cols = ("errors", "discards")
    return (
        counts.groupBy("interface_id", "hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("packets", *error_cols)))
        .withColumns(
            {
                f"{n}_per_million": safe_divide(F.col(n) * 1e6, "packets")
                for n in error_cols
            }
        )
    )


def interface_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and discards per million packets, so busy and idle links are comparable."""
    inputs = ParquetInputs(spark, data_dir)
    return hourly_error_rates(inputs["traffic_samples"], inputs["error_samples"])
