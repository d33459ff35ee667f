"""Audits that measure data lost or distorted by the load rules, to inform changes to them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import finite, is_positive, whole_part
from pollhouse.functions.times import HOUR, SECOND, epoch_to_month_start
from pollhouse.jobs.feeds import CPU, RESPONSE, TRAFFIC, Feed
from pollhouse.jobs.snapshots import filter_by_cpu_match
from pollhouse.operators.filters import filled, filter_by_tenant
from pollhouse.operators.joins import lookup_join, tenant_join
from pollhouse.operators.latest import latest_row_per_key, max_time_by_key
from pollhouse.operators.projection import union_by_name, union_labelled
from pollhouse.operators.schedule import RUN_TIME_COLUMN, assign_runs
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input
from pollhouse.views import current_incidents, is_down


def find_false_downs(inputs: Inputs, settings: Settings) -> DataFrame:
    """Count the runs in which each catalogued tenant node was up but had no matching CPU sample."""
    tenant_nodes = tenant_join(
        inputs["node_catalog"], inputs["node_properties"], settings.tenant
    )
    samples = inputs[RESPONSE.samples].select(
        "node_id", "sample_ts", (~is_down()).alias("up")
    )
    samples = lookup_join(samples, tenant_nodes, ["node_id"], "left_semi")
    run_samples = assign_runs(
        samples, "sample_ts", RESPONSE.period, settings.poll_lookback
    )
    responding = latest_row_per_key(
        run_samples, ["node_id", RUN_TIME_COLUMN], ["sample_ts", "up"]
    ).where("up")
    totals = responding.groupBy("node_id").agg(F.count("*").alias("responding_runs"))
    false_downs = (
        filter_by_cpu_match(responding, inputs[CPU.samples], settings, "left_anti")
        .groupBy("node_id")
        .agg(
            F.count("*").alias("false_down_runs"),
            F.min(RUN_TIME_COLUMN).alias("first_run"),
            F.max(RUN_TIME_COLUMN).alias("last_run"),
        )
    )
    return totals.join(false_downs, "node_id")


def false_down_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often healthy nodes are loaded as down, which disabling ``require_cpu`` avoids."""
    return find_false_downs(ParquetInputs(spark, data_dir), settings)


def measure_coverage(feed: Feed, inputs: Inputs, settings: Settings) -> DataFrame:
    """Count each tenant node's sample timestamps that are selected by zero, one and two runs."""
    samples = filled(inputs[feed.samples], "node_id", "sample_ts").select(
        "node_id", "sample_ts"
    )
    run_samples = assign_runs(samples, "sample_ts", feed.period, settings.poll_lookback)
    latest_per_run = max_time_by_key(
        run_samples, ["node_id", RUN_TIME_COLUMN], "sample_ts"
    )
    outcomes = enumerate(("never_picked", "picked_once", "picked_twice"))
    node_coverage = (
        union_by_name(samples, latest_per_run)
        .groupBy("node_id", "sample_ts")
        .agg(F.count(RUN_TIME_COLUMN).alias("picks"))
        .groupBy("node_id")
        .agg(
            F.count("*").alias("samples"),
            *(
                F.count_if(F.col("picks") == run_count).alias(name)
                for run_count, name in outcomes
            ),
        )
    )
    return tenant_join(node_coverage, inputs["node_properties"], settings.tenant)


def sample_load_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report samples the schedule skips, or loads twice because the lookback exceeds the period."""
    inputs = ParquetInputs(spark, data_dir)
    by_feed = {
        feed.name: measure_coverage(feed, inputs, settings) for feed in (CPU, RESPONSE)
    }
    return union_labelled("feed", by_feed)


def count_missed_tickets(
    help_desk: DataFrame, settings: Settings, period: timedelta = HOUR
) -> DataFrame:
    """Count incidents inside and outside the runs' lookback windows, per organization and month."""
    incidents = current_incidents(
        help_desk, "organization", "submit_date", "tiempo_afectacion_minutos"
    ).withColumn("month_start", epoch_to_month_start("submit_date"))
    tenant_incidents = filled(
        filter_by_tenant(incidents, "organization", settings.organizations),
        "month_start",
    )
    seconds_to_next_run = F.pmod(-F.col("submit_date"), F.lit(period // SECOND))
    is_missed = seconds_to_next_run > settings.ticket_lookback // SECOND
    return tenant_incidents.groupBy("organization", "month_start").agg(
        F.count("*").alias("incidents"),
        F.count_if(~is_missed).alias("loaded"),
        F.count_if(is_missed).alias("missed"),
        F.count_if(is_missed & is_positive("tiempo_afectacion_minutos")).alias(
            "missed_with_impact"
        ),
    )


def ticket_schedule_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many incidents an hourly ticket job misses with only a five-minute lookback."""
    return count_missed_tickets(read_input(spark, data_dir, "help_desk"), settings)


def compare_mappings(inputs: Inputs, tenant: str) -> DataFrame:
    """Measure how often and by how much ``legacy_mapping`` changes values, per tenant node."""

    def compare_columns(
        samples: DataFrame, correct: Column, legacy: Column
    ) -> DataFrame:
        return samples.groupBy("node_id").agg(
            F.count("*").alias("samples"),
            F.count_if(~correct.eqNullSafe(legacy)).alias("differing"),
            F.max(F.abs(correct - legacy)).alias("largest_difference"),
        )

    unicast_columns = finite("out_max_unicast_pkts"), finite("out_min_unicast_pkts")
    comparisons = {
        "max_load": compare_columns(
            inputs[CPU.samples], whole_part("max_load"), whole_part("min_load")
        ),
        "out_unicast": compare_columns(inputs[TRAFFIC.samples], *unicast_columns),
    }
    differences = union_labelled("mistake", comparisons)
    return tenant_join(differences, inputs["node_properties"], tenant).select(
        *differences.columns
    )


def legacy_mapping_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much downstream metrics change when migrating from the legacy column mapping."""
    return compare_mappings(ParquetInputs(spark, data_dir), settings.tenant)
