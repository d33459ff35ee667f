"""Data quality audits for the sample feeds and catalogs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import is_positive
from pollhouse.functions.times import DAY, seconds_between, time_bucket
from pollhouse.operators.filters import filled, filter_by_tenant
from pollhouse.operators.joins import lookup_join, find_missing_entities
from pollhouse.operators.projection import union_by_name, union_labelled
from pollhouse.operators.running import with_preceding_aggregates
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_input


def find_conflicts(traffic: DataFrame) -> DataFrame:
    """Find and classify duplicate (interface, timestamp) keys.

    ``kind`` is ``copy`` if the rows are identical, ``two_nodes`` if they reference different nodes,
    and ``conflict`` otherwise. Full rows are compared only for the few duplicate keys.
    """
    keys = ["interface_id", "sample_ts"]
    duplicate_keys = (
        filled(traffic, *keys).groupBy(*keys).count().where(F.col("count") > 1)
    )
    duplicate_rows = lookup_join(
        traffic, duplicate_keys.select(*keys), keys, "left_semi"
    )
    variants = duplicate_rows.groupBy(*traffic.columns).count()
    kind = (
        F.when(F.col("variants") == 1, "copy")
        .when(F.col("node_count") > 1, "two_nodes")
        .otherwise("conflict")
    )
    return (
        variants.groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            F.count_distinct("node_id").alias("node_count"),
        )
        .withColumn("kind", kind)
    )


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate samples per interface and timestamp, which fan out the loaded rows."""
    return find_conflicts(read_input(spark, data_dir, "traffic_samples"))


def find_gaps(traffic: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find coverage gaps longer than ``gap_threshold`` between an interface's consecutive samples.

    A sample covers the ``weight`` seconds up to its timestamp. No such gap fits inside a time
    bucket of length ``gap_threshold``, so each bucket is first reduced to its first and last
    sample. Buckets are then sorted within daily partitions, so no task holds an interface's full
    history.
    """
    coverage = F.when(is_positive("weight"), F.col("weight")).otherwise(0.0)
    first_sample = F.min(F.struct("sample_ts", (-coverage).alias("minus_coverage")))
    buckets = (
        filled(traffic, "interface_id", "sample_ts")
        .groupBy("interface_id", time_bucket("sample_ts", gap_threshold).alias("slice"))
        .agg(first_sample.alias("first"), F.max("sample_ts").alias("last"))
    )
    day = time_bucket("last", DAY)
    last_seen_agg = {"last_seen": (F.max, "last")}
    gap_seconds = seconds_between("last_seen", "next_seen") + F.col(
        "first.minus_coverage"
    )
    return (
        with_preceding_aggregates(
            buckets, ["interface_id"], ["slice"], day, last_seen_agg
        )
        .withColumn("next_seen", F.col("first.sample_ts"))
        .select(
            "interface_id",
            "last_seen",
            "next_seen",
            gap_seconds.alias("uncovered_seconds"),
        )
        .where(F.col("uncovered_seconds") > gap_threshold.total_seconds())
    )


def polling_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report gaps in the traffic history that exceed the lookback and so were loaded as zeros."""
    return find_gaps(
        read_input(spark, data_dir, "traffic_samples"), settings.poll_lookback
    )


def _explode_findings(df: DataFrame, **conditions: Column) -> DataFrame:
    """Emit one row per input row and matching condition, with the condition name as ``finding``."""
    findings = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
    return df.withColumn("finding", F.explode(findings))


def _node_drift(inputs: Inputs, tenant: str) -> DataFrame:
    sources = {
        "of_tenant": filter_by_tenant(
            inputs["node_properties"], "customer_name", [tenant]
        ),
        "catalogued": inputs["node_catalog"],
        "sampled": inputs["response_samples"],
    }
    nodes = (
        union_labelled(
            "source", {name: df.select("node_id") for name, df in sources.items()}
        )
        .groupBy("node_id")
        .agg(*(F.max(F.col("source") == name).alias(name) for name in sources))
    )
    is_tenant_node, is_catalogued, is_sampled = map(F.col, sources)
    return _explode_findings(
        nodes,
        node_not_catalogued=is_tenant_node & ~is_catalogued,
        node_not_tenant=is_catalogued & ~is_tenant_node,
        node_never_sampled=is_catalogued & ~is_sampled,
    )


def _interface_drift(inputs: Inputs, tenant: str) -> DataFrame:
    catalog = inputs["interface_catalog"]
    traffic = inputs["traffic_samples"]
    sampled = filled(traffic, "node_id", "interface_id").select(
        "node_id", "interface_id"
    )
    catalog_entries = catalog.select(
        "interface_id", F.struct("node_id").alias("listing")
    )
    mismatches = _explode_findings(
        sampled.distinct().join(catalog_entries, "interface_id", "left"),
        interface_not_catalogued=F.isnull("listing"),
        interface_other_node=F.col("listing.node_id") != F.col("node_id"),
    )
    unused_entries = {
        "interface_orphan": find_missing_entities(
            catalog, inputs["node_catalog"], ["node_id"]
        ),
        "interface_never_sampled": find_missing_entities(
            catalog, traffic, ["interface_id"]
        ),
    }
    # Other tenants' interfaces are not expected to be in the catalog.
    is_relevant = (F.col("finding") == "interface_other_node") | (
        F.col("customer_name") == tenant
    )
    mismatches = mismatches.join(inputs["node_properties"], "node_id", "left").where(
        is_relevant
    )
    return union_by_name(mismatches, union_labelled("finding", unused_entries))


def find_drift(inputs: Inputs, tenant: str) -> DataFrame:
    """Return one row per node or interface discrepancy between the catalogs and monitoring data."""
    findings = union_by_name(
        _node_drift(inputs, tenant), _interface_drift(inputs, tenant)
    )
    return findings.select("finding", "node_id", "interface_id")


def catalog_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report catalog drift: stale entries cause false placeholders, missing ones hide outages."""
    return find_drift(ParquetInputs(spark, data_dir), settings.tenant)
