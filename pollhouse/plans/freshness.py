"""Feed freshness at the run time, and diagnostics for entities that are not reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.times import timestamp_ntz_lit
from pollhouse.jobs.feeds import FEEDS, Feed
from pollhouse.jobs.snapshots import get_expected_entities, get_reporting_entities
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join, find_missing_entities
from pollhouse.operators.projection import union_labelled
from pollhouse.operators.schedule import Schedule
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs


def _last_seen_times(
    samples: DataFrame, keys: tuple[str, ...], settings: Settings
) -> DataFrame:
    """Return each entity's latest timestamp by run time (``last_seen``) and overall (``newest``)."""
    ts = F.col("sample_ts")
    return (
        filled(samples, *keys, "sample_ts")
        .groupBy(*keys)
        .agg(
            F.max(F.when(ts <= timestamp_ntz_lit(settings.run_time), ts)).alias(
                "last_seen"
            ),
            F.max(ts).alias("newest"),
        )
    )


def measure_freshness(feed: Feed, inputs: Inputs, settings: Settings) -> DataFrame:
    """Count each tenant's sampled, reporting and clock-skewed entities.

    An entity is ``reporting`` if it has a sample within the lookback, and ``clock_ahead`` if it has
    one timestamped more than one lookback after the run time.
    """
    now = settings.run_time
    lookback = settings.poll_lookback
    entities = _last_seen_times(inputs[feed.samples], feed.entity, settings)
    return (
        lookup_join(entities, inputs["node_properties"], ["node_id"], "left")
        .groupBy("customer_name")
        .agg(
            F.count("*").alias("entities"),
            F.count_if(F.col("last_seen") > timestamp_ntz_lit(now - lookback)).alias(
                "reporting"
            ),
            F.count_if(F.col("newest") > timestamp_ntz_lit(now + lookback)).alias(
                "clock_ahead"
            ),
            F.max("last_seen").alias("last_seen"),
        )
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report freshness per feed and tenant, since the load jobs mask a stalled feed with zeros."""
    inputs = ParquetInputs(spark, data_dir)
    feed_stats = {
        name: measure_freshness(feed, inputs, settings) for name, feed in FEEDS.items()
    }
    return union_labelled("feed", feed_stats)


def diagnose_placeholders(feed: Feed, inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the entities a run loads as placeholders, each with the first matching ``reason``.

    Reasons are checked in order: ``other_tenant``, ``never_sampled``, ``only_later_samples`` and
    ``stale``. Any remaining entity has a recent sample, but either has no CPU sample close to it
    (``no_cpu_sample``) or is an interface sampled only under a node that does not belong to the
    tenant (``filed_elsewhere``).
    """
    key = feed.entity[-1:]
    reporting = get_reporting_entities(
        feed, inputs, Schedule.once(settings.run_time), settings
    )
    missing = find_missing_entities(get_expected_entities(feed, inputs), reporting, key)
    missing = lookup_join(missing, inputs["node_properties"], ["node_id"], "left")
    missing = lookup_join(
        missing, _last_seen_times(inputs[feed.samples], key, settings), key, "left"
    )
    reason = (
        F.when(~F.col("customer_name").eqNullSafe(settings.tenant), "other_tenant")
        .when(F.isnull("newest"), "never_sampled")
        .when(F.isnull("last_seen"), "only_later_samples")
        .when(
            F.col("last_seen")
            <= timestamp_ntz_lit(settings.run_time - settings.poll_lookback),
            "stale",
        )
        .otherwise("no_cpu_sample" if feed.with_cpu else "filed_elsewhere")
    )
    return missing.select(*feed.entity, reason.alias("reason"), "last_seen")


def silent_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the reason for each placeholder in a run, to tell real outages from data errors."""
    inputs = ParquetInputs(spark, data_dir)
    by_feed = {
        name: diagnose_placeholders(feed, inputs, settings)
        for name, feed in FEEDS.items()
    }
    diagnostics = union_labelled("feed", by_feed)
    return diagnostics.select("feed", "node_id", "interface_id", "reason", "last_seen")
