"""Poll run snapshots: each entity's latest sample in the lookback, or a placeholder if it has none.

The builders take a whole schedule, so a single run, a backfill and the continuous load share one
query plan. Samples are assigned to runs by timestamp rather than by looping over the runs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pollhouse.functions.numbers import finite, truncate_to_int
from pollhouse.functions.times import shift_fixed_offset
from pollhouse.jobs.feeds import CPU, NODE_KEY, RESPONSE, TRAFFIC, Feed
from pollhouse.operators.bands import slice_min_max_times, time_band_join
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import PLACEHOLDER, catalog_join, gap_fill, tenant_join
from pollhouse.operators.latest import join_on_max_time, max_time_by_key
from pollhouse.operators.profiling import distinct_rows
from pollhouse.operators.projection import project_rename, union_labelled
from pollhouse.operators.schedule import (
    RUN_TIME_COLUMN,
    ScheduleLike,
    Schedule,
    CompositeSchedule,
)
from pollhouse.schemas import DOUBLE, LOAD_TIME_COLUMN, LONG, columns_of_type
from pollhouse.session import shuffle_partitions
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs, samples_between

# Maps history columns to their source columns where the names differ.
SOURCE_COLUMNS = {
    "nodo_id": "node_id",
    "fecha_origen": "sample_ts",
    "fecha_origen_cpu": "cpu_ts",
    "porcent_loss": "percent_loss",
    "avg_load_cpu": "avg_load",
    "porcent_memory_used": "percent_memory_used",
    "crca_lign_errors": "crc_align_errors",
    LOAD_TIME_COLUMN: RUN_TIME_COLUMN,
}


def get_samples_in_lookback(
    feed: Feed, inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> DataFrame:
    """Return a feed's samples, each repeated for every run whose lookback window contains it."""
    samples_df = samples_between(
        inputs, feed.samples, schedule.first - settings.poll_lookback, schedule.last
    )
    return schedule.assign(samples_df, "sample_ts", settings.poll_lookback)


def get_candidate_cpu_samples(
    inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> DataFrame:
    """Return the CPU samples that could fall within the time band of a sample in these runs.

    Spark does not propagate time predicates across a range join, so the scan is filtered here.
    """
    lower_bound = schedule.first - settings.poll_lookback - settings.band
    return samples_between(
        inputs, CPU.samples, lower_bound, schedule.last + settings.band
    )


def filter_by_cpu_match(
    df: DataFrame, cpu_samples_df: DataFrame, settings: Settings, how: str = "left_semi"
) -> DataFrame:
    """Keep rows with (``left_semi``) or without (``left_anti``) a CPU sample in their time band."""
    band = settings.band
    cpu_df = cpu_samples_df.withColumnRenamed("sample_ts", "cpu_ts")
    cpu_times_df = slice_min_max_times(cpu_df, NODE_KEY, "cpu_ts", 2 * band)
    return time_band_join(
        df, cpu_times_df, NODE_KEY, ("sample_ts", "cpu_ts"), band, band, how
    )


def _get_latest_samples(
    feed: Feed, inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the latest samples and the latest timestamp per run and entity of the tenant."""
    keys = schedule.per_run(*feed.entity)
    samples_df = get_samples_in_lookback(feed, inputs, schedule, settings)
    # The filter makes both consumers depend on the timestamp, so Spark reuses one aggregation.
    max_times_df = filled(max_time_by_key(samples_df, keys, "sample_ts"), "sample_ts")
    max_times_df = tenant_join(max_times_df, inputs["node_properties"], settings.tenant)
    return join_on_max_time(samples_df, max_times_df, keys, "sample_ts"), max_times_df


def _join_cpu_samples(
    responses_df: DataFrame, cpu_samples_df: DataFrame, settings: Settings
) -> DataFrame:
    how = "inner" if settings.require_cpu else "left"
    band = settings.band
    cpu_df = cpu_samples_df.withColumnRenamed("sample_ts", "cpu_ts")
    return time_band_join(
        responses_df, cpu_df, NODE_KEY, ("sample_ts", "cpu_ts"), band, band, how
    )


def extract_latest_samples(
    feed: Feed, inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> DataFrame:
    """Return the latest samples in each run's lookback window for each of the tenant's entities.

    Ties and duplicate rows are all kept, since there is no way to tell which is correct. The join
    for a skewed node with very many CPU samples is spread over several tasks.
    """
    latest_df, _ = _get_latest_samples(feed, inputs, schedule, settings)
    if not feed.with_cpu:
        return latest_df
    return _join_cpu_samples(
        latest_df,
        get_candidate_cpu_samples(inputs, schedule, settings).drop("weight"),
        settings,
    )


def count_extract_rows(
    feed: Feed, inputs: Inputs, schedule: Schedule, settings: Settings
) -> DataFrame:
    """Return the ``row_count`` of :func:`extract_latest_samples`.

    Multiplies per-timestamp counts instead of materializing the row-level CPU join.
    """
    latest_df, _ = _get_latest_samples(feed, inputs, schedule, settings)
    if not feed.with_cpu:
        return latest_df.agg(F.count("*").alias("row_count"))
    response_counts_df, cpu_counts_df = (
        samples_df.groupBy(*NODE_KEY, "sample_ts").agg(F.count("*").alias(count_col))
        for count_col, samples_df in (
            ("own", latest_df),
            ("near", get_candidate_cpu_samples(inputs, schedule, settings)),
        )
    )
    pair_count = F.coalesce(
        F.sum(F.col("own") * F.coalesce("near", F.lit(1))), F.lit(0)
    )
    return _join_cpu_samples(response_counts_df, cpu_counts_df, settings).agg(
        pair_count.alias("row_count")
    )


def get_reporting_entities(
    feed: Feed, inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> DataFrame:
    """Return one row per run and entity present in :func:`extract_latest_samples`."""
    _, max_times_df = _get_latest_samples(feed, inputs, schedule, settings)
    if feed.with_cpu and settings.require_cpu:
        return filter_by_cpu_match(
            max_times_df,
            get_candidate_cpu_samples(inputs, schedule, settings),
            settings,
        )
    return max_times_df


def get_expected_entities(feed: Feed, inputs: Inputs) -> DataFrame:
    """Return the catalog entities that every run must include, regardless of tenant."""
    if feed.entity == NODE_KEY:
        return inputs["node_catalog"].select(*NODE_KEY)
    return catalog_join(inputs["interface_catalog"], inputs["node_catalog"])


def build_snapshot(
    feed: Feed, inputs: Inputs, schedule: ScheduleLike, settings: Settings
) -> DataFrame:
    """Build the history rows for the scheduled runs, with a ``placeholder`` flag column.

    Dashboards interpret a missing row as "no change", so a catalog entity that did not report gets
    a placeholder row with the run time and default measure values.
    """
    observed_df = extract_latest_samples(feed, inputs, schedule, settings)
    reporting_df = get_reporting_entities(feed, inputs, schedule, settings)
    measure_cols = columns_of_type(observed_df.schema, DOUBLE)
    time_cols = ["sample_ts", "cpu_ts"] if feed.with_cpu else ["sample_ts"]
    defaults = (
        dict.fromkeys(time_cols, F.col(RUN_TIME_COLUMN))
        | dict.fromkeys(measure_cols, 0.0)
        | feed.silent_values
    )
    expected_df = schedule.repeat(get_expected_entities(feed, inputs))
    join_keys = schedule.per_run(feed.entity[-1])
    if isinstance(schedule, CompositeSchedule):
        # The keys compress so well that Spark would run the join in a few large tasks. Repartition
        # to the total number of partitions the schedules could have used if run separately.
        num_partitions = len(schedule.schedules) * shuffle_partitions(
            reporting_df.sparkSession
        )
        reporting_df = reporting_df.repartition(num_partitions, *join_keys)
    filled_df = gap_fill(observed_df, expected_df, join_keys, defaults, reporting_df)
    column_mapping = SOURCE_COLUMNS | (
        feed.legacy_sources if settings.legacy_mapping else {}
    )

    def build_column(field: StructField) -> Column:
        source_col = column_mapping.get(field.name, field.name)
        if source_col in measure_cols:
            return (
                truncate_to_int(source_col)
                if field.dataType == LONG
                else finite(source_col)
            )
        return (
            shift_fixed_offset(source_col, feed.clock_offset)
            if source_col in time_cols
            else F.col(source_col)
        )

    columns = {field.name: build_column(field) for field in feed.schema}
    return project_rename(filled_df, {**columns, PLACEHOLDER: PLACEHOLDER})


def build_availability_snapshot(
    inputs: Inputs, schedule: Schedule, settings: Settings
) -> DataFrame:
    """Build the response snapshot's run, node and availability columns without the CPU fan-out."""
    responses_df = extract_latest_samples(
        replace(RESPONSE, with_cpu=False), inputs, schedule, settings
    )
    if settings.require_cpu:
        responses_df = filter_by_cpu_match(
            responses_df,
            get_candidate_cpu_samples(inputs, schedule, settings),
            settings,
        )
    reported_df = distinct_rows(
        responses_df, [RUN_TIME_COLUMN, *NODE_KEY, "availability"]
    )
    expected_df = schedule.repeat(get_expected_entities(RESPONSE, inputs))
    filled_df = gap_fill(
        reported_df, expected_df, [RUN_TIME_COLUMN, *NODE_KEY], {"availability": 0.0}
    )
    return filled_df.select(
        RUN_TIME_COLUMN, F.col("node_id").alias("nodo_id"), "availability"
    )


def count_extract_rows_by_feed(inputs: Inputs, settings: Settings) -> DataFrame:
    """Count the rows that the traffic, response and CPU jobs would extract at the run time."""
    schedule = Schedule.once(settings.run_time)
    counts_by_feed = {
        feed.name: count_extract_rows(feed, inputs, schedule, settings)
        for feed in (TRAFFIC, RESPONSE, CPU)
    }
    return union_labelled("feed", counts_by_feed)


def extract_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry run: show that the feeds are readable and have recent samples, without loading them."""
    return count_extract_rows_by_feed(ParquetInputs(spark, data_dir), settings)


def _build_legacy_snapshot(feed: Feed, inputs: Inputs, settings: Settings) -> DataFrame:
    legacy_settings = replace(settings, legacy_mapping=True)
    return build_snapshot(
        feed, inputs, Schedule.once(settings.run_time), legacy_settings
    ).drop(PLACEHOLDER)


def legacy_response_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a response snapshot in the legacy format, where ``max_load`` holds the minimum load.

    Use it for row-by-row reconciliation with the legacy table during a migration.
    """
    return _build_legacy_snapshot(RESPONSE, ParquetInputs(spark, data_dir), settings)


def legacy_traffic_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a traffic snapshot in the legacy format, with outbound unicast min and max swapped.

    Use it for row-by-row reconciliation with the legacy table during a migration.
    """
    return _build_legacy_snapshot(TRAFFIC, ParquetInputs(spark, data_dir), settings)
