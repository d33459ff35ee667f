"""Rebuild a lost status log by replaying the samples as the response job would have logged them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollhouse.functions.numbers import coerce_to_int
from pollhouse.functions.times import DAY, HOUR, add_interval, timestamp_ntz_lit
from pollhouse.jobs.backfills import catch_up_schedule
from pollhouse.jobs.feeds import RESPONSE
from pollhouse.jobs.snapshots import (
    get_candidate_cpu_samples,
    get_expected_entities,
    filter_by_cpu_match,
    get_samples_in_lookback,
)
from pollhouse.jobs.status import LOGGED_AT, open_status_table
from pollhouse.operators.joins import tenant_join
from pollhouse.operators.latest import latest_row_per_key
from pollhouse.operators.projection import literal_rows, union_by_name
from pollhouse.operators.schedule import RUN_TIME_COLUMN, Schedule
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.layout import partition_by_day, run_label
from pollhouse.sources.scratch import stored
from pollhouse.sources.warehouse import Warehouse

_LOG_ENTRIES_TYPE = (
    f"array<struct<estatus: bigint, {LOGGED_AT}: timestamp_ntz, reason: string>>"
)
_REPLAY_BATCH_INTERVAL = 7 * DAY


def _get_run_statuses(
    inputs: Inputs, schedules: Sequence[Schedule], settings: Settings
) -> DataFrame:
    """Return one status per run and reporting or expected node, partitioned by node."""
    sample_dfs = (
        get_samples_in_lookback(RESPONSE, inputs, schedule, settings)
        for schedule in schedules
    )
    status = coerce_to_int("availability").alias("estatus")
    samples_df = union_by_name(*sample_dfs).select(
        "node_id", RUN_TIME_COLUMN, "sample_ts", status
    )
    latest_then_lowest_status = ["sample_ts", F.bitwise_not("estatus")]
    reported_df = latest_row_per_key(
        samples_df, ["node_id", RUN_TIME_COLUMN], latest_then_lowest_status
    )
    reported_df = tenant_join(reported_df, inputs["node_properties"], settings.tenant)
    if settings.require_cpu:
        full_schedule = Schedule(schedules[0].first, schedules[-1].last, HOUR)
        reported_df = filter_by_cpu_match(
            reported_df,
            get_candidate_cpu_samples(inputs, full_schedule, settings),
            settings,
        )
    expected_dfs = (
        schedule.repeat(get_expected_entities(RESPONSE, inputs))
        for schedule in schedules
    )
    # A node has at most two rows per run here, regardless of how many samples it sent.
    return (
        union_by_name(reported_df.drop("sample_ts"), *expected_dfs)
        .repartition("node_id")
        .groupBy("node_id", RUN_TIME_COLUMN)
        .agg(F.coalesce(F.min("estatus"), F.lit(0)).alias("estatus"))
    )


def _previous_run_time(schedules: Sequence[Schedule]) -> Column:
    """Return the time of the run preceding each row's run, or null for the very first run."""
    run_time = F.col(RUN_TIME_COLUMN)
    previous_time = F.lit(None).cast("timestamp_ntz")
    previous_schedule_end = previous_time
    for schedule in schedules:
        previous_time = (
            F.when(
                run_time > timestamp_ntz_lit(schedule.first),
                add_interval(run_time, -schedule.period),
            )
            .when(run_time == timestamp_ntz_lit(schedule.first), previous_schedule_end)
            .otherwise(previous_time)
        )
        previous_schedule_end = timestamp_ntz_lit(schedule.times()[-1])
    return previous_time


def _apply_run_to_log(entries: Column, run: Column) -> Column:
    """Append an entry for the run if the node has no unexpired entry or its status has changed."""
    last_entry = F.try_element_at(entries, F.lit(-1))
    reason = F.when(
        last_entry.isNull() | (last_entry[LOGGED_AT] < run["purged_before"]), "new"
    ).when(last_entry["estatus"] != run["estatus"], "changed")
    new_entry = F.array(F.struct(run["estatus"], run[RUN_TIME_COLUMN], reason)).cast(
        _LOG_ENTRIES_TYPE
    )
    return F.when(reason.isNull(), entries).otherwise(F.concat(entries, new_entry))


def _batch_schedules(
    schedules: Sequence[Schedule], step: timedelta
) -> Iterator[list[Schedule]]:
    """Split the schedules into consecutive batches of length ``step``, skipping empty batches."""
    start = schedules[0].first
    while start <= schedules[-1].last:
        if batch := [
            sub_schedule
            for schedule in schedules
            if (sub_schedule := schedule.within(start, start + step))
        ]:
            yield batch
        start += step


def replay_statuses(
    inputs: Inputs,
    schedules: Sequence[Schedule],
    settings: Settings,
    step: timedelta = _REPLAY_BATCH_INTERVAL,
) -> DataFrame:
    """Return every row that the runs of consecutive schedules would append to an empty log.

    ``reason`` is ``changed``, or ``new`` for a node that is not (or no longer) in the log.
    ``purged`` flags the rows that have expired by the last run. Whether a run logs a node depends
    on when the node was last logged, so its runs are folded in order, in batches of length
    ``step``, and only its latest entry is carried over as state. A batch holds one element per run
    regardless of the sample count: the live job logs every status of tied samples, whereas a replay
    logs only the lowest.
    """
    if any(
        later.first <= earlier.last for earlier, later in zip(schedules, schedules[1:])
    ):
        raise ValueError("the schedules have to follow one another")
    purged_before = add_interval(_previous_run_time(schedules), -settings.retention)
    runs = F.collect_list(
        F.struct(RUN_TIME_COLUMN, "estatus", purged_before.alias("purged_before"))
    )
    initial_entries = F.coalesce("carried", F.array().cast(_LOG_ENTRIES_TYPE))
    entries = F.aggregate(
        F.sort_array(F.coalesce("runs", F.array())), initial_entries, _apply_run_to_log
    )
    new_entries = F.slice("entries", F.col("known") + 1, F.size("entries"))
    state_schema = StructType.fromDDL(f"nodo_id bigint, carried {_LOG_ENTRIES_TYPE}")
    state_df = literal_rows(inputs["node_catalog"].sparkSession, [], state_schema)
    log_dfs = []
    for batch in _batch_schedules(schedules, step):
        grouped_by_node = _get_run_statuses(inputs, batch, settings).groupBy(
            F.col("node_id").alias("nodo_id")
        )
        joined_df = grouped_by_node.agg(runs.alias("runs")).join(
            state_df, "nodo_id", "full"
        )
        entries_df = joined_df.select(
            "nodo_id", F.size(initial_entries).alias("known"), entries.alias("entries")
        )
        entries_df = stored(entries_df)
        log_dfs.append(entries_df.select("nodo_id", F.inline(new_entries)))
        state_df = entries_df.select(
            "nodo_id", F.slice("entries", -1, 1).alias("carried")
        )
    cutoff = _get_last_run_time(schedules) - settings.retention
    return union_by_name(*log_dfs).withColumn(
        "purged", F.col(LOGGED_AT) < timestamp_ntz_lit(cutoff)
    )


def _get_last_run_time(schedules: Sequence[Schedule]) -> datetime:
    return schedules[-1].times()[-1]


def rebuild_status_log(
    inputs: Inputs,
    warehouse: Warehouse,
    schedules: Sequence[Schedule],
    settings: Settings,
) -> DataFrame:
    """Overwrite the status log with the unexpired rows of a replay, and return the full replay."""
    replay_df = warehouse.store(
        "status_replay", replay_statuses(inputs, schedules, settings)
    ).read()
    open_status_table(warehouse).replace(
        replay_df.where(~F.col("purged")),
        partition_by_day(LOGGED_AT),
        mark=run_label(_get_last_run_time(schedules)),
    )
    return replay_df


def status_log_replay(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Rebuild the status log from one day of hourly summaries followed by the individual polls."""
    poll_schedule = catch_up_schedule(RESPONSE, settings)
    summary_schedule = Schedule(
        poll_schedule.first - timedelta(days=1), poll_schedule.first - HOUR, HOUR
    )
    inputs = ParquetInputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return rebuild_status_log(
        inputs, warehouse, [summary_schedule, poll_schedule], settings
    )
