"""Repair loaded runs after late-arriving samples.

A late sample does more than add a row. It can replace an older sample or a placeholder, and a late
CPU sample can restore a node that was stored as down because it had none. All rows of each entity
with late samples are therefore recomputed, while the other rows of a run are left unchanged.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections import ChainMap
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import (
    DAY,
    EPOCH,
    SECOND,
    add_interval,
    timestamp_ntz_lit,
    time_bucket,
)
from pollhouse.jobs.feeds import CPU, NODE_KEY, Feed
from pollhouse.jobs.snapshots import build_snapshot
from pollhouse.operators.fanout import repeat_rows
from pollhouse.operators.filters import filled
from pollhouse.operators.joins import lookup_join, tenant_join
from pollhouse.operators.mutations import entity_key
from pollhouse.operators.projection import union_by_name, union_labelled
from pollhouse.operators.schedule import Schedule
from pollhouse.schemas import LOAD_TIME_COLUMN
from pollhouse.settings import Settings
from pollhouse.sources.history import RunHistory, in_runs, group_runs_by_day
from pollhouse.sources.inputs import Inputs, samples_between
from pollhouse.sources.layout import (
    partition_by_run,
    format_day_label,
    label_time,
    run_label,
)
from pollhouse.sources.scratch import staging
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RepairResult(NamedTuple):
    """The runs affected by late samples, those that changed, and the added/removed row counts."""

    reached: list[str]
    changed: list[str]
    added: int
    removed: int


def _count_row_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the ``kept``, ``added`` and ``removed`` copies of each distinct row."""
    old_count, new_count = (
        F.count_if(F.col("_after") == is_after) for is_after in (False, True)
    )
    kept_count = F.least(old_count, new_count)
    return (
        union_labelled("_after", {False: before_df, True: after_df})
        .groupBy(*before_df.columns)
        .agg(
            kept_count.alias("kept"),
            (new_count - kept_count).alias("added"),
            (old_count - kept_count).alias("removed"),
        )
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two versions of a table, setting ``change`` to ``kept``, ``added`` or ``removed``.

    Duplicate rows are matched one to one, and the comparison is null-safe.
    """
    counts_df = _count_row_changes(before_df, after_df)
    unpivoted_df = counts_df.unpivot(
        before_df.columns, ["kept", "added", "removed"], "change", "copies"
    )
    return repeat_rows(unpivoted_df.where("copies > 0"), "copies").select(
        "change", *before_df.columns
    )


def _get_affected_ranges(
    feed: Feed,
    late_samples: Mapping[str, DataFrame],
    inputs: Inputs,
    settings: Settings,
) -> DataFrame:
    """Return the affected run time ranges ``[since, until)`` for each of the tenant's entities."""
    tolerances = {feed.samples: timedelta(0)} | (
        {CPU.samples: settings.band} if feed.with_cpu else {}
    )
    if unused_inputs := late_samples.keys() - tolerances.keys():
        raise ValueError(
            f"the {feed.name} job does not read {', '.join(sorted(unused_inputs))}"
        )
    range_dfs = (
        filled(samples_df, *feed.entity, "sample_ts").select(
            *feed.entity,
            add_interval("sample_ts", -tolerances[name]).alias("since"),
            add_interval("sample_ts", settings.poll_lookback + tolerances[name]).alias(
                "until"
            ),
        )
        for name, samples_df in late_samples.items()
    )
    merged_df = _merged(union_by_name(*range_dfs), settings, *feed.entity)
    return tenant_join(merged_df, inputs["node_properties"], settings.tenant)


def _merged(ranges_df: DataFrame, settings: Settings, *keys: str) -> DataFrame:
    """Merge ranges that start in the same lookback-sized time bucket.

    Every range is at least one lookback long, so such ranges always overlap.
    """
    start_bucket = time_bucket("since", max(settings.poll_lookback, SECOND))
    bounds = F.min("since").alias("since"), F.max("until").alias("until")
    return (
        ranges_df.groupBy(*keys, start_bucket)
        .agg(*bounds)
        .select(*keys, "since", "until")
    )


def _find_affected_runs(
    ranges_df: DataFrame, history: RunHistory, settings: Settings
) -> list[str]:
    """Return the stored runs that fall within any of the ranges.

    At most one range per lookback interval of history is collected to the driver.
    """
    if not (days := history.days()):
        return []
    first_day, last_day = (
        timestamp_ntz_lit(datetime.fromisoformat(day)) for day in (days[0], days[-1])
    )
    overlapping_df = ranges_df.where(
        (F.col("until") > first_day) & (F.col("since") < add_interval(last_day, DAY))
    )
    boundaries, affected_days = [], set()
    for since, until in sorted(_merged(overlapping_df, settings).collect()):
        affected_days.update(
            day
            for day in days
            if format_day_label(since) <= day <= format_day_label(until)
        )
        if boundaries and since <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], until)
        else:
            boundaries += [since, until]
    runs = (run for day in sorted(affected_days) for run in history.day(day).runs)
    return [run for run in runs if bisect_right(boundaries, label_time(run)) % 2]


def _group_runs_into_schedules(
    runs: Iterable[str], period: timedelta
) -> list[Schedule]:
    """Return schedules that cover the runs: just one, unless some ran off the regular interval."""

    def phase_offset(run_time: datetime) -> timedelta:
        return (run_time - EPOCH) % period

    phase_groups = (
        list(times)
        for _, times in groupby(
            sorted(map(label_time, runs), key=phase_offset), phase_offset
        )
    )
    return [Schedule(min(times), max(times), period) for times in phase_groups]


def _recompute_runs(
    feed: Feed,
    entities_df: DataFrame,
    runs: list[str],
    inputs: Inputs,
    settings: Settings,
) -> DataFrame:
    """Recompute the runs from the current inputs, for the given entities only."""
    first_run = label_time(runs[0])
    last_run = label_time(runs[-1])
    time_range = (
        first_run - settings.poll_lookback - settings.band,
        last_run + settings.band,
    )
    catalog_name = "node_catalog" if feed.entity == NODE_KEY else "interface_catalog"
    input_names = [feed.samples, CPU.samples] if feed.with_cpu else [feed.samples]
    sample_dfs = {
        name: samples_between(inputs, name, *time_range) for name in input_names
    }
    filtered_inputs = {
        name: lookup_join(df, entities_df, entities_df.columns, "left_semi")
        for name, df in (sample_dfs | {catalog_name: inputs[catalog_name]}).items()
    }
    snapshot_dfs = (
        build_snapshot(feed, ChainMap(filtered_inputs, inputs), schedule, settings)
        for schedule in _group_runs_into_schedules(runs, feed.period)
    )
    return (
        union_by_name(*snapshot_dfs)
        .where(in_runs(LOAD_TIME_COLUMN, runs))
        .select(*feed.schema.names)
    )


def repair_runs(
    feed: Feed,
    late_samples: Mapping[str, DataFrame],
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
) -> RepairResult:
    """Update both history tables as if ``late_samples`` had arrived on time.

    Only runs whose rows differ are rewritten, each atomically, so a repair is idempotent.
    Differences are detected against the long history, which is therefore written last: a repair
    interrupted at any point is completed by the next one. Runs that were never loaded are left to a
    backfill, and the status log keeps what was known at the time.

    Args:
        late_samples: The late-arriving samples, keyed by input name.
        inputs: The current inputs, including the late samples.
    """
    long_history = feed.long(warehouse)
    short_history = feed.short(warehouse)
    join_key = entity_key(feed.schema.names)
    long_history.settle()
    changed_runs = []
    added_count = 0
    removed_count = 0
    with staging(warehouse.spark) as stage:
        ranges_df = stage(_get_affected_ranges(feed, late_samples, inputs, settings))
        affected_runs = _find_affected_runs(ranges_df, long_history, settings)
        for runs in group_runs_by_day(affected_runs).values():
            first_run, last_run = (
                timestamp_ntz_lit(label_time(run)) for run in (runs[0], runs[-1])
            )
            day_ranges_df = ranges_df.where(
                (F.col("since") <= last_run) & (F.col("until") > first_run)
            )
            entities_df = day_ranges_df.select(feed.entity[-1]).distinct()
            new_df = stage(_recompute_runs(feed, entities_df, runs, inputs, settings))
            old_df, unaffected_df = (
                lookup_join(
                    long_history.read(runs), entities_df.toDF(join_key), [join_key], how
                )
                for how in ("left_semi", "left_anti")
            )
            change_counts = (
                _count_row_changes(old_df, new_df)
                .groupBy(LOAD_TIME_COLUMN)
                .sum("added", "removed")
                .collect()
            )
            if not (
                stale_runs := sorted(
                    run_label(run) for run, *counts in change_counts if any(counts)
                )
            ):
                continue
            repaired_df = stage(
                union_by_name(new_df, unaffected_df).where(
                    in_runs(LOAD_TIME_COLUMN, stale_runs)
                )
            )
            cutoff_label = run_label(settings.retention_cutoff)
            if recent_runs := [
                run
                for run in stale_runs
                if run >= cutoff_label or short_history.holds(run)
            ]:
                recent_df = repaired_df.where(in_runs(LOAD_TIME_COLUMN, recent_runs))
                short_history.write(
                    recent_df, partition_by_run(LOAD_TIME_COLUMN), drop=recent_runs
                )
            long_history.replace_runs(repaired_df, LOAD_TIME_COLUMN, stale_runs)
            changed_runs += stale_runs
            added_count += sum(row[1] for row in change_counts)
            removed_count += sum(row[2] for row in change_counts)
    message = (
        "%s: late samples reach %d runs; repaired %d by adding %d rows and removing %d"
    )
    log.info(
        message,
        feed.name,
        len(affected_runs),
        len(changed_runs),
        added_count,
        removed_count,
    )
    return RepairResult(affected_runs, changed_runs, added_count, removed_count)
