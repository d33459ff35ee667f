"""Assign samples to the scheduled runs whose lookback windows contain them."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.functions.times import (
    EPOCH,
    MICROSECOND,
    SECOND,
    add_interval,
    ceil_time,
    micros_between,
    timestamp_ntz_lit,
)
from pollhouse.operators.filters import filled, filter_by_lookback
from pollhouse.operators.projection import with_run_time

RUN_TIME_COLUMN = "run_time"


@dataclass(frozen=True)
class Schedule:
    """Run times from ``first`` through ``last``, one per ``period``."""

    first: datetime
    last: datetime
    period: timedelta

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("the last run lies before the first")
        if self.period < SECOND or self.period % SECOND or self.first.microsecond:
            raise ValueError("runs have to fall on distinct whole seconds")

    @classmethod
    def once(cls, run_time: datetime) -> Schedule:
        """Create a schedule with a single run."""
        return cls(run_time, run_time, SECOND)

    def per_run(self, *keys: str) -> list[str]:
        """Return per-run grouping keys, omitting a constant run time to avoid extra shuffles."""
        return list(keys) if self.first == self.last else [RUN_TIME_COLUMN, *keys]

    def times(self) -> list[datetime]:
        """Return all run times in order."""
        num_runs = (self.last - self.first) // self.period + 1
        return [self.first + index * self.period for index in range(num_runs)]

    def next_after(self, timestamp: datetime) -> datetime:
        """Return the first run time strictly after ``timestamp``, ignoring the schedule's end."""
        return (
            self.first
            + max((timestamp - self.first) // self.period + 1, 0) * self.period
        )

    def within(self, start: datetime, end: datetime) -> Schedule | None:
        """Return the schedule of runs in ``[start, end)``, or None if there are none."""
        first = self.next_after(start - MICROSECOND)
        last = min(self.next_after(end - MICROSECOND) - self.period, self.last)
        return Schedule(first, last, self.period) if first <= last else None

    def assign(
        self, samples: DataFrame, time_col: str, lookback: timedelta
    ) -> DataFrame:
        """Emit each sample once per run whose lookback window contains it, adding ``run_time``."""
        in_range_df = filter_by_lookback(
            samples, time_col, self.last, self.last - self.first + lookback
        )
        if self.first == self.last:
            return with_run_time(in_range_df, RUN_TIME_COLUMN, self.first)
        assigned_df = assign_runs(
            in_range_df, time_col, self.period, lookback, origin=self.first
        )
        return assigned_df.where(
            F.col(RUN_TIME_COLUMN).between(
                timestamp_ntz_lit(self.first), timestamp_ntz_lit(self.last)
            )
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per run, adding ``run_time``."""
        if self.first == self.last:
            return with_run_time(df, RUN_TIME_COLUMN, self.first)
        run_times = F.sequence(
            timestamp_ntz_lit(self.first),
            timestamp_ntz_lit(self.last),
            F.lit(self.period),
        )
        return df.withColumn(RUN_TIME_COLUMN, F.explode(run_times))


@dataclass(frozen=True)
class CompositeSchedule:
    """Consecutive schedules combined so that one scan of the samples serves all their runs.

    Can replace a :class:`Schedule` wherever rows are assigned to runs.
    """

    schedules: tuple[Schedule, ...]

    def __post_init__(self) -> None:
        if any(
            later.first <= earlier.last for earlier, later in pairwise(self.schedules)
        ):
            raise ValueError(
                "each schedule has to begin after the one before has ended"
            )

    @property
    def first(self) -> datetime:
        """The time of the first run."""
        return self.schedules[0].first

    @property
    def last(self) -> datetime:
        """The time of the last run."""
        return self.schedules[-1].last

    def per_run(self, *keys: str) -> list[str]:
        """Return per-run grouping keys: ``run_time`` followed by ``keys``."""
        return [RUN_TIME_COLUMN, *keys]

    def times(self) -> list[datetime]:
        """Return all run times in order."""
        return [
            run_time for schedule in self.schedules for run_time in schedule.times()
        ]

    def assign(
        self, samples: DataFrame, time_col: str, lookback: timedelta
    ) -> DataFrame:
        """Emit each sample once per run whose lookback window contains it, adding ``run_time``."""
        # Use microsecond offsets from the first run, so only matches are converted to timestamps.
        origin = timestamp_ntz_lit(self.first)
        sample_offset = F.col("_at")
        candidate_runs = []
        for schedule in self.schedules:
            run_offsets = [
                (run_time - self.first) // MICROSECOND for run_time in schedule.times()
            ]
            period_micros = schedule.period // MICROSECOND
            next_run_offset = F.greatest(
                sample_offset
                + F.pmod(run_offsets[0] - sample_offset, F.lit(period_micros)),
                F.lit(run_offsets[0]),
            )
            for step in range(
                min(math.ceil(lookback / schedule.period), len(run_offsets))
            ):
                run_offset = next_run_offset + step * period_micros
                in_lookback = (run_offset <= run_offsets[-1]) & (
                    run_offset < sample_offset + lookback // MICROSECOND
                )
                candidate_runs.append(
                    F.when(in_lookback, origin + F.lit(MICROSECOND) * run_offset)
                )
        in_range_df = filter_by_lookback(
            samples, time_col, self.last, self.last - self.first + lookback
        )
        with_offsets = in_range_df.withColumn("_at", micros_between(origin, time_col))
        return filled(
            with_offsets.withColumn(
                RUN_TIME_COLUMN, F.explode(F.array(*candidate_runs))
            ),
            RUN_TIME_COLUMN,
        ).drop("_at")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per run, adding ``run_time``."""
        run_time_arrays = (
            F.sequence(
                timestamp_ntz_lit(schedule.first),
                timestamp_ntz_lit(schedule.last),
                F.lit(schedule.period),
            )
            for schedule in self.schedules
        )
        return df.withColumn(RUN_TIME_COLUMN, F.explode(F.concat(*run_time_arrays)))


ScheduleLike = Schedule | CompositeSchedule


def merge_adjacent_schedules(schedules: Iterable[Schedule]) -> list[ScheduleLike]:
    """Sort schedules by start time and merge adjacent ones into a :class:`CompositeSchedule`.

    Schedules separated by more than the longer of their periods are not merged, since a single scan
    would also read all the samples in the gap. Overlapping schedules are not merged either.
    """

    def is_adjacent(earlier: Schedule, later: Schedule) -> bool:
        return (
            earlier.last
            < later.first
            <= earlier.last + max(earlier.period, later.period)
        )

    groups: list[list[Schedule]] = []
    for schedule in sorted(schedules, key=lambda schedule: schedule.first):
        if groups and is_adjacent(groups[-1][-1], schedule):
            groups[-1].append(schedule)
        else:
            groups.append([schedule])
    return [
        CompositeSchedule(tuple(group)) if len(group) > 1 else group[0]
        for group in groups
    ]


def assign_runs(
    samples: DataFrame,
    time_col: str,
    period: timedelta,
    lookback: timedelta,
    origin: datetime = EPOCH,
) -> DataFrame:
    """Emit each sample once per run R of an unbounded schedule where ``R - lookback < time <= R``.

    Run times are derived from the sample's timestamp, so the cost is independent of the total
    number of runs and no calendar table join is needed.
    """
    candidate_runs = F.array(
        *(
            add_interval("_next", step * period)
            for step in range(math.ceil(lookback / period))
        )
    )
    return (
        samples.withColumn("_next", ceil_time(time_col, period, origin))
        .withColumn(RUN_TIME_COLUMN, F.explode(candidate_runs))
        .where(F.col(RUN_TIME_COLUMN) < add_interval(time_col, lookback))
        .drop("_next")
    )
