"""Partitioning schemes and partition labels for stored tables.

History tables are partitioned by time, so that expired data can be identified from the labels
alone. Keyed tables are partitioned by key, so that a change rewrites only the affected partitions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column
from pollhouse.functions.numbers import clamp
from pollhouse.functions.times import DAY, EPOCH, SECOND, time_bucket

# Sorts after every date, so that rows with a null timestamp never expire.
UNDATED = "undated"
_TIME_LABEL_PATTERN = re.compile(rf"\d{{8}}(T\d{{6}})?|{UNDATED}")

KEY_BLOCKS = 16_384
_BLOCK_DIGITS = 5

_FIRST_DAY = (datetime.min - EPOCH).days
_LAST_DAY = (datetime.max - EPOCH).days
_UNDATED_DAY = _LAST_DAY + 1


class PartitionLayout(NamedTuple):
    """Defines how rows are assigned to partitions.

    Attributes:
        part: A partition expression that is cheap to evaluate per row, such as a day number.
        label: Converts the partition value, as a string, to a label. Called once per partition.
        scattered: Whether every task holds rows for every partition. If so, rows are repartitioned
            before the write to avoid producing a small file per task and partition.
    """

    part: Column
    label: Callable[[str], str] = str
    scattered: bool = False


def run_label(run_time: datetime) -> str:
    """Format a run time as a partition label. Labels sort chronologically."""
    return run_time.isoformat(timespec="seconds").replace("-", "").replace(":", "")


def label_time(label: str) -> datetime:
    """Parse the timestamp from a :func:`run_label`, ignoring any hyphen-separated suffix."""
    return datetime.strptime(label.partition("-")[0], "%Y%m%dT%H%M%S")


def format_day_label(timestamp: datetime) -> str:
    """Format a timestamp as a day label, which is the prefix of that day's run labels."""
    return run_label(timestamp).partition("T")[0]


def find_expired_labels(
    labels: Iterable[str], cutoff: datetime
) -> tuple[list[str], list[str]]:
    """Return the day and run labels entirely before the cutoff, and any day label containing it."""
    labels, cutoff_day, cutoff_label = (
        list(labels),
        format_day_label(cutoff),
        run_label(cutoff),
    )
    if invalid_labels := [
        label for label in labels if not _TIME_LABEL_PATTERN.fullmatch(label)
    ]:
        raise ValueError(f"the part {invalid_labels[0]!r} is not labelled by time")
    expired = [
        label for label in labels if label < cutoff_label and label != cutoff_day
    ]
    return expired, [label for label in labels if label == cutoff_day]


def partition_by_run(run_time: ColumnOrName, scattered: bool = True) -> PartitionLayout:
    """Partition by run. Pass ``scattered=False`` for rows read from a table partitioned this way."""

    def format_label(epoch_seconds: str) -> str:
        return run_label(EPOCH + int(epoch_seconds) * SECOND)

    return PartitionLayout(time_bucket(run_time, SECOND), format_label, scattered)


def partition_by_day(time_col: ColumnOrName) -> PartitionLayout:
    """Partition by UTC day. Dates outside the years 1 to 9999 are clamped to that range."""
    day = clamp(F.unix_date(as_column(time_col).cast("date")), _FIRST_DAY, _LAST_DAY)

    def format_label(epoch_day: str) -> str:
        return (
            UNDATED
            if int(epoch_day) == _UNDATED_DAY
            else format_day_label(EPOCH + int(epoch_day) * DAY)
        )

    return PartitionLayout(F.coalesce(day, F.lit(_UNDATED_DAY)), format_label)


def partition_by_name_and_day(
    name_col: ColumnOrName, time_col: ColumnOrName
) -> PartitionLayout:
    """One part per name and day, labelled like ``cpu.20240312``."""
    day_layout = partition_by_day(time_col)

    def format_label(partition_value: str) -> str:
        name, _, day = partition_value.rpartition(".")
        return f"{name}.{day_layout.label(day)}"

    return PartitionLayout(F.concat_ws(".", name_col, day_layout.part), format_label)


def partition_by_key_block(key: ColumnOrName) -> PartitionLayout:
    """Hash blocks of 100,000 consecutive ids into at most ``KEY_BLOCKS`` partitions.

    Ids and incident numbers are assigned sequentially and changes mostly affect recent ones, so a
    batch of changes touches few blocks. With plain hash bucketing, every batch would touch every
    bucket. The limit prevents non-sequential keys from creating one partition each.
    """
    key_str = as_column(key).cast("string")
    key_prefix = F.left(key_str, F.length(key_str) - _BLOCK_DIGITS)
    return PartitionLayout(
        F.pmod(F.xxhash64(key_prefix), F.lit(KEY_BLOCKS)), scattered=True
    )
